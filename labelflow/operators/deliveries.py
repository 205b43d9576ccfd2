"""Parse and validate delivered CSV files. Each input row is one file, validated independently."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    greatest,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    sha2,
    size,
    struct,
    transform,
    when,
)

from labelflow.cluster.sizing import stage
from labelflow.functions import csv_syntax
from labelflow.functions.labels import allowed_labels
from labelflow.operators import profile
from labelflow.operators.columns import LABEL, TEXT
from labelflow.settings import ValidationRules

RECORD_ORDER = ("file_id", "record_no")

_FILE_METADATA_COLUMNS = (
    "file_name",
    "allowed_labels",
    "size_bytes",
    "sha256",
    "outcome",
    "reason",
    "header",
    "text_position",
    "label_position",
)
_UNMAPPABLE_REASON = "no_text_and_label_columns"


@dataclass(frozen=True)
class Deliveries:
    """File metadata and records parsed from delivered CSV files.

    ``files`` has one row per file with its ``outcome`` ('mapped', 'unmappable' or 'unreadable'),
    the ``reason`` for a rejection, its header and its checksum. ``records`` has one row per data
    record of the mapped files, with ``text``, ``label`` and all ``fields``.
    """

    files: DataFrame
    records: DataFrame

    @property
    def rejected(self) -> DataFrame:
        """The rejected files and their rejection reasons."""
        rejected = self.files.filter(col("reason").isNotNull())
        return rejected.select("file_id", "file_name", "sha256", "outcome", "reason")


def _classify_files(csv_files: DataFrame) -> DataFrame:
    body, header = col("body"), col("header")
    text_pos = col("text_position")
    label_pos = col("label_position")
    reason = col("reason")
    extra_fields_reason = when(
        csv_syntax.is_well_formed(body), "record_longer_than_header"
    )
    is_unmappable = (text_pos == label_pos) | (
        greatest(text_pos, label_pos) >= size(header)
    )
    is_valid_csv = csv_syntax.is_well_formed(body, size(header))
    rejection_reason = (
        when(body.isNull(), "invalid_utf8")
        .when(~is_valid_csv, extra_fields_reason.otherwise("broken_quoting"))
        .when(~csv_syntax.has_second_record(body), "no_data_record")
        .when(is_unmappable, _UNMAPPABLE_REASON)
    )
    outcome = when(reason.isNull(), "mapped").when(
        reason == _UNMAPPABLE_REASON, "unmappable"
    )
    return (
        csv_files.withColumn("body", csv_syntax.decode_file(col("content")))
        .withColumn("header", csv_syntax.split_fields(csv_syntax.first_record(body)))
        .withColumns(
            {
                "size_bytes": octet_length("content").cast("long"),
                "sha256": sha2("content", 256),
                "text_position": TEXT.position_column(header),
                "label_position": LABEL.position_column(header),
            }
        )
        .withColumn("reason", rejection_reason)
        .withColumn("outcome", outcome.otherwise("unreadable"))
    )


def _explode_records(classified_files: DataFrame) -> DataFrame:
    """Return one row per record. Record 0 is the header, or the only row of a rejected file."""
    records = when(col("reason").isNull(), csv_syntax.split_records(col("body")))
    values = transform(csv_syntax.split_fields(col("col")), csv_syntax.null_if_missing)
    null_padding = array_repeat(
        lit(None).cast("string"), size("header") - size("fields")
    )
    record_no = coalesce("pos", lit(0)).cast("long")
    return (
        classified_files.select(
            "file_id", *_FILE_METADATA_COLUMNS, posexplode_outer(records)
        )
        .withColumn("fields", values)
        .select(
            "file_id",
            record_no.alias("record_no"),
            get("fields", "text_position").alias("text"),
            get("fields", "label_position").alias("label"),
            concat("fields", null_padding).alias("fields"),
            when(record_no == 0, struct(*_FILE_METADATA_COLUMNS)).alias("file"),
        )
    )


def _records(exploded: DataFrame) -> DataFrame:
    return exploded.filter(col("record_no") > 0).drop("file")


def parse_deliveries(csv_files: DataFrame) -> Deliveries:
    """Parse files lazily. Evaluating only ``files`` does not parse the data records."""
    classified = _classify_files(csv_files)
    return Deliveries(
        classified.select("file_id", *_FILE_METADATA_COLUMNS),
        _records(_explode_records(classified)),
    )


def stage_deliveries(csv_files: DataFrame, all_fields: bool = False) -> Deliveries:
    """Parse files once for a job that needs both tables. Keep ``fields`` only if ``all_fields``."""
    exploded = _explode_records(_classify_files(csv_files))
    staged = stage(
        exploded if all_fields else exploded.drop("fields"), "deliveries"
    ).frame
    files = staged.filter(col("record_no") == 0).select("file_id", "file.*")
    return Deliveries(files, _records(staged))


def ledger(files: DataFrame, landed_records: DataFrame) -> DataFrame:
    """Add per-file counts of landed records, missing texts and missing labels."""
    counts = landed_records.groupBy("file_id").agg(
        count("*").alias("landed_rows"),
        count_if(col("text").isNull()).alias("missing_text"),
        count_if(col("label").isNull()).alias("missing_label"),
    )
    return files.join(counts, "file_id", "left").fillna(0, counts.columns)


def get_column_mapping(deliveries: Deliveries) -> DataFrame:
    """Return the position and name of each file's text and label columns, or nulls if unmapped."""

    def build_mapping_columns(role: str) -> list[Column]:
        position = when(col("outcome") == "mapped", col(f"{role}_position"))
        name = csv_syntax.column_name(get("header", position), position)
        return [position.alias(f"{role}_position"), name.alias(f"{role}_column")]

    return deliveries.files.select(
        "file_id",
        "outcome",
        *build_mapping_columns("text"),
        *build_mapping_columns("label"),
    )


def build_schema_report(deliveries: Deliveries) -> DataFrame:
    """Return the name, inferred type and null count of each column in each mapped file."""
    position = col("position")
    value = col("value")
    role = when(position == col("text_position"), "text")
    role = role.when(position == col("label_position"), "label")
    columns = deliveries.files.select(
        "*", posexplode("header").alias("position", "name")
    ).select(
        "file_id",
        position,
        coalesce(role, csv_syntax.column_name(col("name"), position)).alias(
            "column_name"
        ),
        role.isNotNull().alias("required"),
    )
    fields = posexplode_outer("fields").alias("position", "value")
    column_stats = (
        deliveries.records.select("file_id", fields)
        .groupBy("file_id", "position")
        .agg(
            csv_syntax.inferred_type(value).alias("dtype"),
            count_if(value.isNull()).alias("null_count"),
        )
    )
    return column_stats.join(columns, ["file_id", "position"]).select(
        "file_id", "position", "column_name", "dtype", "required", "null_count"
    )


def resolve_file_settings(deliveries: Deliveries, rules: ValidationRules) -> DataFrame:
    """Return each file's ``num_cols`` and ``allowed_labels``; ``rules`` has the default labels."""
    return deliveries.files.select(
        "file_id",
        size("header").alias("num_cols"),
        allowed_labels(col("allowed_labels"), rules.allowed_labels).alias(
            "allowed_labels"
        ),
    )


def _is_allowed() -> Column:
    return array_contains("allowed_labels", col("label"))


def unknown_labels(deliveries: Deliveries, rules: ValidationRules) -> DataFrame:
    """Return the labels that are not in each file's ``allowed_labels``, with record counts."""
    counts = deliveries.records.groupBy("file_id", "label").agg(
        count("*").alias("row_count")
    )
    counts_with_settings = counts.join(
        resolve_file_settings(deliveries, rules), "file_id"
    )
    return counts_with_settings.filter(~_is_allowed()).select(
        "file_id", "label", "row_count"
    )


def profile_files(deliveries: Deliveries, rules: ValidationRules) -> DataFrame:
    """Build each file's validation profile. Rejected files have only the status 'Rejected'."""
    group_cols = ["file_id"]
    pair_counts = profile.count_pairs(
        profile.with_text_stats(deliveries.records), group_cols
    )
    metrics = profile.compute_label_metrics(
        profile.tally(pair_counts, group_cols), rules, group_cols
    )
    metrics_with_settings = metrics.join(
        resolve_file_settings(deliveries, rules), group_cols
    )
    profiles = profile.summarize(
        metrics_with_settings, _is_allowed(), F.max("num_cols"), group_cols
    )
    all_profiles = deliveries.files.select(*group_cols).join(
        profiles, group_cols, "left"
    )
    return all_profiles.fillna({"validation_status": "Rejected"})
