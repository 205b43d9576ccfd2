"""Jobs that process delivered CSV files. Invalid files are rejected without failing the job."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, count_if, lit, sort_array, struct

from labelflow.cluster.files import scratch_scope
from labelflow.cluster.session import run_concurrently
from labelflow.cluster.sizing import stage, store
from labelflow.functions.common import string_array
from labelflow.functions.text import text_digest
from labelflow.operators import deliveries
from labelflow.operators.dedup import deduplicate_texts
from labelflow.operators.deliveries import RECORD_ORDER, Deliveries
from labelflow.operators.fingerprints import data_version
from labelflow.operators.profile import PROFILE_SCHEMA
from labelflow.plans.preprocess import write_splits
from labelflow.settings import (
    PREPROCESSING_JOB,
    VALIDATION_JOB,
    PreprocessingSettings,
    ValidationRules,
)
from labelflow.sources.reports import write_json_lines
from labelflow.sources.run_log import Run
from labelflow.sources.stored import AppendTable
from labelflow.sources.workspace import Workspace

_VALIDATION_STATUSES = ("Success", "Failed", "Rejected")


def _write_rejected_files(parsed: Deliveries, folder: str) -> None:
    parsed.rejected.write.parquet(f"{folder}/rejected_files.parquet")


def ingest(csv_files: DataFrame, folder: str) -> DataFrame:
    """Write the text and label of all records to one table, and return it."""
    with scratch_scope():
        parsed = deliveries.stage_deliveries(csv_files)
        records, _ = run_concurrently(
            csv_files.sparkSession,
            [
                partial(store, parsed.records, f"{folder}/records.parquet"),
                partial(_write_rejected_files, parsed, folder),
            ],
        )
    return records.frame


def write_schema_reports(
    parsed: Deliveries, rules: ValidationRules, folder: str
) -> DataFrame:
    """Write one JSON line per accepted file with its columns and rules; return the columns."""
    columns = stage(deliveries.build_schema_report(parsed), "file-columns").frame
    column_info = struct(
        "position", col("column_name").alias("name"), "dtype", "null_count"
    )
    length_rules = struct(
        lit(rules.min_tokens).alias("min_tokens"),
        lit(rules.max_tokens).alias("max_tokens"),
    )
    schema_reports = (
        columns.groupBy("file_id")
        .agg(sort_array(collect_list(column_info)).alias("columns"))
        .withColumn("required", string_array(["text", "label"]))
        .join(
            deliveries.resolve_file_settings(parsed, rules).drop("num_cols"), "file_id"
        )
        .withColumn("length_rules", length_rules)
    )
    write_json_lines(schema_reports, f"{folder}/schemas.jsonl")
    return columns


def validate_files(
    workspace: Workspace,
    csv_files: DataFrame,
    rules: ValidationRules = ValidationRules(),
    *,
    run_id: str | None = None,
) -> Run:
    """Validate each file independently. Per-file allowed labels override those in ``rules``."""
    with workspace.log.start(VALIDATION_JOB, run_id) as run:
        run.params.update(min_tokens=rules.min_tokens, max_tokens=rules.max_tokens)
        parsed = deliveries.stage_deliveries(csv_files, all_fields=True)

        def write_profiles() -> None:
            status = col("validation_status")
            counts = {
                f"files_{name.lower()}": count_if(status == name)
                for name in _VALIDATION_STATUSES
            }
            profiles = deliveries.profile_files(parsed, rules)
            stored = store(profiles, f"{run.folder}/profiles.parquet", **counts)
            write_json_lines(stored.frame, f"{run.folder}/summaries.jsonl")
            run.metrics.update(stored.figures)

        run_concurrently(
            workspace.spark,
            [
                write_profiles,
                partial(write_schema_reports, parsed, rules, run.folder),
                partial(_write_rejected_files, parsed, run.folder),
            ],
        )
    return run


def read_file_profiles(spark: SparkSession, run: Run) -> DataFrame:
    """Read each file's profile and validation status from a :func:`validate_files` run."""
    reader = spark.read.schema(f"file_id bigint, {PROFILE_SCHEMA}")
    return reader.parquet(f"{run.folder}/profiles.parquet")


def preprocess_files(
    workspace: Workspace,
    csv_files: DataFrame,
    settings: PreprocessingSettings = PreprocessingSettings(),
    *,
    run_id: str | None = None,
) -> Run:
    """Preprocess the records of all files as one dataset, versioned by the files' digests."""
    with workspace.log.start(PREPROCESSING_JOB, run_id) as run:
        parsed = deliveries.stage_deliveries(csv_files)
        write_manifest = partial(
            store,
            parsed.files.select(
                "file_id", "file_name", "size_bytes", "sha256", "outcome"
            ),
            f"{run.folder}/input_files.parquet",
            version=data_version(col("sha256")),
            rejected=count_if(col("outcome") != "mapped"),
        )
        manifest, *_ = run_concurrently(
            workspace.spark,
            [
                write_manifest,
                partial(write_splits, run, parsed.records, RECORD_ORDER, settings),
                partial(_write_rejected_files, parsed, run.folder),
            ],
        )
        run.params["data_version_sha256"] = manifest.figures["version"]
        run.metrics.update(
            files=manifest.rows, files_rejected=manifest.figures["rejected"]
        )
    return run


class IncrementalDataset:
    """An append-only dataset, deduplicated by cleaned text and loaded incrementally.

    Each row stores its text's digest, so a merge never reads existing texts or rewrites rows.
    """

    _SCHEMA = "text string, label string, row_id bigint, file_id bigint, record_no bigint, digest binary"

    def __init__(self, spark: SparkSession, path: str):
        self._table = AppendTable(spark, path, self._SCHEMA)

    def start_from(self, rows: DataFrame) -> None:
        """Initialize the dataset with the first valid row per cleaned text, unless it exists."""
        self._table.write(1, self._with_digest(deduplicate_texts(rows, ["row_id"])))

    def merge(self, csv_files: DataFrame) -> None:
        """Atomically insert all new texts, each with the label of its first record."""
        records = deliveries.parse_deliveries(csv_files).records
        incoming = self._with_digest(deduplicate_texts(records, RECORD_ORDER))
        self._table.update(
            lambda existing: incoming.join(existing, "digest", "left_anti")
        )

    def read(self) -> DataFrame:
        """Return all rows, each with its source ``row_id`` or source file and record number."""
        return self._table.read().drop("digest")

    @staticmethod
    def _with_digest(rows: DataFrame) -> DataFrame:
        return rows.withColumn("digest", text_digest(col("text")))
