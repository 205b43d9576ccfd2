"""Read labelled text from Parquet or CSV."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, get, lit, min_by, when

from labelflow.cluster.files import has_matching_files
from labelflow.cluster.joins import join_unique
from labelflow.cluster.ordering import with_rank
from labelflow.cluster.sizing import SizedFrame, measure_size, repartition_small_scan
from labelflow.errors import InputError, SettingsError
from labelflow.functions.common import string_array
from labelflow.functions.csv_syntax import inferred_type, null_if_missing
from labelflow.operators.columns import find_columns
from labelflow.sources.csv_paths import RECORD_ORDER, read_csv_files

ROW_ID = "row_id"

# Maps Spark types to the names used in schema reports; all others are reported as 'object'.
_REPORTED_TYPES = {
    "tinyint": "int64",
    "smallint": "int64",
    "int": "int64",
    "bigint": "int64",
    "float": "float64",
    "double": "float64",
    "boolean": "bool",
}

_CSV_ERROR_DESCRIPTIONS = {
    "invalid_utf8": "bytes that are not UTF-8",
    "broken_quoting": "broken quoting",
    "record_longer_than_header": "a record with more fields than the header",
    "no_data_record": "no data record",
    "no_text_and_label_columns": "no text and label columns",
}


@dataclass(frozen=True)
class SourceColumn:
    """An input column's source name, its name in ``LabelledData.rows`` and its data type."""

    source_name: str
    name: str
    dtype: str

    @property
    def reported_name(self) -> str:
        """The column name used in reports: 'text', 'label' or the source name."""
        return self.name if self.name in ("text", "label") else self.source_name


@dataclass(frozen=True)
class LabelledData:
    """A dataset with string columns ``text`` and ``label``.

    The ``order`` columns uniquely identify each row and define the input order. For CSV input,
    ``files`` lists the source files.
    """

    rows: DataFrame
    order: tuple[str, ...]
    columns: tuple[SourceColumn, ...]
    files: SizedFrame | None = None

    def rejected_files(self) -> DataFrame:
        """Return the rejected CSV files, each with its rejection ``reason``."""
        rejected_df = self.files.frame.dropna(subset="reason")
        return rejected_df.select("file_no", "path", "sha256", "reason")

    def source_name(self, name: str) -> str:
        """Return a column's original name in the source."""
        return next(
            column.source_name for column in self.columns if column.name == name
        )


def _make_safe_column_names(header: list[str]) -> list[str]:
    """Return expression-safe names, even if the header has duplicates or special characters."""
    text_index, label_index = find_columns(header)
    names = [f"column_{index}" for index in range(len(header))]
    names[text_index], names[label_index] = "text", "label"
    return names


def map_columns(df: DataFrame, order: tuple[str, ...] = (ROW_ID,)) -> LabelledData:
    """Map the text and label columns of a batch or streaming DataFrame with ``order`` columns."""
    header = [name for name in df.columns if name not in order]
    safe_names = iter(_make_safe_column_names(header))
    names = [name if name in order else next(safe_names) for name in df.columns]
    columns = tuple(
        SourceColumn(source_name, name, _REPORTED_TYPES.get(dtype, "object"))
        for (source_name, dtype), name in zip(df.dtypes, names)
    )
    string_casts = {name: col(name).cast("string") for name in ("text", "label")}
    return LabelledData(df.toDF(*names).withColumns(string_casts), order, columns)


def read_parquet(spark: SparkSession, path: str) -> LabelledData:
    """Read Parquet, using ``row_id`` as the sort key if present, else file path and row index."""
    source_df = spark.read.parquet(path)
    if ROW_ID in source_df.columns:
        return map_columns(repartition_small_scan(source_df))
    order_columns = {
        "source_file": col("_metadata.file_path"),
        "source_row": col("_metadata.row_index"),
    }
    data = map_columns(
        repartition_small_scan(source_df.withColumns(order_columns)),
        tuple(order_columns),
    )
    return LabelledData(data.rows, data.order, data.columns[: len(source_df.columns)])


def read_csv(spark: SparkSession, path: str) -> LabelledData:
    """Read the valid CSV files at a path, converting missing-value markers to null.

    Text and label columns are resolved from each file's header. The first valid file defines the
    extra columns, which are matched by name in the remaining files.
    """
    files, records_df = read_csv_files(spark, path)
    header_row = (
        files.frame.filter(col("reason").isNull())
        .agg(min_by("header", "file_no"))
        .first()
    )
    header = header_row[0] or ["text", "label"]
    names = _make_safe_column_names(header)
    header_matches = col("header") == string_array(header)

    def extract_field(index: int) -> Column:
        index_by_name = array_position("header", header[index]).cast("int") - 1
        return null_if_missing(
            get("fields", when(header_matches, index).otherwise(index_by_name))
        )

    extra_columns = {
        name: extract_field(index)
        for index, name in enumerate(names)
        if name not in ("text", "label")
    }
    df = records_df.withColumns(extra_columns).select(*names, *RECORD_ORDER)
    type_profile = measure_size(
        df, **{name: inferred_type(col(name)) for name in names}
    )
    columns = tuple(
        SourceColumn(
            source_name or f"Unnamed: {index}", name, type_profile.figures[name]
        )
        for index, (source_name, name) in enumerate(zip(header, names))
    )
    return LabelledData(repartition_small_scan(df), RECORD_ORDER, columns, files)


# Every CSV file is split across tasks, so 'csv-lines' is just an alias for 'csv'.
INPUT_FORMATS = {"parquet": read_parquet, "csv": read_csv, "csv-lines": read_csv}


def _infer_file_format(spark: SparkSession, path: str) -> str:
    has_csv_extension = re.search(r"\.csv(\.\w+)?/?$", path.lower())
    return (
        "csv"
        if has_csv_extension or has_matching_files(spark, path, "*.{csv,CSV}*")
        else "parquet"
    )


def read_labelled(
    spark: SparkSession,
    path: str,
    file_format: str | None = None,
    skip_broken_files: bool = False,
) -> LabelledData:
    """Read labelled text. By default, detect CSV by file extension and fall back to Parquet.

    A malformed CSV file raises ``InputError`` unless ``skip_broken_files`` is set.
    """
    resolved_format = file_format or _infer_file_format(spark, path)
    if resolved_format not in INPUT_FORMATS:
        raise SettingsError(
            f"the input format must be one of {', '.join(INPUT_FORMATS)}"
        )
    data = INPUT_FORMATS[resolved_format](spark, path)
    if (
        data.files
        and (rejected_count := data.files.figures["rejected"])
        and not skip_broken_files
    ):
        first_rejected = data.rejected_files().orderBy("file_no").first()
        raise InputError(
            f"{first_rejected.path} has {_CSV_ERROR_DESCRIPTIONS[first_rejected.reason]} ({rejected_count} broken in all)"
        )
    return data


def union_sources(sources: Sequence[LabelledData]) -> LabelledData:
    """Union the texts and labels of multiple sources, adding ``source_no`` to track their order."""
    first_source, *other_sources = sources
    if not other_sources:
        return first_source
    if any(source.order != first_source.order for source in other_sources):
        raise InputError(
            "inputs that are read together must have the same format and keys"
        )

    def union_with_source_no(dfs: Iterable[DataFrame]) -> DataFrame:
        numbered_dfs = (
            df.withColumn("source_no", lit(index)) for index, df in enumerate(dfs)
        )
        return reduce(DataFrame.union, numbered_dfs)

    order = ("source_no", *first_source.order)
    combined_df = union_with_source_no(
        source.rows.select(*first_source.order, "text", "label") for source in sources
    )
    files = first_source.files and measure_size(
        union_with_source_no(source.files.frame for source in sources)
    )
    return replace(map_columns(combined_df, order), files=files)


def read_delivery_folder(
    spark: SparkSession, path: str, allowed_labels: str = ""
) -> DataFrame:
    """Read files with differing headers as a ``csv_files`` table, numbered in path order."""
    files_df = spark.read.format("binaryFile").load(path)
    paths = measure_size(files_df.select("path"))
    ranked_paths = paths.derived(with_rank(paths, ["path"], "file_id"))
    return join_unique(files_df, ranked_paths, ["path"]).select(
        "file_id",
        col("path").alias("file_name"),
        col("modificationTime").alias("delivered_at"),
        lit(allowed_labels).alias("allowed_labels"),
        "content",
    )
