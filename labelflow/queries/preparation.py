"""Queries that clean, deduplicate, encode and split the labelled dataset."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from labelflow.cluster.session import create_small_df
from labelflow.cluster.sizing import SizedFrame
from labelflow.functions.text import clean_light, clean_strict, is_placeholder_text
from labelflow.operators import dedup, split
from labelflow.operators.fingerprints import table_version
from labelflow.plans import preprocess as job
from labelflow.queries import inputs
from labelflow.settings import PreprocessingSettings, SplitSettings


def clean_text_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each text for training: lowercase it and strip URLs, tags and special characters."""
    statements_df = inputs.load_statements(spark, data_dir)
    return statements_df.select("row_id", clean_strict(col("text")).alias("text"))


def clean_text_light(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize whitespace only, and flag texts that would be dropped as empty or placeholders."""
    statements_df = inputs.load_statements(spark, data_dir)
    cleaned_df = statements_df.select("row_id", clean_light(col("text")).alias("text"))
    return cleaned_df.withColumn("bad_text", is_placeholder_text(col("text")))


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first valid row for each cleaned text, with its label and occurrence count."""
    return dedup.deduplicate_texts(
        inputs.load_statements(spark, data_dir), inputs.ROW_KEYS
    )


def row_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether preprocessing keeps each raw row, or which step drops it."""
    return dedup.get_row_outcomes(inputs.load_statements(spark, data_dir), "row_id")


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate texts with conflicting labels, along with the label deduplication keeps."""
    return dedup.find_label_conflicts(inputs.load_statements(spark, data_dir), "row_id")


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of rows dropped per preprocessing step and the split sizes."""
    funnel = inputs.load_prepared_digests(spark, data_dir).funnel
    sizes = split.SplitSizes.of(funnel.rows_after_clean, SplitSettings())
    metrics = {**asdict(funnel), **asdict(sizes)}
    return create_small_df(
        spark, [metrics], ", ".join(f"{name} bigint" for name in metrics)
    )


def label_mapping(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return label IDs and row counts, flagging classes too small to split. Also write JSON."""
    prepared = inputs.load_prepared_digests(spark, data_dir)
    job.write_label_reports(prepared, inputs.make_output_folder(spark, out_dir))
    return prepared.labels.frame


def _compute_quotas(
    spark: SparkSession, data_dir: str
) -> tuple[SizedFrame, split.SplitSizes]:
    prepared = inputs.load_prepared_digests(spark, data_dir)
    sizes = split.SplitSizes.of(prepared.funnel.rows_after_clean, SplitSettings())
    return split.compute_class_quotas(prepared.classes, sizes), sizes


def split_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train, validation and test row counts for each label."""
    quotas, _ = _compute_quotas(spark, data_dir)
    return quotas.frame


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced class weights over the train and validation rows."""
    return split.compute_balanced_weights(*_compute_quotas(spark, data_dir))


def preprocess_dataset(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the preprocessing job and return the rows of its output splits."""
    run = job.preprocess(
        inputs.workspace(spark, out_dir), inputs.statements_path(data_dir)
    )
    return job.read_splits(spark, run).rows


def reload_processed_splits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the splits as CSV, reload them as training does, and tag each row 'fit' or 'test'."""
    settings = PreprocessingSettings(split_format="csv")
    run = job.preprocess(
        inputs.workspace(spark, out_dir), inputs.statements_path(data_dir), settings
    )
    role = when(col("split") == "test", "test").otherwise("fit")
    return job.read_splits(spark, run).rows.select(
        "text", "label_id", "label", role.alias("role")
    )


def train_rows_sample(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return preprocessing's inspection sample: 50 random training rows with label names."""
    run = job.preprocess(
        inputs.workspace(spark, out_dir), inputs.statements_path(data_dir)
    )
    return job.read_sample(spark, run)


def dataset_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the data version preprocessing logs: a storage-independent digest of all rows."""
    data = inputs.load_labelled_data(spark, data_dir)
    return table_version(data.rows, [column.name for column in data.columns])
