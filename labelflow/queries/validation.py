"""Data quality queries for the labelled dataset."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from labelflow.cluster.files import scratch_scope
from labelflow.cluster.session import run_concurrently, create_small_df
from labelflow.cluster.sizing import stage, store
from labelflow.operators import duplicates, lengths, profile
from labelflow.operators.bad_rows import bad_rows
from labelflow.plans import validate as job
from labelflow.queries import inputs
from labelflow.settings import ValidationRules
from labelflow.sources.tables import read_table


def validate_dataset(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the validation job and return its metrics, anomalies and status as a single row."""
    run = job.validate(
        inputs.workspace(spark, out_dir), inputs.statements_path(data_dir)
    )
    return create_small_df(spark, [run.results["profile"]], profile.PROFILE_SCHEMA)


def log_validation_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Append a validation run's metrics to a copy of the run log and read them back.

    ``earlier_rows`` counts records from other runs to show that none were lost or duplicated. The
    run ID defaults to a hash of the input path, so calling again retries the same run.
    """
    workspace = inputs.workspace(spark, out_dir)
    path = inputs.statements_path(data_dir)
    run_id = run_id or sha256(f"validate {path}".encode()).hexdigest()[:32]
    history_df = read_table(spark, data_dir, "run_metrics")
    run, _ = run_concurrently(
        spark,
        [
            lambda: job.validate(workspace, path, run_id=run_id, write_reports=False),
            lambda: workspace.log.import_history("run_metrics", history_df),
        ],
    )
    log_df = workspace.log.read("run_metrics")
    is_current_run = col("run_id") == run.run_id
    earlier_rows = (
        lit(log_df.filter(~is_current_run).count()).cast("long").alias("earlier_rows")
    )
    return log_df.filter(is_current_run).select(
        "metric_key", "metric_value", "step", "run_id", earlier_rows
    )


def text_length_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute exact text length statistics in tokens and write them as JSON."""
    stats_df = lengths.compute_length_stats(
        lengths.count_by_length(inputs.load_statements(spark, data_dir))
    )
    row = job.write_length_stats(stats_df, inputs.make_output_folder(spark, out_dir))
    return create_small_df(spark, [row.asDict()], stats_df.schema)


def text_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of text length in tokens with 40 equal-width bins."""
    return lengths.build_length_histogram(
        lengths.count_by_length(inputs.load_statements(spark, data_dir))
    )


def label_distribution(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each label's row count, share, rank and allowed flag, and write both label reports."""
    rules = ValidationRules()
    report_dir = inputs.make_output_folder(spark, out_dir)
    label_counts = stage(
        profile.count_labels(inputs.load_statements(spark, data_dir)), "label-counts"
    )
    run_concurrently(
        spark,
        [
            lambda: job.write_label_counts(label_counts, report_dir),
            lambda: job.write_unknown_labels(label_counts, rules, report_dir),
        ],
    )
    return profile.compute_label_distribution(label_counts, rules)


def duplicate_row_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each row, count the occurrences of its raw text and of its (text, label) pair."""
    return duplicates.flag_duplicates(
        inputs.load_statements(spark, data_dir), inputs.ROW_KEYS
    )


def duplicate_text_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each duplicated raw text with its rows and distinct label count."""
    return duplicates.find_duplicate_groups(
        inputs.load_statements(spark, data_dir), "row_id"
    )


def quarantine_bad_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write rows that fail validation to a quarantine table, with all their failure reasons."""
    data = inputs.load_labelled_data(spark, data_dir)
    path = f"{inputs.make_output_folder(spark, out_dir)}/quarantine.parquet"
    with scratch_scope():
        invalid_df = bad_rows(
            data.rows, job.stage_text_stats(data), data.order, ValidationRules()
        )
        return store(invalid_df, path).frame


def anomaly_rows_sample(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the first 2000 invalid rows and write them as CSV for manual review."""
    data = inputs.load_labelled_data(spark, data_dir)
    report_dir = inputs.make_output_folder(spark, out_dir)
    sample_df = job.write_bad_row_sample(
        data, job.stage_text_stats(data), ValidationRules(), report_dir
    )
    return sample_df.select("row_id", "position", "text", "label")


def quality_profile_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation metrics per label to show which classes have the most invalid rows."""
    pair_counts_df = profile.count_pairs(
        profile.with_text_stats(inputs.load_statements(spark, data_dir))
    )
    metrics_df = profile.compute_label_metrics(
        profile.tally(pair_counts_df), ValidationRules()
    )
    return metrics_df.drop("empty_after_strip", "duplicate_text_label_rows")
