"""Queries that run the streaming jobs until all available input has been processed.

When rerun with the same ``out_dir``, each job resumes from its checkpoint and processes only the
files added to the source table since the last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labelflow.functions.requests import (
    FORM_ENDPOINT,
    INVOCATIONS_ENDPOINT,
    PREDICT_ENDPOINT,
)
from labelflow.queries import inputs
from labelflow.sources.tables import read_table_stream
from labelflow.streaming.counts import StreamingConfusionMatrix, StreamingTermStats
from labelflow.streaming.deliveries import StreamingIngestion
from labelflow.streaming.labelled import StreamingDeduplication, StreamingValidation
from labelflow.streaming.serving import DailyPredictionCounts, EndpointServer


def _serve(
    spark: SparkSession, data_dir: str, out_dir: str | None, endpoint: str
) -> DataFrame:
    model = inputs.staged_model(spark, data_dir)
    job = EndpointServer(
        spark, inputs.resolve_state_folder(spark, out_dir), model, endpoint
    )
    return job.catch_up(read_table_stream(spark, data_dir, "score_requests"))


def serve_predict_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score JSON requests that each contain a list of texts, returning one row per text."""
    return _serve(spark, data_dir, out_dir, PREDICT_ENDPOINT)


def serve_form_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score web form submissions that each contain a single text."""
    return _serve(spark, data_dir, out_dir, FORM_ENDPOINT)


def serve_invocations_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score requests that each contain a table of texts, returning one prediction list each."""
    return _serve(spark, data_dir, out_dir, INVOCATIONS_ENDPOINT)


def stream_prediction_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain daily counts of served predictions across all endpoints."""
    model = inputs.staged_model(spark, data_dir)
    job = DailyPredictionCounts(
        spark, inputs.resolve_state_folder(spark, out_dir), model
    )
    return job.catch_up(read_table_stream(spark, data_dir, "score_requests"))


def stream_validate_statements(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the validation profile and status of all labelled rows received so far."""
    job = StreamingValidation(spark, inputs.resolve_state_folder(spark, out_dir))
    return job.catch_up(read_table_stream(spark, data_dir, "statements"))


def stream_dedup_keep_first(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally clean and deduplicate labelled rows, which may arrive out of order."""
    job = StreamingDeduplication(spark, inputs.resolve_state_folder(spark, out_dir))
    return job.catch_up(read_table_stream(spark, data_dir, "statements"))


def stream_ingest_csv_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest each incoming CSV file exactly once and return the ingestion log."""
    job = StreamingIngestion(spark, inputs.resolve_state_folder(spark, out_dir))
    log_df = job.catch_up(read_table_stream(spark, data_dir, "csv_files"))
    return log_df.select(
        "file_id", "outcome", "landed_rows", "missing_text", "missing_label"
    )


def stream_term_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain term counts and inverse document frequencies for incoming texts."""
    job = StreamingTermStats(spark, inputs.resolve_state_folder(spark, out_dir))
    return job.catch_up(read_table_stream(spark, data_dir, "new_texts"))


def stream_confusion_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each run's confusion counts and accuracy as its test predictions arrive."""
    job = StreamingConfusionMatrix(spark, inputs.resolve_state_folder(spark, out_dir))
    return job.catch_up(read_table_stream(spark, data_dir, "run_predictions"))
