"""Input table schemas and readers. Each table is a file or folder named ``<table>.parquet``."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "new_texts": "text_id bigint, text string",
    "csv_files": (
        "file_id bigint, file_name string, delivered_at timestamp, allowed_labels string, "
        "content binary"
    ),
    "score_requests": "request_id bigint, received_at timestamp, endpoint string, body string",
    "runs": (
        "run_id string, job string, model_name string, status string, start_time timestamp, "
        "end_time timestamp"
    ),
    "run_params": "run_id string, param_key string, param_value string",
    "run_metrics": (
        "run_id string, metric_key string, metric_value double, logged_at timestamp, step bigint"
    ),
    "run_predictions": "run_id string, row_no bigint, true_label string, predicted_label string",
    "model_versions": (
        "name string, version bigint, run_id string, model_id string, current_stage string, "
        "aliases array<string>, created_at timestamp"
    ),
    "models": (
        "model_id string, analyzer string, ngram_min int, ngram_max int, sentiment_weight double, "
        "sentiment_mean double, sentiment_scale double, "
        "classes array<struct<label: string, intercept: double, sentiment_coef: double>>, "
        "sentiment_rules string"
    ),
    "model_terms": "model_id string, term string, idf double, coefs array<double>",
    "sentiment_lexicon": "token string, kind string, strength double",
    "sentiment_phrases": "phrase string, kind string, strength double",
}

_BATCH_BYTES_PER_CORE = 256 * 2**20


def table_path(folder: str, name: str) -> str:
    """Return the path of a table within a folder."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_table_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table in a folder as a file stream."""
    path = table_path(folder, name)
    schema = SCHEMAS.get(name) or spark.read.parquet(path).schema
    return read_parquet_stream(spark, path, schema, files_per_batch)


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet file or folder as a stream of existing and newly arriving files.

    Unless ``files_per_batch`` is set, each micro-batch has a byte limit based on cluster
    parallelism, so a large backlog is processed incrementally and progress survives a restart.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        num_cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", num_cores * _BATCH_BYTES_PER_CORE)
    # The file stream source rejects a single-file path but accepts a glob matching only that file.
    return reader.parquet(re.sub(r"(.)$", r"[\1]", path))
