"""Batch and streaming parsing of logged scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode_outer

from labelflow.functions.requests import request_texts
from labelflow.operators.redeliveries import deduplicate_by_keys

REQUEST_TEXT_KEYS = ("request_id", "position")


def parse_requests(requests_df: DataFrame) -> DataFrame:
    """Deduplicate requests, adding an ``accepted`` flag and ``texts`` (null if rejected)."""
    texts = request_texts(col("endpoint"), col("body"))
    parsed_df = deduplicate_by_keys(requests_df, ["request_id"]).withColumn(
        "texts", texts
    )
    return parsed_df.withColumn("accepted", col("texts").isNotNull())


def explode_texts(parsed_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode accepted requests into one row per text, with its ``position`` in the request.

    The result is repartitioned to spread a large request across many tasks.
    """
    texts = posexplode_outer("texts").alias("position", "text")
    exploded_df = parsed_df.select("request_id", *passthrough_cols, texts).dropna(
        subset="position"
    )
    return exploded_df.repartition(
        parsed_df.sparkSession.sparkContext.defaultParallelism, *REQUEST_TEXT_KEYS
    )
