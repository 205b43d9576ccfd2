"""Helpers for reading, transforming and filtering document tables."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length, xxhash64

from labelflow.cluster.sizing import SizedFrame

ID_BROADCAST_BYTES = 32 * 2**20
MAX_PARTITIONS = 200_000

_NARROW_ROWS_PER_TASK = 2_000_000


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the ``text`` column cast to string, replacing null with the empty string."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def row_hash() -> Column:
    """Hash the id and text to distinguish documents that share an id."""
    return xxhash64(doc_id(), text()).alias("row_hash")


def select_doc_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, normalized to the schema the operators expect."""
    return docs.select(doc_id(), text())


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of all texts in UTF-8 bytes."""
    return docs.agg(F.sum(octet_length(text()))).first()[0] or 0


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def coalesce_by_row_count(df: DataFrame, estimated_rows: int) -> DataFrame:
    """Coalesce a narrow DataFrame by estimated row count, but not below the default parallelism."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(
        max(parallelism, math.ceil(estimated_rows / _NARROW_ROWS_PER_TASK))
    )


def can_broadcast_ids(ids: SizedFrame) -> bool:
    """Check whether a table of document ids is small enough to broadcast."""
    return ids.fits_broadcast and ids.bytes <= ID_BROADCAST_BYTES


def broadcast_if_small(ids: SizedFrame) -> DataFrame:
    """Return the id table, with a broadcast join hint if it is small enough."""
    return broadcast(ids.frame) if can_broadcast_ids(ids) else ids.frame


def filter_by_doc_keys(docs: DataFrame, doc_keys: SizedFrame, how: str) -> DataFrame:
    """Filter documents with a semi or anti join to ``doc_keys`` on ``doc_id`` and ``row_hash``."""
    keys_df = broadcast_if_small(doc_keys).select("doc_id", "row_hash").alias("listed")
    id_col = docs["doc_id"].cast("long")
    hash_col = xxhash64(id_col, coalesce(docs["text"].cast("string"), lit("")))
    join_condition = id_col.eqNullSafe(col("listed.doc_id")) & (
        hash_col == col("listed.row_hash")
    )
    return docs.join(keys_df, join_condition, how)
