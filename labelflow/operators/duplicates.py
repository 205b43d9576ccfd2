"""Detect duplicate rows by raw text or by (text, label) pair. Comparisons are null-safe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from labelflow.cluster.joins import join_groups, join_unique
from labelflow.cluster.sizing import stage
from labelflow.functions.common import sum_or_zero
from labelflow.functions.text import text_digest


def with_duplicate_count(df: DataFrame, on: Sequence[str], count_col: str) -> DataFrame:
    """Add the number of rows with the same values in the ``on`` columns, including this row."""
    duplicate_counts = (
        df.groupBy(*on).agg(count("*").alias(count_col)).filter(col(count_col) > 1)
    )
    return join_groups(df, duplicate_counts, on, size=count_col).fillna({count_col: 1})


def flag_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return occurrence counts and duplicate flags for each row's text and (text, label) pair."""
    digests = df.select(*keys, text_digest(col("text")).alias("digest"), "label")
    staged_digests = stage(digests, "digests").frame
    pair_counts = staged_digests.groupBy("digest", "label").agg(
        count("*").alias("pair_copies")
    )
    with_counts = join_groups(
        with_duplicate_count(staged_digests, ["digest"], "text_copies"),
        pair_counts.filter(col("pair_copies") > 1),
        ["digest", "label"],
        size="pair_copies",
    ).fillna({"pair_copies": 1})
    return with_counts.select(
        *keys,
        "text_copies",
        "pair_copies",
        (col("text_copies") > 1).alias("duplicate_text"),
        (col("pair_copies") > 1).alias("duplicate_text_label"),
    )


def find_duplicate_groups(df: DataFrame, key: str) -> DataFrame:
    """Return one row per duplicated text with its first key, row count and label agreement.

    Groups are aggregated by digest; only the text of each group's first row is joined back.
    """
    copies = col("copies")
    groups = (
        df.groupBy(text_digest(col("text")).alias("digest"), "label")
        .agg(F.min(key).alias(key), count("*").alias("copies"))
        .groupBy("digest")
        .agg(
            F.min(key).alias(key),
            F.sum(copies).alias("row_count"),
            count("label").alias("label_count"),
            sum_or_zero(when(copies > 1, copies)).alias("same_label_rows"),
        )
        .filter(col("row_count") > 1)
        .drop("digest")
    )
    first_rows = join_unique(
        df.select(key, "text"), stage(groups, "repeated-texts"), [key]
    )
    return first_rows.withColumnRenamed(key, f"first_{key}")
