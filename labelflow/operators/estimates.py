"""Single-pass, low-memory approximate statistics, each with a documented error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from labelflow.cluster.sizing import stage
from labelflow.functions.common import sum_or_zero
from labelflow.functions.text import clean_strict, token_count
from labelflow.operators.dedup import is_usable
from labelflow.operators.terms import compute_partial_term_stats, term_length
from labelflow.settings import TermSettings

# The quantile rank error is at most 0.1% of the row count.
_QUANTILE_ACCURACY = 1000
# 2**14 HyperLogLog registers have a relative standard error of 0.8%.
_HLL_REGISTER_BITS = 14


def estimate_length_quartiles(df: DataFrame) -> DataFrame:
    """Return the row count and approximate token count quartiles for each label."""
    quartiles = percentile_approx("token_count", [0.25, 0.5, 0.75], _QUANTILE_ACCURACY)
    quartile_cols = [
        quartiles[i].alias(name) for i, name in enumerate(("p25", "median", "p75"))
    ]
    lengths = df.select("label", token_count(col("text")).alias("token_count"))
    return lengths.groupBy("label").agg(count("*").alias("row_count"), *quartile_cols)


def _approx_count_distinct(value: Column) -> Column:
    return hll_sketch_estimate(hll_sketch_agg(value, _HLL_REGISTER_BITS))


def _null_safe_hash(*cols: str) -> Column:
    return xxhash64(*cols, *(isnull(name) for name in cols))


def estimate_distinct_counts(df: DataFrame) -> DataFrame:
    """Count rows exactly and estimate distinct raw texts, pairs and usable cleaned texts."""
    hashed = df.select(
        _null_safe_hash("text").alias("raw_text"),
        _null_safe_hash("text", "label").alias("raw_pair"),
        clean_strict(col("text")).alias("text"),
        "label",
    ).withColumn("usable_text", when(is_usable(), xxhash64("text")))
    return hashed.agg(
        count("*").alias("num_rows"),
        count("usable_text").alias("usable_rows"),
        _approx_count_distinct(col("raw_text")).alias("distinct_texts"),
        _approx_count_distinct(col("raw_pair")).alias("distinct_pairs"),
        _approx_count_distinct(col("usable_text")).alias("distinct_cleaned_texts"),
    )


def estimate_term_cardinality(texts: DataFrame, longest: int) -> DataFrame:
    """Return the exact occurrence count and estimated distinct terms per word n-gram length."""
    term_stats = compute_partial_term_stats(texts, TermSettings("word", 1, longest))
    lengths = texts.sparkSession.range(1, longest + 1, numPartitions=1)
    term_hash = when(col("term").isNotNull(), xxhash64("term"))
    return (
        term_stats.withColumn("n_words", term_length(col("term")))
        .unionByName(lengths.select(col("id").cast("int").alias("n_words")), True)
        .groupBy("n_words")
        .agg(
            sum_or_zero("total_count").alias("total_count"),
            _approx_count_distinct(term_hash).alias("distinct_terms"),
        )
    )


def find_frequent_terms(
    texts: DataFrame, settings: TermSettings, min_share: float
) -> DataFrame:
    """Return all terms with a relative frequency of at least ``min_share``, and none below half.

    Each batch prunes terms whose frequency within it is below ``min_share / 2``. A term is thus
    undercounted by at most that fraction of all occurrences, and the long tail is never shuffled.
    """
    error_bound = min_share / 2
    grouped = compute_partial_term_stats(
        texts, settings, min_share=error_bound
    ).groupBy("term")
    term_counts = grouped.agg(F.sum("total_count").alias("estimated_count"))
    staged = stage(term_counts, "frequent-terms", total=sum_or_zero("estimated_count"))
    total = staged.figures["total"]
    is_frequent = col("term").isNotNull() & (
        col("estimated_count") >= error_bound * total
    )
    return staged.frame.filter(is_frequent).withColumn(
        "all_occurrences", lit(total).cast("long")
    )
