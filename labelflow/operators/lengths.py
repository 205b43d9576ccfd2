"""Statistics and histograms of text length in tokens.

All statistics use a ``(token_count, row_count)`` frequency table. It stays small, because k
distinct lengths require at least k(k-1)/2 tokens, and it makes exact quantiles cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    concat,
    count,
    inline,
    least,
    lit,
    percentile,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
)

from labelflow.functions.common import sum_or_zero
from labelflow.functions.text import token_count

HISTOGRAM_BINS = 40


def count_by_length(df: DataFrame) -> DataFrame:
    """Count rows by text length in tokens."""
    lengths = df.select(token_count(col("text")).alias("token_count"))
    return lengths.groupBy("token_count").agg(count("*").alias("row_count"))


def length_quantile(probability: float) -> Column:
    """Aggregate length counts to an exact, linearly interpolated quantile."""
    return percentile("token_count", probability, col("row_count"))


def mean_length() -> Column:
    """Aggregate length counts to the mean length."""
    return try_divide(F.sum(col("token_count") * col("row_count")), F.sum("row_count"))


def compute_length_stats(counts: DataFrame) -> DataFrame:
    """Return one row with the min, max, quartiles, mean and population standard deviation."""
    length = col("token_count").cast("decimal(10, 0)")
    weight = col("row_count")
    num_rows = F.sum(weight)
    total_tokens = F.sum(length * weight)
    sum_squares = F.sum(length * length * weight)
    # Use exact integer arithmetic until the final cast to avoid catastrophic cancellation.
    variance_numerator = (num_rows * sum_squares - total_tokens * total_tokens).cast(
        "double"
    )
    return counts.agg(
        F.min("token_count").alias("min_tokens"),
        length_quantile(0.25).alias("p25"),
        length_quantile(0.5).alias("median"),
        length_quantile(0.75).alias("p75"),
        F.max("token_count").alias("max_tokens"),
        mean_length().alias("mean"),
        try_divide(sqrt(variance_numerator), num_rows).alias("std"),
    )


def build_length_histogram(
    counts: DataFrame, num_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count rows in equal-width bins, including empty bins. The last bin includes its upper edge.

    If all lengths are equal, the range is widened by half a token on both sides.
    """
    min_length = F.min("token_count")
    max_length = F.max("token_count")
    padding = (min_length == max_length).cast("long")
    # Bounds are in half-token units, so that bins are assigned with integer arithmetic.
    summary = counts.agg(
        (2 * min_length - padding).alias("low"),
        (2 * (max_length - min_length + padding)).alias("width"),
        collect_list(struct("token_count", "row_count")).alias("lengths"),
    ).filter(col("low").isNotNull())
    low, width = col("low"), col("width")

    def make_bin(index: Column, row_count: Column) -> Column:
        return struct(
            index.cast("int").alias("bin"), row_count.cast("long").alias("row_count")
        )

    def assign_bin(entry: Column) -> Column:
        index = call_function("div", (2 * entry["token_count"] - low) * num_bins, width)
        return make_bin(least(index, lit(num_bins - 1)), entry["row_count"])

    def bin_edge(index: Column) -> Column:
        return low / 2 + index * (width / 2) / num_bins

    empty_bins = transform(
        sequence(lit(0), lit(num_bins - 1)), lambda i: make_bin(i, lit(0))
    )
    edges = bin_edge(col("bin")).alias("bin_low"), bin_edge(col("bin") + 1).alias(
        "bin_high"
    )
    return (
        summary.select(
            low, width, inline(concat(empty_bins, transform("lengths", assign_bin)))
        )
        .groupBy("bin", *edges)
        .agg(sum_or_zero("row_count").alias("row_count"))
    )
