"""Data quality profiling of labelled text, for a whole table or per file across many files.

Texts are read once and aggregated in stages, with partial aggregation before every shuffle:
rows, then distinct (text, label) pairs, then counts by label and length, then one row per label.
``group_cols`` names the columns that identify separately profiled datasets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_if,
    desc,
    lit,
    size,
    when,
)

from labelflow.cluster.ordering import with_rank, with_total
from labelflow.cluster.sizing import SizedFrame
from labelflow.functions.common import (
    matching_condition_names,
    safe_ratio,
    string_array,
    sum_or_zero,
)
from labelflow.functions.text import text_digest, token_count
from labelflow.operators.lengths import length_quantile, mean_length
from labelflow.settings import ValidationRules

# A dataset needs at least MIN_CLASSES labels, each with a share below IMBALANCED_SHARE.
MIN_CLASSES = 5
IMBALANCED_SHARE = 0.60

PROFILE_SCHEMA = (
    "num_rows bigint, num_cols int, missing_text bigint, missing_label bigint, "
    "empty_after_strip bigint, nunique_labels bigint, duplicate_text_rows bigint, "
    "duplicate_text_label_rows bigint, too_short_text_rows bigint, too_long_text_rows bigint, "
    "majority_class_proportion double, anomalies array<string>, validation_status string"
)

# Profile columns that are logged as metrics of a validation run.
PROFILE_METRICS = (
    "num_rows",
    "num_cols",
    "missing_text",
    "missing_label",
    "empty_after_strip",
    "majority_class_proportion",
    "duplicate_text_rows",
    "duplicate_text_label_rows",
    "too_short_text_rows",
    "too_long_text_rows",
)


def is_too_short(rules: ValidationRules) -> Column:
    """Return whether ``token_count`` is below the minimum."""
    return col("token_count") < rules.min_tokens


def is_too_long(rules: ValidationRules) -> Column:
    """Return whether ``token_count`` exceeds the maximum."""
    return col("token_count") > rules.max_tokens


def is_allowed(rules: ValidationRules) -> Column:
    """Return whether ``label`` is an allowed label, or null if it is missing."""
    return array_contains(string_array(rules.allowed_labels), col("label"))


def with_text_stats(df: DataFrame) -> DataFrame:
    """Add the ``digest`` and ``token_count`` columns used to validate each text."""
    text = col("text")
    return df.withColumns(
        {"digest": text_digest(text), "token_count": token_count(text)}
    )


def count_pairs(text_stats_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count the rows for each distinct (text, label) pair as ``copies``."""
    grouped = text_stats_df.groupBy(*group_cols, "digest", "token_count", "label")
    return grouped.agg(count("*").alias("copies"))


def tally(pairs_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count rows, unique texts and unique pairs by label, length and ``is_missing``.

    Duplicate counts follow by subtraction. Counting unique texts avoids a join back to the rows,
    since a text that occurs once has only one label.
    """
    copies = col("copies")
    unique_texts_df = (
        pairs_df.groupBy(*group_cols, "digest", "token_count")
        .agg(F.sum(copies).alias("unique_texts"), F.min("label").alias("label"))
        .filter(col("unique_texts") == 1)
    )
    return (
        pairs_df.unionByName(unique_texts_df, allowMissingColumns=True)
        .groupBy(
            *group_cols,
            "label",
            "token_count",
            col("digest").isNull().alias("is_missing"),
        )
        .agg(
            F.sum(copies).alias("row_count"),
            count("unique_texts").alias("unique_texts"),
            count_if(copies == 1).alias("unique_pairs"),
        )
    )


def _count_rows_where(condition: Column) -> Column:
    return sum_or_zero(when(condition, col("row_count")))


def compute_label_metrics(
    counts_df: DataFrame, rules: ValidationRules, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute validation metrics per label; rows with a null label form their own group."""
    total_rows = F.sum("row_count")
    is_missing = col("is_missing")
    too_short = is_too_short(rules)
    too_long = is_too_long(rules)
    valid_flag = when(
        col("label").isNotNull() & (col("token_count") > 0) & ~too_short & ~too_long, 1
    )
    return counts_df.groupBy(*group_cols, "label").agg(
        total_rows.alias("row_count"),
        _count_rows_where(is_missing).alias("missing_text"),
        _count_rows_where(~is_missing & (col("token_count") == 0)).alias(
            "empty_after_strip"
        ),
        _count_rows_where(too_short).alias("too_short_rows"),
        _count_rows_where(too_long).alias("too_long_rows"),
        (total_rows - F.sum("unique_texts")).alias("duplicate_text_rows"),
        (total_rows - F.sum("unique_pairs")).alias("duplicate_text_label_rows"),
        (total_rows - sum_or_zero(valid_flag * col("unique_texts"))).alias("bad_rows"),
        mean_length().alias("mean_tokens"),
        length_quantile(0.5).alias("median_tokens"),
    )


def _detect_anomalies() -> Column:
    def has_any(col_name: str) -> Column:
        return col(col_name) > 0

    num_labels = col("nunique_labels")
    return matching_condition_names(
        {
            "empty_text": has_any("missing_text") | has_any("empty_after_strip"),
            "missing_label": has_any("missing_label"),
            "too_few_classes": num_labels < MIN_CLASSES,
            "unknown_labels": has_any("unknown_labels"),
            "duplicate_text": has_any("duplicate_text_rows"),
            "duplicate_text_label": has_any("duplicate_text_label_rows"),
            "too_short_text": has_any("too_short_text_rows"),
            "too_long_text": has_any("too_long_text_rows"),
            "class_imbalance_gt_60pct": (
                (num_labels > 1)
                & (col("majority_class_proportion") >= IMBALANCED_SHARE)
            ),
        }
    )


def summarize(
    label_metrics_df: DataFrame,
    is_allowed_label: Column,
    num_cols: Column,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Aggregate label metrics into one profile per group, with anomalies and validation status.

    ``is_allowed_label`` flags rows with a permitted label; ``num_cols`` is a literal or aggregate.
    """
    labelled_rows = when(col("label").isNotNull(), col("row_count"))
    totals_df = label_metrics_df.groupBy(*group_cols).agg(
        sum_or_zero("row_count").alias("num_rows"),
        num_cols.cast("int").alias("num_cols"),
        sum_or_zero("missing_text").alias("missing_text"),
        _count_rows_where(col("label").isNull()).alias("missing_label"),
        sum_or_zero("empty_after_strip").alias("empty_after_strip"),
        count("label").alias("nunique_labels"),
        sum_or_zero("duplicate_text_rows").alias("duplicate_text_rows"),
        sum_or_zero("duplicate_text_label_rows").alias("duplicate_text_label_rows"),
        sum_or_zero("too_short_rows").alias("too_short_text_rows"),
        sum_or_zero("too_long_rows").alias("too_long_text_rows"),
        safe_ratio(F.max(labelled_rows), F.sum(labelled_rows)).alias(
            "majority_class_proportion"
        ),
        count_if(~is_allowed_label).alias("unknown_labels"),
    )
    status = when(size("anomalies") > 0, "Failed").otherwise("Success")
    profile_df = totals_df.withColumn("anomalies", _detect_anomalies()).withColumn(
        "validation_status", status
    )
    return profile_df.drop("unknown_labels")


def build_profile(
    counts_df: DataFrame, rules: ValidationRules, num_cols: int
) -> DataFrame:
    """Build a single-row profile of a whole dataset from the output of :func:`tally`."""
    return summarize(
        compute_label_metrics(counts_df, rules), is_allowed(rules), lit(num_cols)
    )


def count_labels(df: DataFrame) -> DataFrame:
    """Count rows per label, excluding null labels."""
    labelled_df = df.filter(col("label").isNotNull())
    return labelled_df.groupBy("label").agg(count("*").alias("row_count"))


def compute_label_distribution(
    label_counts: SizedFrame, rules: ValidationRules
) -> DataFrame:
    """Add each label's share of rows, rank by row count and ``allowed`` flag."""
    counts_with_total = label_counts.derived(
        with_total(label_counts, "labelled_rows", col("row_count"))
    )
    return with_rank(counts_with_total, [desc("row_count"), "label"], "rank").select(
        "label",
        "row_count",
        (col("row_count") / col("labelled_rows")).alias("share"),
        "rank",
        is_allowed(rules).alias("allowed"),
    )
