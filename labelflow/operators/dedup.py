"""Cleaning and deduplication of labelled rows, keeping the first usable row per cleaned text.

A row is usable if it has a label and its cleaned text is not a placeholder. ``order`` lists the
sort columns that determine which row is first. Duplicates are aggregated before the shuffle, so
even a heavily skewed text shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    base64,
    col,
    collect_list,
    count,
    count_if,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from labelflow.cluster.joins import join_groups, join_unique, join_lookup
from labelflow.cluster.sizing import stage
from labelflow.functions.common import let
from labelflow.functions.text import clean_strict, is_placeholder_text, text_digest

Cleaner = Callable[[Column], Column]

# Minimum number of rows required to split a class.
MIN_CLASS_ROWS = 2


def make_digest_cleaner(cleaner: Cleaner = clean_strict) -> Cleaner:
    """Wrap ``cleaner`` to replace non-placeholder texts with digests, preserving duplicate groups.

    This allows all preprocessing metrics to be computed without shuffling or storing full texts.
    """

    def digest_unless_placeholder(cleaned: Column) -> Column:
        return when(is_placeholder_text(cleaned), cleaned).otherwise(
            base64(text_digest(cleaned))
        )

    return lambda text: let(cleaner(text), digest_unless_placeholder)


def clean_rows(
    df: DataFrame, order: Sequence[str], cleaner: Cleaner = clean_strict
) -> DataFrame:
    """Select the ``order`` columns, cleaned ``text`` and ``label`` of every row."""
    return df.select(*order, cleaner(col("text")).alias("text"), "label")


def is_usable() -> Column:
    """Return a predicate for cleaned rows that are eligible for deduplication."""
    return col("label").isNotNull() & ~is_placeholder_text(col("text"))


def group_by_text(cleaned_df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Return each cleaned text's first usable row and counts of usable ``copies`` and ``raw_rows``.

    Unusable rows are counted rather than filtered out. This provides the funnel metrics at no extra
    cost, and a filter would be pushed down below the cleaner, causing it to run twice.
    """
    usable = is_usable()
    groups_df = cleaned_df.groupBy("text").agg(
        F.min(when(usable, struct(*order, "label"))).alias("first"),
        count_if(usable).alias("copies"),
        count("*").alias("raw_rows"),
    )
    first_order_cols = [f"first.{name}" for name in order]
    return groups_df.select(
        *first_order_cols, "text", "first.label", "copies", "raw_rows"
    )


def deduplicate_texts(
    df: DataFrame, order: Sequence[str], cleaner: Cleaner = clean_strict
) -> DataFrame:
    """Return the first usable row per cleaned text, with its usable row count in ``copies``."""
    groups_df = group_by_text(clean_rows(df, order, cleaner), order)
    return groups_df.filter(col("copies") > 0).drop("raw_rows")


def merge_kept(kept: DataFrame, order: Sequence[str]) -> DataFrame:
    """Merge per-batch :func:`deduplicate_texts` results, deduplicating across batches."""
    merged_df = kept.groupBy("text").agg(
        F.min(struct(*order, "label")).alias("first"), F.sum("copies").alias("copies")
    )
    return merged_df.select(
        *(f"first.{name}" for name in order), "text", "first.label", "copies"
    )


def find_label_conflicts(
    df: DataFrame, key: str, cleaner: Cleaner = clean_strict
) -> DataFrame:
    """Return cleaned texts whose usable duplicates have conflicting labels, with the kept label.

    Labels are counted by digest; only conflicting texts are fetched and cleaned again.
    """
    label_counts_df = (
        clean_rows(df, [key], make_digest_cleaner(cleaner))
        .groupBy("text", "label")
        .agg(F.min(key).alias("first_key"), count_if(is_usable()).alias("copies"))
        .filter(col("copies") > 0)
    )
    groups_df = label_counts_df.groupBy("text").agg(
        F.min(struct("first_key", "label", "copies")).alias("kept"),
        sort_array(collect_list("label")).alias("labels"),
        F.sum("copies").alias("row_count"),
    )
    conflicts_df = groups_df.filter(size("labels") > 1).select(
        col("kept.first_key").alias(key),
        col("kept.label").alias("kept_label"),
        "labels",
        "row_count",
        (col("row_count") - col("kept.copies")).alias("overruled_rows"),
    )
    conflict_texts_df = join_unique(
        df.select(key, "text"), stage(conflicts_df, "label-conflicts"), [key]
    )
    return conflict_texts_df.withColumn("text", cleaner(col("text"))).withColumnRenamed(
        key, f"kept_{key}"
    )


def get_row_outcomes(
    df: DataFrame, key: str, cleaner: Cleaner = clean_strict
) -> DataFrame:
    """Return each row's preprocessing outcome: the reason it is dropped, or 'kept'.

    Duplicates reference their first occurrence in ``duplicate_of``. Shuffles use digests, not text.
    """
    text = col("text")
    digests_df = clean_rows(df, [key], cleaner).select(
        key,
        "label",
        is_placeholder_text(text).alias("bad_text"),
        when(is_usable(), text_digest(text)).alias("digest"),
    )
    staged_df = stage(digests_df, "cleaned-digests").frame
    # Unusable rows have a null digest. They form one group so they are salted like any other key.
    aggregated_df = staged_df.groupBy("digest").agg(
        F.min(struct(col(key).alias("first_key"), "label")).alias("first"),
        count("*").alias("copies"),
    )
    groups_df = stage(
        aggregated_df.select("digest", "first.*", "copies"), "cleaned-groups"
    ).frame
    class_counts_df = (
        groups_df.filter(col("digest").isNotNull()).groupBy("label").count()
    )
    rare_classes_df = class_counts_df.filter(col("count") < MIN_CLASS_ROWS).select(
        "label", lit(True).alias("tiny")
    )
    duplicate_groups_df = groups_df.filter(col("copies") > 1).drop("label")

    joined_df = join_groups(staged_df, duplicate_groups_df, ["digest"], size="copies")
    is_duplicate = col("digest").isNotNull() & (col("first_key") != col(key))
    outcome = (
        when(col("bad_text"), "bad_text")
        .when(col("label").isNull(), "missing_label")
        .when(is_duplicate, "duplicate")
        .when(col("tiny"), "tiny_class")
        .otherwise("kept")
    )
    duplicate_of = when(is_duplicate, col("first_key"))
    return join_lookup(
        joined_df, stage(rare_classes_df, "tiny-classes"), ["label"], "left"
    ).select(key, outcome.alias("outcome"), duplicate_of.alias("duplicate_of"))
