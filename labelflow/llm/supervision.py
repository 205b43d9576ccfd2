"""Shared classifier helpers for the train/test split, training labels and output schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, crc32, lit

from labelflow.llm import corpus

NUM_FOLDS = 5


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% test fold. Null ids are never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0, lit(False))


def get_training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and a 0/1 ``label`` from ``label_col``, excluding the held-out fold.

    Null ids and labels are dropped. Multiple labels for an id are resolved by majority vote, with
    ties resolved to 1.
    """
    labeled_df = labels.select(
        corpus.doc_id(), col(label_col).cast("double").alias("label")
    ).dropna()
    majority_label = (avg("label") >= 0.5).cast("int").alias("label")
    return labeled_df.filter(~is_held_out()).groupBy("doc_id").agg(majority_label)


def with_prediction(scored_df: DataFrame, threshold: float) -> DataFrame:
    """Return ``doc_id``, ``held_out``, ``score`` and ``predicted``, followed by the other columns."""
    return scored_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
        *scored_df.drop("doc_id", "score").columns,
    )
