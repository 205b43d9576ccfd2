"""Approximate queries with stated error bounds, for tuning settings before the exact jobs run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labelflow.operators import estimates
from labelflow.operators.split import assign_stable_splits
from labelflow.queries import inputs
from labelflow.settings import SplitSettings, TermSettings


def approx_length_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate text length quartiles per label, for choosing token limits."""
    return estimates.estimate_length_quartiles(inputs.load_statements(spark, data_dir))


def approx_duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct text count, which shows how many rows deduplication will remove."""
    return estimates.estimate_distinct_counts(inputs.load_statements(spark, data_dir))


def approx_term_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate word 1- to 4-gram cardinality, for choosing the n-gram range and term limit."""
    return estimates.estimate_term_cardinality(
        inputs.prepared(spark, data_dir).rows, longest=4
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the word unigrams and bigrams that account for at least 1 in 10,000 occurrences."""
    rows = inputs.prepared(spark, data_dir).rows
    return estimates.find_frequent_terms(rows, TermSettings(), min_share=1 / 10_000)


def approx_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an approximately stratified split whose assignments are stable as the data grows."""
    rows = inputs.load_prepared_digests(spark, data_dir).rows
    return assign_stable_splits(rows, SplitSettings()).select(
        "row_id", "label", "split"
    )
