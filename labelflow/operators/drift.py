"""Measure input drift between each period's texts and a model's training data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    log2,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from labelflow.cluster.joins import join_lookup
from labelflow.cluster.sizing import SizedFrame, stage
from labelflow.functions.common import sum_or_zero
from labelflow.functions.text import token_count
from labelflow.operators.classifier import Classifier
from labelflow.operators.profile import is_too_long, is_too_short
from labelflow.operators.terms import count_terms
from labelflow.settings import ValidationRules


def _compute_js_divergences(counts: SizedFrame, baseline: str) -> DataFrame:
    """Compute each period's Jensen-Shannon divergence from the baseline, in bits.

    Out-of-vocabulary terms are grouped under a null term. A term that occurs only in the baseline
    contributes half its probability, so it does not need a row in every period.
    """
    totals = counts.frame.groupBy("period").agg(F.sum("count").alias("total"))
    base_counts = counts.frame.filter(col("period") == baseline)
    base_counts = base_counts.select("category", col("count").alias("base_count"))
    joined = join_lookup(counts.frame, counts.derived(totals), ["period"])
    joined = join_lookup(
        joined, counts.derived(base_counts), ["category"], "left"
    ).fillna({"base_count": 0})

    base_total = lit(counts.figures["base_total"])
    period_prob = col("count") / col("total")
    base_prob = try_divide("base_count", base_total)

    def kl_term(prob: Column) -> Column:
        return when(
            prob > 0, prob * log2(2 * prob / (period_prob + base_prob))
        ).otherwise(0.0)

    base_only_mass = 1 - try_divide(F.sum("base_count"), base_total)
    divergence = (F.sum(kl_term(period_prob) + kl_term(base_prob)) + base_only_mass) / 2
    clamped = when(divergence < 0, 0.0).when(divergence > 1, 1.0).otherwise(divergence)
    oov_rate = sum_or_zero(when(col("category.term").isNull(), period_prob))
    return joined.groupBy("period").agg(
        oov_rate.alias("unknown_term_share"), clamped.alias("divergence")
    )


def compute_input_drift(
    texts: DataFrame,
    keys: Sequence[str],
    model: Classifier,
    baseline: str,
    rules: ValidationRules,
) -> DataFrame:
    """Return text length, vocabulary coverage and divergence metrics for each ``period``.

    ``keys`` identify a text within its period. The divergence compares the period's term
    distribution with that of the ``baseline`` period, treating all out-of-vocabulary terms as one
    category. It is null if either period has no terms.
    """
    vocabulary = model.terms.derived(model.terms.frame.select("term", "idf"))
    terms = count_terms(texts, ["period", *keys], model.term_settings)
    terms = join_lookup(terms, vocabulary, ["term"], "left")
    is_known = col("idf").isNotNull()

    category = struct(when(is_known, col("term")).alias("term")).alias("category")
    counts = stage(
        terms.groupBy("period", category).agg(F.sum("occurrences").alias("count")),
        "term-shares",
        base_total=sum_or_zero(when(col("period") == baseline, col("count"))),
    )
    covered_text_counts = (
        terms.filter(is_known)
        .select("period", *keys)
        .distinct()
        .groupBy("period")
        .count()
    )
    lengths = texts.select("period", token_count(col("text")).alias("token_count"))
    lengths = lengths.groupBy("period").agg(
        count("*").alias("text_count"),
        count_if(is_too_short(rules)).alias("too_short"),
        count_if(is_too_long(rules)).alias("too_long"),
    )
    return (
        lengths.join(covered_text_counts, "period", "left")
        .withColumn(
            "texts_without_known_terms", col("text_count") - zeroifnull("count")
        )
        .drop("count")
        .join(_compute_js_divergences(counts, baseline), "period", "left")
    )
