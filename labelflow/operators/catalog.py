"""Batch scoring of texts against a model catalog stored as two tables.

Texts are tokenised once and their terms are joined to those of all models, so the query plan does
not grow with the number of models, and no model is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count_if,
    element_at,
    get,
    lit,
    size,
    sqrt,
    transform,
    when,
    zeroifnull,
)

from labelflow.cluster.joins import join_lookup
from labelflow.cluster.sizing import SizedFrame, measure_size
from labelflow.functions.common import let
from labelflow.operators.polarity import with_sentiment
from labelflow.operators.terms import BLANK_TERM, count_terms, term_length
from labelflow.operators.tfidf import raw_weight
from labelflow.settings import ANALYZERS, MAIN_RULES, SENTIMENT_RULES, TermSettings


@dataclass(frozen=True)
class ModelCatalog:
    """Rows from the ``models`` and ``model_terms`` tables, plus their shared lexicon."""

    models: DataFrame
    terms: DataFrame
    lexicon: SizedFrame


def _get_model_metadata(catalog: ModelCatalog) -> SizedFrame:
    """Return the models with metrics on the rule sets, analyzers and n-gram ranges they use."""
    models_df = catalog.models.fillna(
        {"analyzer": ANALYZERS[0], "sentiment_rules": MAIN_RULES}
    )
    metrics = {
        rules: count_if(col("sentiment_rules") == rules) for rules in SENTIMENT_RULES
    }
    for analyzer in ANALYZERS:
        metrics[analyzer] = F.max(when(col("analyzer") == analyzer, col("ngram_max")))
    return measure_size(
        models_df,
        classes=F.max(size("classes")),
        shortest=F.min("ngram_min"),
        **metrics,
    )


def _get_model_terms(catalog: ModelCatalog, metadata: SizedFrame) -> SizedFrame:
    """Return each model's terms within its n-gram range, plus the blank term every text has."""
    ranges_df = metadata.frame.select("model_id", "analyzer", "ngram_min", "ngram_max")
    term = col("term")
    is_word = col("analyzer") == "word"
    ngram_length = when(is_word, term_length(term)).otherwise(term_length(term, "char"))
    terms_df = join_lookup(catalog.terms, metadata.derived(ranges_df), ["model_id"])
    terms_df = terms_df.filter(
        ngram_length.between(col("ngram_min"), col("ngram_max")) & (term != BLANK_TERM)
    )
    all_terms_df = terms_df.unionByName(
        ranges_df.withColumn("term", lit(BLANK_TERM)), allowMissingColumns=True
    )
    return measure_size(all_terms_df.drop("ngram_min", "ngram_max"))


def _predict_label(rule_sets: Sequence[str]) -> Column:
    compound_scores = (
        when(col("sentiment_rules") == rules, col(rules)) for rules in rule_sets
    )
    centred = coalesce(*compound_scores) * col("sentiment_weight") - col(
        "sentiment_mean"
    )
    sentiment = centred / col("sentiment_scale")

    def score_class(model_class: Column, class_idx: Column) -> Column:
        term_score = zeroifnull(get("products", class_idx))
        return (
            model_class["intercept"]
            + model_class["sentiment_coef"] * sentiment
            + term_score
        )

    best_position = let(
        transform("classes", score_class),
        lambda scores: array_position(scores, array_max(scores)),
    )
    return element_at("classes", best_position.cast("int"))["label"]


def predict_with_catalog(
    texts_df: DataFrame, keys: Sequence[str], catalog: ModelCatalog
) -> DataFrame:
    """Return one row per text and model: the non-text columns, ``model_id`` and ``prediction``."""
    metadata = _get_model_metadata(catalog)
    passthrough_cols = texts_df.drop("text").columns
    metrics = metadata.figures
    rule_sets = [rules for rules in SENTIMENT_RULES if metrics[rules]] or [MAIN_RULES]
    for rules in rule_sets:
        texts_df = with_sentiment(texts_df, keys, catalog.lexicon, rules)
        texts_df = texts_df.withColumnRenamed("compound", rules)

    def count_analyzer_terms(analyzer: str) -> DataFrame:
        settings = TermSettings(
            analyzer, metrics["shortest"] or 1, metrics[analyzer] or 1
        )
        counts_df = count_terms(
            texts_df, [*passthrough_cols, *rule_sets], settings, with_blank=True
        )
        return counts_df.withColumn("analyzer", lit(analyzer))

    analyzers = [analyzer for analyzer in ANALYZERS if metrics[analyzer]] or ANALYZERS[
        :1
    ]
    counts_df = reduce(DataFrame.union, map(count_analyzer_terms, analyzers))
    weight = col("weight")
    dot_products = (
        F.sum(weight * get("coefs", class_idx)) / sqrt(F.sum(weight * weight))
        for class_idx in range(metrics["classes"] or 1)
    )
    dot_products_df = (
        join_lookup(
            counts_df, _get_model_terms(catalog, metadata), ["analyzer", "term"]
        )
        .withColumn("weight", raw_weight(col("idf")))
        .groupBy(*passthrough_cols, *rule_sets, "model_id")
        .agg(array(*dot_products).alias("products"))
    )
    enriched_df = join_lookup(dot_products_df, metadata, ["model_id"])
    return enriched_df.select(
        *passthrough_cols, "model_id", _predict_label(rule_sets).alias("prediction")
    )
