"""Text scoring with a linear classifier. ``keys`` identify a row; null text is treated as empty.

A model that is small enough to broadcast is applied map-side, in one pass and without a shuffle.
A larger model is joined to the terms of each text.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    desc,
    get,
    lit,
    posexplode_outer,
    row_number,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from labelflow.cluster.joins import join_lookup
from labelflow.functions.common import let, literal, string_array
from labelflow.functions.ngrams import TermIndex, compute_tfidf_vectors
from labelflow.functions.text import clean_strict
from labelflow.operators.classifier import Classifier
from labelflow.operators.polarity import with_sentiment
from labelflow.operators.terms import BLANK_TERM, apply_in_slices, count_terms
from labelflow.operators.tfidf import count_known_terms, raw_weight

_SCORES_IN_CACHE = 1024


def _dot_products_map_side(model: Classifier) -> Column:
    broadcast_terms = model.terms.shared
    ngram_spec = model.term_settings.kind
    num_classes = len(model.classes)

    def compute_dot_products(texts: pa.Array) -> pa.Array:
        terms = broadcast_terms.value
        index = TermIndex.of(broadcast_terms)
        row_indices, term_indices, weights = compute_tfidf_vectors(
            texts, ngram_spec, index, terms["idf"].to_numpy()
        )
        coef_matrix = (
            pc.list_flatten(terms["coefs"]).to_numpy().reshape(-1, num_classes)
        )
        sums = np.zeros((len(texts), num_classes))
        row_starts = np.flatnonzero(np.diff(row_indices, prepend=-1))
        offsets = np.append(row_starts, len(row_indices))
        chunk_size = max(1, _SCORES_IN_CACHE // num_classes)
        # A term's coefficients are contiguous in memory, so fetch them for all classes at once.
        for bounds in (
            offsets[start : start + chunk_size + 1]
            for start in range(0, len(row_starts), chunk_size)
        ):
            contributions = coef_matrix.take(
                term_indices[bounds[0] : bounds[-1]], axis=0
            )
            contributions *= weights[bounds[0] : bounds[-1], None]
            sums[row_indices[bounds[:-1]]] = np.add.reduceat(
                contributions, bounds[:-1] - bounds[0]
            )
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * num_classes, sums.ravel()
        )

    return apply_in_slices(compute_dot_products, "array<double>", ngram_spec)


def _dot_products_by_join(
    texts: DataFrame, keys: Sequence[str], model: Classifier
) -> DataFrame:
    weight, coefs = col("weight"), col("coefs")
    l2_norm = sqrt(F.sum(weight * weight))
    products = [
        F.sum(weight * coefs[class_index]) / l2_norm
        for class_index in range(len(model.classes))
    ]
    return (
        count_known_terms(texts, keys, model.terms, model.term_settings)
        .withColumn("weight", raw_weight(col("idf")))
        .groupBy(*keys)
        .agg(array(*products).alias("products"))
    )


def _with_dot_products(
    texts: DataFrame, keys: Sequence[str], model: Classifier
) -> DataFrame:
    """Add each text's ``compound`` score and its TF-IDF dot ``products`` with every class."""
    sentiment_df = with_sentiment(texts, keys, model.lexicon, model.sentiment_rules)
    if model.terms.fits_broadcast:
        return sentiment_df.withColumn("products", _dot_products_map_side(model))
    joined_df = sentiment_df.join(
        _dot_products_by_join(texts, keys, model), list(keys), "left"
    )
    zeros = array_repeat(lit(0.0), len(model.classes))
    return joined_df.withColumn("products", coalesce("products", zeros))


def _class_scores(model: Classifier) -> Column:
    """Compute class scores from ``compound`` and ``products``, in the model's class order."""
    entries = [entry._asdict() for entry in model.classes]
    classes = literal(
        entries, "array<struct<intercept: double, sentiment_coef: double>>"
    )

    def compute_base_scores(sentiment: Column) -> Column:
        return transform(
            classes, lambda c: c["intercept"] + c["sentiment_coef"] * sentiment
        )

    base_scores = let(model.scaling.apply(col("compound")), compute_base_scores)
    return zip_with(
        base_scores, "products", lambda base, dot_product: base + dot_product
    )


def _label_at(model: Classifier, class_index: Column) -> Column:
    return get(string_array(model.labels), class_index.cast("int"))


def _best_class_index(model: Classifier) -> Column:
    best_index = let(
        _class_scores(model),
        lambda scores: array_position(scores, array_max(scores)) - 1,
    )
    return best_index.cast("int")


def predict(
    texts: DataFrame, keys: Sequence[str], model: Classifier, *extra_cols: str
) -> DataFrame:
    """Add the highest-scoring label as ``prediction``, breaking ties by lowest class index.

    ``extra_cols`` may name the intermediate columns ``compound`` and ``products`` to include them.
    """
    prediction = _label_at(model, _best_class_index(model)).alias("prediction")
    return _with_dot_products(texts, keys, model).select(
        *texts.columns, *extra_cols, prediction
    )


def predict_cleaned(
    texts: DataFrame, keys: Sequence[str], model: Classifier
) -> DataFrame:
    """Add ``cleaned_text``, using the same cleaning as training, and its ``prediction``."""
    cleaned_df = texts.withColumns(
        {"raw_text": col("text"), "text": clean_strict(col("text"))}
    )
    predicted_df = predict(cleaned_df, keys, model).withColumnRenamed(
        "text", "cleaned_text"
    )
    restored_df = predicted_df.withColumnRenamed("raw_text", "text")
    return restored_df.select(*texts.columns, "cleaned_text", "prediction")


def compute_decision_scores(
    texts: DataFrame, keys: Sequence[str], model: Classifier
) -> DataFrame:
    """Return one row per text and class, with its ``score`` and 1-based ``rank``."""

    def to_sort_struct(score: Column, class_index: Column) -> Column:
        return struct(-score, class_index.alias("place"), score.alias("score"))

    products_df = _with_dot_products(texts, keys, model)
    sorted_scores = sort_array(transform(_class_scores(model), to_sort_struct))
    ranked_df = products_df.select(*keys, posexplode_outer(sorted_scores))
    label = _label_at(model, col("col.place"))
    return ranked_df.select(
        *keys, label.alias("label"), "col.score", (col("pos") + 1).alias("rank")
    )


def explain(
    texts: DataFrame, keys: Sequence[str], model: Classifier, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` features that contribute most to each text's ``prediction`` score.

    A ``feature`` is a vocabulary term or '<sentiment>', which every text has. Features are ranked
    by descending ``contribution``, with ties broken by feature name.
    """
    class_index = col("place")
    is_term = col("term") != BLANK_TERM
    sentiment_coefs = literal(
        [entry.sentiment_coef for entry in model.classes], "array<double>"
    )
    predicted_df = _with_dot_products(texts, keys, model).withColumn(
        "place", _best_class_index(model)
    )
    counts_df = count_terms(
        predicted_df, [*keys, "place", "compound"], model.term_settings, True
    )
    known_terms_df = join_lookup(counts_df, model.terms, ["term"], "left").filter(
        col("idf").isNotNull() | ~is_term
    )

    # Sum in a fixed order so that identical texts get bit-identical contributions.
    text_window = Window.partitionBy(*keys)
    weight = raw_weight(col("idf"))
    ordered_window = text_window.orderBy("term")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    term_contribution = (
        weight
        / sqrt(F.sum(weight * weight).over(full_window))
        * get("coefs", class_index)
    )
    sentiment_contribution = model.scaling.apply(col("compound")) * get(
        sentiment_coefs, class_index
    )
    features_df = known_terms_df.select(
        *keys,
        _label_at(model, class_index).alias("prediction"),
        when(is_term, col("term")).otherwise("<sentiment>").alias("feature"),
        when(is_term, term_contribution)
        .otherwise(sentiment_contribution)
        .alias("contribution"),
    )
    rank = (
        row_number()
        .over(text_window.orderBy(desc("contribution"), "feature"))
        .alias("rank")
    )
    ranked_df = features_df.select(*keys, "prediction", rank, "feature", "contribution")
    return ranked_df.filter(col("rank") <= top_n)
