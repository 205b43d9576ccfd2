"""Sublinear TF-IDF weights over a fitted vocabulary of ``term``, ``term_index`` and ``idf``."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    inline,
    log,
    sort_array,
    sqrt,
    struct,
    transform,
)
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructType

from labelflow.cluster.joins import join_lookup
from labelflow.cluster.sizing import SizedFrame
from labelflow.functions.ngrams import (
    TermIndex,
    iter_batch_slices,
    compute_tfidf_vectors,
)
from labelflow.operators.terms import Batches, count_terms
from labelflow.settings import TermSettings


def count_known_terms(
    texts: DataFrame,
    keys: Sequence[str],
    vocabulary: SizedFrame,
    settings: TermSettings,
) -> DataFrame:
    """Count the ``occurrences`` of each vocabulary term per text, adding the vocabulary columns."""
    return join_lookup(count_terms(texts, keys, settings), vocabulary, ["term"])


def raw_weight(idf: Column) -> Column:
    """Return a term's sublinear TF-IDF weight before L2 normalisation."""
    return (1 + log("occurrences")) * idf


def _vectorize_map_side(
    df: DataFrame, vocabulary: SizedFrame, settings: TermSettings
) -> DataFrame:
    broadcast_vocab = vocabulary.broadcast(sorted_by="term_index")
    ngram_spec = settings.kind

    def vectorize_batches(batches: Batches) -> Batches:
        index = TermIndex.of(broadcast_vocab)
        idf = broadcast_vocab.value["idf"].to_numpy()
        for batch in (
            full_batch[row_slice]
            for full_batch in batches
            for row_slice in iter_batch_slices(full_batch["text"], ngram_spec)
        ):
            row_indices, term_indices, weights = compute_tfidf_vectors(
                batch["text"].fill_null(""), ngram_spec, index, idf
            )
            offsets = np.searchsorted(row_indices, np.arange(len(batch) + 1))
            for name, values in (
                ("indices", term_indices.astype(np.int32)),
                ("weights", weights),
            ):
                batch = batch.append_column(
                    name, pa.ListArray.from_arrays(offsets, values)
                )
            yield batch.drop_columns("text")

    # Vectors are many times larger than their texts, so each slice is emitted as its own batch.
    schema = StructType(list(df.drop("text").schema))
    schema.add("indices", ArrayType(IntegerType())).add(
        "weights", ArrayType(DoubleType())
    )
    return df.mapInArrow(vectorize_batches, schema)


def _vectorize_by_join(
    df: DataFrame, keys: Sequence[str], vocabulary: SizedFrame, settings: TermSettings
) -> DataFrame:
    weight = raw_weight(col("idf"))
    entries = sort_array(collect_list(struct("term_index", weight.alias("weight"))))
    vectors_df = (
        count_known_terms(df, keys, vocabulary, settings)
        .groupBy(*keys)
        .agg(entries.alias("entries"), sqrt(F.sum(weight * weight)).alias("length"))
    )
    normalized_weights = transform("entries.weight", lambda raw: raw / col("length"))
    passthrough_df = df.drop("text")
    return passthrough_df.join(vectors_df, list(keys), "left").select(
        *passthrough_df.columns,
        coalesce("entries.term_index", array()).alias("indices"),
        coalesce(normalized_weights, array()).alias("weights"),
    )


def build_term_vectors(
    df: DataFrame, keys: Sequence[str], vocabulary: SizedFrame, settings: TermSettings
) -> DataFrame:
    """Replace ``text`` with a sparse vector of ascending ``indices`` and L2-normalised ``weights``.

    Both are empty if the text has no vocabulary terms. If the vocabulary is small enough to
    broadcast, vectors are built map-side without a shuffle; otherwise terms are joined to it.
    """
    terms = vocabulary.derived(vocabulary.frame.select("term", "term_index", "idf"))
    if terms.fits_broadcast:
        return _vectorize_map_side(df, terms, settings)
    return _vectorize_by_join(df, keys, terms, settings)


def compute_tfidf_weights(
    texts: DataFrame,
    keys: Sequence[str],
    vocabulary: SizedFrame,
    settings: TermSettings,
) -> DataFrame:
    """Return one row per text and matching vocabulary term, with weights L2-normalised per text."""
    entries = arrays_zip(
        col("indices").alias("term_index"), col("weights").alias("weight")
    )
    vectors_df = build_term_vectors(
        texts.select(*keys, "text"), keys, vocabulary, settings
    )
    term_lookup = vocabulary.derived(vocabulary.frame.select("term_index", "term"))
    weights_df = join_lookup(
        vectors_df.select(*keys, inline(entries)), term_lookup, ["term_index"]
    )
    return weights_df.select(*keys, "term", "term_index", "weight")
