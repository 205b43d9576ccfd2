"""Term counts per text or across a corpus. Inputs have a string column ``text``."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, length
from pyspark.sql.types import StructType

from labelflow.cluster.sizing import SizedFrame, measure_size
from labelflow.functions.ngrams import TermIndex, extract_ngrams, iter_batch_slices
from labelflow.functions.text import count_character
from labelflow.settings import TermSettings

Batches = Iterator[pa.RecordBatch]

BLANK_TERM = ""

_COUNT_COLUMNS = ("total_count", "doc_count")
_TEXT_BYTES_PER_PARTIAL_AGG = 12 * 2**20


def apply_in_slices(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    ngram_spec: tuple[str, int, int] | None = None,
) -> Column:
    """Apply ``func``, which returns one value per text, to ``text`` a few megabytes at a time.

    Duplicate texts in a batch are computed once. ``ngram_spec`` gives the n-grams ``func`` uses.
    """

    @arrow_udf(result_type)
    def apply_to_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.fill_null("").dictionary_encode()
        values = [
            func(encoded.dictionary[row_slice])
            for row_slice in iter_batch_slices(encoded.dictionary, ngram_spec)
        ]
        return pa.concat_arrays(values).take(encoded.indices)

    return apply_to_batch("text")


def count_terms(
    texts: DataFrame,
    keys: Sequence[str],
    settings: TermSettings,
    with_blank: bool = False,
) -> DataFrame:
    """Count the ``occurrences`` of each distinct ``term`` per text, without a shuffle.

    ``with_blank`` also emits a ``BLANK_TERM`` row per text, so that no text is dropped by a join.
    """
    ngram_spec = settings.kind
    output_cols = [*keys, "term", "occurrences"]

    def count_batch_terms(batches: Batches) -> Batches:
        for batch in (
            full_batch[row_slice]
            for full_batch in batches
            for row_slice in iter_batch_slices(full_batch["text"])
        ):
            if with_blank:
                blank_arrays = pa.repeat(BLANK_TERM, len(batch)), np.ones(
                    len(batch), np.int64
                )
                yield pa.record_batch(
                    [*batch.drop_columns("text").columns, *blank_arrays], output_cols
                )
            for ngrams in extract_ngrams(batch["text"], *ngram_spec):
                row_indices, codes, counts = ngrams.per_text()
                key_arrays = batch.drop_columns("text").take(row_indices).columns
                yield pa.record_batch(
                    [*key_arrays, ngrams.terms.take(codes), counts], output_cols
                )

    schema = StructType([texts.schema[key] for key in keys]).add("term", "string")
    return texts.select(*keys, "text").mapInArrow(
        count_batch_terms, schema.add("occurrences", "long")
    )


def compute_partial_term_stats(
    texts: DataFrame,
    settings: TermSettings,
    min_share: float = 0,
    parts: SizedFrame | None = None,
) -> DataFrame:
    """Compute each term's ``total_count`` and ``doc_count`` per batch, to be summed downstream.

    Terms with less than ``min_share`` of a batch's occurrences are grouped under a null term. If a
    ``parts`` table is given, a term is counted only if the table contains all of its sub-n-grams
    of ``ngram_min - 1`` words.
    """
    ngram_spec = settings.kind
    broadcast_parts = parts and parts.shared

    def compute_batch_stats(batches: Batches) -> Batches:
        for batch in (
            full_batch[row_slice]
            for full_batch in batches
            for row_slice in iter_batch_slices(full_batch["text"])
        ):
            for ngrams in extract_ngrams(
                batch["text"],
                *ngram_spec,
                broadcast_parts and TermIndex.of(broadcast_parts),
            ):
                total_counts = np.bincount(ngrams.codes, minlength=len(ngrams.terms))
                doc_counts = np.bincount(
                    ngrams.per_text()[1], minlength=len(ngrams.terms)
                )
                stats = pa.record_batch(
                    [ngrams.terms, total_counts, doc_counts], ["term", *_COUNT_COLUMNS]
                )
                is_frequent = total_counts >= max(1, min_share * len(ngrams.codes))
                yield stats.filter(is_frequent)
                if rare_count := total_counts[~is_frequent].sum():
                    yield pa.record_batch(
                        [[None], [rare_count], [None]], schema=stats.schema
                    )

    return texts.select("text").mapInArrow(
        compute_batch_stats, "term string, total_count long, doc_count long"
    )


def count_corpus_bytes(texts: DataFrame) -> int:
    """Return the corpus size in bytes. ``texts`` should be cheap to re-read."""
    return measure_size(texts.select("text")).bytes


def term_stats(
    texts: DataFrame,
    settings: TermSettings,
    parts: SizedFrame | None = None,
    text_bytes: int = 0,
) -> DataFrame:
    """Compute the total count and document frequency of every term in a corpus.

    Distinct word n-grams grow with the corpus and use many times its memory. If ``text_bytes``
    indicates a large corpus, counts are repartitioned by term before aggregation, so the scan
    tasks hold no aggregation state. The partition count scales with the corpus size.
    """
    counts_df = compute_partial_term_stats(texts, settings, parts=parts)
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    partitions_per_core = math.ceil(
        text_bytes / (parallelism * _TEXT_BYTES_PER_PARTIAL_AGG)
    )
    if settings.analyzer == "word" and partitions_per_core > 1:
        counts_df = counts_df.repartition(partitions_per_core * parallelism, "term")
    return counts_df.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def term_length(term: Column, analyzer: str = "word") -> Column:
    """Return the length of an n-gram in words or characters, depending on ``analyzer``."""
    return count_character(" ", term) + 1 if analyzer == "word" else length(term)
