"""Select and index the vocabulary terms used as features."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit, log

from labelflow.cluster.ordering import with_running_totals
from labelflow.cluster.sizing import SizedFrame, measure_size, stage
from labelflow.operators.terms import count_corpus_bytes, term_length, term_stats
from labelflow.settings import TermSettings


def smooth_idf(doc_count: Column, text_count: int) -> Column:
    """Compute the smoothed IDF (at least 1), as if one extra document contained every term."""
    return log((1 + text_count) / (1 + doc_count)) + 1


def count_candidate_terms(texts: DataFrame, settings: TermSettings) -> SizedFrame:
    """Return exact counts for all terms that could qualify for this vocabulary or a smaller one.

    Long word n-grams are nearly all distinct and would cause by far the largest shuffle. An n-gram
    is never more frequent than its sub-n-grams, so each length from three words up is counted in a
    separate pass, pruned to n-grams whose (n-1)-gram prefix and suffix are both still candidates.
    """
    meets_min_docs = col("doc_count") >= settings.min_doc_count
    if settings.analyzer != "word":
        return stage(
            term_stats(texts, settings).filter(meets_min_docs), "candidate-terms"
        )

    count_terms = partial(term_stats, texts, text_bytes=count_corpus_bytes(texts))
    base_settings = replace(
        settings, ngram_max=min(settings.ngram_max, max(settings.ngram_min, 2))
    )
    candidates = stage(
        count_terms(base_settings).filter(meets_min_docs), "candidate-terms"
    )
    for length in range(base_settings.ngram_max + 1, settings.ngram_max + 1):
        cutoff, _, _ = _find_count_cutoff(candidates, settings.max_features)
        is_eligible = meets_min_docs & (col("total_count") >= cutoff)
        is_longest = term_length(col("term")) == length - 1
        subgrams = measure_size(
            candidates.frame.filter(is_eligible & is_longest).select("term")
        )
        broadcast_subgrams = subgrams if subgrams.fits_broadcast else None
        ngrams = count_terms(
            replace(settings, ngram_min=length, ngram_max=length), broadcast_subgrams
        )
        # Longer n-grams never evict shorter ones, which a smaller n-gram range may still need.
        merged = candidates.frame.filter(is_eligible | ~is_longest).union(
            ngrams.filter(is_eligible)
        )
        candidates = stage(merged, "candidate-terms")
    return candidates


def _find_count_cutoff(candidates: SizedFrame, limit: int) -> tuple[int, int, int]:
    """Return the cutoff count, the slots left for ties, and the number of terms at or above it.

    A top-k sort would send k rows from every partition to one task. A histogram of the counts
    stays small, because k distinct counts require at least k(k+1)/2 occurrences.
    """
    if candidates.rows <= limit:
        return 0, 0, candidates.rows
    histogram = candidates.frame.groupBy("total_count").count()
    running_total = F.sum("count").over(Window.orderBy(desc("total_count")))
    cutoff_bins = histogram.withColumn("reached", running_total).filter(
        col("reached") >= limit
    )
    cutoff, tie_count, running_total = cutoff_bins.orderBy(
        desc("total_count")
    ).first() or (0, 0, limit)
    return cutoff, limit - (running_total - tie_count), running_total


def select_vocabulary(
    candidates: SizedFrame, text_count: int, max_features: int
) -> DataFrame:
    """Select the most frequent candidates, adding ``idf`` and a ``term_index`` in code-point order.

    Ties at the cutoff go to the earlier term, so one sort handles both tie-breaking and indexing.
    """
    cutoff, tie_slots, eligible_count = _find_count_cutoff(candidates, max_features)
    is_tied = col("total_count") == cutoff
    eligible_terms = candidates.frame.filter(col("total_count") >= cutoff)
    ordered = with_running_totals(
        replace(candidates, frame=eligible_terms, rows=eligible_count),
        ["term"],
        {"place": lit(1), "ties": is_tied.cast("int")},
    )
    dropped_ties = greatest(col("ties") - tie_slots, lit(0))
    return ordered.filter(~is_tied | (dropped_ties == 0)).select(
        "term",
        (col("place") - dropped_ties - 1).cast("int").alias("term_index"),
        "total_count",
        "doc_count",
        smooth_idf(col("doc_count"), text_count).alias("idf"),
    )


def fit_vocabulary(
    texts: DataFrame, text_count: int, settings: TermSettings
) -> DataFrame:
    """Fit a vocabulary on a corpus of ``text_count`` texts."""
    return select_vocabulary(
        count_candidate_terms(texts, settings), text_count, settings.max_features
    )
