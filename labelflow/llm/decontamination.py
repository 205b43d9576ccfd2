"""Detect benchmark contamination in training documents using spaced-seed hashing.

A *seed* is a hash of the words selected by a fixed mask, so words at other positions may differ.
Training document seeds are joined with benchmark item seeds, and each candidate match is verified
against the surrounding words. The masks are lossless: for any two substitutions in a 13-word
window, at least one mask can be placed so that it avoids both.

A size-bounded Bloom filter removes almost all training seeds before the join, and texts are never
shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    least,
    length,
    lit,
    shiftrightunsigned,
    sort_array,
    zeroifnull,
)

from labelflow.cluster.joins import join_null_safe, join_lookup
from labelflow.cluster.sizing import SizedFrame, stage
from labelflow.llm import corpus, ragged, tasks
from labelflow.llm.words import Words, hash_sequences, hash_windows

SEED_MASKS = ("1111111", "1110100111", "11001110101")
WINDOW_WORDS = 13
MAX_SUBSTITUTIONS = 2
MIN_ITEM_WORDS = 8

# A seed's context spans every window that can contain the seed.
_WORDS_BEFORE = WINDOW_WORDS - min(map(len, SEED_MASKS))
_CONTEXT_WORDS = _WORDS_BEFORE + WINDOW_WORDS
_SEED_SCHEMA = "seed long, place long, n_words long, context array<int>"
_SEED_SLICE_BYTES = 2**19
_MAX_FILTER_BITS = 21
_FILTER_SHIFTS = (0, 6, 12)


def _extract_seeds(
    texts: pa.Array, seed_filter: Callable[[np.ndarray], np.ndarray]
) -> tasks.Columns:
    """Return the text index and seed columns of each selected seed. Contexts are zero-padded."""
    words = Words.folded(texts)
    hashes, offsets = words.hashes(), words.offsets
    word_counts = np.diff(offsets)
    is_short = (word_counts > 0) & (word_counts < MIN_ITEM_WORDS)
    # Hash each short text as a single seed, inverted to avoid colliding with masked seeds.
    short_seeds = ~hash_sequences(hashes, offsets[:-1][is_short], word_counts[is_short])
    selected = seed_filter(short_seeds)
    seed_chunks = [(short_seeds[selected], offsets[:-1][is_short][selected])]
    for mask in SEED_MASKS:
        seeds = hash_windows(hashes, mask)
        word_idx = seed_filter(seeds)
        text_idx = np.searchsorted(offsets, word_idx, "right") - 1
        word_idx = word_idx[
            (word_idx + len(mask) <= offsets[text_idx + 1]) & ~is_short[text_idx]
        ]
        seed_chunks.append((seeds[word_idx], word_idx))

    seeds, word_idx = map(np.concatenate, zip(*seed_chunks))
    text_idx = np.searchsorted(offsets, word_idx, "right") - 1
    context_idx = word_idx[:, None] + np.arange(-_WORDS_BEFORE, WINDOW_WORDS)
    in_text = (context_idx >= offsets[text_idx, None]) & (
        context_idx < offsets[text_idx + 1, None]
    )
    context = np.zeros(context_idx.shape, np.int32)
    context[in_text] = (hashes[context_idx[in_text]] >> np.uint64(33)) | np.uint64(1)
    contexts = ragged.to_list_array(
        context.ravel(), _CONTEXT_WORDS * np.arange(len(word_idx) + 1)
    )
    return (
        text_idx,
        seeds.view(np.int64),
        word_idx - offsets[text_idx],
        word_counts[text_idx],
        contexts,
    )


def _explode_seeds(
    rows: DataFrame, seed_filter: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Explode ``text`` into one row per seed, keeping the indices returned by ``seed_filter``."""
    passthrough_df = rows.drop("text")
    passthrough_cols = passthrough_df.columns

    def explode_batch(batch: pa.RecordBatch) -> tasks.Columns:
        text_idx, *seed_columns = _extract_seeds(batch["text"], seed_filter)
        return *batch.select(passthrough_cols).take(text_idx).columns, *seed_columns

    ddl = ", ".join(
        [*(f"{name} {dtype}" for name, dtype in passthrough_df.dtypes), _SEED_SCHEMA]
    )
    return tasks.map_slices(rows, "text", explode_batch, ddl, _SEED_SLICE_BYTES)


def _build_bloom_filter(seeds: SizedFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Broadcast a blocked Bloom filter of ``seeds`` and return its probe function.

    Each seed sets three bits of one 64-bit block, and the filter takes at most 16 MiB. The probe
    returns the indices of possible matches, with no false negatives and few false positives.
    """
    index_bits = min(seeds.rows.bit_length() + 2, _MAX_FILTER_BITS)
    bit_masks = [
        expr(f"shiftleft(1L, int(seed >> {shift} & 63))") for shift in _FILTER_SHIFTS
    ]
    occupied_slots = (
        seeds.frame.groupBy(shiftrightunsigned("seed", 64 - index_bits).alias("slot"))
        .agg(bit_or(reduce(Column.bitwiseOR, bit_masks)).alias("marks"))
        .toArrow()
    )
    bitset = np.zeros(2**index_bits, np.int64)
    bitset[occupied_slots["slot"].to_numpy()] = occupied_slots["marks"].to_numpy()
    broadcast_bitset = seeds.frame.sparkSession.sparkContext.broadcast(
        bitset.view(np.uint64)
    )

    def probe(candidates: np.ndarray) -> np.ndarray:
        slots = broadcast_bitset.value[
            (candidates >> np.uint64(64 - index_bits)).view(np.int64)
        ]
        indices = np.flatnonzero(slots != 0)
        for shift in _FILTER_SHIFTS:
            indices = indices[
                slots[indices] >> (candidates[indices] >> shift & 63) & 1 == 1
            ]
        return indices

    return probe


def _verified(hits: DataFrame) -> DataFrame:
    """Keep seed hits within a true overlap, adding ``start`` and ``end`` of the matching words."""

    def build_bitmask(predicate: Callable[[Column, Column], Column]) -> Column:
        pairs = (
            (col("context")[i], col("item_context")[i]) for i in range(_CONTEXT_WORDS)
        )
        return reduce(
            add, (predicate(*pair).cast("int") * 2**i for i, pair in enumerate(pairs))
        )

    compared_df = hits.withColumns(
        {
            "present": build_bitmask(
                lambda word, item_word: least(word, item_word) > 0
            ),
            "same": build_bitmask(
                lambda word, item_word: (word == item_word) & (word > 0)
            ),
        }
    )
    equal_mask = col("same")
    item_n_words = col("item_n_words")
    window_masks = [
        (2**WINDOW_WORDS - 1) << shift for shift in range(_WORDS_BEFORE + 1)
    ]
    window_mask = col("window")
    match_mask = equal_mask.bitwiseAND(window_mask)
    is_fuzzy_match = (col("present").bitwiseAND(window_mask) == window_mask) & (
        bit_count(match_mask) >= WINDOW_WORDS - MAX_SUBSTITUTIONS
    )
    context_start = col("place") - _WORDS_BEFORE
    return (
        compared_df.withColumn("window", explode(lit(window_masks)))
        .filter(is_fuzzy_match | (bit_count(match_mask) == item_n_words))
        .withColumn(
            "start", context_start + bit_count(match_mask.bitwiseAND(-match_mask) - 1)
        )
        .withColumn("end", context_start + length(F.bin(match_mask)))
    )


def _build_item_seeds(items: DataFrame) -> DataFrame:
    seeds_df = _explode_seeds(items, lambda seeds: np.arange(len(seeds)))
    return seeds_df.withColumnsRenamed(
        {c: f"item_{c}" for c in ("place", "n_words", "context")}
    )


def _find_verified_matches(docs: DataFrame, item_seeds: DataFrame) -> DataFrame:
    staged_seeds = stage(item_seeds, "seeds")
    texts_df = docs.select(corpus.doc_id(), corpus.row_hash(), corpus.text())
    return _verified(
        join_lookup(
            _explode_seeds(texts_df, _build_bloom_filter(staged_seeds)),
            staged_seeds,
            ["seed"],
        )
    )


def find_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find overlaps between documents and the ``text`` of benchmark items, one row per alignment.

    Words are lowercased runs of letters and digits, compared by hash. An overlap is 13 consecutive
    words with at most 2 substitutions, or an entire item of 8 to 12 words. Shorter items are too
    likely to occur by chance, so they only match a document that consists of the item alone. Null
    and empty texts never match.

    The output columns are ``doc_id``, ``row_hash``, ``item_id``, the ``start`` and exclusive
    ``end`` of the matching words in the document, and ``item_start``. Overlaps of duplicate rows
    are reported once.
    """
    shift = (col("item_place") - col("place")).alias("shift")
    return (
        _find_verified_matches(
            docs, _build_item_seeds(benchmark.select("item_id", corpus.text()))
        )
        .groupBy("doc_id", "row_hash", "item_id", shift)
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .withColumn("item_start", col("start") + col("shift"))
        .drop("shift")
    )


def _find_contaminated_docs(docs: DataFrame, benchmark: DataFrame) -> SizedFrame:
    overlaps_by_doc = find_overlaps(docs, benchmark).groupBy("doc_id", "row_hash")
    summary_df = overlaps_by_doc.agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max(col("end") - col("start")).alias("overlap_words"),
    )
    return stage(summary_df, "contaminated")


def flag_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Flag documents that overlap a benchmark item, as defined by :func:`find_overlaps`.

    Returns ``doc_id``, ``contaminated``, ``item_ids`` and ``overlap_words`` (the length of the
    longest overlap) for each document. Clean documents have no item ids and 0 overlap words. Null
    and duplicate document ids pass through, and each row is evaluated on its own text. Items with a
    null id count as contamination but are omitted from ``item_ids``.
    """
    contaminated_df = corpus.broadcast_if_small(
        _find_contaminated_docs(docs, benchmark)
    )
    doc_keys_df = docs.select(corpus.doc_id(), corpus.row_hash())
    return join_null_safe(
        doc_keys_df, contaminated_df, ["doc_id", "row_hash"], "left"
    ).select(
        "doc_id",
        col("overlap_words").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        zeroifnull("overlap_words").alias("overlap_words"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop documents with any benchmark overlap (see :func:`find_overlaps`), keeping all columns.

    It does not matter which item matched, so seed contexts are deduplicated first. Duplicate items
    and the interior of passages shared by many items, such as a prompt, are joined and verified
    only once.
    """
    n_words = least("item_n_words", lit(WINDOW_WORDS + 1)).alias("item_n_words")
    contexts_df = _build_item_seeds(benchmark.select(corpus.text())).select(
        "seed", n_words, "item_context"
    )
    matched_keys_df = (
        _find_verified_matches(docs, contexts_df.distinct())
        .select("doc_id", "row_hash")
        .distinct()
    )
    return corpus.filter_by_doc_keys(
        docs, stage(matched_keys_df, "contaminated"), "left_anti"
    )
