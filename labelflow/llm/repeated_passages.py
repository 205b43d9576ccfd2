"""Exact substring deduplication using a distributed suffix array.

A *window* is a suffix truncated to the minimum match length. Its *anchor* (minimizer) is its short
substring with the lowest hash, so equal windows have equal anchors. Adjacent windows usually share
an anchor and are shuffled together as one *segment* of text. The suffix array is bucketed by anchor
instead of by leading bytes:

1. Count anchors across the corpus. A bucket with a single segment needs no sorting.
2. Each shard sorts and deduplicates its remaining segments, then sends them to their buckets. To
   avoid skew, segments with a hot anchor are split into windows, each bucketed by its own hash.
3. Each bucket sorts its segments, then the windows of the distinct segments. In each run of equal
   entries, all but the earliest occurrence are duplicates.
4. Each shard removes the duplicate spans.

Sorting uses the deep-shallow algorithm on the raw bytes; hashes are only used for bucketing.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from labelflow.errors import SettingsError
from labelflow.llm import ragged, tasks
from labelflow.llm.deep_shallow import compute_suffix_ranks
from labelflow.llm.shards import FrequencyLookup, Shards, assign_buckets
from labelflow.llm.words import get_position_multipliers

HOT_ANCHOR_COUNT = 4096

_WINDOWS_PER_SCAN = 2**15
_POSITION_BITS = np.uint64(20)
_BYTES_PER_SORT = 8 * 2**20
_SEGMENT_SCHEMA = "bucket int, key long, lead int, doc_id long, shard int, start long, end long, content binary"
_SPAN_SCHEMA = "shard int, start long, end long"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


class _Segments(NamedTuple):
    """Byte ranges of a buffer, each with its anchor's hash (``key``) and relative offset (``lead``)."""

    start: np.ndarray
    end: np.ndarray
    key: np.ndarray
    lead: np.ndarray

    def pick(self, selector: np.ndarray | slice) -> _Segments:
        return _Segments(*(values[selector] for values in self))


def _hash_at(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    words = ragged.sliding_uint64_view(data)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(0, length, 8):
        hashes = ragged.mix64(hashes + words[starts + min(offset, length - 8)])
    return hashes


def _find_anchor_changes(
    data: np.ndarray, length: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window starts at which the anchor changes, and the new anchor positions."""
    words = ragged.sliding_uint64_view(data)
    n_candidates = length - width + 1
    positions = np.arange(_WINDOWS_PER_SCAN + n_candidates, dtype=np.uint64)
    position_mask = (np.uint64(1) << _POSITION_BITS) - np.uint64(1)
    multipliers = get_position_multipliers(np.arange(width // 8))
    windows = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.int64)]
    for scan_start in range(0, len(data) - length + 1, _WINDOWS_PER_SCAN):
        scan_end = min(
            scan_start + _WINDOWS_PER_SCAN + n_candidates - 1, len(data) - width + 1
        )
        hashes = words[scan_start:scan_end] * multipliers[0]
        for i, multiplier in enumerate(multipliers[1:], 1):
            hashes += words[scan_start + 8 * i : scan_end + 8 * i] * multiplier
        hashes &= ~position_mask
        hashes |= positions[: len(hashes)]
        covered = 1
        while step := min(covered, n_candidates - covered):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        changes = ragged.run_offsets(hashes)[:-1]
        windows.append(scan_start + changes)
        anchors.append(scan_start + (hashes[changes] & position_mask).astype(np.int64))
    windows = np.concatenate(windows)
    anchors = np.concatenate(anchors)
    changes = ragged.run_offsets(anchors)[:-1]
    return windows[changes], anchors[changes]


def _split_into_segments(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> _Segments:
    """Split texts so that every window within a single text belongs to exactly one segment."""
    width = 8 * min(max(length // 32, 1), 3)
    changes, anchors = _find_anchor_changes(data, length, width)
    past_last_window = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    bounds = np.sort(np.concatenate([changes, offsets, past_last_window]))
    start = bounds[:-1][np.diff(bounds) > 0]
    stop = bounds[1:][np.diff(bounds) > 0]
    is_within_doc = (
        start < past_last_window[np.searchsorted(offsets, start, "right") - 1]
    )
    start = start[is_within_doc]
    stop = stop[is_within_doc]
    anchor = anchors[np.searchsorted(changes, start, "right") - 1]
    return _Segments(
        start, stop + length - 1, _hash_at(data, anchor, width), anchor - start
    )


def _enumerate_windows(
    segments: _Segments, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the segment index and start offset of each window."""
    counts = segments.end - segments.start - length + 1
    return ragged.parent_indices(counts), ragged.concat_ranges(segments.start, counts)


def _flag_duplicate_ranges(
    data: np.ndarray, start: np.ndarray, end: np.ndarray, key: np.ndarray
) -> np.ndarray:
    """Return a mask of the ranges whose key and bytes match a range earlier in the input."""
    lengths = end - start
    bucket = key << _POSITION_BITS | lengths.astype(np.uint64)
    order = np.argsort(bucket)
    bounds = ragged.run_offsets(bucket[order])
    sizes = np.diff(bounds)
    is_duplicate = np.zeros(len(start), bool)
    for batch in ragged.slice_by_size(
        sizes * lengths[order[bounds[:-1]]], _BYTES_PER_SORT
    ):
        indices = order[bounds[batch.start] : bounds[batch.stop]]
        ranks = compute_suffix_ranks(
            data, start[indices], lengths[indices], sizes[batch]
        )
        first_occurrence = np.full(len(indices), len(start))
        np.minimum.at(first_occurrence, ranks, indices)
        is_duplicate[indices] = indices != first_occurrence[ranks]
    return is_duplicate


def _pad_buffer(data: np.ndarray, length: int) -> np.ndarray:
    return np.concatenate([data, np.zeros(length + 1, np.uint8)])


def _merge_overlapping_ranges(
    start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping ranges and return them sorted. Adjacent ranges are not merged."""
    start, end = np.sort(start), np.sort(end)
    is_boundary = np.ones(len(start) + 1, bool)
    is_boundary[1:-1] = start[1:] >= end[:-1]
    return start[is_boundary[:-1]], end[is_boundary[1:]]


def _anchor_keys(texts: pa.Array, length: int) -> np.ndarray:
    return _split_into_segments(*ragged.flatten_bytes(texts), length).key


def _partition_segments(
    docs: pa.Table,
    get_frequency: FrequencyLookup,
    length: int,
    hot_count: int,
    buckets: int,
) -> tasks.Columns:
    """Assign a shard's segments to buckets. Shard-local duplicates are emitted with null content."""
    data, offsets = ragged.flatten_bytes(tasks.get_column_array(docs, "text"))
    segments = _split_into_segments(data, offsets, length)
    segments, data = segments.pick(get_frequency(segments.key) > 1), _pad_buffer(
        data, length
    )
    is_duplicate = _flag_duplicate_ranges(data, *segments[:3])
    is_hot = get_frequency(segments.key) > hot_count

    _, start = _enumerate_windows(segments.pick(is_hot & ~is_duplicate), length)
    hot_windows = _Segments(
        start, start + length, _hash_at(data, start, length), 0 * start
    )
    is_duplicate_window = _flag_duplicate_ranges(data, *hot_windows[:3])

    def concat_selected(segment_mask: np.ndarray, window_mask: np.ndarray) -> _Segments:
        selected = zip(segments.pick(segment_mask), hot_windows.pick(window_mask))
        return _Segments(*map(np.concatenate, selected))

    distinct = concat_selected(~is_hot & ~is_duplicate, ~is_duplicate_window)
    dup_start, dup_end = _merge_overlapping_ranges(
        *concat_selected(is_duplicate, is_duplicate_window)[:2]
    )
    shard = docs["shard"][0].as_py()
    n_duplicates = len(dup_start)
    raw_bytes = data.tobytes()
    contents = [
        raw_bytes[lo:hi]
        for lo, hi in zip(distinct.start.tolist(), distinct.end.tolist())
    ]
    start = np.concatenate([distinct.start, dup_start])
    return (
        np.pad(
            assign_buckets(distinct.key, buckets),
            (0, n_duplicates),
            constant_values=shard,
        ),
        np.pad(distinct.key.view(np.int64), (0, n_duplicates)),
        np.pad(distinct.lead, (0, n_duplicates)),
        docs["doc_id"].take(np.searchsorted(offsets, start, "right") - 1),
        np.full(len(start), shard),
        start,
        np.concatenate([distinct.end, dup_end]),
        contents + [None] * n_duplicates,
    )


def _sort_segments(
    rows: pa.Table, length: int
) -> tuple[pa.Table, np.ndarray, _Segments, np.ndarray]:
    """Sort the rows with non-null content by anchor key, then by corpus position.

    Returns the sorted rows, their padded byte buffer, their segments and a duplicate mask.
    """
    sort_keys = [(name, "ascending") for name in ("key", "doc_id", "shard", "start")]
    rows = rows.filter(rows["content"].is_valid()).combine_chunks().sort_by(sort_keys)
    data, offsets = ragged.flatten_bytes(tasks.get_column_array(rows, "content"))
    data = _pad_buffer(data, length)
    key = rows["key"].to_numpy().view(np.uint64)
    segments = _Segments(offsets[:-1], offsets[1:], key, rows["lead"].to_numpy())
    return rows, data, segments, _flag_duplicate_ranges(data, *segments[:3])


def _deduplicate_segment_content(rows: pa.Table, length: int) -> tasks.Columns:
    """Keep content only for the first occurrence of each segment in a relay, as shards do locally."""
    known_duplicates = rows.filter(rows["content"].is_null())
    rows, *_, is_duplicate = _sort_segments(rows, length)
    for name, value in (("bucket", rows["shard"]), ("content", None)):
        col_idx = rows.column_names.index(name)
        rows = rows.set_column(
            col_idx, name, pc.if_else(is_duplicate, value, rows[name])
        )
    return pa.concat_tables([known_duplicates, rows]).drop_columns("relay").columns


def _find_bucket_repeats(rows: pa.Table, length: int) -> tasks.Columns:
    """Return the duplicate spans in a bucket's segments as shard-relative byte ranges."""
    known_duplicates = rows.filter(rows["content"].is_null())
    rows, data, segments, is_duplicate = _sort_segments(rows, length)
    spans = [segments.pick(is_duplicate)[:2]]

    distinct = segments.pick(~is_duplicate)
    sizes = np.diff(ragged.run_offsets(distinct.key))
    candidates = distinct.pick(np.repeat(sizes > 1, sizes))
    sizes = sizes[sizes > 1]
    bounds = ragged.lengths_to_offsets(sizes)
    for anchor_slice in ragged.slice_by_size(sizes * length**2, _BYTES_PER_SORT):
        batch = candidates.pick(
            slice(bounds[anchor_slice.start], bounds[anchor_slice.stop])
        )
        segment_idx, start = _enumerate_windows(batch, length)
        # Equal windows have the same anchor offset, so adding it to the key subdivides the bucket.
        key = batch.key[segment_idx] + (
            (batch.start + batch.lead)[segment_idx] - start
        ).astype(np.uint64)
        start = start[_flag_duplicate_ranges(data, start, start + length, key)]
        spans.append(_merge_overlapping_ranges(start, start + length))

    start, end = map(np.concatenate, zip(*spans))
    row_idx = np.searchsorted(segments.start, start, "right") - 1
    shift = rows["start"].to_numpy()[row_idx] - segments.start[row_idx]
    new_spans = {
        "shard": rows["shard"].to_numpy()[row_idx],
        "start": start + shift,
        "end": end + shift,
    }
    return [
        np.concatenate([values, known_duplicates[name].to_numpy()])
        for name, values in new_spans.items()
    ]


def _remove_spans(docs: pa.Table, spans: pa.Table) -> tasks.Columns:
    data, offsets = ragged.flatten_bytes(tasks.get_column_array(docs, "text"))
    start = spans["start"].to_numpy()
    end = spans["end"].to_numpy()
    # Extend ranges by one byte to merge adjacent ones; a gap after each text keeps documents separate.
    doc_idx = np.searchsorted(offsets, start, "right") - 1
    start, end = _merge_overlapping_ranges(start + doc_idx, end + doc_idx + 1)
    doc_idx = np.searchsorted(offsets + np.arange(len(offsets)), start, "right") - 1
    start, end = start - doc_idx, end - doc_idx - 1

    bounds = np.concatenate([[0], np.column_stack([start, end]).ravel(), [len(data)]])
    keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
    span_offsets = np.searchsorted(doc_idx, np.arange(len(offsets)))
    kept_bytes = ragged.to_binary_array(
        data[keep_mask], offsets - ragged.lengths_to_offsets(end - start)[span_offsets]
    )
    removed_spans = pa.StructArray.from_arrays(
        [start - offsets[doc_idx], end - offsets[doc_idx]], ["start", "end"]
    )
    return (
        docs["doc_id"],
        np.diff(offsets),
        ragged.to_list_array(removed_spans, span_offsets),
        kept_bytes,
    )


def remove_repeated_passages(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also occurs earlier.

    Texts are compared as UTF-8 bytes. An occurrence is earlier if it is in a document with a
    smaller id or starts earlier in the same document, even if the two overlap. Matches never cross
    document boundaries and are computed on the original input. The result has ``doc_id``,
    ``n_bytes``, the maximal ``removed`` ranges and the ``kept`` bytes, which may contain partial
    UTF-8 characters.

    Nothing is removed from null, empty or short texts. Null ids sort last. Rows with the same id
    are ordered by a hash of their text, so one row in each set of exact duplicates keeps its text.
    """
    if not 8 <= min_bytes <= 2**16:
        raise SettingsError("min_bytes must lie between 8 and 65,536")
    shards = Shards.of(docs)
    partition_fn = partial(
        _partition_segments,
        length=min_bytes,
        hot_count=HOT_ANCHOR_COUNT,
        buckets=shards.count,
    )
    segments = shards.map_with_frequencies(
        partial(_anchor_keys, length=min_bytes), partition_fn, _SEGMENT_SCHEMA
    )
    if width := shards.relay_width:
        relay = col("shard") - col("shard") % width + col("bucket") % width
        relayed = segments.withColumn("relay", relay)
        segments = shards.map_groups(
            relayed,
            "relay",
            partial(_deduplicate_segment_content, length=min_bytes),
            _SEGMENT_SCHEMA,
        )
    spans = shards.map_groups(
        segments,
        "bucket",
        partial(_find_bucket_repeats, length=min_bytes),
        _SPAN_SCHEMA,
    )
    return shards.map_with(spans, _remove_spans, _RESULT_SCHEMA)
