"""N-gram extraction for a batch of texts inside a Spark task, using NumPy and Arrow.

Words, characters and n-grams are encoded as integers, and a string is built only once per distinct
n-gram in the batch. Spark's array functions build one per occurrence, which was several times
slower in benchmarks.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle

# Pickle this module by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BYTES_PER_SLICE = 4 * 2**20
_HASH_SEEDS = 4


class Occurrences(NamedTuple):
    """Dictionary-encoded terms: occurrence ``i`` is ``terms[codes[i]]`` in text ``rows[i]``."""

    terms: pa.Array
    codes: np.ndarray
    rows: np.ndarray

    def per_text(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count each distinct (text, term) pair and return sorted rows, codes and counts."""
        pairs = np.sort(self.rows.astype(np.int64) << 32 | self.codes)
        starts = np.flatnonzero(np.diff(pairs, prepend=-1))
        return (
            pairs[starts] >> 32,
            pairs[starts] & 0xFFFFFFFF,
            np.diff(starts, append=len(pairs)),
        )


def _hash_terms(terms: pa.Array, seed: int) -> np.ndarray:
    """Compute a 64-bit hash of each string by mixing and summing its 8-byte chunks."""
    _, offsets, data = terms.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(terms) + 1, 4 * terms.offset)
    padded = np.append(np.frombuffer(data, np.uint8), np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    starts, remaining = offsets[:-1], np.diff(offsets)
    hashes = remaining.astype(np.uint64)
    active = np.arange(len(terms))
    while len(active):
        seed += 1
        chunk = uint64_view[starts] << (8 * np.clip(8 - remaining, 0, 8)).astype(
            np.uint8
        )
        for _ in range(2):
            chunk = (chunk ^ chunk >> 32) * np.uint64(0x9E3779B97F4A7C15 + 2 * seed)
        hashes[active] += chunk
        pending = np.flatnonzero(remaining > 8)
        active = active[pending]
        starts = starts[pending] + 8
        remaining = remaining[pending] - 8
    return hashes


class TermIndex:
    """Hash index over distinct terms. Matches are compared by value to rule out collisions."""

    def __init__(self, terms: pa.Array):
        self.terms = terms
        for self.seed in range(_HASH_SEEDS):
            self.by_hash = pd.Index(_hash_terms(terms, self.seed))
            if self.by_hash.is_unique:
                return
        raise ValueError("a vocabulary lists a term twice")

    @classmethod
    def of(cls, broadcast: Broadcast[pa.Table]) -> TermIndex:
        """Return the index of the ``term`` column, cached on the broadcast for each worker."""
        if not hasattr(broadcast, "term_index"):
            broadcast.term_index = cls(broadcast.value["term"].combine_chunks())
        return broadcast.term_index

    def places(self, terms: pa.Array) -> np.ndarray:
        """Return the position of each term in the index, or -1 if it is missing."""
        indices = self.by_hash.get_indexer(_hash_terms(terms, self.seed))
        found = np.flatnonzero(indices >= 0)
        is_collision = pc.not_equal(terms.take(found), self.terms.take(indices[found]))
        indices[found[is_collision.to_numpy(zero_copy_only=False)]] = -1
        return indices


def split_on_whitespace(texts: pa.Array, stripped_of: str = "") -> Occurrences:
    """Split on whitespace, trim ``stripped_of`` characters from each token and drop empty ones."""
    # With trailing whitespace, Arrow reads past the end of the text and may fail to split there.
    token_lists = pc.utf8_split_whitespace(pc.utf8_rtrim_whitespace(texts))
    tokens = pc.ascii_trim(token_lists.flatten(), stripped_of)
    non_empty = pc.not_equal(tokens, "")
    encoded = tokens.filter(non_empty).dictionary_encode()
    rows = token_lists.value_parent_indices()
    return Occurrences(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        rows.filter(non_empty).to_numpy(),
    )


def _lowercase_texts(texts: pa.Array) -> list[str]:
    return [
        text.lower() if text else "" for text in texts.to_numpy(zero_copy_only=False)
    ]


def _code_points(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of a text and their sorted distinct values."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    present = np.zeros(sys.maxunicode + 1, bool)
    present[code_points] = True
    return code_points, np.flatnonzero(present)


def _is_word_character(code_point: int) -> bool:
    return chr(code_point).isalnum() or chr(code_point) == "_"


def _word_character_mask(text: str) -> np.ndarray:
    """Return a mask of alphanumerics and underscores. ASCII text uses a byte lookup table."""
    if text.isascii():
        table = bytes(map(_is_word_character, range(256)))
        return np.frombuffer(text.encode().translate(table), bool)
    code_points, alphabet = _code_points(text)
    is_word = np.zeros(sys.maxunicode + 1, bool)
    is_word[alphabet] = list(map(_is_word_character, alphabet))
    return is_word[code_points]


def _tokenize_words(texts: list[str]) -> Occurrences:
    """Tokenize texts into runs of two or more alphanumerics or underscores."""
    joined = "\n".join(texts) + "\n"
    utf8 = np.frombuffer(joined.encode(), np.uint8)
    spans = np.flatnonzero(
        np.diff(_word_character_mask(joined), prepend=False)
    ).reshape(-1, 2)
    spans = spans.compress(spans[:, 1] - spans[:, 0] >= 2, axis=0)

    byte_spans = (
        spans if joined.isascii() else np.flatnonzero(utf8 & 0xC0 != 0x80)[spans]
    )
    offsets = np.append(byte_spans, len(utf8)).astype(np.int32)
    with_gaps = pa.StringArray.from_buffers(
        spans.size, pa.py_buffer(offsets), pa.py_buffer(utf8)
    )
    words = with_gaps.take(np.arange(0, spans.size, 2)).dictionary_encode()

    text_ends = np.cumsum([len(text) + 1 for text in texts])
    words_per_text = np.diff(np.searchsorted(spans[:, 0], text_ends), prepend=0)
    rows = np.repeat(np.arange(len(texts)), words_per_text)
    return Occurrences(
        words.dictionary, words.indices.to_numpy().astype(np.int64), rows
    )


def _tokenize_characters(texts: list[str]) -> Occurrences:
    code_points, alphabet = _code_points("".join(texts))
    lookup = np.zeros(sys.maxunicode + 1, np.int64)
    lookup[alphabet] = np.arange(len(alphabet))
    rows = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    return Occurrences(
        pa.array(map(chr, alphabet), pa.string()), lookup[code_points], rows
    )


def _factorize_keys(
    keys: np.ndarray, upper_bound: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted distinct keys and inverse indices. Keys must be below ``upper_bound``."""
    index_bits = len(keys).bit_length()
    if upper_bound <= 4 * len(keys):
        present = np.zeros(upper_bound, bool)
        present[keys] = True
        return np.flatnonzero(present), (np.cumsum(present) - 1)[keys]
    if upper_bound.bit_length() + index_bits > 63:
        return np.unique(keys, return_inverse=True)
    # Sorting keys bit-packed with their indices is several times faster than an argsort.
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    sorted_keys = packed >> index_bits
    is_new = np.diff(sorted_keys, prepend=-1) != 0
    codes = np.empty_like(keys)
    codes[packed & (1 << index_bits) - 1] = np.cumsum(is_new) - 1
    return sorted_keys[is_new], codes


def _build_ngrams(
    tokens: Occurrences,
    sep: str,
    shortest: int,
    longest: int,
    parts: TermIndex | None = None,
) -> Iterator[Occurrences]:
    """Yield the n-grams within each text, one length at a time, by extending the (n-1)-grams."""
    base = len(tokens.terms)
    terms = tokens.terms
    codes = tokens.codes
    ends = np.arange(len(tokens.codes))
    has_next = np.append(tokens.rows[1:] == tokens.rows[:-1], False)
    for length in range(1, longest + 1):
        if length > 1:
            can_extend = has_next[ends]
            ends = ends[can_extend] + 1
            keys, codes = _factorize_keys(
                codes[can_extend] * base + tokens.codes[ends], len(terms) * base
            )
            prefixes, suffixes = np.divmod(keys, max(base, 1))
            terms = pc.binary_join_element_wise(
                terms.take(prefixes), tokens.terms.take(suffixes), sep
            )
        if length == max(2, shortest - 1) and parts is not None:
            is_allowed = (parts.places(terms) >= 0)[codes]
            has_next[ends - 1] &= is_allowed
            codes, ends = codes[is_allowed], ends[is_allowed]
        if length >= shortest:
            yield Occurrences(terms, codes, tokens.rows[ends])


def _build_char_wb_ngrams(
    tokens: Occurrences, shortest: int, longest: int
) -> Iterator[Occurrences]:
    """Yield character n-grams of space-padded tokens. Tokens that are too short are kept whole."""
    characters = _tokenize_characters(
        [f" {token} " for token in _lowercase_texts(tokens.terms)]
    )
    token_lengths = np.bincount(characters.rows)
    for length, (terms, codes, token) in enumerate(
        _build_ngrams(characters, "", 1, longest), start=1
    ):
        keep_mask = (length >= shortest) | (token_lengths[token] == length)
        offsets = np.searchsorted(token[keep_mask], np.arange(len(tokens.terms) + 1))
        ngram_lists = pa.ListArray.from_arrays(offsets, codes[keep_mask]).take(
            tokens.codes
        )
        rows = np.repeat(tokens.rows, ngram_lists.value_lengths().to_numpy())
        yield Occurrences(terms, ngram_lists.flatten().to_numpy(), rows)


def extract_ngrams(
    texts: pa.Array,
    analyzer: str,
    shortest: int,
    longest: int,
    parts: TermIndex | None = None,
) -> Iterator[Occurrences]:
    """Extract n-grams from the lowercased texts, one length at a time. Nulls are treated as empty.

    ``parts`` is an optional allowlist of word n-grams of length ``max(2, shortest - 1)``. N-grams
    that contain any other n-gram of that length are pruned.
    """
    if analyzer == "word":
        return _build_ngrams(
            _tokenize_words(_lowercase_texts(texts)), " ", shortest, longest, parts
        )
    if analyzer == "char":
        normalized = [re.sub(r"\s{2,}", " ", text) for text in _lowercase_texts(texts)]
        return _build_ngrams(_tokenize_characters(normalized), "", shortest, longest)
    return _build_char_wb_ngrams(split_on_whitespace(texts), shortest, longest)


def compute_tfidf_vectors(
    texts: pa.Array, kind: tuple[str, int, int], vocabulary: TermIndex, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalized sublinear TF-IDF vectors as rows, vocabulary indices and weights."""
    terms, codes, rows = zip(*extract_ngrams(texts, *kind))
    lookup = vocabulary.places(pa.concat_arrays(terms))
    offsets = np.cumsum([0, *map(len, terms)])
    indices = np.concatenate(
        [lookup[offset:][group] for offset, group in zip(offsets, codes)]
    )
    in_vocab = Occurrences(
        vocabulary.terms, indices[indices >= 0], np.concatenate(rows)[indices >= 0]
    )
    rows, indices, counts = in_vocab.per_text()
    weights = (1 + np.log(counts)) * idf[indices]
    return rows, indices, weights / np.sqrt(np.bincount(rows, weights**2))[rows]


def iter_batch_slices(
    texts: pa.Array, kind: tuple[str, int, int] | None = None
) -> Iterator[slice]:
    """Split a batch at text boundaries into slices of a few megabytes to bound task memory.

    ``kind`` specifies the n-grams that will be held in memory at once. Character analyzers produce
    one n-gram of every length per byte, so they get smaller slices.
    """
    max_bytes = _BYTES_PER_SLICE // (2 * kind[2] if kind and kind[0] != "word" else 1)
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // max(max_bytes, 1), prepend=-1))
    return map(slice, starts, [*starts[1:], len(texts)])
