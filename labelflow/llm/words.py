"""Vectorised word tokenisation and hashing for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from labelflow.llm import ragged

_NOT_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_WIDE_PUNCTUATION = r"[^\x00-\x7f\p{L}\p{M}\p{N}]"


@dataclass(frozen=True)
class Words:
    """Words stored as byte ranges in a single buffer of space-separated texts."""

    data: np.ndarray
    text_starts: np.ndarray
    edges: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Words:
        """Split texts on ASCII whitespace."""
        return cls.of_bytes(texts, _NOT_SPACE)

    @classmethod
    def folded(cls, texts: pa.Array) -> Words:
        """Lowercase texts and split them into runs of letters, combining marks and digits."""
        normalised = pc.replace_substring_regex(
            pc.utf8_lower(texts), _WIDE_PUNCTUATION, " "
        )
        return cls.of_bytes(normalised, _ALPHANUMERIC)

    @classmethod
    def of_bytes(cls, texts: pa.Array, byte_table: bytes) -> Words:
        """Split texts into runs of bytes that the lookup table ``byte_table`` maps to 1."""
        joined, offsets = ragged.flatten_bytes(
            pc.binary_join_element_wise("", texts, " ")
        )
        padded = joined.tobytes() + b" " * 8
        is_word_byte = np.frombuffer(padded.translate(byte_table), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        return cls(np.frombuffer(padded, np.uint8), offsets, boundaries)

    @property
    def starts(self) -> np.ndarray:
        """The byte offset of each word in the buffer."""
        return self.edges[0::2]

    @property
    def lengths(self) -> np.ndarray:
        """The length of each word in bytes."""
        return self.edges[1::2] - self.edges[0::2]

    @property
    def offsets(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.edges, self.text_starts, "right") // 2

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        if not len(self.edges):
            return pa.array([], pa.string())
        words_and_delimiters = ragged.to_binary_array(self.data, self.edges)
        return words_and_delimiters.take(np.arange(0, len(self.edges), 2)).view(
            pa.string()
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        starts, lengths = self.starts, self.lengths
        hashes = ragged.mix64(self._chunks(starts, lengths)) + lengths.astype(np.uint64)
        long_word_idx = np.flatnonzero(lengths > 8)
        if len(long_word_idx):
            n_extra_chunks = (lengths[long_word_idx] - 1) // 8
            word_idx = np.repeat(long_word_idx, n_extra_chunks)
            byte_offsets = 8 * ragged.concat_ranges(1, n_extra_chunks)
            chunks = self._chunks(
                starts[word_idx] + byte_offsets, lengths[word_idx] - byte_offsets
            )
            chunks = ragged.mix64(
                chunks + byte_offsets.astype(np.uint64) * ragged.GOLDEN_GAMMA
            )
            hashes[long_word_idx] += np.add.reduceat(
                chunks, ragged.lengths_to_offsets(n_extra_chunks)[:-1]
            )
        return hashes

    def _chunks(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read a uint64 at each start offset, shifting out any bytes beyond the given length."""
        excess_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
        return ragged.sliding_uint64_view(self.data)[starts] << excess_bits


def get_position_multipliers(positions: np.ndarray) -> np.ndarray:
    """Return an odd multiplier per position, used to hash a word sequence as a weighted sum."""
    return ragged.mix64(
        (positions + 1).astype(np.uint64) * ragged.GOLDEN_GAMMA
    ) | np.uint64(1)


def hash_windows(hashes: np.ndarray, mask: str) -> np.ndarray:
    """Hash the sliding window starting at each word, using only positions where ``mask`` is 1.

    Windows can cross text boundaries; the caller must filter those out.
    """
    sums = np.zeros(len(hashes), np.uint64)
    for position, multiplier in enumerate(
        get_position_multipliers(np.arange(min(len(mask), len(hashes))))
    ):
        if mask[position] == "1":
            sums[: len(hashes) - position] += hashes[position:] * multiplier
    return ragged.mix64(sums)


def hash_sequences(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return one hash for each range of words."""
    sums = np.zeros(len(starts), np.uint64)
    weighted_hashes = hashes[
        ragged.concat_ranges(starts, lengths)
    ] * get_position_multipliers(ragged.concat_ranges(0, lengths))
    np.add.at(sums, ragged.parent_indices(lengths), weighted_hashes)
    return ragged.mix64(sums)
