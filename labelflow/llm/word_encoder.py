"""Text encoding with the ``tokenizers`` library, caching token ids for each distinct word."""

from __future__ import annotations

from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from labelflow.llm import ragged
from labelflow.llm.words import Words

MAX_TOKENIZER_BYTES = 64 * 2**20
MAX_CACHE_BYTES = 64 * 2**20

_PROBE_TEXT = "One two\tTHREE\n\n4 5 , . it 's\r\n\u0301e\v\u5b57\fend-  "
_SEPARATOR = "\x01"
_WORDS_PER_CALL = 256


class WordEncoder:
    """A tokenizer wrapper that encodes without adding special tokens, truncating or padding.

    If the tokenizer discards whitespace, texts are encoded word by word and the token ids are
    cached, up to ``MAX_CACHE_BYTES`` per worker. Otherwise each text is encoded whole.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer = tokenizer
        self.highest_id = max(tokenizer.get_vocab().values())
        per_word_ids = list(chain.from_iterable(map(self._ids, _PROBE_TEXT.split())))
        self.drops_white_space = self._ids(_PROBE_TEXT) == per_word_ids
        self.known_words = pa.array([], pa.string())
        self.known_ids = pa.array([], pa.list_(pa.int32()))

    @classmethod
    def from_file(cls, path: str) -> WordEncoder:
        """Load a tokenizer, rejecting files too large to send to every executor."""
        if Path(path).stat().st_size > MAX_TOKENIZER_BYTES:
            raise ValueError(f"{path} is larger than {MAX_TOKENIZER_BYTES} bytes")
        return cls(Tokenizer.from_file(path))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        if not self.drops_white_space:
            return ragged.flatten_values(self._one_by_one(texts.to_pylist()))
        words = Words.between_spaces(texts)
        encoded = words.strings().dictionary_encode()
        ids, offsets = ragged.flatten_values(self._recall(encoded.dictionary))
        word_idx = encoded.indices.to_numpy()
        lengths = np.diff(offsets)[word_idx]
        return (
            ids[ragged.concat_ranges(offsets[word_idx], lengths)],
            ragged.lengths_to_offsets(lengths)[words.offsets],
        )

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _one_by_one(self, texts: list[str]) -> pa.Array:
        return pa.array(map(self._ids, texts), self.known_ids.type)

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct words, encoding only the cache misses."""
        input_positions = pc.index_in(self.known_words, words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(input_positions >= 0)
        is_miss = np.ones(len(words), bool)
        is_miss[input_positions[cache_hits]] = False
        new_words = words.filter(is_miss)
        new_ids = list(
            map(self._together, batched(new_words.to_pylist(), _WORDS_PER_CALL))
        )
        ids = pa.concat_arrays([self.known_ids.take(cache_hits), *new_ids])
        if self.known_words.nbytes + self.known_ids.nbytes < MAX_CACHE_BYTES:
            self.known_words = pa.concat_arrays([self.known_words, new_words])
            self.known_ids = pa.concat_arrays([self.known_ids, *new_ids])
        return ids.take(
            np.argsort(
                np.concatenate([input_positions[cache_hits], np.flatnonzero(is_miss)])
            )
        )

    def _together(self, words: tuple[str, ...]) -> pa.Array:
        """Encode words in a single call (about twice as fast) and split on the separator token."""
        separator_ids = self._ids(_SEPARATOR)
        if len(separator_ids) == 1:
            ids = np.array(
                self._ids(f" {_SEPARATOR} ".join(["", *words, ""])), np.int32
            )
            boundaries = np.flatnonzero(ids == separator_ids[0])
            if len(boundaries) == len(words) + 1:
                return ragged.to_list_array(
                    np.delete(ids, boundaries), boundaries - np.arange(len(boundaries))
                )
        return self._one_by_one(list(words))
