"""Byte-level BPE encoding and decoding using a table of merge ranks.

Texts are pre-tokenized with a regex, and each distinct piece in a slice is encoded once. Pieces are
bucketed by length into padded matrices, where each step merges the leftmost lowest-rank pair in
every row.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Mapping
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from labelflow.llm import corpus, ragged, tasks

# Pre-tokenization pattern for the public GPT-2-style vocabularies of about 50,000 tokens.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_RANKS = 2**21

_DECODED_SCHEMA = "ids array<int>, decoded binary"
_NO_RANK = np.iinfo(np.int32).max
_BUCKET_WIDTHS = (0, 4, 8, 12, 16, 24, 32, 64, 128, 256, 512)


class PairTable:
    """A linear-probing hash table that maps a pair of token ids to its merge rank."""

    def __init__(self, left_ids: np.ndarray, right_ids: np.ndarray, ranks: np.ndarray):
        self.bits = max(len(ranks), 1).bit_length() + 2
        self.keys = np.full(2**self.bits, -1, np.int64)
        self.ranks = np.full(2**self.bits, _NO_RANK, np.int32)
        keys, slots = self._locate(left_ids, right_ids)
        while len(keys):
            is_free = self.keys[slots] == -1
            self.keys[slots[is_free]] = keys[is_free]
            inserted = self.keys[slots] == keys
            self.ranks[slots[inserted]] = ranks[inserted]
            keys = keys[~inserted]
            ranks = ranks[~inserted]
            slots = (slots[~inserted] + 1) % len(self.keys)

    def _locate(
        self, left_ids: np.ndarray, right_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = (left_ids.astype(np.int64) << 32 | right_ids).ravel()
        slots = (keys.view(np.uint64) * ragged.GOLDEN_GAMMA) >> np.uint64(
            64 - self.bits
        )
        return keys, slots.view(np.int64)

    def get(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or ``_NO_RANK`` for pairs that do not merge."""
        keys, slots = self._locate(left_ids, right_ids)
        stored_keys = self.keys[slots]
        probing = np.flatnonzero((stored_keys != keys) & (stored_keys != -1))
        while len(probing):
            slots[probing] = (slots[probing] + 1) % len(self.keys)
            stored_keys = self.keys[slots[probing]]
            probing = probing[(stored_keys != keys[probing]) & (stored_keys != -1)]
        return self.ranks[slots].reshape(left_ids.shape)


class ByteBpe:
    """A byte-level BPE tokenizer where a token's rank is its id. Every byte must be a token.

    Ranks must be below ``MAX_RANKS``, which bounds the broadcast size.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if max(ranks.values()) >= MAX_RANKS:
            raise ValueError(f"a vocabulary's ranks must lie below {MAX_RANKS}")
        self.ranks = dict(ranks)
        self.pattern = pattern
        by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.binary()
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = [
            (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        self.pairs = PairTable(*np.array(merges, np.int32).reshape(-1, 3).T)

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Load a local vocabulary file with one base64-encoded token and its rank per line."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        pretokenize = regex.compile(self.pattern).findall
        piece_lists = [pretokenize(text) for text in texts.to_pylist()]
        pieces = pa.array(
            list(chain.from_iterable(piece_lists)), pa.string()
        ).dictionary_encode()
        encoded_pieces = self._encode_pieces(pieces.dictionary.view(pa.binary()))
        ids, offsets = ragged.flatten_values(encoded_pieces.take(pieces.indices))
        return ragged.to_list_array(
            ids, offsets[ragged.lengths_to_offsets([len(row) for row in piece_lists])]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids, offsets = ragged.flatten_values(id_lists)
        tokens = self.tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.tokens)))
        )
        if tokens.null_count:
            raise ValueError("a token id is not in the vocabulary")
        data, token_offsets = ragged.flatten_bytes(tokens)
        return ragged.to_binary_array(data, token_offsets[offsets])

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces in a buffer with one slot per byte, left-aligning each piece's ids."""
        data, offsets = ragged.flatten_bytes(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        buffer = np.full(len(data), _NO_RANK, np.int32)
        buffer[starts] = pc.index_in(pieces, self.tokens).fill_null(_NO_RANK).to_numpy()
        needs_merge = buffer[starts] == _NO_RANK

        for prev_width, width in pairwise(_BUCKET_WIDTHS):
            rows = np.flatnonzero(
                needs_merge & (lengths > prev_width) & (lengths <= width)
            )
            positions = ragged.concat_ranges(starts[rows], lengths[rows])
            is_used = np.arange(width + 1) < lengths[rows, None]
            matrix = np.full(is_used.shape, _NO_RANK, np.int32)
            matrix[is_used] = self.byte_ids[data[positions]]
            buffer[positions] = self._merge_rows(matrix)[is_used]
        for row in np.flatnonzero(needs_merge & (lengths > _BUCKET_WIDTHS[-1])):
            ids = self._merge_long(pieces[row].as_py())
            buffer[starts[row] : starts[row] + len(ids)] = ids
        is_token = buffer != _NO_RANK
        return ragged.to_list_array(
            buffer[is_token], ragged.lengths_to_offsets(is_token)[offsets]
        )

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Apply merges to every row until none remain. The last column holds only padding."""
        merged = np.full_like(ids, _NO_RANK)
        ranks = self.pairs.get(ids, np.roll(ids, -1, axis=1))
        rows = np.arange(len(ids))
        while len(rows):
            pos = ranks.argmin(axis=1)
            min_rank = ranks[np.arange(len(rows)), pos]
            can_merge = min_rank != _NO_RANK
            merged[rows[~can_merge], : ids.shape[1]] = ids[~can_merge]
            rows, ids, ranks, pos, min_rank = (
                v[can_merge] for v in (rows, ids, ranks, pos, min_rank)
            )

            shift_mask = np.arange(ids.shape[1] - 1) > pos[:, None]
            ids = np.where(shift_mask, ids[:, 1:], ids[:, :-1])
            ranks = np.where(shift_mask, ranks[:, 1:], ranks[:, :-1])
            row_indices = np.arange(len(rows))
            ids[row_indices, pos] = min_rank
            ranks[row_indices, pos] = self.pairs.get(
                min_rank, ids[row_indices, pos + 1]
            )
            ranks[row_indices, pos - 1] = self.pairs.get(
                ids[row_indices, pos - 1], min_rank
            )
        return merged

    def _merge_long(self, piece: bytes) -> list[int]:
        """Merge a long piece using a heap, since the matrix method would take quadratic time."""
        ends = list(range(1, len(piece) + 1))
        prev_starts = list(range(-1, len(piece)))
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(start: int) -> None:
            if start >= 0 and (middle := ends[start]) < len(piece):
                if (rank := self.ranks.get(piece[start : ends[middle]])) is not None:
                    heapq.heappush(heap, (rank, start, middle, ends[middle]))

        for start in range(len(piece)):
            push_candidate(start)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] == middle and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                push_candidate(start)
                push_candidate(prev_starts[start])
        return [self.ranks[piece[start:end]] for start, end in enumerate(ends) if end]


def encode(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Return each document's ``doc_id`` and token ``ids``, in one pass without a shuffle.

    There are no special tokens. Null or empty text produces an empty list. Rows are independent, so
    null and duplicate document ids pass through.
    """
    broadcast = tasks.broadcast_value(docs.sparkSession, tokenizer)
    return tasks.derive_columns(
        corpus.select_doc_texts(docs),
        "text",
        lambda texts: [broadcast.value.encode(texts)],
        "ids array<int>",
    )


def decode(encoded_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Decode token ids to bytes, returning ``doc_id``, ``ids`` and ``decoded``.

    A null list decodes to empty bytes. An out-of-vocabulary id fails the job.
    """
    broadcast = tasks.broadcast_value(encoded_df.sparkSession, tokenizer)
    ids_df = encoded_df.select("doc_id", "ids")
    return tasks.derive_columns(
        ids_df, "ids", lambda ids: [ids, broadcast.value.decode(ids)], _DECODED_SCHEMA
    )


def round_trip(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one pass, without leaving the worker in between."""
    broadcast = tasks.broadcast_value(docs.sparkSession, tokenizer)

    def encode_and_decode(texts: pa.Array) -> tasks.Columns:
        ids = broadcast.value.encode(texts)
        return ids, broadcast.value.decode(ids)

    return tasks.derive_columns(
        corpus.select_doc_texts(docs), "text", encode_and_decode, _DECODED_SCHEMA
    )
