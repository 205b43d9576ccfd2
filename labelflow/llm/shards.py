"""Partition a corpus into small, evenly sized shards for multi-pass operators.

The texts are shuffled once, and every pass reuses that exchange. Data needed across shards is
shuffled separately as narrow rows keyed by shard id.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, shiftright

from labelflow.llm import corpus, ragged, tasks

SHARD_BYTES = 4 * 2**20
# Maximum shard fan-in per bucket. Above it, relays pre-aggregate each group of this many shards.
MAX_SENDERS = 2**15

_BYTES_PER_ROW = 32
_COUNT_BLOCK_SCHEMA = "bucket int, shard int, keys binary, counts binary"
_HALF_KEY_BITS = np.uint64(32)

FrequencyLookup = Callable[[np.ndarray], np.ndarray]


def assign_buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Map uniformly distributed 64-bit keys evenly to bucket ids in ``[0, buckets)``."""
    return ((keys >> _HALF_KEY_BITS) * np.uint64(buckets) >> _HALF_KEY_BITS).astype(
        np.int32
    )


def _count_unique_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(keys)
    runs = ragged.run_offsets(keys)
    return keys[runs[:-1]], np.diff(runs)


@dataclass(frozen=True)
class _ShuffleStage:
    """One shuffle of key-count blocks from each group of ``buckets`` senders to as many buckets.

    With a 32-bit ``key_type``, only the low half of each key is shuffled, and the bucket id stands
    in for the high half.
    """

    buckets: int
    key_type: type

    def send(
        self, sender_id: int, keys: np.ndarray, counts: np.ndarray
    ) -> tasks.Columns:
        """Pack sorted keys and their counts into one block per non-empty bucket."""
        bucket = (
            sender_id - sender_id % self.buckets + assign_buckets(keys, self.buckets)
        )
        runs = ragged.run_offsets(bucket)
        return (
            bucket[runs[:-1]],
            np.full(len(runs) - 1, sender_id),
            *self._pack(keys, counts, runs),
        )

    def add_up(self, blocks: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a bucket's sorted distinct keys, their total counts and the inverse indices."""
        keys, counts, _ = self._unpack(blocks)
        distinct, inverse = np.unique(keys, return_inverse=True)
        return distinct, np.bincount(inverse, counts), inverse

    def answer(
        self, blocks: pa.Table, get_frequency: FrequencyLookup | None = None
    ) -> tasks.Columns:
        """Build a response for each block with the totals of its keys that occur more than once."""
        keys, _, offsets = self._unpack(blocks)
        totals = (
            get_frequency(keys) if get_frequency else np.take(*self.add_up(blocks)[1:])
        )
        is_repeated = totals > 1
        packed = self._pack(
            keys[is_repeated],
            totals[is_repeated],
            ragged.lengths_to_offsets(is_repeated)[offsets],
        )
        return blocks["bucket"], blocks["shard"], *packed

    def frequency(self, answers: pa.Table) -> FrequencyLookup:
        """Build a frequency lookup from the responses to one sender. Missing keys default to 1."""
        keys, totals, offsets = self._unpack(answers)
        known_keys = self._name(
            np.repeat(answers["bucket"].to_numpy(), np.diff(offsets)), keys
        )
        order = np.argsort(known_keys)
        known_keys, totals = np.append(known_keys[order], ~np.uint64(0)), np.append(
            totals[order], 1
        )

        def get_frequency(keys: np.ndarray) -> np.ndarray:
            query_keys = self._name(assign_buckets(keys, self.buckets), keys)
            idx = np.searchsorted(known_keys, query_keys)
            return np.where(known_keys[idx] == query_keys, totals[idx], 1)

        return get_frequency

    def _name(self, buckets: np.ndarray, keys: np.ndarray) -> np.ndarray:
        is_full_width = self.key_type is np.uint64
        return (
            keys
            if is_full_width
            else buckets.astype(np.uint64) << _HALF_KEY_BITS | keys.astype(np.uint32)
        )

    def _pack(
        self, keys: np.ndarray, counts: np.ndarray, offsets: np.ndarray
    ) -> list[pa.Array]:
        counts = np.minimum(counts, np.iinfo(np.uint32).max).astype(np.uint32)
        return [
            ragged.to_binary_array(values, offsets)
            for values in (keys.astype(self.key_type), counts)
        ]

    def _unpack(self, blocks: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys, _ = ragged.flatten_bytes(tasks.get_column_array(blocks, "keys"))
        counts, offsets = ragged.flatten_bytes(tasks.get_column_array(blocks, "counts"))
        return keys.view(self.key_type), counts.view(np.uint32), offsets // 4


def _sort_docs(docs: pa.Table) -> pa.Table:
    return docs.sort_by(
        [(name, "ascending") for name in ("doc_id", "row_hash", "text")]
    )


def _map_cogroups(
    left: GroupedData, right: GroupedData, func: Callable, ddl: str
) -> DataFrame:
    schema = tasks.arrow_schema(ddl)
    return left.cogroup(right).applyInArrow(
        lambda left_table, right_table: tasks.build_table(
            func(left_table, right_table), schema
        ),
        ddl,
    )


@dataclass(frozen=True)
class Shards:
    """A sharded corpus with columns ``shard``, ``row_hash``, ``doc_id`` and ``text``.

    Shards are consecutive ranges of ``row_hash``, and a task receives its shard sorted by id and
    hash. Ordering rows by id, shard and position is therefore independent of the shard count.
    """

    frame: DataFrame
    count: int

    @classmethod
    def of(cls, docs: DataFrame) -> Shards:
        """Partition documents into shards of about ``SHARD_BYTES``, or smaller for full parallelism."""
        total_bytes = (
            docs.agg(F.sum(octet_length(corpus.text()) + _BYTES_PER_ROW)).first()[0]
            or 0
        )
        n_shards = max(
            math.ceil(total_bytes / SHARD_BYTES),
            corpus.shuffle_partitions(docs.sparkSession),
        )
        shard = shiftright((shiftright("row_hash", 32) + 2**31) * n_shards, 32).cast(
            "int"
        )
        rows = docs.select(corpus.row_hash(), corpus.doc_id(), corpus.text())
        return cls(rows.withColumn("shard", shard), n_shards)

    @property
    def relay_width(self) -> int | None:
        """The number of shards per relay group, or None if the corpus is too small to need relays."""
        return MAX_SENDERS if self.count > MAX_SENDERS else None

    def grouped(self, rows: DataFrame, id_col: str) -> GroupedData:
        """Group rows by a shard or bucket id column, distributing groups evenly across tasks."""
        return rows.repartitionById(
            min(self.count, corpus.MAX_PARTITIONS), id_col
        ).groupBy(id_col)

    def map_groups(
        self,
        rows: DataFrame,
        id_col: str,
        func: Callable[[pa.Table], tasks.Columns],
        ddl: str,
    ) -> DataFrame:
        """Group rows by the shard or bucket id in ``id_col`` and apply ``func`` to each group."""
        schema = tasks.arrow_schema(ddl)
        return self.grouped(rows, id_col).applyInArrow(
            lambda table: tasks.build_table(func(table), schema), ddl
        )

    def map_with(
        self,
        other: DataFrame,
        func: Callable[[pa.Table, pa.Table], tasks.Columns],
        ddl: str,
    ) -> DataFrame:
        """Cogroup the documents with ``other`` on ``shard`` and apply ``func`` to each cogroup."""
        sides = self.grouped(self.frame, "shard"), self.grouped(other, "shard")
        return _map_cogroups(
            *sides, lambda docs, rows: func(_sort_docs(docs), rows), ddl
        )

    def map_with_frequencies(
        self,
        extract_keys: Callable[[pa.Array], np.ndarray],
        func: Callable[[pa.Table, FrequencyLookup], tasks.Columns],
        ddl: str,
    ) -> DataFrame:
        """Count the 64-bit keys of all texts, then apply ``func`` to each shard with the counts.

        Shards and relays emit each distinct key once, which avoids skew from hot keys. Keys are
        truncated for the shuffle, so rare collisions can overestimate a frequency. Frequencies are
        never underestimated and are consistent across shards.
        """
        width = self.relay_width
        final_stage = _ShuffleStage(
            math.ceil(self.count / width) * width if width else self.count, np.uint32
        )
        first_stage = _ShuffleStage(width, np.uint64) if width else final_stage

        def count_keys(docs: pa.Table) -> tasks.Columns:
            keys = extract_keys(tasks.get_column_array(docs, "text"))
            return first_stage.send(docs["shard"][0].as_py(), *_count_unique_keys(keys))

        def combine_counts(blocks: pa.Table) -> tasks.Columns:
            return final_stage.send(
                blocks["bucket"][0].as_py(), *first_stage.add_up(blocks)[:2]
            )

        def distribute_totals(blocks: pa.Table, totals: pa.Table) -> tasks.Columns:
            return first_stage.answer(blocks, final_stage.frequency(totals))

        shard_counts = self.map_groups(
            self.frame, "shard", count_keys, _COUNT_BLOCK_SCHEMA
        )
        combined = (
            self.map_groups(shard_counts, "bucket", combine_counts, _COUNT_BLOCK_SCHEMA)
            if width
            else shard_counts
        )
        answers = self.map_groups(
            combined, "bucket", final_stage.answer, _COUNT_BLOCK_SCHEMA
        )
        if width:
            relay_groups = self.grouped(shard_counts, "bucket"), self.grouped(
                answers, "shard"
            )
            answers = _map_cogroups(
                *relay_groups, distribute_totals, _COUNT_BLOCK_SCHEMA
            )
        return self.map_with(
            answers, lambda docs, totals: func(docs, first_stage.frequency(totals)), ddl
        )
