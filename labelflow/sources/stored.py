"""Versioned tables stored as numbered, immutable Parquet folders called parts.

Writes are idempotent: writing an existing part number is a no-op. A stream that uses its batch
number therefore stores each batch exactly once, and a job that reads the table at one part and
writes the next detects conflicts with concurrent writers.

Small parts are compacted: every 8th part merges the previous seven, every 64th the previous 63, and
so on. Each writer deletes its own superseded parts after a retention period.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from labelflow.cluster import files
from labelflow.cluster.session import create_small_df

# Parts of at least this size are large enough to keep separate, so compaction skips them.
FULL_PART_BYTES = 2**30
# Number of further writes for which a superseded part remains available to readers.
GRACE_WRITES = 64

_MERGE_FAN_IN = 8
_PREDECESSOR_MARKER = "_follows"


class AppendTable:
    """An append-only table containing the rows from all writes."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._own_parts: set[int] = set()

    def last_part(self) -> int:
        """Return the latest part number, or 0 if nothing has been written."""
        names = files.list_names(self.spark, self.path)
        return max((int(name) for name in names if name.isdigit()), default=0)

    def read(self, up_to: int | None = None) -> DataFrame:
        """Read the table as of a part (default: latest); valid for ``GRACE_WRITES`` more writes."""
        return self._rows_at(self.last_part() if up_to is None else up_to)

    def write(self, part: int, rows: DataFrame) -> bool:
        """Write rows as the given part (1-based). Return False if it was already written."""
        if part <= self.last_part():
            return False
        part_df, predecessor = self._content(part, rows.to(self.schema))

        def write_part(folder: str) -> None:
            part_df.write.parquet(folder)
            if predecessor != part - 1:
                files.write_bytes(
                    self.spark,
                    f"{folder}/{_PREDECESSOR_MARKER}",
                    str(predecessor).encode(),
                )

        if committed := files.publish_atomically(
            self.spark, self._folder(part), write_part
        ):
            self._own_parts.add(part)
            self._remove_superseded(part - GRACE_WRITES)
        return committed

    def update(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Transform the current rows into the next part, retrying on write conflicts."""
        while True:
            last_part = self.last_part()
            if self.write(last_part + 1, transform(self.read(last_part))):
                return

    def _folder(self, part: int) -> str:
        return f"{self.path}/{part:010d}"

    def _scan(self, parts: Sequence[int]) -> DataFrame:
        if not parts:
            return create_small_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self._folder, parts))

    def _parts_at(self, part: int) -> list[int]:
        """Return the parts that make up the table as of ``part``, newest first."""
        parts = []
        while part > 0:
            parts.append(part)
            marker_path = f"{self._folder(part)}/{_PREDECESSOR_MARKER}"
            is_compacted = files.exists(self.spark, marker_path)
            part = (
                int(files.read_bytes(self.spark, marker_path))
                if is_compacted
                else part - 1
            )
        return parts

    def _rows_at(self, part: int) -> DataFrame:
        return self._scan(self._parts_at(part))

    def _content(self, part: int, rows: DataFrame) -> tuple[DataFrame, int]:
        """Return a new part's rows, including any compacted into it, and its predecessor part."""
        prior_parts = (
            self._parts_at(part - 1) if _get_part_span(part) > 1 else [part - 1]
        )
        parts_to_compact = []
        while (
            prior_parts
            and prior_parts[0] > part - _get_part_span(part)
            and self._can_absorb(prior_parts[0])
        ):
            parts_to_compact.append(prior_parts.pop(0))
        part_df = (
            self._compact(rows.unionByName(self._scan(parts_to_compact)))
            if parts_to_compact
            else rows
        )
        return part_df, max(prior_parts, default=0)

    def _can_absorb(self, part: int) -> bool:
        return files.get_size_bytes(self.spark, self._folder(part)) < FULL_PART_BYTES

    def _compact(self, rows: DataFrame) -> DataFrame:
        return rows.hint("rebalance")

    def _remove_superseded(self, by: int) -> None:
        if by > 0 and _get_part_span(by) > 1:
            for part in {
                owned_part for owned_part in self._own_parts if owned_part < by
            } - set(self._parts_at(by)):
                files.remove_own(self.spark, self._folder(part))
                self._own_parts.remove(part)


class SnapshotTable(AppendTable):
    """A table where each part is a full snapshot. Reads return ``initial`` before any write."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        initial: DataFrame | None = None,
    ):
        super().__init__(spark, path, schema)
        self.initial = initial

    def _parts_at(self, part: int) -> list[int]:
        return [part] if part else []

    def _rows_at(self, part: int) -> DataFrame:
        return (
            self.initial
            if part == 0 and self.initial is not None
            else super()._rows_at(part)
        )

    def _content(self, part: int, rows: DataFrame) -> tuple[DataFrame, int]:
        return rows, part - 1


class UpsertTable(AppendTable):
    """A table with one row per key, where every write is an upsert.

    ``merge`` reduces rows to one per key and must be associative; each write must already have
    unique keys. Upsert cost scales with the rows written rather than the table size: parts are
    merged during compaction, regardless of size, and the few remaining parts are merged on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, schema)
        self.merge = merge

    def _parts_at(self, part: int) -> list[int]:
        return [part, *self._parts_at(part - _get_part_span(part))] if part else []

    def _rows_at(self, part: int) -> DataFrame:
        parts = self._parts_at(part)
        return self._compact(self._scan(parts)) if parts[1:] else self._scan(parts)

    def _can_absorb(self, part: int) -> bool:
        return True

    def _compact(self, rows: DataFrame) -> DataFrame:
        return self.merge(rows).to(self.schema)


def make_sum_merger(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function for :class:`UpsertTable` that sums all non-key columns."""

    def merge(rows: DataFrame) -> DataFrame:
        sum_exprs = [
            F.sum(name).alias(name) for name in rows.columns if name not in keys
        ]
        return rows.groupBy(*keys).agg(*sum_exprs)

    return merge


def _get_part_span(part: int) -> int:
    """Return how many writes a part can span: the largest power of the fan-in dividing ``part``."""
    return (
        1
        if part % _MERGE_FAN_IN
        else _MERGE_FAN_IN * _get_part_span(part // _MERGE_FAN_IN)
    )
