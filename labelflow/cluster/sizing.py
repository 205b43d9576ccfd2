"""DataFrame size estimation for choosing safe join and sort strategies."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import Any

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    count,
    lit,
    octet_length,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from labelflow.cluster.files import register_cleanup, scratch_path
from labelflow.functions.common import sum_or_zero

# Every Python worker holds its own copy of a broadcast table, so small executors may need a lower
# limit. The default is the smaller of BROADCAST_BYTES and a fraction of the driver's JVM heap.
BROADCAST_SETTING = "spark.labelflow.broadcastBytes"
BROADCAST_BYTES = 256 * 2**20

_HEAP_TO_BROADCAST_RATIO = 16
_BYTES_PER_ROW = 48
_BYTES_PER_VALUE = 8
_SINGLE_TASK_BYTES = 2**20


def _broadcast_limit(spark: SparkSession) -> int:
    if (limit := spark.conf.get(BROADCAST_SETTING, None)) is not None:
        return int(limit)
    heap_bytes = getattr(spark._jvm, "java.lang.Runtime").getRuntime().maxMemory()
    return min(BROADCAST_BYTES, heap_bytes // _HEAP_TO_BROADCAST_RATIO)


@dataclass(frozen=True)
class SizedFrame:
    """A DataFrame with upper bounds on its row count and in-memory size, plus optional metrics."""

    frame: DataFrame
    rows: int
    bytes: int
    figures: Mapping[str, Any] = field(default_factory=dict)

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is known to be within the broadcast size limit."""
        return self.bytes <= _broadcast_limit(self.frame.sparkSession)

    def broadcast(self, sorted_by: str | None = None) -> Broadcast[pa.Table]:
        """Broadcast the rows as an Arrow lookup table. They must fit within the broadcast limit."""
        if not self.fits_broadcast:
            raise ValueError(
                f"a table of up to {self.bytes} bytes is too large to broadcast"
            )
        table = self.frame.toArrow()
        table = table.sort_by(sorted_by) if sorted_by else table.combine_chunks()
        broadcast_table = self.frame.sparkSession.sparkContext.broadcast(table)
        register_cleanup(broadcast_table.unpersist)
        return broadcast_table

    @cached_property
    def shared(self) -> Broadcast[pa.Table]:
        """The cached :meth:`broadcast` result, shared by all uses of the table."""
        return self.broadcast()

    def derived(self, frame: DataFrame, fanout: int = 1) -> SizedFrame:
        """Propagate size bounds to a DataFrame with up to ``fanout`` similar rows per input row."""
        return replace(
            self, frame=frame, rows=self.rows * fanout, bytes=self.bytes * fanout
        )

    def in_one_partition(self) -> DataFrame:
        """Return the rows in one partition, keeping the upstream read parallel unless it is tiny."""
        is_tiny = self.bytes <= _SINGLE_TASK_BYTES
        return self.frame.coalesce(1) if is_tiny else self.frame.repartition(1)


def _value_bytes(value: Column, data_type: DataType) -> Column | None:
    """Estimate a value's variable-length size in bytes, or return None for fixed-width types."""
    if isinstance(data_type, (StringType, BinaryType)):
        return octet_length(value)
    if isinstance(data_type, ArrayType):
        slot_bytes = array_size(value) * _BYTES_PER_VALUE
        has_strings = isinstance(data_type.elementType, StringType)
        return (
            slot_bytes + octet_length(array_join(value, ""))
            if has_strings
            else slot_bytes
        )
    if isinstance(data_type, StructType):
        return octet_length(value.cast("string"))
    return None


def _size_aggregates(frame: DataFrame, metrics: Mapping[str, Column]) -> list[Column]:
    row_bytes = lit(_BYTES_PER_ROW + _BYTES_PER_VALUE * len(frame.columns)).cast("long")
    for index, column in enumerate(frame.schema):
        if (size := _value_bytes(frame[index], column.dataType)) is not None:
            row_bytes += zeroifnull(size)
    aggregates = {"rows": count(lit(1)), "bytes": sum_or_zero(row_bytes), **metrics}
    return [expr.alias(name) for name, expr in aggregates.items()]


def _to_sized_frame(frame: DataFrame, stats: dict[str, Any]) -> SizedFrame:
    return SizedFrame(frame, stats.pop("rows"), stats.pop("bytes"), stats)


def measure_size(frame: DataFrame, **metrics: Column) -> SizedFrame:
    """Compute the size and any extra metrics of a DataFrame that is cheap to re-read."""
    return _to_sized_frame(
        frame, frame.agg(*_size_aggregates(frame, metrics)).first().asDict()
    )


def store(frame: DataFrame, path: str, **metrics: Column) -> SizedFrame:
    """Write a DataFrame to Parquet, collecting its size and metrics in one pass, and read it back.

    Tiny tables are read back as one partition, so grouping or sorting them needs no shuffle.
    """
    observation = Observation()
    frame.observe(observation, *_size_aggregates(frame, metrics)).write.parquet(path)
    stored_df = frame.sparkSession.read.schema(frame.schema).parquet(path)
    stats = dict(observation.get)
    return _to_sized_frame(
        stored_df.coalesce(1) if stats["bytes"] <= _SINGLE_TASK_BYTES else stored_df,
        stats,
    )


def stage(frame: DataFrame, name: str, **metrics: Column) -> SizedFrame:
    """Materialize an intermediate result in the shared scratch directory.

    This truncates the lineage in a way that survives executor loss and allows column pruning in
    downstream steps.
    """
    return store(frame, scratch_path(frame.sparkSession, name), **metrics)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few splits to use every core. Larger scans are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
