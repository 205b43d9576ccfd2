"""Helpers for running Arrow and NumPy code on size-bounded slices in Spark tasks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from labelflow.llm import ragged

SLICE_BYTES = 2 * 2**20

T = TypeVar("T")
Columns = Sequence[pa.Array | np.ndarray | list]


class _SelfContainedPickle:
    """A wrapper that unpickles to its value, even where the value's class is not installed."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_value(spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast an object of bounded size. Workers cache it across the tasks of a job."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(value))


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string to an Arrow schema for building task output."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def build_table(columns: Columns, schema: pa.Schema) -> pa.Table:
    """Build an Arrow table from columns given in schema order."""
    return pa.Table.from_arrays(list(columns), schema=schema)


def get_column_array(table: pa.Table, name: str) -> pa.Array:
    """Return a table column as a single contiguous array."""
    return table[name].combine_chunks()


def iter_slices(
    batch: pa.RecordBatch | pa.Table, size_col: str, target_bytes: int = SLICE_BYTES
) -> Iterator:
    """Yield row slices of about ``target_bytes``, measured on the text or list column ``size_col``."""
    is_list = pa.types.is_list(batch[size_col].type)
    lengths = (
        pc.list_value_length(batch[size_col])
        if is_list
        else pc.binary_length(batch[size_col])
    )
    sizes = lengths.fill_null(0).to_numpy().astype(np.int64) * (4 if is_list else 1)
    return (
        batch[row_slice] for row_slice in ragged.slice_by_size(sizes + 16, target_bytes)
    )


def map_slices(
    df: DataFrame,
    size_col: str,
    func: Callable[[pa.RecordBatch], Columns],
    ddl: str,
    target_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to row slices sized by ``size_col``. Each call may return any number of rows."""
    schema = arrow_schema(ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch, size_col, target_bytes):
                yield from build_table(func(chunk), schema).to_batches()

    return df.mapInArrow(process_partition, ddl)


def derive_columns(
    df: DataFrame, source_col: str, func: Callable[[pa.Array], Columns], ddl: str
) -> DataFrame:
    """Replace ``source_col`` with the columns that ``func`` computes from its slices."""
    passthrough_df = df.drop(source_col)
    passthrough_cols = passthrough_df.columns
    schema = ", ".join(
        [*(f"{name} {dtype}" for name, dtype in passthrough_df.dtypes), ddl]
    )
    return map_slices(
        df,
        source_col,
        lambda chunk: [
            *chunk.select(passthrough_cols).columns,
            *func(chunk[source_col]),
        ],
        schema,
    )
