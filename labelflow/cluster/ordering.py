"""Ranks and running totals that avoid processing a large table or group in a single task."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    spark_partition_id,
    struct,
)

from labelflow.cluster.joins import join_null_safe
from labelflow.cluster.sizing import SizedFrame, stage

ROWS_PER_RANGE = 100_000

_MAX_RANGES = 20_000


def sort_table(table: SizedFrame, *order: Column | str) -> DataFrame:
    """Sort a table. Small tables use one partition to skip the range boundary sampling pass."""
    if table.rows <= ROWS_PER_RANGE:
        return table.in_one_partition().sortWithinPartitions(*order)
    return table.frame.orderBy(*order)


def with_running_totals(
    table: SizedFrame,
    order: Sequence[Column | str],
    values: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a per-group running total, including the current row, for each entry in ``values``.

    ``order`` must be a total ordering within each group. Large tables are range partitioned and
    summed per partition, then offset by the same group's totals from preceding partitions.
    """

    def build_running_sums(partition_col: Column) -> dict[str, Column]:
        window = Window.partitionBy(partition_col, *by).orderBy(*order)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return {
            name: F.sum(value).over(running_window) for name, value in values.items()
        }

    names = list(values)
    num_ranges = min(math.ceil(table.rows / ROWS_PER_RANGE), _MAX_RANGES)
    if num_ranges <= 1:
        return table.in_one_partition().withColumns(
            build_running_sums(spark_partition_id())
        )

    # Range boundaries are sampled, so materialize the rows to give both uses the same ranges.
    partitioned_df = table.frame.repartitionByRange(num_ranges, *by, *order)
    partitioned_df = stage(
        partitioned_df.withColumn("_range", spark_partition_id()), "ranges"
    ).frame
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_totals = struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in names)
    )
    # Only a range's first group can start in an earlier range, so each has at most one offset row.
    offsets_df = (
        partitioned_df.groupBy("_range", *by)
        .agg(*(F.sum(value).alias(name) for name, value in values.items()))
        .select("_range", *by, preceding_totals.alias("_carried"))
        .filter(col("_carried")[names[0]].isNotNull())
    )
    adjusted_totals = {
        name: col(name) + coalesce(col("_carried")[name], lit(0)) for name in names
    }
    partial_sums_df = partitioned_df.withColumns(build_running_sums(col("_range")))
    joined_df = join_null_safe(
        partial_sums_df, broadcast(offsets_df), ["_range", *by], "left"
    )
    return joined_df.withColumns(adjusted_totals).drop("_range", "_carried")


def with_rank(
    table: SizedFrame, order: Sequence[Column | str], name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group. ``order`` must be a total ordering."""
    return with_running_totals(table, order, {name: lit(1)}, by)


def with_total(table: SizedFrame, name: str, value: Column) -> DataFrame:
    """Add a column with the grand total of the integer expression ``value``."""
    if table.rows <= ROWS_PER_RANGE:
        total = F.sum(value).over(Window.partitionBy(spark_partition_id()))
        return table.in_one_partition().withColumn(name, total)
    total = table.frame.agg(F.sum(value)).first()[0]
    return table.frame.withColumn(name, lit(total).cast("long"))
