"""Detection and sampling of rows that fail row-level validation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, size, struct

from labelflow.cluster.joins import fetch_by_keys
from labelflow.cluster.session import create_small_df
from labelflow.cluster.sizing import stage
from labelflow.functions.common import matching_condition_names
from labelflow.operators.duplicates import with_duplicate_count
from labelflow.operators.profile import is_too_long, is_too_short
from labelflow.settings import ValidationRules

SAMPLE_ROWS = 2000


def _build_row_level_checks(rules: ValidationRules) -> dict[str, Column]:
    """Return the failure conditions that can be evaluated on each profiled row independently."""
    is_missing = col("digest").isNull()
    return {
        "missing_text": is_missing,
        "empty_text": ~is_missing & (col("token_count") == 0),
        "missing_label": col("label").isNull(),
        "too_short": is_too_short(rules),
        "too_long": is_too_long(rules),
    }


def bad_rows(
    rows: DataFrame,
    profiled_df: DataFrame,
    order: Sequence[str],
    rules: ValidationRules,
) -> DataFrame:
    """Return rows that fail any check, with their ``token_count`` and all failure ``reasons``.

    Checks run on ``profiled_df``, which needs no text column. Text is fetched only for bad rows.
    """
    reasons = matching_condition_names(
        {**_build_row_level_checks(rules), "duplicate_text": col("text_copies") > 1}
    )
    checked_df = with_duplicate_count(
        profiled_df, ["digest"], "text_copies"
    ).withColumn("reasons", reasons)
    invalid_df = checked_df.filter(size("reasons") > 0).select(
        *order, "token_count", "reasons"
    )
    return fetch_by_keys(
        rows.select(*order, "text", "label"), stage(invalid_df, "bad-rows"), order
    )


def get_first_bad_keys(
    profiled_df: DataFrame, order: Sequence[str], rules: ValidationRules
) -> DataFrame:
    """Return the ``order`` columns of the first ``SAMPLE_ROWS`` bad rows, sorted.

    A duplicate can only be in the sample if the first occurrence of its text is too. Only the first
    ``SAMPLE_ROWS`` duplicate groups are therefore needed, which is few enough to broadcast.
    """
    sort_key = struct(*order) if len(order) > 1 else col(order[0])
    first_duplicates_df = (
        profiled_df.groupBy("digest")
        .agg(F.min(sort_key).alias("first"), count("*").alias("copies"))
        .filter(col("copies") > 1)
        .orderBy("first")
        .limit(SAMPLE_ROWS)
    )
    is_invalid = reduce(
        or_, _build_row_level_checks(rules).values(), col("copies").isNotNull()
    )
    flagged_df = profiled_df.join(broadcast(first_duplicates_df), "digest", "left")
    return (
        flagged_df.filter(is_invalid).select(*order).orderBy(*order).limit(SAMPLE_ROWS)
    )


def get_first_bad_rows(
    rows: DataFrame,
    profiled_df: DataFrame,
    order: Sequence[str],
    rules: ValidationRules,
) -> DataFrame:
    """Return the first bad rows with all their columns and their ``position`` in the sample.

    Keys are selected from ``profiled_df``, which needs no text column. Rows are then fetched with
    a pushdown filter that lets the scan skip everything after the last key.
    """
    keys_df = get_first_bad_keys(profiled_df, order, rules)
    key_records = [
        {**key.asDict(), "position": position}
        for position, key in enumerate(keys_df.collect(), start=1)
    ]
    positions_df = create_small_df(
        rows.sparkSession, key_records, f"{keys_df.schema.toDDL()}, position int"
    )
    max_key = key_records[-1][order[0]] if key_records else None
    return rows.filter(col(order[0]) <= lit(max_key)).join(
        broadcast(positions_df), list(order)
    )
