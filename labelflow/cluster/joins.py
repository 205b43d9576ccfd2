"""Join strategies that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from labelflow.cluster.sizing import SizedFrame, stage
from labelflow.functions.common import sum_or_zero

MIN_HOT_GROUP_ROWS = 100_000

_LOOKUP_SALTS = 32
_HOT_GROUP_SALTS = 1024
_MAX_HOT_GROUPS = 10_000
_FILTER_WORDS = 2**21


def _deterministic_salt(rows: DataFrame, num_salts: int) -> Column:
    """Derive a salt from the row's values, so task retries send it to the same partition."""
    return pmod(F.hash(*rows.columns), lit(num_salts))


def join_lookup(
    rows: DataFrame, lookup: SizedFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to a much smaller lookup table (labels, lexicon, vocabulary, etc.).

    The lookup table is broadcast if it fits. Otherwise it is replicated for a salted join, which
    spreads each hot key across many tasks that adaptive query execution can split further.
    """
    if lookup.fits_broadcast:
        return rows.join(broadcast(lookup.frame), list(on), how)
    salts = explode(sequence(lit(0), lit(_LOOKUP_SALTS - 1)))
    salted_df = rows.withColumn("_salt", _deterministic_salt(rows, _LOOKUP_SALTS))
    return salted_df.join(
        lookup.frame.withColumn("_salt", salts), [*on, "_salt"], how
    ).drop("_salt")


def join_unique(
    rows: DataFrame, lookup: SizedFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on unique or nearly unique keys, broadcasting ``lookup`` to avoid a shuffle if it fits."""
    can_broadcast = lookup.fits_broadcast
    return rows.join(
        broadcast(lookup.frame) if can_broadcast else lookup.frame, list(on), how
    )


def fetch_by_keys(rows: DataFrame, lookup: SizedFrame, on: Sequence[str]) -> DataFrame:
    """Inner join a wide DataFrame to a narrow lookup table on unique keys.

    If the lookup table is too large to broadcast, a fixed-size Bloom filter of its keys is
    broadcast instead to drop most unmatched rows before the shuffle.
    """
    if lookup.fits_broadcast:
        return join_unique(rows, lookup, on)
    key_hash = xxhash64(*on)
    word_index = pmod(shiftright(key_hash, 6), lit(_FILTER_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, lit(64)).cast("int")
    )
    bloom_df = lookup.frame.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bit_mask) != 0
    )
    return rows.join(broadcast(bloom_df), might_contain, "left_semi").join(
        lookup.frame, list(on)
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the left side's join key columns."""
    right_keys = {key: f"_right_{key}" for key in on}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def join_groups(
    rows: DataFrame, groups_df: DataFrame, on: Sequence[str], size: str
) -> DataFrame:
    """Left join group-level columns onto each row, with nulls for groups not in ``groups_df``.

    ``groups_df`` may have nearly as many rows as ``rows``; ``size`` names its row count column. If
    it is too large to broadcast, only hot keys are salted. A hot key must account for a minimum
    fraction of the rows, which bounds the number of hot keys to broadcast.
    """
    staged = stage(groups_df, "groups", members=sum_or_zero(size))
    if staged.fits_broadcast:
        return join_null_safe(rows, broadcast(staged.frame), on, "left")

    is_hot = col(size) >= max(
        MIN_HOT_GROUP_ROWS, staged.figures["members"] / _MAX_HOT_GROUPS
    )
    hot_keys_df = staged.frame.filter(is_hot).select(*on, lit(True).alias("_hot"))
    salt = when(col("_hot"), _deterministic_salt(rows, _HOT_GROUP_SALTS)).otherwise(0)
    salted_df = join_null_safe(rows, broadcast(hot_keys_df), on, "left").withColumn(
        "_salt", salt
    )
    max_salt = when(is_hot, _HOT_GROUP_SALTS - 1).otherwise(0)
    replicated_df = staged.frame.withColumn(
        "_salt", explode(sequence(lit(0), max_salt))
    )
    return join_null_safe(salted_df, replicated_df, [*on, "_salt"], "left").drop(
        "_hot", "_salt"
    )
