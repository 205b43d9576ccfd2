"""Stratified train, validation and test splits.

Rows are ordered within each class by a hash of the text and the seed, so splits are deterministic
regardless of how the rows are numbered, stored or partitioned.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_list,
    concat,
    conv,
    desc,
    lit,
    md5,
    posexplode,
    row_number,
    sort_array,
    struct,
    substring,
    try_divide,
    when,
)

from labelflow.cluster.joins import join_lookup
from labelflow.cluster.ordering import with_rank, with_total
from labelflow.cluster.sizing import SizedFrame
from labelflow.errors import SplitError
from labelflow.settings import SplitSettings

SPLITS = ("train", "val", "test")

_SHARE_HEX_DIGITS = 13
_SAMPLE_MARGIN = 100


@dataclass(frozen=True)
class SplitSizes:
    """The number of rows in each split."""

    train_rows: int
    val_rows: int
    test_rows: int

    @classmethod
    def of(cls, num_rows: int, settings: SplitSettings) -> SplitSizes:
        """Allocate the test fraction, then the validation fraction of the rest, rounding up."""
        test_rows = math.ceil(num_rows * Fraction(str(settings.test_size)))
        val_rows = math.ceil((num_rows - test_rows) * Fraction(str(settings.val_size)))
        return cls(num_rows - test_rows - val_rows, val_rows, test_rows)

    @property
    def fit_rows(self) -> int:
        """The number of rows used to fit a model: train plus validation."""
        return self.train_rows + self.val_rows

    @property
    def all_rows(self) -> int:
        """The total number of rows across all three splits."""
        return self.fit_rows + self.test_rows

    def require_room_for(self, num_classes: int) -> None:
        """Raise :class:`SplitError` if any split is too small to hold one row per class."""
        for name, size in asdict(self).items():
            if size < num_classes:
                raise SplitError(
                    f"cannot stratify {self.all_rows} rows: {name} would be {size}, "
                    f"fewer than the {num_classes} labels"
                )


def _apportion(
    classes: SizedFrame,
    size_col: str,
    total_rows: int,
    target_rows: int,
    output_col: str,
) -> SizedFrame:
    """Allocate ``target_rows`` to classes by largest remainder; ties go to the lower label id."""
    product = col(size_col).cast("decimal(18, 0)") * lit(target_rows).cast(
        "decimal(18, 0)"
    )
    divisor = lit(max(total_rows, 1))
    quota_cols = {
        output_col: call_function("div", product, divisor),
        "remainder": product % divisor,
    }
    base_quotas = classes.derived(classes.frame.withColumns(quota_cols))
    quotas_with_total = classes.derived(
        with_total(base_quotas, "given", col(output_col))
    )
    ranked_df = with_rank(quotas_with_total, [desc("remainder"), "label_id"], "turn")
    extra_row = (col("turn") <= target_rows - col("given")).cast("long")
    allocated_df = ranked_df.withColumn(output_col, col(output_col) + extra_row)
    return classes.derived(allocated_df.drop("remainder", "given", "turn"))


def compute_class_quotas(classes: SizedFrame, sizes: SplitSizes) -> SizedFrame:
    """Compute the row quota per class and split, preserving class proportions in every split."""
    fit_quotas = _apportion(
        classes, "row_count", sizes.all_rows, sizes.fit_rows, "fit_rows"
    )
    train_quotas = _apportion(
        fit_quotas, "fit_rows", sizes.fit_rows, sizes.train_rows, "train_rows"
    )
    quotas_df = train_quotas.frame.select(
        "label_id",
        "label",
        "train_rows",
        (col("fit_rows") - col("train_rows")).alias("val_rows"),
        (col("row_count") - col("fit_rows")).alias("test_rows"),
    )
    return classes.derived(quotas_df)


def _sampling_key(seed: int) -> Column:
    return md5(concat(lit(f"{seed}:"), col("text_hash")))


def _find_split_cutoffs(
    sampling_keys_df: DataFrame, quotas: SizedFrame, num_rows: int
) -> SizedFrame:
    """Find each class's highest sampling key for train, and for train plus validation.

    Sorting a whole class would put it in a single task. Instead, keys are counted in buckets (at
    least the cube root of ``num_rows``), and only the two containing a split boundary are sorted.
    """
    prefix_length = max(1, math.ceil(num_rows.bit_length() / 12))
    bucketed_df = sampling_keys_df.withColumn(
        "bucket", substring("draw", 1, prefix_length)
    )
    bucket_counts_df = bucketed_df.groupBy("label_id", "bucket").count()
    cumulative_count = F.sum("count").over(
        Window.partitionBy("label_id").orderBy("bucket")
    )
    split_ends = array(col("train_rows"), col("train_rows") + col("val_rows"))
    boundaries_df = quotas.frame.select(
        "label_id", posexplode(split_ends).alias("cut", "end")
    )
    boundary_buckets_df = (
        join_lookup(
            bucket_counts_df.withColumn("through", cumulative_count),
            quotas.derived(boundaries_df, 2),
            ["label_id"],
        )
        .withColumn("place", col("end") - col("through") + col("count"))
        .filter(col("place").between(1, col("count")))
        .select("label_id", "bucket", "cut", "place")
    )
    rank = row_number().over(Window.partitionBy("label_id", "cut").orderBy("draw"))
    cutoffs_df = (
        join_lookup(
            bucketed_df, quotas.derived(boundary_buckets_df, 2), ["label_id", "bucket"]
        )
        .repartition("label_id")
        .withColumn("rank", rank)
        .filter(col("rank") == col("place"))
        .groupBy("label_id")
        .agg(
            F.max(when(col("cut") == 0, col("draw"))).alias("last_train"),
            F.max("draw").alias("last_val"),
        )
    )
    return quotas.derived(cutoffs_df, 2)


def assign_splits(
    df: DataFrame, quotas: SizedFrame, sizes: SplitSizes, seed: int
) -> DataFrame:
    """Add ``split`` to prepared rows, meeting every quota exactly, without shuffling the texts."""
    keyed_df = df.withColumn("draw", _sampling_key(seed))
    cutoffs = _find_split_cutoffs(
        keyed_df.select("label_id", "draw"), quotas, sizes.all_rows
    )
    split = (
        when(col("draw") <= col("last_train"), "train")
        .when(col("draw") <= col("last_val"), "val")
        .otherwise("test")
    )
    joined_df = join_lookup(keyed_df, cutoffs, ["label_id"], "left")
    return joined_df.select(*df.columns, split.alias("split"))


def _key_to_fraction(sampling_key: Column) -> Column:
    """Convert a hexadecimal sampling key to a number in [0, 1)."""
    prefix_value = conv(substring(sampling_key, 1, _SHARE_HEX_DIGITS), 16, 10)
    return prefix_value.cast("long") / 16**_SHARE_HEX_DIGITS


def sample_train_rows(
    row: Column, sample_size: int, sizes: SplitSizes, seed: int
) -> Column:
    """Build an aggregate that randomly samples train rows by taking the lowest sampling keys.

    Keys are uniform, so the sample falls below a threshold that only a few times as many rows do.
    Collecting just those rows makes the aggregate cheap enough to observe during the write.
    """
    sampling_key = _sampling_key(seed)
    threshold = (4 * sample_size + _SAMPLE_MARGIN) / max(sizes.train_rows, 1)
    is_candidate = (col("split") == "train") & (
        _key_to_fraction(sampling_key) < threshold
    )
    candidates = sort_array(
        collect_list(when(is_candidate, struct(sampling_key, row.alias("row"))))
    )
    return F.slice(candidates["row"], 1, sample_size)


def assign_stable_splits(df: DataFrame, settings: SplitSettings) -> DataFrame:
    """Add a ``split`` that depends only on the text and the seed.

    Class proportions are subject to sampling noise, but a text keeps its split as the data grows.
    """
    key_fraction = _key_to_fraction(_sampling_key(settings.seed))
    fit_fraction = 1 - settings.test_size
    split = (
        when(key_fraction < fit_fraction * (1 - settings.val_size), "train")
        .when(key_fraction < fit_fraction, "val")
        .otherwise("test")
    )
    return df.withColumn("split", split)


def compute_balanced_weights(quotas: SizedFrame, sizes: SplitSizes) -> DataFrame:
    """Compute weights that give every class equal total weight across train and validation."""
    fit_rows = col("train_rows") + col("val_rows")
    weight = try_divide(lit(sizes.fit_rows), fit_rows.cast("double") * quotas.rows)
    return quotas.frame.select(
        "label", "label_id", fit_rows.alias("fit_rows"), weight.alias("weight")
    )
