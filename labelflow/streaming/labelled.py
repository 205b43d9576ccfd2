"""Streaming validation and deduplication of labelled rows that may arrive out of order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline_outer,
    lit,
    struct,
    when,
)

from labelflow.cluster.sizing import repartition_small_scan
from labelflow.functions.common import sum_or_zero
from labelflow.functions.text import text_digest, token_count
from labelflow.operators import dedup, profile
from labelflow.settings import ValidationRules
from labelflow.sources.labelled import ROW_ID, map_columns
from labelflow.sources.stored import UpsertTable, SnapshotTable, make_sum_merger
from labelflow.streaming.job import StatefulJob, StreamingJob

_MEMBERSHIP_TYPE = "struct<is_pair: boolean, label: string, token_count: bigint>"
_COUNT_KEYS = ("label", "token_count", "is_missing")
_COUNTS_SCHEMA = (
    "label string, token_count bigint, is_missing boolean, "
    "row_count bigint, unique_texts bigint, unique_pairs bigint"
)


class StreamingDeduplication(StreamingJob):
    """Keeps the valid row with the lowest id for each cleaned text, even if it arrives late."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"{ROW_ID} bigint, text string, label string, copies bigint"
        merge_fn = partial(dedup.merge_kept, order=[ROW_ID])
        self.kept = UpsertTable(spark, f"{folder}/kept", schema, merge_fn)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return map_columns(stream_df).rows.select(ROW_ID, "text", "label")

    def store(self, batch_df: DataFrame, part: int) -> None:
        self.kept.write(
            part, dedup.deduplicate_texts(repartition_small_scan(batch_df), [ROW_ID])
        )

    def result(self) -> DataFrame:
        return self.kept.read()


class StreamingValidation(StatefulJob):
    """Maintains the data profile and validation result over all processed rows.

    The state store counts occurrences of each text and each (text, label) pair, keyed by digest.
    Each batch contains its input rows and the updated totals of the affected groups, so groups
    that became or stopped being unique can be identified without rescanning earlier rows.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: ValidationRules = ValidationRules(),
    ):
        super().__init__(spark, folder)
        self.rules = rules
        self.tally = UpsertTable(
            spark, f"{folder}/tally", _COUNTS_SCHEMA, make_sum_merger(*_COUNT_KEYS)
        )
        self.profiles = SnapshotTable(
            spark, f"{folder}/profile", profile.PROFILE_SCHEMA
        )
        self._num_cols = 0

    def transform(self, stream_df: DataFrame) -> DataFrame:
        self._num_cols = len(stream_df.columns)
        df = map_columns(stream_df).rows.select("text", "label")
        text_entry = struct(lit(False), lit(None), lit(None))
        pair_entry = struct(lit(True), "label", token_count(col("text")))
        entries = array(
            text_entry.cast(_MEMBERSHIP_TYPE), pair_entry.cast(_MEMBERSHIP_TYPE)
        )
        members_df = df.select(
            text_digest(col("text")).alias("digest"), inline_outer(entries)
        )
        totals_df = members_df.groupBy("digest", "label", "is_pair").agg(
            count("*").alias("total")
        )
        return members_df.unionByName(totals_df, allowMissingColumns=True)

    def store(self, batch_df: DataFrame, part: int) -> None:
        groups_df = batch_df.groupBy("digest", "label", "is_pair").agg(
            F.max("token_count").alias("token_count"),
            count_if(col("total").isNull()).alias("added"),
            F.max("total").alias("total"),
        )
        total = col("total")
        added = col("added")
        is_pair = col("is_pair")
        unique_delta = (total == 1).cast("int") - (total - added == 1).cast("int")
        deltas_df = (
            groups_df.withColumn("is_missing", col("digest").isNull())
            .groupBy(*_COUNT_KEYS)
            .agg(
                sum_or_zero(when(is_pair, added)).alias("row_count"),
                sum_or_zero(when(~is_pair, unique_delta)).alias("unique_texts"),
                sum_or_zero(when(is_pair, unique_delta)).alias("unique_pairs"),
            )
        )
        self.tally.write(part, deltas_df)
        self.profiles.write(part, self._profile_at(part))

    def result(self) -> DataFrame:
        return (
            self.profiles.read() if self.profiles.last_part() else self._profile_at(0)
        )

    def _profile_at(self, part: int) -> DataFrame:
        return profile.build_profile(self.tally.read(part), self.rules, self._num_cols)
