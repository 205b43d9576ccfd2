"""Streaming aggregations that add each micro-batch's counts to a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from labelflow.cluster.sizing import repartition_small_scan
from labelflow.functions.common import sum_or_zero
from labelflow.operators import evaluation
from labelflow.operators.terms import term_stats
from labelflow.operators.vocabulary import smooth_idf
from labelflow.settings import TermSettings
from labelflow.sources.stored import UpsertTable, make_sum_merger
from labelflow.streaming.job import StatefulJob, StreamingJob


class StreamingTermStats(StreamingJob):
    """Maintains term counts and inverse document frequencies over all processed documents.

    The document count is stored under a null term in the same table to keep it consistent with
    the term counts.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: TermSettings = TermSettings()
    ):
        super().__init__(spark, folder)
        self.settings = settings
        schema = "term string, total_count bigint, doc_count bigint"
        self.counts = UpsertTable(
            spark, f"{folder}/counts", schema, make_sum_merger("term")
        )

    def store(self, batch_df: DataFrame, part: int) -> None:
        doc_count_df = batch_df.agg(count("*").alias("doc_count"))
        terms_df = term_stats(repartition_small_scan(batch_df), self.settings)
        self.counts.write(
            part, terms_df.unionByName(doc_count_df, allowMissingColumns=True)
        )

    def result(self) -> DataFrame:
        counts_df = self.counts.read()
        term = col("term")
        doc_count = col("doc_count")
        num_docs = (
            counts_df.filter(term.isNull()).agg(sum_or_zero(doc_count)).first()[0]
        )
        frequent_df = counts_df.filter(
            term.isNotNull() & (doc_count >= self.settings.min_doc_count)
        )
        return frequent_df.withColumn("idf", smooth_idf(doc_count, num_docs))


class StreamingConfusionMatrix(StatefulJob):
    """Maintains confusion counts and accuracy per run, deduplicating redelivered outcomes."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "run_id string, true_label string, predicted_label string, row_count bigint"
        )
        merge_fn = make_sum_merger("run_id", *evaluation.OUTCOME_COLUMNS)
        self.counts = UpsertTable(spark, f"{folder}/counts", schema, merge_fn)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return evaluation.get_distinct_outcomes(stream_df)

    def store(self, batch_df: DataFrame, part: int) -> None:
        self.counts.write(
            part, evaluation.compute_confusion_counts(batch_df, ["run_id"])
        )

    def result(self) -> DataFrame:
        return evaluation.with_accuracy(self.counts.read(), ["run_id"], "run_accuracy")
