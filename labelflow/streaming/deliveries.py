"""Streaming ingestion of delivered CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labelflow.cluster.files import scratch_scope
from labelflow.cluster.sizing import repartition_small_scan
from labelflow.operators import deliveries
from labelflow.sources.stored import AppendTable
from labelflow.streaming.job import StreamingJob

_RECORDS_SCHEMA = "file_id bigint, record_no bigint, text string, label string"
_LEDGER_SCHEMA = (
    "file_id bigint, file_name string, sha256 string, outcome string, reason string, "
    "landed_rows bigint, missing_text bigint, missing_label bigint"
)


class StreamingIngestion(StreamingJob):
    """Appends the records of each valid file to ``records`` and logs every file in a ledger.

    The ledger is written last, so it only counts records that are already committed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.records = AppendTable(spark, f"{folder}/records", _RECORDS_SCHEMA)
        self.ledger = AppendTable(spark, f"{folder}/ledger", _LEDGER_SCHEMA)

    def store(self, batch_df: DataFrame, part: int) -> None:
        with scratch_scope():
            parsed = deliveries.stage_deliveries(repartition_small_scan(batch_df))
            self.records.write(part, parsed.records)
            self.ledger.write(part, deliveries.ledger(parsed.files, parsed.records))

    def result(self) -> DataFrame:
        return self.ledger.read()

    def rejected(self) -> DataFrame:
        """Return the rejected files with their rejection reasons."""
        return deliveries.Deliveries(self.ledger.read(), self.records.read()).rejected
