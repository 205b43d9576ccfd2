"""Base classes for streaming jobs with checkpointing and idempotent micro-batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from labelflow.cluster.session import is_local, unless_set

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def _get_default_spark_conf(spark: SparkSession) -> dict[str, str]:
    """Return the default Spark configuration for streaming queries.

    State never expires, so RocksDB is used to keep it off the JVM heap. Local mode also overrides
    the default of 200 shuffle partitions, which is too many for a single machine.
    """
    conf = {
        f"{_STATE_STORE_CONF_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
        # Otherwise RocksDB preallocates megabytes of disk per partition, even if nearly empty.
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.allowFAllocate": "false",
    }
    if is_local(spark):
        conf["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return conf


class StreamingJob(ABC):
    """Base class for streaming jobs that write their output tables under ``folder``.

    Each micro-batch is written as a table part numbered from its batch id. On restart, Spark
    replays the last batch with the same id. Existing parts are never rewritten, which gives
    exactly-once semantics.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, including stateful ones."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, part: int) -> None:
        """Write a transformed micro-batch to the job's tables under the given part number."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result over all committed batches."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job. Without an ``interval``, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.transform(stream_df).writeStream.outputMode(self.output_mode)
        writer = writer.foreachBatch(self._store_batch).trigger(**trigger)
        with unless_set(stream_df.sparkSession, _get_default_spark_conf(self.spark)):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available rows and return the result."""
        query = self.start(stream_df)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store(batch_df, batch_id + 1)


class StatefulJob(StreamingJob):
    """Base class for stateful jobs, where each batch must update the state exactly once."""

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            # Force evaluation so the state store is updated even if the batch was already written.
            batch_df.write.format("noop").mode("append").save()
            super()._store_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()
