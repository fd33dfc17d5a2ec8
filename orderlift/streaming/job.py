"""Base class for streaming jobs, covering checkpointing, micro-batch handling and output."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from orderlift.jobs.folder import JobFolder
from orderlift.session import apply_defaults

# Streaming state grows with the number of customers, so use RocksDB to keep it off the JVM heap.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in a dedicated folder."""

    def __init__(self, out: JobFolder) -> None:
        self.out = out

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the job's stream writer. The caller sets a trigger and calls ``start``.

        Configures the session to use RocksDB unless a state store is already set.
        """
        apply_defaults(stream.sparkSession, STATE_STORE_CONFIG)
        return (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", self.out.path_of("checkpoint"))
            .foreachBatch(self.absorb)
        )

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.writer(stream).trigger(availableNow=True).start().awaitTermination()

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a prepared micro-batch to the output. Must be idempotent for a given batch ID."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output table."""


def skip_batch(batch_df: DataFrame) -> None:
    """Discard an already committed micro-batch. It must still be read for state to advance."""
    batch_df.write.format("noop").mode("overwrite").save()
