"""Shared streaming infrastructure: a file source with an explicit schema, checkpointing and idempotent batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hazardloom.plans.scratch import scratch_scope
from hazardloom.sources import storage
from hazardloom.sources.tables import SCHEMAS
from hazardloom.sources.versioned import MergeFunction, VersionedTable

# State is never evicted, so keep it on disk instead of the JVM heap and checkpoint only each batch's changes.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that keeps its checkpoint and tables in ``folder`` and resumes from there on restart.

    Each micro-batch is committed with its batch ID as the table version, which makes replays idempotent.
    """

    source_table: str

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, str(folder)

    @abstractmethod
    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming transformation. For aggregations, each micro-batch contains only the updated groups."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of ``changes`` to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last committed micro-batch."""

    def read_stream(
        self, landing_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream Parquet files from ``landing_dir`` using the schema of ``source_table``."""
        reader = self.spark.readStream.schema(SCHEMAS[self.source_table]).option(
            "recursiveFileLookup", "true"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(str(landing_dir))

    def start(self, stream_df: DataFrame, **trigger_options) -> StreamingQuery:
        """Start the query on a stream of ``source_table`` rows, passing the options to ``DataStreamWriter.trigger``.

        State is kept in RocksDB unless the session configures a different state store provider.
        """
        for key, value in _STATE_STORE_SETTINGS.items():
            self.spark.conf.set(key, self.spark.conf.get(key, value))

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.store(batch_df, batch_id)

        writer = (
            self.changes(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", storage.join(self.folder, "checkpoint"))
            .foreachBatch(process_batch)
        )
        return (
            writer.trigger(**trigger_options) if trigger_options else writer
        ).start()

    def catch_up(
        self, landing_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Process the files that have arrived since the last run, then stop and return the result."""
        self.start(
            self.read_stream(landing_dir, files_per_batch), availableNow=True
        ).awaitTermination()
        return self.result()

    def _table(self, name: str, merge: MergeFunction | None = None) -> VersionedTable:
        return VersionedTable(self.spark, storage.join(self.folder, name), merge)


def upsert(table: VersionedTable, changes_df: DataFrame, batch_id: int) -> None:
    """Commit a stateful query's changes. Replayed batches go to a no-op sink so Spark still updates its state store."""
    if not table.commit(changes_df, batch_id):
        changes_df.write.format("noop").mode("append").save()
