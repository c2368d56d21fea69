"""Base classes for streaming jobs with checkpointing and exactly-once table writes.

Each micro-batch commits to the job's tables with its batch ID as the version and reads only
earlier versions, so retrying a batch after a failure is idempotent. No job sets a watermark,
because late data must be processed regardless of how late it arrives.
"""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartweave.operators.sharding import MAX_TASK_ROWS
from cartweave.sources.versioned_table import MergeFunction, VersionedTable, upsert_by
from cartweave.workspace import materialize, scratch_scope

# State is unbounded without a watermark, so keep it on disk in RocksDB unless configured otherwise.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_query_start_lock = threading.Lock()


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in ``folder`` and resumes from them."""

    # Target maximum number of input rows per task in a micro-batch.
    task_rows = MAX_TASK_ROWS

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, which may use Spark's state store."""
        return stream

    @abstractmethod
    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Commit one micro-batch of the prepared stream to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last committed batch."""

    def start(
        self, stream: DataFrame, partitions: int | None = None, **trigger
    ) -> StreamingQuery:
        """Start the query with ``DataStreamWriter.trigger`` options, such as ``processingTime``.

        ``partitions`` is the number of state partitions and defaults to the session's shuffle
        partition count. Spark fixes it on the job's first run by reading that setting, so the
        setting is overridden during query startup. ``STATE_DEFAULTS`` are also applied temporarily.
        """
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._on_batch)
        )
        if trigger:
            writer = writer.trigger(**trigger)
        with _override_start_settings(stream.sparkSession, partitions):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()

    def catch_up(self, stream: DataFrame, partitions: int | None = None) -> None:
        """Process all available data, then stop."""
        self.start(stream, partitions, availableNow=True).awaitTermination()

    def _table(
        self, name: str, schema: str, merge: MergeFunction | None = None
    ) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{name}", schema, merge)

    def _store(self, batch: DataFrame) -> DataFrame:
        """Materialize a batch in the job's session, where AQE can optimize skewed joins."""
        return materialize(batch, self.spark)

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.apply_batch(batch, batch_id)


class UpsertJob(StreamJob):
    """A job that upserts the updated rows of a streaming aggregation by ``KEYS``."""

    TABLE: str
    SCHEMA: str
    KEYS: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = self._table(self.TABLE, self.SCHEMA, upsert_by(*self.KEYS))

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        if not self.table.commit(batch, batch_id):
            # The state store commits only when a batch is evaluated, so force evaluation on retry.
            batch.write.format("noop").mode("append").save()

    def result(self) -> DataFrame:
        return self.table.read()


@contextmanager
def _override_start_settings(
    spark: SparkSession, partitions: int | None
) -> Iterator[None]:
    """Temporarily override session settings so that a query captures them at startup."""
    partitions_key = "spark.sql.shuffle.partitions"
    with _query_start_lock:
        original_partitions = spark.conf.get(partitions_key)
        unset_keys = [
            key for key in STATE_DEFAULTS if spark.conf.get(key, None) is None
        ]
        spark.conf.set(partitions_key, partitions or original_partitions)
        for key in unset_keys:
            spark.conf.set(key, STATE_DEFAULTS[key])
        try:
            yield
        finally:
            spark.conf.set(partitions_key, original_partitions)
            for key in unset_keys:
                spark.conf.unset(key)
