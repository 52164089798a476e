"""Write a stream to a table with exactly-once semantics across restarts."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from morbiscope.incremental.state import MaintainedScores
from morbiscope.session import is_local_mode
from morbiscope.sources.upsert_table import UpsertTable

# These jobs have no watermark, so their state is unbounded and must be stored on disk rather than on the heap.
ROCKSDB_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()


class StreamingJob:
    """Merges each micro-batch of `updates` into `table`, treating rows that match `delete_when` as deletes.

    Batch n is committed as table version n + 1; version 0 is reserved for the initial state. This makes writes
    idempotent: a batch replayed after a restart is not applied twice. The checkpoint and the table must therefore be
    kept or deleted together.
    """

    def __init__(
        self, updates: DataFrame, table: UpsertTable, delete_when: Column | None = None
    ):
        self.updates = updates
        self.table = table
        self.checkpoint = f"{table.path}_checkpoint"
        self.delete_when = delete_when

    def start(self, **trigger: object) -> StreamingQuery:
        """Start or resume the job with the given trigger options, such as `processingTime="5 minutes"`."""
        writer = self.updates.writeStream.outputMode("update").option(
            "checkpointLocation", self.checkpoint
        )
        with _QUERY_START_LOCK, _streaming_defaults(self.updates.sparkSession):
            return (
                (writer.trigger(**trigger) if trigger else writer)
                .foreachBatch(self._on_batch)
                .start()
            )

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the target table."""
        self.start(availableNow=True).awaitTermination()
        return self.table.read()

    def apply(self, batch_df: DataFrame, version: int) -> None:
        """Write one micro-batch. The merge into `table` must be the last step."""
        self.table.merge(batch_df, delete_when=self.delete_when, version=version)

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.version() <= batch_id:
            self.apply(batch_df, batch_id + 1)
        else:
            # This batch is already committed, but Spark only updates its state store if the batch is computed.
            batch_df.write.format("noop").mode("append").save()


class MaintenanceJob(StreamingJob):
    """Applies each micro-batch of `changes` to the maintained scores, initialising them first if necessary."""

    def __init__(self, changes: DataFrame, state: MaintainedScores):
        super().__init__(changes, state.scores)
        self.state = state

    def start(self, **trigger: object) -> StreamingQuery:
        self.state.initialise()
        return super().start(**trigger)

    def apply(self, batch_df: DataFrame, version: int) -> None:
        self.state.apply(batch_df, version)


@contextmanager
def _streaming_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session settings. A query captures its settings when it starts."""
    defaults = dict(ROCKSDB_STATE_STORE_SETTINGS)
    if is_local_mode(spark):
        # Each shuffle partition opens a state store in every batch, so the default of 200 is excessive in local mode.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
