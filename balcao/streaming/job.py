"""Commit streaming micro-batches to the warehouse with exactly-once semantics."""

import threading
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from balcao.session import temporary_settings
from balcao.sources.warehouse import Release, Warehouse
from balcao.streaming.changelog import BATCH

# State is never evicted, so keep it off-heap in RocksDB unless the session overrides this.
_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}

# Local property Spark sets on the query thread. The id is stable for the checkpoint's lifetime.
_QUERY_ID = "sql.streaming.queryId"

# A query copies the session config on startup, so queries must start one at a time.
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming query whose sink is the warehouse.

    The batch id is committed atomically with the batch's changes. If Spark replays the last batch
    after a restart, the job skips it when that id has already been committed.

    Attributes:
        table: The target table, which every batch must write to or call `Release.note` on. It
            also names the job's checkpoint.
        apply: Writes one micro-batch into a release.
        prepare: Transforms the input streams into the single stream to process.
        result: Transforms the stored table into the job's result, e.g. by dropping outdated rows.
        partitions: Number of shuffle partitions, defaulting to the session's. Existing state
            keeps its original partition count.
    """

    table: str
    apply: Callable[[Release, DataFrame], None]
    prepare: Callable[..., DataFrame] = lambda stream: stream
    result: Callable[[DataFrame], DataFrame] = lambda df: df
    partitions: int | None = None

    def start(
        self, warehouse: Warehouse, *streams: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggered every `interval` (e.g. "10 minutes") or else availableNow."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(partial(self._commit, warehouse))
            .option(
                "checkpointLocation", warehouse.root.uri_of(f"_streams/{self.table}")
            )
            .trigger(**trigger)
        )
        spark = warehouse.spark
        settings = {
            key: spark.conf.get(key, value)
            for key, value in _ROCKSDB_STATE_SETTINGS.items()
        }
        if self.partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.partitions)
        with _START_LOCK, temporary_settings(spark, settings):
            return writer.start()

    def catch_up(self, warehouse: Warehouse, *streams: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, and return the result."""
        self.start(warehouse, *streams).awaitTermination()
        return self.read(warehouse)

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the job's result as of its last committed batch."""
        return self.result(warehouse.read(self.table))

    def _commit(self, warehouse: Warehouse, batch_df: DataFrame, batch_id: int) -> None:
        query_id = warehouse.spark.sparkContext.getLocalProperty(_QUERY_ID)
        with warehouse.begin({"stream": query_id, BATCH: batch_id}) as release:
            table_entry = release.tables.get(self.table)
            if table_entry and table_entry.notes.get("stream") != query_id:
                raise RuntimeError(
                    f"{self.table} was not written from this checkpoint, so the stream would add "
                    "rows to it again. Restore the checkpoint, or start in a new warehouse."
                )
            if table_entry and table_entry.notes[BATCH] >= batch_id:
                # A replayed batch must still be computed for Spark's state store to advance.
                batch_df.write.format("noop").mode("append").save()
            else:
                self.apply(release, batch_df)
