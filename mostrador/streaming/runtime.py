"""Streaming query runner with exactly-once semantics for micro-batch writes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from threading import Event, Lock

from pyspark.sql import DataFrame, SparkSession

from mostrador.session import is_local_mode
from mostrador.storage.documents import LiveCollection
from mostrador.storage.scratch import materialized
from mostrador.storage.snapshots import SnapshotStore
from mostrador.storage.warehouse import Warehouse

# The sale ids kept for deduplication outgrow the heap, so state is stored in RocksDB with changelog checkpointing.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Queries that share a session must start one at a time, because each sets and unsets the settings above.
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamRun:
    """One run of a streaming job, with its trigger and the name under which its tables and checkpoint are stored.

    ``follow`` is the processing-time trigger interval, such as ``"30 seconds"``. If unset, the run processes the
    available input and stops. If ``collection`` is given, the job's result is also published there. Setting
    ``stop`` ends the run early.
    """

    name: str
    warehouse: Warehouse
    follow: str | None = None
    collection: LiveCollection | None = None
    stop: Event = field(default_factory=Event)

    def for_each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> None:
        """Call ``handler`` with each non-empty micro-batch and its id. The last batch may be replayed on restart."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            # Each evaluation of a batch loads and commits the streaming state, and concurrent evaluations conflict on
            # its lock. Caching is not enough, because Spark bypasses the cache when a plan uses the batch twice.
            with materialized(stream.sparkSession, batch) as df:
                if not df.isEmpty():
                    handler(df, batch_id)

        trigger = (
            {"processingTime": self.follow} if self.follow else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        with _QUERY_START_LOCK, _apply_state_store_defaults(stream.sparkSession):
            query = writer.start(checkpointLocation=self.warehouse.progress(self.name))
        try:
            while not (query.awaitTermination(1) or self.stop.is_set()):
                pass
        finally:
            query.stop()

    def tables(
        self, spark: SparkSession, initialize: Callable[[SnapshotStore], None]
    ) -> SnapshotStore:
        """Return the job's snapshot store, calling ``initialize`` to create its tables on the first run."""
        store = SnapshotStore(spark, self.warehouse.tables(self.name))
        if store.version == 0:
            with store.commit():
                initialize(store)
        return store

    def maintain(
        self,
        stream: DataFrame,
        initialize: Callable[[SnapshotStore], None],
        update: Callable[[SnapshotStore, DataFrame], None],
        output_mode: str = "append",
        shown: Callable[[SnapshotStore], DataFrame] | None = None,
    ) -> SnapshotStore:
        """Update the job's :meth:`tables` from ``stream``, and sync its collection with the rows ``shown`` returns.

        ``update`` applies a micro-batch. The batch id is recorded in the same commit as its writes, so a replayed batch
        is skipped. Documents are written before that commit, so they are rewritten on retry if it fails.
        """
        store = self.tables(stream.sparkSession, initialize)
        if self.collection:
            self.collection.replace(shown(store))

        def apply_batch(batch: DataFrame, batch_id: int) -> None:
            if not store.holds_batch(batch_id):
                with store.commit(batch_id):
                    update(store, batch)
                    if self.collection:
                        self.collection.refresh(shown(store), batch)

        self.for_each_batch(stream, apply_batch, output_mode)
        return store


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings, so that a query can copy them at startup."""
    settings = dict(_STATE_STORE_SETTINGS)
    if is_local_mode(spark):
        # Spark never coalesces state partitions, and each of the default 200 would get its own RocksDB instance.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
