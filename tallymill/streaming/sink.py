"""An exactly-once streaming sink for a store.

Spark may replay a micro-batch after a restart. To keep writes idempotent, each batch's output is
committed atomically with its batch id, and batches that are already committed are skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallymill.session import WIDTH_SETTING, default_settings, get_shuffle_partitions
from tallymill.sources.store import Draft, MissingInput, Snapshot, Store

# For state that grows with the data and must be kept off the executor heap.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and an ``apply`` callback that writes each micro-batch's changes, if any, to a store."""

    rows: DataFrame
    apply: Callable[[DataFrame, Draft], None]
    output_mode: str = "append"
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(
        self, store: Store, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, resuming from the store's checkpoint.

        With a ``trigger_interval`` such as ``"5 minutes"`` it runs indefinitely; otherwise it stops after
        processing all available data.
        """
        checkpoint_path = f"{store.root}/_progress"
        if "micro_batch" in store.current().facts and not store.files.exists(
            checkpoint_path
        ):
            raise MissingInput(
                f"{checkpoint_path} is gone, so the stream cannot tell what it has loaded"
            )
        writer = self.rows.writeStream.outputMode(self.output_mode).option(
            "checkpointLocation", checkpoint_path
        )
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        with default_settings(
            store.spark,
            {WIDTH_SETTING: str(get_shuffle_partitions(store.spark)), **self.settings},
        ):
            return writer.foreachBatch(
                lambda batch_df, batch_id: self._apply_once(store, batch_df, batch_id)
            ).start()

    def catch_up(self, store: Store) -> Snapshot:
        """Process all available data and return the latest snapshot, with empty tables if no data ever arrived."""
        self.start(store).awaitTermination()
        if not store.current().version:
            self._apply_once(
                store, store.spark.createDataFrame([], self.rows.schema), -1
            )
        return store.current()

    def _apply_once(self, store: Store, batch_df: DataFrame, batch_id: int) -> None:
        draft = store.draft()
        if "micro_batch" in draft.facts and draft.facts["micro_batch"] >= batch_id:
            # A replayed batch must still be consumed so that Spark updates its state store.
            batch_df.write.format("noop").mode("append").save()
            return
        tables_before = dict(draft.tables)
        self.apply(batch_df, draft)
        if draft.tables != tables_before:
            draft.commit(micro_batch=batch_id)
