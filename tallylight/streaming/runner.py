"""Run a streaming query that writes to a store, applying each micro-batch exactly once.

Stream state is held per key in Spark's state store. It has no timeout, because a call may arrive days late and must
still be processed. Since the state is keyed, a batch reads and writes only the state for its own keys.
Table updates are committed with the batch id, so a committed batch that Spark retries after a failure is skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallylight.sources.journal import Update
from tallylight.sources.scratch import new_scratch_path, scratch_scope
from tallylight.sources.store import TableStore
from tallylight.sources.upkeep import CROWDED_FOLDERS, compact_tables

# A stream's lookup tables are compacted on every start, and then at this batch interval.
BATCHES_PER_COMPACTION = 2 * CROWDED_FOLDERS

_QUERY_ID_PROPERTY = "sql.streaming.queryId"


@dataclass(frozen=True)
class Batch:
    """The materialized `rows` of a micro-batch, and the id of the stateful `query` that produced them."""

    rows: DataFrame
    query: str | None = None


@dataclass(frozen=True)
class Stream:
    """A streaming job. `remember` is the stateful transformation, and `step` builds the update for each output batch.

    `bucket_keys` maps the lookup tables used by `step` to their bucket keys. `derive`, if given, refreshes derived
    tables after each batch.
    """

    name: str
    remember: Callable[[DataFrame], DataFrame]
    step: Callable[[TableStore, Batch], Update]
    bucket_keys: Mapping[str, str] = field(default_factory=dict)
    derive: Callable[[TableStore], None] | None = None

    def start(
        self, source: DataFrame, store: TableStore, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query on `source`, checkpointing under the store's folder.

        With a `trigger_interval` such as "1 minute", the query runs until stopped. Without one, it
        processes all available data and terminates. Other jobs may write to the store between batches.
        """
        compact_tables(store, self.bucket_keys)
        return (
            self.remember(source)
            .writeStream.outputMode("update")
            .foreachBatch(
                lambda batch_df, batch_id: self._apply(store, batch_df, batch_id)
            )
            .option("checkpointLocation", store.checkpoint_location(self.name))
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .start()
        )

    def catch_up(self, source: DataFrame, store: TableStore) -> TableStore:
        """Process all available data. The output tables are created even if the source is empty."""
        self.start(source, store).awaitTermination()
        if self.name not in store.properties:
            self._apply(
                store, self.remember(store.spark.createDataFrame([], source.schema)), -1
            )
        if self.derive:
            self.derive(store)
        return store

    def _apply(self, store: TableStore, batch_df: DataFrame, batch_id: int) -> None:
        spark = store.spark
        query_id = spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)
        with scratch_scope(spark):
            # State only advances when a batch is computed, so materialize even a skipped batch. Reading it back also
            # moves processing out of the streaming session, where Spark disables adaptive query execution.
            batch_df.write.parquet(staging_path := new_scratch_path(spark))
            store.refresh()
            if store.properties.get(self.name) != [query_id, batch_id]:
                update = self.step(
                    store,
                    Batch(
                        spark.read.schema(batch_df.schema).parquet(staging_path),
                        query_id,
                    ),
                )
                store.commit(*update.plus(properties={self.name: [query_id, batch_id]}))
            if batch_id and not batch_id % BATCHES_PER_COMPACTION:
                compact_tables(store, self.bucket_keys)
            if self.derive:
                self.derive(store)
