"""The category directory, updated incrementally along with the viewer counts that it shows.

Each folder of the media table has a partial aggregate per category, and the directory combines those aggregates.
Folders are immutable, so each one is aggregated only once, regardless of which job wrote it.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylight.operators import replay
from tallylight.operators.common import filter_by_foreign_key, get_live_broadcasts
from tallylight.snapshot import Snapshot
from tallylight.sources.scratch import materialize
from tallylight.sources.store import (
    TableStore,
    source_folder_column,
    build_replace_writes,
)
from tallylight.streaming.calls import build_call_stream
from tallylight.streaming.runner import Stream

LIVE_DIRECTORY = "live_directory"
DIRECTORY_SHARES = "directory_shares"


def _aggregate_directory_entries(df: DataFrame, *group_cols: str) -> DataFrame:
    top_broadcast = F.min_by(
        F.struct("media_id", "viewers"), F.struct(F.bitwise_not("viewers"), "media_id")
    )
    sums = [F.sum(name).alias(name) for name in ("lives", "live_viewers")]
    aggregated = df.groupBy("category_id", *group_cols).agg(
        *sums, top_broadcast.alias("leader")
    )
    return aggregated.select(
        "category_id", *group_cols, "lives", "live_viewers", "leader.*"
    )


def refresh_directory(base: Snapshot, store: TableStore) -> None:
    """Refresh (category_id, lives, live_viewers, top_media_id, top_viewers) from the stored media if it is stale."""
    sources = {name: store.folders(name) for name in ("media", "categories")}
    if (processed_sources := store.properties.get(DIRECTORY_SHARES, {})) == sources:
        return
    processed_folders = set(processed_sources.get("media", []))
    current_folders = set(sources["media"])
    new_media = store.read_folders(
        "media", current_folders - processed_folders
    ).withColumn("folder", source_folder_column())
    live_broadcasts = get_live_broadcasts(Snapshot({"media": new_media})).withColumns(
        {"lives": F.lit(1), "live_viewers": F.col("viewers")}
    )
    partial_aggs = _aggregate_directory_entries(live_broadcasts, "folder")
    retained_aggs = store.read_like(DIRECTORY_SHARES, partial_aggs).filter(
        ~F.col("folder").isin(*processed_folders - current_folders)
    )
    partial_aggs = materialize(partial_aggs.union(retained_aggs))

    directory = filter_by_foreign_key(
        _aggregate_directory_entries(partial_aggs),
        "category_id",
        store.snapshot(base),
        "categories",
    )
    directory = directory.withColumnsRenamed(
        {"media_id": "top_media_id", "viewers": "top_viewers"}
    )
    store.commit(
        build_replace_writes(
            {DIRECTORY_SHARES: partial_aggs, LIVE_DIRECTORY: directory}
        ),
        {DIRECTORY_SHARES: sources},
    )


def live_directory(base: Snapshot) -> Stream:
    """Build a stream that applies watch and broadcast end calls, and refreshes the directory after each batch."""
    stream = build_call_stream(
        LIVE_DIRECTORY, base, replay.VIEWING_OPS, replay.replay_viewing
    )
    return replace(stream, derive=partial(refresh_directory, base))
