"""Compaction and rebucketing to keep reads fast as appends accumulate. Table contents are unchanged."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import groupby

from pyspark.sql import functions as F

from tallylight.sources.journal import HANDLED_CALLS, RUN_END
from tallylight.sources.partitions import BUCKET_KEYS, candidate_bucket_layouts
from tallylight.sources.store import (
    Append,
    Replace,
    TableStore,
    Write,
    partition_of,
    get_folder_version,
)

# A partition with more folders than this is eligible for compaction.
CROWDED_FOLDERS = 16


def _select_folders_to_compact(folders: Sequence[str]) -> Sequence[str]:
    """Select a partition's newest folders, from the first that spans no more commits than all later ones combined.

    Compacted folders therefore double in commit span, so each row is rewritten a logarithmic number of times.
    """
    versions = [get_folder_version(folder) for folder in folders]
    for i in range(1, len(folders) - 1 if len(folders) > CROWDED_FOLDERS else 0):
        if versions[i] - versions[i - 1] <= versions[-1] - versions[i]:
            return folders[i:]
    return []


def _build_compaction_writes(store: TableStore, name: str) -> dict[str, Write]:
    # The journal has one partition per run, and compacted runs are merged into a single partition.
    partition_key = (
        partition_of if store.layout(name) and name != HANDLED_CALLS else lambda _: 0
    )
    by_partition = groupby(
        sorted(store.folders(name), key=partition_key), partition_key
    )
    to_compact = frozenset(
        folder
        for _, folders in by_partition
        for folder in _select_folders_to_compact(list(folders))
    )
    if not to_compact:
        return {}
    df = store.read_folders(name, to_compact)
    if name == HANDLED_CALLS:
        df = df.withColumn(
            RUN_END, F.lit(max(map(partition_of, to_compact))).cast("long")
        )
    return {name: Append(df, instead_of=to_compact)}


def compact_tables(
    store: TableStore, bucket_keys: Mapping[str, str | None] | None = None
) -> None:
    """Compact the small folders of the tables in `bucket_keys`, or of all tables by default.

    A table with a bucket key is rebucketed instead if it is not bucketed by that key or has outgrown its buckets.
    Bucket counts double, so each row is bucketed about twice over the table's lifetime.
    """
    keys = (
        {name: BUCKET_KEYS.get(name) for name in store.names}
        if bucket_keys is None
        else bucket_keys
    )
    writes: dict[str, Write] = {}
    for name in filter(store.__contains__, keys):
        valid_layouts = (
            candidate_bucket_layouts(store.read(name), keys[name])
            if keys[name]
            else [store.layout(name)]
        )
        writes |= (
            _build_compaction_writes(store, name)
            if store.layout(name) in valid_layouts
            else {name: Replace(store.read(name), valid_layouts[0])}
        )
    if writes:
        store.commit(writes)
