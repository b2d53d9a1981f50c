"""Journal the calls that a store has handled and commit their changes.

Each call and its validation result are recorded in the same commit as its changes. This makes processing idempotent:
retried or duplicate calls are skipped, however late they arrive. Batch and streaming jobs share the journal.
Each run adds one partition keyed by its highest seq, so later runs can prune partitions that precede their calls.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylight.functions.frames import join_aggregate, semi_join
from tallylight.schema import CALL_LOG, STRING, TIME
from tallylight.snapshot import Change
from tallylight.sources.excerpts import build_edit_writes
from tallylight.sources.partitions import Partitions, choose_site_layout
from tallylight.sources.store import (
    LAST_IDS,
    Append,
    Replace,
    TableStore,
    Write,
    partition_of,
)

HANDLED_CALLS = "handled_calls"
REJECTED_CALLS = "rejected_calls"
# The highest seq of the run that first handled a call.
RUN_END = "run_end"
# Store property holding a streaming query's id and the journal's highest seq when that query became the writer.
# Set when a stream commits journal entries, and cleared when any other job does.
JOURNAL_WRITER = "journal_writer"

_RUN_PARTITIONS = Partitions(RUN_END)
_ENTRY_COLUMN_TYPES = {
    **{field.name: field.dtype for field in CALL_LOG.fields},
    "reason": STRING,
    "since": TIME,
}


class Update(NamedTuple):
    """Table writes and properties to commit to a store atomically."""

    writes: Mapping[str, Write]
    properties: Mapping[str, Any] = {}

    def plus(
        self,
        writes: Mapping[str, Write] | None = None,
        properties: Mapping[str, Any] | None = None,
    ) -> Update:
        return Update(
            {**self.writes, **(writes or {})}, {**self.properties, **(properties or {})}
        )


def get_last_handled_seq(store: TableStore) -> int | None:
    """Return the highest seq handled so far, using only the manifest."""
    return max(map(partition_of, store.folders(HANDLED_CALLS)), default=None)


def read_entries_since(store: TableStore, min_seq: int | None) -> DataFrame | None:
    """Read entries with seq >= `min_seq`. Return None if no partition can match, as when calls arrive in order."""
    run_ends = [
        end
        for end in map(partition_of, store.folders(HANDLED_CALLS))
        if min_seq is not None and end >= min_seq
    ]
    return (
        store.read(HANDLED_CALLS, _RUN_PARTITIONS.only(run_ends)).filter(
            F.col("seq") >= min_seq
        )
        if run_ends
        else None
    )


def filter_unhandled_calls(calls: DataFrame, handled_calls: DataFrame) -> DataFrame:
    """Filter the materialized `calls` to those with no journal entry. The journal is not shuffled if `calls` is small."""
    handled_seqs = semi_join(handled_calls.select("seq"), calls.select("seq"))
    return join_aggregate(calls, handled_seqs, "seq", "left_anti").select(
        *calls.columns
    )


def to_journal_entries(results: DataFrame, run_end: int | None) -> DataFrame:
    """Convert call validation results to the journal schema, filling missing columns with nulls."""
    source_columns = {
        name: F.col(name) if name in results.columns else F.lit(None)
        for name in _ENTRY_COLUMN_TYPES
    }
    columns = [
        source_columns[name].cast(dtype).alias(name)
        for name, dtype in _ENTRY_COLUMN_TYPES.items()
    ]
    return results.select(*columns, F.lit(run_end).cast("long").alias(RUN_END))


def build_update(
    store: TableStore, change: Change, tables_to_bucket: Collection[str] = ()
) -> Update:
    """Build the minimal update for a change and its records.

    For existing tables, insert-only changes are appended and edits rewrite only the affected folders. Tables keep
    their partitioning. Edited tables and those in `tables_to_bucket` are bucketed if they are not yet partitioned.
    """
    writes: dict[str, Write] = {
        name: Append(rows) for name, rows in change.records.items()
    }
    if HANDLED_CALLS in writes and HANDLED_CALLS not in store:
        writes[HANDLED_CALLS] = Replace(change.records[HANDLED_CALLS], _RUN_PARTITIONS)
    if change.rejected is not None:
        writes[REJECTED_CALLS] = Append(change.rejected)
    for name, rows in change.tables.items():
        layout = store.layout(name)
        new_layout = (
            choose_site_layout(name, rows)
            if not layout and name in (*tables_to_bucket, *change.edits)
            else None
        )
        if name in store and name in change.inserted:
            writes[name] = Append(change.inserted[name])
        elif name in store and name in change.edits and not new_layout:
            writes |= build_edit_writes(store, name, change.edits[name])
        else:
            writes[name] = Replace(rows, layout or new_layout)
    return Update(writes, {LAST_IDS: {**store.last_ids, **change.last_ids}})


def commit_change(
    store: TableStore, change: Change, extra_writes: Mapping[str, Write] | None = None
) -> None:
    """Atomically commit a change, its rejections and records, and any `extra_writes`."""
    store.commit(*build_update(store, change).plus(extra_writes))
