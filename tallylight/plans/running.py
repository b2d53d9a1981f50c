"""Shared runner for batch jobs that apply calls."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylight.operators.calls import with_op
from tallylight.settling import (
    TABLES_BY_OP,
    Operator,
    CallProcessor,
    get_tables_for_ops,
)
from tallylight.snapshot import Change, Snapshot
from tallylight.sources.journal import (
    Update,
    read_entries_since,
    filter_unhandled_calls,
)
from tallylight.sources.scratch import materialize_measured
from tallylight.sources.site import open_site, read_log
from tallylight.sources.store import Replace, TableStore

# Job reports cover every row of these tables, so operators receive them unfiltered.
_REPORT_TABLES = ("accounts", "media")


@dataclass(frozen=True)
class Run:
    """A committed change."""

    store: TableStore
    change: Change

    @property
    def report(self) -> DataFrame:
        return self.change.report

    @property
    def written(self) -> Snapshot:
        """The changed tables, as read back from the store."""
        return Snapshot({name: self.store.read(name) for name in self.change.tables})


def _with_pruned_report(
    change: Change, site: Snapshot, store: TableStore, update: Update
) -> Change:
    """Return the change with a report that scans only the partitions affected by its edits."""
    writes = {name: update.writes.get(name) for name in change.edits}
    affected_folders = {
        name: write.instead_of if write else ()
        for name, write in writes.items()
        if not isinstance(write, Replace)
    }
    if not (affected_folders and change.report_on):
        return change
    pruned_site = site.replace(
        **{
            name: store.read_folders(name, folders)
            for name, folders in affected_folders.items()
        }
    )
    return change.but(report=change.report_on(pruned_site))


def run_calls(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    ops: Sequence[str],
    operator: Operator,
    *,
    log_dir: str | None = None,
    until_seq: int | None = None,
    acts_without_calls: bool = False,
) -> Run:
    """Apply `operator` to the unprocessed calls of `ops` in sequence order and commit the change.

    The operator reads the store's tables, falling back to the exports for any that are missing. The log is
    read from the exports directory unless `log_dir` is set. It is scanned once into a staging table
    partitioned by op. A run with no new calls rewrites no tables unless `acts_without_calls` is set.
    """

    def stage_calls(calls: DataFrame) -> tuple[DataFrame, dict[str, int | None]]:
        return materialize_measured(
            calls, "op" if len(ops) > 1 else None, first=F.min("seq"), last=F.max("seq")
        )

    store, site = open_site(spark, data_dir, out_dir)
    calls = with_op(read_log(spark, log_dir or data_dir), *ops)
    calls, seq_range = stage_calls(
        calls if until_seq is None else calls.filter(F.col("seq") <= until_seq)
    )
    if (handled_calls := read_entries_since(store, seq_range["first"])) is not None:
        calls, seq_range = stage_calls(filter_unhandled_calls(calls, handled_calls))

    # Deletes cascade to rows that the call does not reference, so their inputs cannot be filtered by key.
    narrowed_tables = (
        set(get_tables_for_ops(ops)).difference(_REPORT_TABLES)
        if TABLES_BY_OP.keys() >= set(ops)
        else ()
    )
    processor = CallProcessor(ops, operator, narrowed_tables)
    change, update = processor.settle(
        store,
        site,
        calls,
        seq_range["last"],
        read_entries_since(store, seq_range["first"]),
    )
    if (
        seq_range["last"] is not None
        or acts_without_calls
        or not all(name in store for name in update.writes)
    ):
        store.commit(*update)
    return Run(store, _with_pruned_report(change, site, store, update))
