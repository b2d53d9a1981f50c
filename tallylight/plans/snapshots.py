"""Jobs that incrementally sync a replica of the site. A snapshot is an exports directory or a store."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallylight.functions.parallel import run_concurrently
from tallylight.operators import differences
from tallylight.schema import EXPORT_TABLES
from tallylight.snapshot import Snapshot
from tallylight.sources.site import read_site
from tallylight.sources.store import TableStore, build_replace_writes


def _changes_table_name(name: str) -> str:
    return f"{name}_changes"


def diff_snapshots(
    spark: SparkSession, data_dir: str, later_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the rows inserted, deleted or updated between two snapshots, and return change counts per column.

    Each table's changes are stored in `NAME_changes`, with the old and new rows. The stored changes are then applied
    to a replica of the earlier snapshot, which is published only if it matches the later snapshot.
    """
    earlier = read_site(spark, data_dir)
    later = read_site(spark, later_dir)
    store = TableStore(spark, out_dir)
    table_names = [table.name for table in EXPORT_TABLES]
    store.commit(
        build_replace_writes(
            {
                _changes_table_name(name): differences.diff_table(earlier, later, name)
                for name in table_names
            }
        )
    )
    changes = {name: store.read(_changes_table_name(name)) for name in table_names}

    def verify_replica(replica: Mapping[str, DataFrame]) -> None:
        count_tasks = {
            name: differences.diff_table(Snapshot(replica), later, name).count
            for name in replica
        }
        if mismatched_tables := [
            name
            for name, count in run_concurrently(spark, count_tasks).items()
            if count
        ]:
            raise RuntimeError(
                f"the changes do not bring these tables up to date: {', '.join(mismatched_tables)}"
            )

    replica = {
        name: differences.catch_up(earlier[name], changes[name], name)
        for name in table_names
    }
    store.commit(build_replace_writes(replica), verify=verify_replica)
    return differences.build_change_report(earlier, changes)
