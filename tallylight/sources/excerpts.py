"""Key-based lookups and copy-on-write updates for stored tables.

Inserts are appended. Updates and deletes rewrite only the folders that contain the affected rows, so
no merge is needed on read.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylight.functions.frames import semi_join, union_all
from tallylight.functions.parallel import run_concurrently
from tallylight.schema import LONG
from tallylight.snapshot import Edit
from tallylight.sources.scratch import materialize_counted, materialize_measured
from tallylight.sources.store import Append, TableStore, Write, source_folder_column

_FOLDER = "_folder"


def _find_matching_rows(store: TableStore, name: str, keys: DataFrame) -> DataFrame:
    """Return the stored rows that match `keys`, a DataFrame of key columns, along with their source folders.

    Partitions are pruned if the keys determine the partition. Files outside the key range are skipped either way.
    """
    layout = store.layout(name)
    first_key = keys.schema[0]
    can_prune = layout is not None and layout.uses(store.schema(name).names) <= set(
        keys.columns
    )
    min_key, max_key, partition_values = (
        keys.dropna()
        .agg(
            F.min(first_key.name),
            F.max(first_key.name),
            F.collect_set(layout.column) if can_prune else F.lit(None),
        )
        .first()
    )
    folders = (
        []
        if min_key is None
        else store.folders(name, layout.only(partition_values) if can_prune else None)
    )
    rows = store.read_folders(name, folders).withColumn(_FOLDER, source_folder_column())
    if not folders:
        return rows.limit(0)
    return semi_join(
        (
            rows.filter(F.col(first_key.name).between(min_key, max_key))
            if first_key.dataType == LONG
            else rows
        ),
        keys,
    )


def build_edit_writes(store: TableStore, name: str, edit: Edit) -> dict[str, Write]:
    """Build the write that applies `edit` to the affected folders only. Return an empty dict if no rows match."""
    matches = union_all(
        _find_matching_rows(store, name, keys).select(_FOLDER) for keys in edit.keys
    )
    folders = frozenset(matches.agg(F.collect_set(_FOLDER)).first()[0])
    return (
        {
            name: Append(
                edit.apply(store.read_folders(name, folders)), instead_of=folders
            )
        }
        if folders
        else {}
    )


@dataclass(frozen=True)
class TableSubset:
    """A deduplicated subset of a stored table that tracks each row's source folder."""

    store: TableStore
    name: str
    located: DataFrame
    is_empty: bool

    @classmethod
    def of(cls, store: TableStore, name: str, *key_dfs: DataFrame) -> TableSubset:
        """Select the rows that match any of `key_dfs`. Each holds key columns and should be cheap to read twice."""
        matches, count = materialize_counted(
            union_all(
                _find_matching_rows(store, name, keys) for keys in key_dfs
            ).distinct()
        )
        return cls(store, name, matches if count else matches.limit(0), not count)

    @property
    def rows(self) -> DataFrame:
        return self.located.drop(_FOLDER)

    def replaced_by(self, rows: DataFrame) -> dict[str, Write]:
        """Build the write that replaces this subset with `rows`. An unchanged, non-empty subset yields no write."""
        columns = self.rows.columns
        if self.is_empty:
            return {self.name: Append(rows.select(*columns))}
        row = F.struct(*columns).alias("row")
        old_rows = self.located.select(row, _FOLDER)
        new_rows = rows.select(row, F.lit(True).alias("stays"))
        changes, metrics = materialize_measured(
            old_rows.join(new_rows, "row", "full").filter(
                F.isnull(_FOLDER) | F.isnull("stays")
            ),
            count=F.count(F.lit(1)),
            folders=F.collect_set(_FOLDER),
        )
        if not metrics["count"]:
            return {}
        folders = frozenset(metrics["folders"])
        unchanged_rows = (
            self.store.read_folders(self.name, folders)
            .select(row)
            .join(changes, "row", "left_anti")
        )
        merged_rows = unchanged_rows.union(
            changes.filter("stays").select("row")
        ).select("row.*")
        return {self.name: Append(merged_rows, instead_of=folders)}


def build_replacement_writes(
    subsets: Mapping[str, TableSubset], replacements: Mapping[str, DataFrame]
) -> dict[str, Write]:
    """Build the writes that replace each subset with its entry in `replacements`, if it has one."""
    tasks = {
        name: partial(subsets[name].replaced_by, rows)
        for name, rows in replacements.items()
        if name in subsets
    }
    if not tasks:
        return {}
    spark = next(iter(subsets.values())).store.spark
    return {
        name: writes[name]
        for name, writes in run_concurrently(spark, tasks).items()
        if writes
    }
