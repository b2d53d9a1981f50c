"""Snapshots of the site's tables and the changes produced by write operators."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylight.schema import SITE_TABLES, TABLES, Table


class LazyTables(Mapping):
    """Opens each table on first access, since file listing is slow for large tables."""

    def __init__(
        self, table_names: Iterable[str], open_table: Callable[[str], DataFrame]
    ):
        self._open = open_table
        self._scans: dict[str, DataFrame | None] = dict.fromkeys(table_names)

    def __getitem__(self, name: str) -> DataFrame:
        if self._scans[name] is None:
            self._scans[name] = self._open(name)
        return self._scans[name]

    def __contains__(self, name: object) -> bool:
        return name in self._scans

    def __iter__(self) -> Iterator[str]:
        return iter(self._scans)

    def __len__(self) -> int:
        return len(self._scans)


@dataclass(frozen=True)
class Edit:
    """A row-level transformation, `apply`, that can run on any subset of a table.

    It affects only rows matching one of `keys`, each a DataFrame with a subset of the table's columns.
    """

    keys: Sequence[DataFrame]
    apply: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Change:
    """The result of a write operator.

    `tables` holds the full new contents of every changed table. To let sinks avoid a full rewrite, `inserted`
    also holds the new rows of tables that were only appended to, and `edits` describes the effects of deletes.
    `report_on` builds the same report from any subset of the previous snapshot that contains all edited rows.
    `rejected` lists rejections and their reasons, and `last_ids` the highest ids assigned. `records` holds the
    calls' audit records by table, persisted with the change so that later runs can still report on them.
    `verdicts` has one row per call with its arguments, `reason` and rollback data: `since` holds the follow's
    start time for an unfollow, and the media's previous end time for an `end_live` call.
    """

    report: DataFrame
    tables: Mapping[str, DataFrame]
    inserted: Mapping[str, DataFrame] = field(default_factory=dict)
    rejected: DataFrame | None = None
    last_ids: Mapping[str, int] = field(default_factory=dict)
    records: Mapping[str, DataFrame] = field(default_factory=dict)
    verdicts: DataFrame | None = None
    edits: Mapping[str, Edit] = field(default_factory=dict)
    report_on: Callable[[Snapshot], DataFrame] | None = None

    def but(self, **parts) -> Change:
        """Return a copy with the given fields replaced."""
        return replace(self, **parts)


@dataclass(frozen=True)
class Snapshot:
    """A point-in-time view of the site's tables, keyed by name. Only the tables an operator reads are required."""

    tables: Mapping[str, DataFrame]
    last_ids: Mapping[str, int] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    @property
    def spark(self) -> SparkSession:
        return self[next(iter(self.tables))].sparkSession

    def declared(self) -> list[Table]:
        """Return the schemas of the site tables present in this snapshot."""
        return [table for table in SITE_TABLES if table.name in self]

    def once(self, name: str, *columns: str) -> DataFrame:
        """Return a table's deduplicated rows, selecting its key and `columns`, or all columns if none are given."""
        table = TABLES[name]
        df = (
            self[name].select(*dict.fromkeys([*table.key, *columns]))
            if columns
            else self[name]
        )
        return df.distinct() if table.has_copies else df

    def last_id(self, name: str) -> int:
        """Return the highest id that a table is known to have used, with a minimum of 0."""
        if name in self.last_ids:
            return self.last_ids[name]
        return self[name].agg(F.greatest(F.max("id"), F.lit(0))).first()[0]

    def replace(self, **tables: DataFrame) -> Snapshot:
        return Snapshot(ChainMap(tables, self.tables), self.last_ids)

    def after(self, change: Change) -> Snapshot:
        return Snapshot(
            ChainMap(change.tables, self.tables), {**self.last_ids, **change.last_ids}
        )
