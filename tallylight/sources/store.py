"""A directory of Parquet tables with atomic multi-table commits.

Parquet files are immutable, and overwriting a folder deletes data that a running query may still be
reading. Every write therefore goes to a new folder, and a small manifest, published last, lists the
folders that make up each table:

    <root>/<table>/<version>-<random>/part-*.parquet
    <root>/<table>/<version>-<random>/part=<number>/part-*.parquet    (a partitioned table)
    <root>/_commits/<version>.json

An interrupted job leaves orphaned folders that no manifest references, so readers never see them.
Data is never deleted. A store supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections import ChainMap
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallylight.functions.parallel import run_concurrently
from tallylight.schema import SITE_TABLES, SchemaMismatchError
from tallylight.snapshot import LazyTables, Snapshot
from tallylight.sources import files
from tallylight.sources.partitions import (
    Partitions,
    bloom_filter_options,
    choose_site_layout,
)
from tallylight.sources.scratch import new_scratch_path

# Store property that tracks the highest id assigned so far in each table.
LAST_IDS = "last_ids"

_PARTITION_COLUMN = "part"


@dataclass(frozen=True)
class Replace:
    """Overwrite the table, or only the given partitions, with `rows`. All rows must belong to those partitions."""

    rows: DataFrame
    partitions: Partitions | None = None


@dataclass(frozen=True)
class Append:
    """Append `rows` by column name, using the table's partitioning. They replace any folders in `instead_of`."""

    rows: DataFrame
    instead_of: frozenset[str] = frozenset()


Write = Replace | Append


def build_replace_writes(tables: Mapping[str, DataFrame]) -> dict[str, Write]:
    return {name: Replace(df) for name, df in tables.items()}


def build_bucketed_writes(tables: Mapping[str, DataFrame]) -> dict[str, Write]:
    """Like `build_replace_writes`, but write site tables in their bucketed layouts."""
    return {
        name: Replace(df, choose_site_layout(name, df)) for name, df in tables.items()
    }


def _empty_manifest(version: int) -> dict[str, Any]:
    return {"version": version, "started_at": version, "tables": {}, "properties": {}}


def _column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


def partition_of(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def get_folder_version(folder: str) -> int:
    """Return the version of the commit that wrote a folder."""
    return int(folder.split("/")[1].partition("-")[0])


def source_folder_column() -> Column:
    """Return a column with each row's source folder, for use on a scan of a stored table."""
    return F.regexp_extract(
        "_metadata.file_path",
        rf"/([^/]+/[^/=]+(?:/{_PARTITION_COLUMN}=[^/]+)?)/[^/]+$",
        1,
    )


class TableStore:
    """The tables under `root` as of the latest commit. Omit `root` to create a new store in scratch space.

    `origin` is the fallback folder for tables that the store has not written. It is recorded in each commit.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, origin: str | None = None
    ):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark)
        self._commits = f"{self.root}/_commits"
        self._manifest: dict[str, Any] = _empty_manifest(0)
        if manifest_names := files.list_names(spark, self._commits):
            self._manifest = json.loads(
                files.read_text(spark, f"{self._commits}/{manifest_names[-1]}")
            )
        has_external_origin = origin and files.qualify_path(
            spark, str(origin)
        ) != files.qualify_path(spark, self.root)
        self.origin: str | None = (
            files.qualify_path(spark, str(origin))
            if has_external_origin
            else self._manifest.get("origin")
        )

    def refresh(self) -> None:
        """Load any newer commits made by other jobs."""
        while files.exists(
            self.spark,
            next_path := f"{self._commits}/{self._manifest['version'] + 1:010d}.json",
        ):
            self._manifest = json.loads(files.read_text(self.spark, next_path))

    def __contains__(self, name: str) -> bool:
        return name in self._manifest["tables"]

    @property
    def names(self) -> list[str]:
        return list(self._manifest["tables"])

    @property
    def properties(self) -> Mapping[str, Any]:
        """Metadata committed along with the tables, such as a job's progress."""
        return self._manifest["properties"]

    @property
    def last_ids(self) -> Mapping[str, int]:
        return self.properties.get(LAST_IDS, {})

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self._manifest["tables"][name]["schema"])

    def layout(self, name: str) -> Partitions | None:
        """Return a table's partition layout, if it has one."""
        partition_by = self._manifest["tables"].get(name, {}).get("by")
        return Partitions(partition_by) if partition_by else None

    def folders(self, name: str, partitions: Partitions | None = None) -> list[str]:
        """List a table's folders, optionally restricted to the given partitions of its layout."""
        folders = self._manifest["tables"].get(name, {}).get("parts", [])
        return [
            folder
            for folder in folders
            if not partitions or partition_of(folder) in partitions
        ]

    def read_folders(self, name: str, folders: Iterable[str]) -> DataFrame:
        return self._read({**self._manifest["tables"][name], "parts": sorted(folders)})

    def read(self, name: str, partitions: Partitions | None = None) -> DataFrame:
        """Read a table or the given partitions, using partition pruning if they match the stored layout."""
        if name not in self:
            raise KeyError(f"{self.root} holds no table {name}")
        return self._read(self._manifest["tables"][name], partitions)

    def read_like(
        self, name: str, template_df: DataFrame, partitions: Partitions | None = None
    ) -> DataFrame:
        """Read a table with the columns of `template_df`. Return an empty DataFrame if the table does not exist."""
        return (
            self.read(name, partitions).select(*template_df.columns)
            if name in self
            else template_df.limit(0)
        )

    def snapshot(self, base: Snapshot | None = None) -> Snapshot:
        """Return a snapshot of the current site tables, falling back to `base` for those not in the store."""
        entries = self._manifest["tables"]
        stored_names = [table.name for table in SITE_TABLES if table.name in self]
        stored_tables = LazyTables(stored_names, lambda name: self._read(entries[name]))
        return Snapshot(
            ChainMap(stored_tables, base.tables) if base else stored_tables,
            self.last_ids,
        )

    def commit(
        self,
        writes: Mapping[str, Write],
        properties: Mapping[str, Any] | None = None,
        *,
        start_over: bool = False,
        verify: Callable[[dict[str, DataFrame]], None] | None = None,
    ) -> None:
        """Stage all writes concurrently, then publish them atomically.

        `start_over` drops all other tables and properties from the manifest. `verify` receives the staged
        tables before they are published, and can abort the commit by raising.
        """
        version = self._manifest["version"] + 1
        staging_tasks = {
            name: partial(self._stage, name, write, version)
            for name, write in writes.items()
        }
        staged_entries = run_concurrently(self.spark, staging_tasks)
        if verify:
            verify({name: self._read(entry) for name, entry in staged_entries.items()})
        base_manifest = _empty_manifest(version) if start_over else self._manifest
        manifest = {
            "version": version,
            "started_at": base_manifest["started_at"],
            "origin": self.origin,
            "tables": {**base_manifest["tables"], **staged_entries},
            "properties": {**base_manifest["properties"], **(properties or {})},
        }
        files.publish(
            self.spark,
            self._commits,
            f"{version:010d}.json",
            json.dumps(manifest).encode(),
        )
        self._manifest = manifest

    def checkpoint_location(self, stream_name: str) -> str:
        """Return the checkpoint path for a stream writing to this store. Resetting the store resets the stream."""
        return self._path(f"_checkpoints/{self._manifest['started_at']}/{stream_name}")

    def unused_folders(self) -> list[str]:
        """List the folders not referenced by the latest commit, for a retention job to remove."""
        referenced = {
            part
            for entry in self._manifest["tables"].values()
            for part in entry["parts"]
        }
        names = [
            name
            for name in files.list_names(self.spark, self.root)
            if not name.startswith("_")
        ]
        parts = [
            f"{name}/{part}"
            for name in names
            for part in files.list_names(self.spark, self._path(name))
        ]
        for folder in sorted(
            {part.rpartition("/")[0] for part in referenced}.intersection(parts)
        ):
            parts.remove(folder)
            parts += self._partitions_in(folder)
        return [self._path(part) for part in parts if part not in referenced]

    def _path(self, relative_path: str) -> str:
        return f"{self.root}/{relative_path}"

    def _partitions_in(self, folder: str) -> list[str]:
        return [
            f"{folder}/{name}"
            for name in files.list_names(self.spark, self._path(folder))
            if "=" in name
        ]

    def _read(
        self, entry: Mapping[str, Any], partitions: Partitions | None = None
    ) -> DataFrame:
        if partitions and partitions.by != entry.get("by"):
            return self._read(entry).filter(partitions.condition)
        paths = [
            self._path(part)
            for part in entry["parts"]
            if not partitions or partition_of(part) in partitions
        ]
        return self.spark.read.schema(StructType.fromJson(entry["schema"])).parquet(
            *paths
        )

    def _stage(self, name: str, write: Write, version: int) -> dict[str, Any]:
        """Write one new folder and return the table's updated manifest entry."""
        df = write.rows
        schema = write.rows.schema
        layout = self.layout(name)
        retained_parts = []
        if isinstance(write, Append) and name in self:
            schema = self.schema(name)
            retained_parts = [
                part for part in self.folders(name) if part not in write.instead_of
            ]
            if _column_types(schema) != _column_types(df.schema):
                raise SchemaMismatchError(
                    f"table {name} holds {_column_types(schema)}, not {_column_types(df.schema)}"
                )
        elif isinstance(write, Replace):
            if write.partitions and layout == write.partitions.only(None):
                retained_parts = [
                    part
                    for part in self.folders(name)
                    if partition_of(part) not in write.partitions
                ]
            elif (
                write.partitions
                and write.partitions.values is not None
                and name in self
            ):
                df = df.unionByName(self.read(name).filter(~write.partitions.condition))
            layout = write.partitions

        folder = f"{name}/{version:010d}-{uuid.uuid4().hex[:8]}"
        if not layout:
            df.write.parquet(self._path(folder))
            return {"schema": schema.jsonValue(), "parts": [*retained_parts, folder]}
        # Rebalance so that a small partition produces one file while a large one is still split across tasks.
        df = df.withColumn(_PARTITION_COLUMN, layout.column).hint(
            "rebalance", _PARTITION_COLUMN
        )
        df.write.options(**bloom_filter_options(name)).parquet(
            self._path(folder), partitionBy=_PARTITION_COLUMN
        )
        return {
            "schema": schema.jsonValue(),
            "by": layout.by,
            "parts": retained_parts + self._partitions_in(folder),
        }


def overwrite_table(
    store: TableStore, name: str, rows: DataFrame, **other_tables: DataFrame
) -> DataFrame:
    """Overwrite a table, reset its last id and return it as stored. `other_tables` are replaced in the same commit."""
    last_ids = {
        table: last_id for table, last_id in store.last_ids.items() if table != name
    }
    store.commit(
        build_replace_writes({name: rows, **other_tables}), {LAST_IDS: last_ids}
    )
    return store.read(name)
