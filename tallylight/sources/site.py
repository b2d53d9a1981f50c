"""Load the site's tables from either an exports folder or a table store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallylight.snapshot import Snapshot
from tallylight.sources.exports import read_call_log, read_exports
from tallylight.sources.store import TableStore


def read_site(spark: SparkSession, folder: str) -> Snapshot:
    """Read the current site snapshot. Tables that a store has never written fall back to its origin folder."""
    store = TableStore(spark, folder)
    if not store.names:
        return read_exports(spark, folder)
    return store.snapshot(read_site(spark, store.origin) if store.origin else None)


def resolve_exports_folder(spark: SparkSession, folder: str) -> str:
    """Follow a store's origins back to its exports folder. Return `folder` itself if it has no origin."""
    origin = TableStore(spark, folder).origin
    return resolve_exports_folder(spark, origin) if origin else folder


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read the call log from `folder` or, for a store, from its original exports folder."""
    return read_call_log(spark, resolve_exports_folder(spark, folder))


def open_site(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> tuple[TableStore, Snapshot]:
    """Return the output store and its current site snapshot, which falls back to the tables in `data_dir`."""
    store = TableStore(spark, out_dir, origin=data_dir)
    return store, store.snapshot(read_site(spark, data_dir))
