"""Materialize intermediate tables in the cluster's shared checkpoint folder.

Writing a DataFrame there and reading it back truncates its lineage in a way that survives executor
loss. It also gives the planner accurate size statistics, so small tables are broadcast and large
ones are not, without join hints.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallylight.session import BROADCAST_ROWS
from tallylight.sources.files import TemporaryFolder

_application_folders: dict[str, TemporaryFolder] = {}
_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scoped_folder", default=None
)
_materialized: WeakKeyDictionary[DataFrame, tuple[TemporaryFolder, str]] = (
    WeakKeyDictionary()
)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    shared_folder = _get_shared_folder(spark)
    if shared_folder not in _application_folders:
        _application_folders[shared_folder] = TemporaryFolder(spark, shared_folder)
    return _application_folders[shared_folder]


def _get_current_folder(spark: SparkSession) -> TemporaryFolder:
    return _scoped_folder.get() or _get_application_folder(spark)


def new_application_path(spark: SparkSession) -> str:
    """Return a unique path on shared storage that lasts until the application exits, even inside a `scratch_scope`."""
    return f"{_get_application_folder(spark).location}/{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path on shared storage, scoped to the active `scratch_scope` or otherwise to the application."""
    return f"{_get_current_folder(spark).location}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in the block on exit, so they do not accumulate in long-running jobs."""
    folder = TemporaryFolder(spark, _get_current_folder(spark).location)
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Eagerly write `rows` to a scratch table and return a scan of it. Already materialized input is returned as is.

    With `partition_by`, filters on that column benefit from partition pruning.
    """
    if rows in _materialized:
        return rows
    spark = rows.sparkSession
    folder = _get_current_folder(spark)
    name = uuid.uuid4().hex
    path = f"{folder.location}/{name}"
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(path, partitionBy=partition_by)
    scan = spark.read.schema(rows.schema).parquet(path)
    if partition_by:
        scan = scan.select(*rows.columns)
    _materialized[scan] = folder, name
    return scan


def release(*scans: DataFrame) -> None:
    """Delete the scratch tables backing scans returned by `materialize`. The scans must not be read afterwards."""
    for scan in scans:
        folder, name = _materialized.pop(scan)
        folder.remove_child(name)


def materialize_measured(
    rows: DataFrame, partition_by: str | None = None, /, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows`, and evaluate whole-table aggregates in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *[expr.alias(name) for name, expr in measures.items()]
    )
    return materialize(observed_df, partition_by), observation.get


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows`, and count them in the same pass."""
    materialized_df, metrics = materialize_measured(
        rows, rows_written=F.count(F.lit(1))
    )
    return materialized_df, metrics["rows_written"]


def materialize_with_join_hint(rows: DataFrame) -> DataFrame:
    """Materialize rows of bounded width, hinting a broadcast join for small row counts and sort-merge otherwise.

    Either hint prevents the other side from being broadcast. This matters when that side is exploded, since Spark
    estimates the output of an explode to be as small as its input.
    """
    materialized_df, count = materialize_counted(rows)
    return materialized_df.hint(
        "broadcast" if count <= BROADCAST_ROWS.of(rows.sparkSession) else "merge"
    )
