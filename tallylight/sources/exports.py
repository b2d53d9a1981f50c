"""Read, write and validate table exports, each stored as a `NAME.parquet` file or folder."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallylight.functions.parallel import run_concurrently
from tallylight.schema import EXPORT_TABLES, TABLES, SchemaMismatchError
from tallylight.snapshot import LazyTables, Snapshot
from tallylight.sources import files


def scan_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(TABLES[name].struct).parquet(f"{folder}/{name}.parquet")


def read_call_log(spark: SparkSession, folder: str) -> DataFrame:
    return scan_table(spark, folder, "call_log")


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read one table as a file stream with its declared schema. A large backlog is split into micro-batches."""
    reader = spark.readStream.schema(TABLES[name].struct).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # Use a glob because it can also match a single file, whereas a plain path must be a folder.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


def read_exports(
    spark: SparkSession, folder: str, names: Sequence[str] | None = None
) -> Snapshot:
    """Return a snapshot of the named export tables in `folder`, or of all eleven by default."""
    return Snapshot(
        LazyTables(
            names or [table.name for table in EXPORT_TABLES],
            partial(scan_table, spark, folder),
        )
    )


def write_exports(site: Snapshot, folder: str) -> None:
    """Write all eleven export tables with their declared schemas. They must not already exist in `folder`."""
    writes = {
        table.name: partial(
            site[table.name].to(table.struct).write.parquet,
            f"{folder}/{table.name}.parquet",
        )
        for table in EXPORT_TABLES
    }
    run_concurrently(site.spark, writes)


def _find_schema_errors(spark: SparkSession, folder: str, name: str) -> list[str]:
    path = f"{folder}/{name}.parquet"
    if not files.exists(spark, path):
        return [f"table {name} is missing"]
    actual_types = dict(spark.read.parquet(path).dtypes)
    errors = []
    for field in TABLES[name].fields:
        expected_type = field.dtype.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {name}.{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"column {name}.{field.name} is {actual_types[field.name]}, expected {expected_type}"
            )
    return errors


def verify_exports(spark: SparkSession, folder: str) -> None:
    """Validate the exports, raising `SchemaMismatchError` with any missing tables, missing columns and wrong types.

    Without this check, a scan with a declared schema would silently read a missing column as nulls.
    """
    checks = {
        table.name: partial(_find_schema_errors, spark, folder, table.name)
        for table in EXPORT_TABLES
    }
    errors = [
        error
        for table_errors in run_concurrently(spark, checks).values()
        for error in table_errors
    ]
    if errors:
        raise SchemaMismatchError(
            f"the exports in {folder} do not fit the schema: {'; '.join(errors)}"
        )
