"""Helpers for building small test datasets from plain dictionaries. All names, addresses and hashes are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallylight import Snapshot
from tallylight.schema import CALL_LOG, EXPORT_TABLES, FOLLOW_BATCHES, TABLES

Tables = Mapping[str, list[dict]]

START = datetime(2024, 6, 1)


def at(seconds: int) -> datetime:
    return START + timedelta(seconds=seconds)


def account(id: int, **values) -> dict:
    return {
        "id": id,
        "username": f"user{id}",
        "email": f"user{id}@example.test",
        "password": "not-a-hash",
        "status": "online",
        "views": 0,
        "followers": 0,
        **values,
    }


def media(id: int, **values) -> dict:
    return {
        "id": id,
        "file_id": f"file{id}",
        "title": f"show {id}",
        "begin_at": at(-3_600),
        "published": False,
        "views": 0,
        "viewers": 0,
        "streamer_id": 1,
        "category_id": 1,
        **values,
    }


def follow(
    follower_id: int,
    streamer_id: int,
    begin_at: datetime | None = at(-86_400),
    **values,
) -> dict:
    return {
        "follower_id": follower_id,
        "streamer_id": streamer_id,
        "begin_at": begin_at,
        **values,
    }


def friendship(sender_id: int, receiver_id: int, accepted: bool | None = True) -> dict:
    return {"sender_id": sender_id, "receiver_id": receiver_id, "accepted": accepted}


def message(id: int, sent_at: datetime | None, **values) -> dict:
    return {
        "id": id,
        "text": "hello",
        "sent_at": sent_at,
        "sender_id": 1,
        "media_id": 1,
        **values,
    }


def call(op: str, **values) -> dict:
    return {"op": op, **values}


def fill_seq_and_ts(calls: Iterable[dict]) -> list[dict]:
    """Default each call's `seq` to its 1-based position and its `ts` to that many seconds after `START`."""
    return [{"seq": seq, "ts": at(seq), **row} for seq, row in enumerate(calls, 1)]


def fill_missing_columns(table_name: str, row: dict) -> dict:
    """Return the row with all of the table's columns in schema order, using None for missing values."""
    return {column: row.get(column) for column in TABLES[table_name].columns}


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), schema=to_arrow_schema(TABLES[table_name].struct)
    )


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLES[table_name].struct
    )


def table(spark: SparkSession, **columns: list) -> DataFrame:
    """Create an ad hoc DataFrame from lists of column values."""
    return spark.createDataFrame(pa.table(columns))


def make_call_log(spark: SparkSession, *calls: dict) -> DataFrame:
    return make_dataframe(spark, "call_log", fill_seq_and_ts(calls))


def snapshot(spark: SparkSession, tables: Tables) -> Snapshot:
    return Snapshot(
        {
            export.name: make_dataframe(spark, export.name, tables.get(export.name, []))
            for export in EXPORT_TABLES
        }
    )


def append_file(data_dir: Path | str, table_name: str, rows: Iterable[dict]) -> None:
    """Atomically add a Parquet part file to a table by writing it under a hidden name, then renaming it."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(make_arrow_table(table_name, rows), table_dir / f".{file_name}")
    (table_dir / f".{file_name}").rename(table_dir / file_name)


def write_exports(data_dir: Path, tables: Tables) -> str:
    """Write all export tables, the call log and the follow batches. Omitted tables are written empty."""
    for table_spec in (*EXPORT_TABLES, CALL_LOG, FOLLOW_BATCHES):
        append_file(data_dir, table_spec.name, tables.get(table_spec.name, []))
    return str(data_dir)


def read_export_rows(data_dir: str, *table_names: str) -> Tables:
    """Read the given tables from an export directory as lists of dictionaries."""
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in table_names
    }
