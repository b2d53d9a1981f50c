"""Tests for exports, the table store, scratch storage and the CLI."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallylight import TableStore, cli
from tallylight.functions.parallel import run_concurrently
from tallylight.plans import get_equivalent_sql, loading
from tallylight.plans.catalog import JOBS
from tallylight.schema import EXPORT_TABLES, SITE_TABLES, SchemaMismatchError
from tallylight.sources.exports import verify_exports
from tallylight.sources.partitions import Partitions
from tallylight.sources.scratch import (
    materialize,
    release,
    new_scratch_path,
    scratch_scope,
)
from tallylight.sources.store import Append, Replace, overwrite_table
from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.rows import (
    account,
    call,
    append_file,
    follow,
    media,
    fill_seq_and_ts,
    table,
    write_exports,
)


def test_verify_exports_reports_all_schema_mismatches(spark, tmp_path):
    for table_spec in EXPORT_TABLES:
        if table_spec.name not in ("clips", "teams"):
            append_file(tmp_path, table_spec.name, [])
    pq.write_table(pa.table({"id": ["1"], "name": ["a"]}), tmp_path / "teams.parquet")

    with pytest.raises(SchemaMismatchError) as exc_info:
        verify_exports(spark, str(tmp_path))

    assert "table clips is missing" in str(exc_info.value)
    assert "column teams.description is missing" in str(exc_info.value)
    assert "column teams.id is string, expected bigint" in str(exc_info.value)


def test_load_snapshot_replaces_all_store_contents(spark, messy_dir, tmp_path):
    stale_df = table(spark, id=[123])
    TableStore(spark, tmp_path).commit(
        {"messages": Replace(stale_df), "notes": Replace(stale_df)}, {"last_ids": {}}
    )

    assert_matches_sql(
        loading.load_snapshot(spark, messy_dir, tmp_path),
        messy_dir,
        get_equivalent_sql("load_snapshot"),
    )

    store = TableStore(spark, tmp_path)
    assert set(store.names) == {
        "rejected_rows",
        *(table_spec.name for table_spec in SITE_TABLES),
    }
    for table_spec in SITE_TABLES:
        assert (
            store.read(table_spec.name).schema.simpleString()
            == table_spec.struct.simpleString()
        )
    rejected_rows = (
        store.read("rejected_rows").filter("table_name = 'accounts'").collect()
    )
    assert {row.reason.split(":")[0] for row in rejected_rows} >= {"null", "domain"}
    assert not any('"password"' in row.row for row in rejected_rows)


def test_table_can_be_overwritten_by_query_on_itself(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    original_df = overwrite_table(store, "numbers", table(spark, n=[1, 2, 3]))

    overwrite_table(store, "numbers", original_df.filter("n > 1"))

    assert_rows(TableStore(spark, tmp_path).read("numbers"), [(2,), (3,)])
    assert original_df.count() == 3
    assert [
        spark.read.parquet(folder).count() for folder in store.unused_folders()
    ] == [3]


def test_appends_match_columns_by_name(spark):
    store = TableStore(spark)
    store.commit({"pairs": Append(table(spark, a=[1], b=[2]))})
    store.commit({"pairs": Append(table(spark, b=[4], a=[3]))})
    assert_rows(store.read("pairs"), [(1, 2), (3, 4)])

    with pytest.raises(SchemaMismatchError, match="pairs"):
        store.commit({"pairs": Append(table(spark, a=["5"], b=[6]))})


def test_failed_commit_leaves_tables_unchanged(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    numbers_df = overwrite_table(store, "good", table(spark, n=[1]))

    def reject_commit(staged_tables):
        assert staged_tables["good"].count() == 0
        raise ValueError("made-up objection")

    with pytest.raises(Exception, match="made-up failure"):
        failing_df = numbers_df.selectExpr(
            "CAST(raise_error('made-up failure') AS BIGINT) AS n"
        )
        store.commit({"good": Append(numbers_df), "bad": Replace(failing_df)})
    with pytest.raises(ValueError, match="made-up objection"):
        store.commit(
            {"good": Replace(numbers_df.filter("false"))}, verify=reject_commit
        )

    reopened_store = TableStore(spark, tmp_path)
    assert reopened_store.names == ["good"]
    assert_rows(reopened_store.read("good"), [(1,)])


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    first_writer = TableStore(spark, tmp_path)
    second_writer = TableStore(spark, tmp_path)
    first_writer.commit({}, {"writer": 1})
    with pytest.raises(FileExistsError):
        second_writer.commit({}, {"writer": 2})
    assert TableStore(spark, tmp_path).properties == {"writer": 1}


def test_partition_overwrite_preserves_other_partition_files(spark):
    store = TableStore(spark)
    partitioning = Partitions("n div 10")
    store.commit({"numbers": Replace(table(spark, n=[1, 2, 11, 21]), partitioning)})
    untouched_files = store.read("numbers", partitioning.only([2])).inputFiles()

    store.commit(
        {"numbers": Replace(table(spark, n=[3, 31]), partitioning.only([0, 1, 3]))}
    )

    assert_rows(store.read("numbers"), [(3,), (21,), (31,)])
    assert (
        store.read("numbers", partitioning.only([1, 2])).inputFiles() == untouched_files
    )
    assert sorted(
        spark.read.parquet(folder).count() for folder in store.unused_folders()
    ) == [1, 2]


def test_table_with_different_partitioning_is_filtered_on_read_and_rewritten_on_replace(
    spark,
):
    store = TableStore(spark)
    odd_partition = Partitions("n % 2").only([1])
    store.commit(
        {"numbers": Replace(table(spark, n=[1, 2, 11]), Partitions("n div 10"))}
    )
    store.commit({"numbers": Append(table(spark, n=[4, 5]))})
    assert_rows(store.read("numbers", odd_partition), [(1,), (5,), (11,)])

    store.commit({"numbers": Replace(table(spark, n=[7]), odd_partition)})

    assert_rows(store.read("numbers"), [(2,), (4,), (7,)])
    assert store.layout("numbers") == odd_partition.only(None)


def test_scratch_tables_use_configured_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        Path(spark.conf.get("spark.checkpoint.dir")).as_posix() in file
        for file in materialized_df.inputFiles()
    )
    assert materialize(materialized_df) is materialized_df


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def exists_on_disk(df) -> bool:
        return all(Path(urlparse(file).path).exists() for file in df.inputFiles())

    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_df = run_concurrently(
            spark, {"table": lambda: materialize(spark.range(3))}
        )["table"]
        assert exists_on_disk(scoped_df)

    assert exists_on_disk(unscoped_df)
    assert not exists_on_disk(scoped_df)
    release(unscoped_df)
    assert not exists_on_disk(unscoped_df)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    fake_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(fake_session)


def test_cli_passes_typed_options_and_saves_result(
    spark, messy_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    cli.main(
        [
            "category_viewers",
            messy_dir,
            "--category-id",
            "1",
            "--save",
            str(tmp_path / "result"),
        ]
    )

    sql = f"SELECT * FROM ({get_equivalent_sql('category_viewers')}) WHERE id = 1"
    assert_matches_sql(spark.read.parquet(str(tmp_path / "result")), messy_dir, sql)


def test_cli_runs_load_replay_and_audit_in_sequence(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    call_log = fill_seq_and_ts(
        [call("follow", user_id=1, peer_id=2), call("watch", user_id=2, media_id=1)]
    )
    tables = {
        "accounts": [account(1, followers=5), account(2)],
        "media": [media(1)],
        "user_follows": [follow(2, 1)],
    }
    exports_dir = write_exports(tmp_path / "data", {**tables, "call_log": call_log})
    store_dir = str(tmp_path / "site")

    cli.main(["load_snapshot", exports_dir, "--out-dir", store_dir])
    cli.main(["replay_call_log", store_dir, "--out-dir", store_dir])
    cli.main(["reconcile_counters", store_dir, "--save", str(tmp_path / "audit")])

    expected = [
        ("viewers", 1, 1, 1, 0),
        ("followers", 1, 6, 1, 5),
        ("followers", 2, 1, 1, 0),
    ]
    assert_rows(spark.read.parquet(str(tmp_path / "audit")), expected)


def test_store_reads_fall_back_to_exports_for_unwritten_tables(spark, tmp_path):
    call_log = fill_seq_and_ts([call("watch", user_id=1, media_id=1)])
    tables = {
        "accounts": [account(1)],
        "media": [media(1)],
        "categories": [{"id": 1, "name": "Chess"}],
        "call_log": call_log,
    }
    JOBS["apply_watch_changes"](
        spark, write_exports(tmp_path / "data", tables), tmp_path / "site"
    )

    assert_rows(
        JOBS["category_viewers"](spark, str(tmp_path / "site")), [(1, "Chess", 1, 1)]
    )
