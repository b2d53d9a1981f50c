"""Tests for row-level lookups and updates, rebucketing and compaction of stored tables."""

from __future__ import annotations

from tallylight import TableStore
from tallylight.session import BUCKET_BYTES, STATE_BUCKETS
from tallylight.snapshot import Change
from tallylight.sources import upkeep
from tallylight.sources.excerpts import TableSubset
from tallylight.sources.journal import (
    HANDLED_CALLS,
    to_journal_entries,
    commit_change,
    read_entries_since,
)
from tallylight.sources.partitions import Partitions
from tallylight.sources.store import Append, Replace
from tallylight.sources.upkeep import compact_tables
from tests.support.compare import assert_rows, settings
from tests.support.rows import table


def test_rewrites_only_partitions_with_changed_rows(spark, tmp_path):
    store = TableStore(spark, tmp_path / "a store=with odd/name")
    notes_df = table(spark, id=[1, 2, 2, 11, 21], text=["a", None, None, "c", "d"])
    store.commit({"notes": Replace(notes_df, Partitions("id div 10"))})
    folders_before = set(store.folders("notes"))
    subset = TableSubset.of(store, "notes", table(spark, id=[2, 11, 99, None]))
    assert_rows(subset.rows, [(2, None), (11, "c")])
    assert subset.replaced_by(subset.rows) == {}

    store.commit(subset.replaced_by(table(spark, id=[2, 11, 22], text=["b", "c", "e"])))

    assert_rows(
        store.read("notes"), [(1, "a"), (2, "b"), (11, "c"), (21, "d"), (22, "e")]
    )
    assert [
        folder.rpartition("/")[2]
        for folder in folders_before - set(store.folders("notes"))
    ] == ["part=0"]


def test_looks_up_rows_by_any_column_in_unpartitioned_table(spark):
    store = TableStore(spark)
    for ids in ([1, 2], [3, 4]):
        store.commit(
            {"notes": Append(table(spark, id=ids, text=[f"n{id}" for id in ids]))}
        )
    unchanged_folder = store.folders("notes")[0]

    subset = TableSubset.of(
        store, "notes", table(spark, text=["n3"]), table(spark, id=[3])
    )
    store.commit(subset.replaced_by(subset.rows.limit(0)))

    assert_rows(store.read("notes").select("id"), [(1,), (2,), (4,)])
    assert store.folders("notes")[0] == unchanged_folder


def test_bucket_count_grows_with_table_size(spark):
    store = TableStore(spark)
    bucket_keys = {"numbers": "id"}
    store.commit({"numbers": Append(spark.range(0, 20_000, 1, 1))})

    with settings(spark, {STATE_BUCKETS.key: 2}):
        compact_tables(store, bucket_keys)
        assert len(store.folders("numbers")) == 2
        with settings(spark, {BUCKET_BYTES.key: 16_000}):
            compact_tables(store, bucket_keys)
        rebucketed_folders = store.folders("numbers")
        compact_tables(store, bucket_keys)

    assert (
        len(rebucketed_folders) == 8 and store.folders("numbers") == rebucketed_folders
    )
    assert (
        store.read("numbers").distinct().count()
        == store.read("numbers").count()
        == 20_000
    )


def test_compaction_merges_small_appends_and_skips_compacted_folders(
    spark, monkeypatch
):
    monkeypatch.setattr(upkeep, "CROWDED_FOLDERS", 3)
    store = TableStore(spark)
    folders_per_compaction = []
    for seq in range(9):
        df = table(spark, seq=[seq])
        commit_change(
            store,
            Change(
                df,
                {},
                records={"notes": df, HANDLED_CALLS: to_journal_entries(df, seq)},
            ),
        )
        if seq in (5, 8):
            compact_tables(store)
            folders_per_compaction.append(store.folders("notes"))

    assert (
        list(map(len, folders_per_compaction)) == [2, 3]
        and folders_per_compaction[1][:2] == folders_per_compaction[0]
    )
    assert_rows(store.read("notes"), zip(range(9)))
    assert (
        len(store.folders(HANDLED_CALLS)) == 3 and read_entries_since(store, 9) is None
    )
    assert_rows(read_entries_since(store, 4).select("seq"), zip(range(4, 9)))
