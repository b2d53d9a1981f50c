"""Tests for snapshot diffs and for migrating a SQL dump with different table and column names."""

from __future__ import annotations

import json

import pytest

from tallylight import TableStore
from tallylight.operators import differences
from tallylight.operators.replay import WRITE_AND_DELETE_OPS
from tallylight.plans import discovery
from tallylight.plans.loading import migrate_source_dump
from tallylight.plans.snapshots import diff_snapshots
from tallylight.schema import EXPORT_TABLES, SchemaMismatchError
from tallylight.sources.exports import verify_exports
from tallylight.sources.insert_dump import NameMap
from tests.support.compare import assert_rows
from tests.support.rows import Tables, at, media, message, snapshot, write_exports
from tests.support.sequential import SequentialSite
from tests.support.work import measured


def reference_diff(old_tables: Tables, new_tables: Tables) -> list[tuple]:
    def normalize(column: str, value):
        if column == "tags":
            return {tag.lower() for tag in value or [] if tag is not None}
        return value or 0 if column in ("viewers", "followers") else value

    report = []
    for table in EXPORT_TABLES:
        old, new = (
            {tuple(map(row.get, table.key)): row for row in tables[table.name]}
            for tables in (old_tables, new_tables)
        )
        row_diffs = [
            {
                name
                for name in table.columns
                if normalize(name, old[key][name]) != normalize(name, new[key][name])
            }
            for key in old.keys() & new.keys()
        ]
        counts = (
            len(new) - len(row_diffs),
            len(old) - len(row_diffs),
            sum(map(bool, row_diffs)),
            row_diffs.count(set()),
        )
        report += [
            (
                table.name,
                column,
                *counts,
                sum(column in changed_columns for changed_columns in row_diffs),
            )
            for column in table.columns
        ]
    return report


def test_diff_snapshots_matches_reference_and_syncs_replica(
    spark, messy, messy_dir, tmp_path
):
    replayed_site = SequentialSite(messy).replay(
        messy["call_log"], WRITE_AND_DELETE_OPS
    )
    new_tables = {
        name: list(rows.values()) for name, rows in replayed_site.tables.items()
    }

    report_df = diff_snapshots(
        spark,
        messy_dir,
        write_exports(tmp_path / "later", new_tables),
        tmp_path / "out",
    )

    assert_rows(report_df, reference_diff(messy, new_tables))
    replica = TableStore(spark, tmp_path / "out").snapshot()
    assert_rows(replica.once("user_follows"), new_tables["user_follows"])


def test_diff_table_ignores_semantically_equal_values(spark):
    old_rows = [
        media(1, viewers=None, tags=None),
        media(2, tags=["ΚΟΣ", "b", None]),
        media(3, title=""),
        media(4),
    ]
    new_rows = [
        media(1, viewers=0, tags=[]),
        media(2, tags=["B", "κος", "b"]),
        media(3, title=None, views=1),
        media(5),
    ]

    changes_df = differences.diff_table(
        snapshot(spark, {"media": old_rows}),
        snapshot(spark, {"media": new_rows}),
        "media",
    )

    expected = [
        (3, "updated", ["title", "views"], 0, 1),
        (4, "deleted", [], 0, None),
        (5, "inserted", [], None, 0),
    ]
    assert_rows(
        changes_df.select("id", "change", "changed_columns", "old.views", "new.views"),
        expected,
    )


def test_diff_table_shuffles_each_row_at_most_once_with_duplicates(spark):
    messages = [message(id, at(id)) for id in range(1_000)]
    old_rows = messages[:-1] + messages[:10]
    new_rows = messages[1:] + messages[-10:]
    old_snapshot, new_snapshot = (
        snapshot(spark, {"messages": rows}) for rows in (old_rows, new_rows)
    )

    with measured(spark) as metrics:
        changes = differences.diff_table(
            old_snapshot, new_snapshot, "messages"
        ).collect()

    assert_rows(
        [(row.id, row.change) for row in changes], [(0, "deleted"), (999, "inserted")]
    )
    assert metrics.rows_shuffled <= len(old_rows) + len(new_rows)


def test_out_of_sync_replica_is_not_published(spark, empty_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(differences, "catch_up", lambda df, *_: df)
    with pytest.raises(RuntimeError, match="up to date: media"):
        diff_snapshots(
            spark,
            empty_dir,
            write_exports(tmp_path / "later", {"media": [media(1)]}),
            tmp_path / "out",
        )
    assert "media" not in TableStore(spark, tmp_path / "out")


# Synthetic dump with deliberately malformed lines.
FOREIGN_DUMP = """\
INSERT INTO `shows` (`id`, `name`, `starts`, `streamer_id`, `category_id`) VALUES
(1, 'NULL', '1970-01-01 00:01:00', 7, 3),
(2, '', NULL, 7, 3),
(3, 'cut off;
INSERT INTO topics (name, id) VALUES ('Chess', 3);
INSERT INTO show_tags (tag_name, media_id) VALUES ('é', 1),
('z', 1);
INSERT INTO invoices (id) VALUES (1);
INSERT INTO topics (id, colour) VALUES (4, 'red');
"""
FOREIGN_NAMES = {
    "tables": {"shows": "media", "topics": "categories", "show_tags": "media_tags"},
    "columns": {"starts": "begin_at", "shows.name": "title"},
}


def test_migration_applies_name_map_and_writes_valid_exports(spark, tmp_path):
    (tmp_path / "dump.sql").write_text(FOREIGN_DUMP)
    (tmp_path / "names.json").write_text(json.dumps(FOREIGN_NAMES))
    exports_dir = str(tmp_path / "exports")

    migrated_df = migrate_source_dump(
        spark, str(tmp_path / "dump.sql"), tmp_path / "names.json", exports_dir
    )

    common_values = [None, "0", "0", "0", None, None, "7", "3"]
    expected = [
        ("media", "1", ["1", None, "NULL", "60", *common_values], ["z", "é"]),
        ("media", "2", ["2", None, "", None, *common_values], []),
        ("categories", "3", ["3", "Chess"], []),
    ]
    assert_rows(migrated_df, expected)
    quarantined_df = spark.read.parquet(
        f"{exports_dir}/unreadable_lines.parquet"
    ).select("reason")
    assert_rows(
        quarantined_df, [("not_a_row",), ("unknown_table",), ("bad_column_list",)]
    )
    verify_exports(spark, exports_dir)
    assert_rows(discovery.category_viewers(spark, exports_dir), [(3, "Chess", 0, 0)])


def test_name_map_rejects_targets_missing_from_schema():
    with pytest.raises(SchemaMismatchError, match="acounts, begins_at"):
        NameMap.from_json(
            '{"tables": {"member": "acounts"}, "columns": {"starts": "begins_at"}}'
        )


def test_migration_stages_each_row_once_without_shuffling(spark, tmp_path):
    num_rows = 2_000
    values_sql = ",\n".join(f"({sender_id}, -1)" for sender_id in range(num_rows))
    (tmp_path / "dump.sql").write_text(
        f"INSERT INTO friend (sender_id, receiver_id) VALUES\n{values_sql};\n"
    )
    (tmp_path / "names.json").write_text(
        json.dumps({"tables": {"friend": "friendships"}})
    )

    with measured(spark) as metrics:
        migrated_df = migrate_source_dump(
            spark, str(tmp_path / "dump.sql"), tmp_path / "names.json"
        )

    assert_rows(
        migrated_df,
        [
            ("friendships", f"{sender_id}:-1", [str(sender_id), "-1", "0"], None)
            for sender_id in range(num_rows)
        ],
    )
    assert metrics.rows_shuffled < 100 and metrics.rows_written < 2.1 * num_rows
