"""Test reading and writing SQL INSERT dumps. All data is synthetic, and some is deliberately malformed."""

from __future__ import annotations

import itertools

import pytest

from tallylight import TableStore
from tallylight.plans.discovery import search_media
from tallylight.plans.loading import import_insert_dump, import_site_dump
from tallylight.sources.insert_dump import (
    build_multi_table_inserts,
    read_insert_dump,
    write_insert_dump,
)
from tests.support.compare import assert_rows, settings
from tests.support.rows import at, follow, make_dataframe, message
from tests.support.work import measured


def test_special_characters_round_trip_across_file_splits(spark, tmp_path):
    texts = [
        "".join(text)
        for length in range(4)
        for text in itertools.product("\\'n\n\r,;) ", repeat=length)
    ]
    texts += [
        None,
        "NULL",
        "-- no comment",
        "INSERT INTO",
        "\0\b\t\x1a",
        "\x85\u2028",
        "é猫😀",
        "\\'" * 20_000,
    ]
    df = make_dataframe(
        spark,
        "messages",
        [
            message(-id, at(id) if id else None, text=text)
            for id, text in enumerate(texts)
        ],
    )
    reordered_df = df.select("media_id", "text", "id", "sender_id", "sent_at")
    write_insert_dump(
        reordered_df.union(reordered_df),
        "messages",
        str(tmp_path / "dump"),
        rows_per_statement=700,
    )

    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 4_000,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        dump = read_insert_dump(spark, str(tmp_path / "dump"), "messages")

    assert_rows(dump.tables["messages"], df)
    assert dump.unreadable.collect() == []


@pytest.mark.parametrize("name", ["accounts", "media"])
def test_binary_boolean_and_array_columns_round_trip(spark, messy, tmp_path, name):
    df = make_dataframe(spark, name, messy[name])
    write_insert_dump(df, name, str(tmp_path / "dump"))
    assert_rows(import_insert_dump(spark, str(tmp_path / "dump"), table=name), df)


HAND_WRITTEN_DUMP = """\
-- a comment
(9, 9, 1),
insert into friendships (receiver_id, `sender_id`) values
(1, 2),

( '3',4 ) ,
(5),
(x, 6),
(7, 'open),
(NULL, 8);
(10, 10);
INSERT INTO `teams` (`id`, `name`) VALUES
(1, 'it''s');
INSERT INTO `friendships` (`sender_id`, `colour`) VALUES
(11, 'red');
INSERT INTO `friendships` (`accepted`, `sender_id`, `receiver_id`) VALUES
(1, 12, 13);
"""


def test_malformed_lines_are_quarantined_with_reason(spark, tmp_path):
    (tmp_path / "dump.sql").write_bytes(
        HAND_WRITTEN_DUMP.replace("\n", "\r\n").encode()
    )

    loaded_df = import_insert_dump(
        spark, str(tmp_path / "dump.sql"), tmp_path / "out", table="friendships"
    )

    assert_rows(
        loaded_df, [(2, 1, False), (4, 3, False), (8, None, False), (12, 13, True)]
    )
    assert_rows(
        TableStore(spark, tmp_path / "out")
        .read("unreadable_lines")
        .select("line", "reason"),
        [
            ("(9, 9, 1),", "outside_statement"),
            ("(5),", "wrong_value_count"),
            ("(x, 6),", "bad_value:receiver_id"),
            ("(7, 'open),", "not_a_row"),
            ("(10, 10);", "outside_statement"),
            ("(11, 'red');", "bad_column_list"),
        ],
    )
    assert_rows(
        read_insert_dump(spark, str(tmp_path / "dump.sql"), "teams").tables["teams"],
        [(1, "it's", None)],
    )


FULL_SITE_DUMP = f"""\
INSERT INTO user_follows (follower_id, streamer_id, begin_at) VALUES (2, 1, '1970-01-01 00:01:00'),
(9, 1, '1970-01-01 00:00:05'),
(1, 2, NULL);
INSERT INTO accounts (id, username, email, password, followers) VALUES (1, 'ann', 'a@example.test', 'x', 5),
(2, 'ANN', 'b@example.test', 'x', 0);
INSERT INTO tags (name) VALUES ('chess');
('astray');
INSERT INTO media (id, file_id, title, begin_at, streamer_id, category_id) VALUES
(7, 'f', 'é', '2024-01-01 00:00:00', 1, 1);
INSERT INTO media_tags (tag_name, media_id) VALUES ('chess', 7),
('{"t" * 129}', 7);
INSERT INTO badges (id) VALUES (1);
"""


def test_restores_full_site_from_single_dump(spark, tmp_path):
    (tmp_path / "dump.sql").write_text(FULL_SITE_DUMP)

    report = import_site_dump(
        spark, str(tmp_path / "dump.sql"), tmp_path / "out"
    ).collect()

    totals = {tuple(row[:2]): tuple(row[2:]) for row in report}
    assert len({name for name, _ in totals}) == 14 and len(totals) == 65
    assert totals["accounts", "followers"] == (1, 1, 0, 7)
    assert totals["user_follows", "begin_at"] == (2, 1, 0, 65)
    assert (totals["media", "title"], totals["media", "end_at"]) == (
        (1, 0, 0, 2),
        (1, 0, 1, 0),
    )
    assert (totals["media_tags", "tag_name"], totals["clips", "id"]) == (
        (1, 1, 0, 5),
        (0, 0, 0, 0),
    )
    unreadable_df = TableStore(spark, tmp_path / "out").read("unreadable_lines")
    assert_rows(
        unreadable_df.select("reason"), [("outside_statement",), ("unknown_table",)]
    )
    assert_rows(
        search_media(spark, str(tmp_path / "out"), "Chess"), [("Chess", 7, "é")]
    )


@pytest.mark.parametrize("split_bytes", [30_000, 10_000_000])
def test_lines_are_assigned_to_statements_without_being_shuffled(
    spark, tmp_path, split_bytes
):
    row_count = 25_000
    insert = "INSERT INTO friendships"
    values_sql = ",\n".join(f"({i}, -1)" for i in range(row_count))
    (tmp_path / "a.sql").write_text(
        f"{insert} (sender_id, receiver_id) VALUES\n{values_sql},\n(x, 1),\n"
    )
    (tmp_path / "b.sql").write_text(
        f"(0, 0),\n{insert} (receiver_id, sender_id) VALUES {values_sql};\n(1, 1);"
    )
    conf = {
        "maxPartitionBytes": split_bytes,
        "minPartitionNum": 1,
        "openCostInBytes": 1,
    }

    with settings(
        spark, {f"spark.sql.files.{key}": value for key, value in conf.items()}
    ), measured(spark) as metrics:
        dump = read_insert_dump(spark, str(tmp_path), "friendships")

    pairs = [pair for i in range(row_count) for pair in ((i, -1), (-1, i))]
    assert_rows(dump.tables["friendships"], [(*pair, False) for pair in pairs])
    assert_rows(
        [(file[-5:], line, reason) for file, line, reason in dump.unreadable.collect()],
        [
            ("a.sql", "(x, 1),", "bad_value:sender_id"),
            ("b.sql", "(0, 0),", "outside_statement"),
            ("b.sql", "(1, 1);", "outside_statement"),
        ],
    )
    assert metrics.rows_shuffled < 100


def test_multi_table_dump_shuffles_once_on_write_and_materializes_once_on_read(
    spark, tmp_path
):
    row_count, dump_dir = 1_000, tmp_path / "dump"
    tables = {
        "messages": make_dataframe(
            spark, "messages", [message(id, at(id)) for id in range(row_count)]
        ),
        "user_follows": make_dataframe(
            spark, "user_follows", [follow(id, 1) for id in range(row_count)]
        ),
    }

    with measured(spark) as metrics:
        build_multi_table_inserts(
            list(tables.items()), rows_per_statement=20
        ).write.text(str(dump_dir))
        dump = read_insert_dump(spark, str(dump_dir), *tables)

    for name, df in tables.items():
        assert_rows(dump.tables[name], df)
    assert any(
        all(f"`{name}`" in file.read_text() for name in tables)
        for file in dump_dir.glob("part-*")
    )
    assert (
        metrics.rows_shuffled < 2.2 * row_count
        and metrics.rows_written < 2.2 * row_count
    )
