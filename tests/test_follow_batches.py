"""Tests that bulk-appending follow batches is equivalent to applying them sequentially."""

from __future__ import annotations

import random
from itertools import groupby

from tallylight import TableStore
from tallylight.plans.loading import bulk_append_follows
from tallylight.session import HOT_KEY_ROWS
from tests.support.compare import assert_rows, settings
from tests.support.rows import (
    Tables,
    account,
    at,
    append_file,
    follow,
    read_export_rows,
    write_exports,
)
from tests.support.work import measured


def apply_batches_sequentially(tables: Tables) -> list[tuple]:
    follower_counts = {row["id"]: row["followers"] or 0 for row in tables["accounts"]}
    existing_pairs, results = {
        (row["follower_id"], row["streamer_id"]) for row in tables["user_follows"]
    }, []
    deduplicated = sorted(
        {(row["batch_id"], row["id"]): row for row in tables["follow_batches"]}.items()
    )
    for batch_id, batch_items in groupby(deduplicated, lambda item: item[0][0]):
        rows, batch_pairs, errors = [row for _, row in batch_items], set(), []
        for row in rows:
            pair = row["follower_id"], row["streamer_id"]
            checks = {
                "null_value": None in (*pair, row["begin_at"]),
                "unknown_account": not set(pair) <= follower_counts.keys(),
                "duplicate_pair": pair in existing_pairs or pair in batch_pairs,
            }
            errors.append(
                next((error for error, failed in checks.items() if failed), None)
            )
            batch_pairs.add(pair)
        for _, streamer_id in () if any(errors) else batch_pairs:
            follower_counts[streamer_id] += 1
        existing_pairs |= set() if any(errors) else batch_pairs
        outcome = "batch_refused" if any(errors) else "appended"
        results += [
            (row["id"], batch_id, error or outcome, row["streamer_id"])
            for row, error in zip(rows, errors)
        ]
    return [(*row[:3], follower_counts.get(row[3])) for row in results]


def test_resumes_after_partial_run_and_retry_is_idempotent(spark, sample_dir, tmp_path):
    tables = read_export_rows(sample_dir, "accounts", "user_follows", "follow_batches")
    expected = apply_batches_sequentially(tables)

    bulk_append_follows(
        spark, sample_dir, tmp_path, until_batch=expected[len(expected) // 2][1]
    )
    for _ in range(2):
        assert_rows(bulk_append_follows(spark, sample_dir, tmp_path), expected)

    num_appended = sum(row[2] == "appended" for row in expected)
    assert (
        TableStore(spark, tmp_path).read("user_follows").count()
        == len(tables["user_follows"]) + num_appended
    )


def test_rejected_batch_does_not_block_overlapping_batches(spark, tmp_path):
    overlapping_rows = [
        follow(batch + offset, 1, batch_id=batch)
        for batch in range(8)
        for offset in (0, 1)
    ]
    invalid_rows = [follow(1, None, batch_id=4), follow(1, 99, batch_id=9)]
    invalid_rows += [follow(2, 2, None, batch_id=9), follow(2, 2, batch_id=9)]
    batch_rows = [
        {**row, "id": id} for id, row in enumerate(overlapping_rows + invalid_rows)
    ]
    tables = {
        "accounts": [account(id) for id in range(9)],
        "user_follows": [],
        "follow_batches": batch_rows * 2,
    }

    report = bulk_append_follows(spark, write_exports(tmp_path, tables)).collect()

    assert {row.batch_id for row in report if row.outcome == "appended"} == {0, 2, 5, 7}
    assert_rows(report, apply_batches_sequentially(tables))


def make_site(follows: list[dict], num_accounts: int) -> Tables:
    batch_rows = [{**row, "id": id} for id, row in enumerate(follows)]
    return {
        "accounts": [account(id) for id in range(num_accounts)],
        "user_follows": [],
        "follow_batches": batch_rows,
    }


def test_long_chain_of_overlapping_batches_is_resolved_in_one_pass(spark, tmp_path):
    tables = make_site(
        [
            follow(batch + offset, 1, batch_id=batch)
            for batch in range(2_000)
            for offset in (0, 1)
        ],
        2_001,
    )

    with measured(spark) as metrics:
        report = bulk_append_follows(spark, write_exports(tmp_path, tables)).collect()

    assert_rows(report, apply_batches_sequentially(tables))
    assert metrics.jobs < 150


def test_group_too_large_for_one_task_is_processed_in_chunks(spark, tmp_path):
    overlapping_rows = [
        follow(batch + offset, 1, batch_id=2 * batch)
        for batch in range(40)
        for offset in (0, 1)
    ]
    large_batch_rows = [
        follow(user, streamer, batch_id=batch)
        for batch, streamer in ((31, 2), (33, 2), (35, 1))
        for user in range(41)
    ]
    tables = make_site(
        [*overlapping_rows, *large_batch_rows, follow(17, 1, batch_id=31)], 41
    )

    with settings(spark, {HOT_KEY_ROWS.key: 30}):
        assert_rows(
            bulk_append_follows(spark, write_exports(tmp_path, tables)),
            apply_batches_sequentially(tables),
        )


def test_late_arriving_rows_are_accepted_or_rejected_with_their_batch(spark, tmp_path):
    on_time_rows = [
        follow(1, None, batch_id=1),
        follow(2, 1, at(2), batch_id=2),
        follow(2, 1, at(3), batch_id=3),
    ]
    late_rows = [
        follow(1, 2, batch_id=1),
        follow(2, 99, batch_id=2),
        follow(0, 1, at(3), batch_id=3),
    ]
    tables = make_site(on_time_rows + late_rows, 3)
    data_dir = write_exports(
        tmp_path / "data", {**tables, "follow_batches": tables["follow_batches"][:3]}
    )
    bulk_append_follows(spark, data_dir, tmp_path / "out")
    append_file(data_dir, "follow_batches", tables["follow_batches"][2:])

    assert_rows(
        bulk_append_follows(spark, data_dir, tmp_path / "out"),
        apply_batches_sequentially(tables),
    )
    assert_rows(
        TableStore(spark, tmp_path / "out").read("user_follows"),
        [(2, 1, at(3)), (0, 1, at(3))],
    )


def test_incremental_load_of_random_halves_matches_single_run(
    spark, sample_dir, tmp_path
):
    tables = read_export_rows(sample_dir, "accounts", "user_follows", "follow_batches")
    shuffled_rows = random.Random(0).sample(
        tables["follow_batches"], len(tables["follow_batches"])
    )
    data_dir = write_exports(tmp_path / "data", {**tables, "follow_batches": []})

    for half in (shuffled_rows[::2], shuffled_rows[1::2]):
        append_file(data_dir, "follow_batches", half)
        report_df = bulk_append_follows(spark, data_dir, tmp_path / "out")

    assert_rows(report_df, expected := apply_batches_sequentially(tables))
    appended_ids = {row[0] for row in expected if row[2] == "appended"}
    expected_follows = [
        *tables["user_follows"],
        *[row for row in shuffled_rows if row["id"] in appended_ids],
    ]
    stored_df = TableStore(spark, tmp_path / "out").snapshot().once("user_follows")
    assert_rows(
        stored_df,
        {
            (row["follower_id"], row["streamer_id"], row["begin_at"])
            for row in expected_follows
        },
    )
