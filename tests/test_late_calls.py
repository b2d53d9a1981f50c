"""Test that final tables and verdicts match a sequential replay, regardless of how calls are split across runs."""

from __future__ import annotations

import random
from datetime import date

import pytest

from tallylight import TableStore
from tallylight.operators import lateness
from tallylight.operators.replay import AUDIENCE_OPS, VIEWING_OPS, WRITE_OPS
from tallylight.plans import get_equivalent_sql, writes
from tallylight.plans.catalog import JOBS
from tallylight.schema import EXPORT_TABLES
from tallylight.sources.site import read_site
from tests.support.ahead import submit_selected_cases
from tests.support.compare import assert_matches_sql, assert_rows, collect_as_dict
from tests.support.rows import (
    Tables,
    account,
    at,
    call,
    append_file,
    follow,
    make_call_log,
    media,
    fill_seq_and_ts,
    read_export_rows,
    write_exports,
)
from tests.support.sequential import SequentialSite

OPS_BY_JOB = {
    "replay_call_log": WRITE_OPS,
    "stream_site_reads": AUDIENCE_OPS,
    "stream_live_directory": VIEWING_OPS,
    "stream_follower_counts": ("follow", "unfollow"),
    "apply_follow_log": ("follow", "unfollow"),
    "apply_follows": ("follow",),
    "apply_unfollows": ("unfollow",),
    "apply_watch_changes": ("watch",),
    "end_lives": ("end_live",),
    "send_friend_requests": ("friend_request",),
}


def run_incrementally(spark, job, root, tables: Tables, *batches: list[dict]):
    data_dir = write_exports(root / "data", {**tables, "call_log": []})
    for batch in batches:
        append_file(data_dir, "call_log", batch)
        result = job(spark, data_dir, root / "out")
    return result, TableStore(spark, root / "out")


@pytest.fixture(scope="module")
def stores(request, spark, messy, tmp_path_factory):
    root = tmp_path_factory.mktemp("late")

    def run_with_late_calls(job: str) -> TableStore:
        calls = random.Random(job).sample(messy["call_log"], len(messy["call_log"]))
        return run_incrementally(
            spark, JOBS[job], root / job, messy, calls[::3], calls[::2], calls
        )[1]

    return submit_selected_cases(request, run_with_late_calls)


@pytest.mark.parametrize("job", OPS_BY_JOB)
def test_out_of_order_arrival_matches_sequential_replay(spark, messy, stores, job):
    store = stores[job].result()
    expected = SequentialSite(messy).replay(messy["call_log"], OPS_BY_JOB[job])
    site = read_site(spark, store.root)

    for name in ("accounts", "media", "user_follows", "friendships"):
        actual_df = site.once(name).fillna(
            0, list({"followers", "viewers"}.intersection(site[name].columns))
        )
        assert_rows(actual_df, expected.tables[name].values())
    expected_messages = [
        list(row.values())[1:] for row in expected.tables["messages"].values()
    ]
    assert_rows(site.once("messages").drop("id"), expected_messages)
    assert_rows(
        store.read("rejected_calls") if "rejected_calls" in store else [],
        expected.rejected,
    )
    expected_calls = {
        (row["seq"], row["op"], row["ts"])
        for row in messy["call_log"]
        if row["op"] in OPS_BY_JOB[job]
    }
    assert_rows(store.read("handled_calls").select("seq", "op", "ts"), expected_calls)


@pytest.fixture(scope="module")
def reports(request, spark, sample_dir, tmp_path_factory):
    tables = read_export_rows(
        sample_dir, "call_log", *[table.name for table in EXPORT_TABLES]
    )
    root = tmp_path_factory.mktemp("halves")
    log = tables["call_log"]
    batches = log[: len(log) // 2], log[len(log) // 2 :]
    return submit_selected_cases(
        request,
        lambda job: run_incrementally(spark, JOBS[job], root / job, tables, *batches)[
            0
        ],
    )


@pytest.mark.parametrize(
    "job", ["replay_call_log", "resume_daily_follow_batches", "send_friend_requests"]
)
def test_two_incremental_runs_match_single_run(reports, sample_dir, job):
    assert_matches_sql(reports[job].result(), sample_dir, get_equivalent_sql(job))


@pytest.mark.parametrize(
    ("late", "ops", "kept"),
    [
        (
            [call("follow", seq=0, user_id=1, peer_id=2)],
            OPS_BY_JOB["apply_follow_log"],
            [1],
        ),
        (
            [call("friend_request", seq=0, user_id=1, peer_id=2)],
            ["friend_request"],
            [1, 2],
        ),
        ([call("watch", seq=4, media_id=7)], ["watch"], [4]),
        ([call("end_live", seq=0, media_id=7)], AUDIENCE_OPS, [3]),
        ([call("end_live", seq=0, media_id=7)], WRITE_OPS, [1, 2, 3, 4]),
        (
            [call("watch", seq=-seq) for seq in range(lateness.MAX_LISTED_CALLS + 1)],
            ["watch"],
            [1, 2, 3, 4],
        ),
    ],
)
def test_journal_filter_selects_entries_relevant_to_late_calls(spark, late, ops, kept):
    journal_df = make_call_log(
        spark,
        call("follow", user_id=1, peer_id=2),
        call("friend_request", user_id=2, peer_id=1),
        call("watch", user_id=3, media_id=7),
        call("watch"),
    )
    assert_rows(
        journal_df.filter(
            lateness.build_journal_filter(make_call_log(spark, *late), ops)
        ).select("seq"),
        zip(kept),
    )


def test_rejected_call_does_not_supersede_late_valid_call(spark, tmp_path):
    valid, rejected = fill_seq_and_ts(
        [call("watch", user_id=1, media_id=1), call("watch", user_id=1, media_id=99)]
    )
    site = {"accounts": [account(1)], "media": [media(1)]}

    report, _ = run_incrementally(
        spark, writes.apply_watch_changes, tmp_path, site, [rejected], [valid]
    )

    assert_rows(report, [(1, 1, 0, 1)])


def test_late_end_live_is_backdated_and_preserves_earlier_message_ids(spark, tmp_path):
    # The chat messages are synthetic.
    log = fill_seq_and_ts(
        [
            call("follow", user_id=1, peer_id=2),
            call("watch", user_id=2, media_id=1),
            call("post_message", user_id=1, media_id=1, text="in time"),
            call("end_live", media_id=1, publish=True),
            call("watch", user_id=3, media_id=1),
            call("post_message", user_id=1, media_id=1, text="too late"),
        ]
    )
    site = {
        "accounts": [account(1, watching_id=1), account(2), account(3)],
        "media": [media(1, viewers=1)],
    }

    report, store = run_incrementally(
        spark, writes.replay_call_log, tmp_path, site, log[1:3] + log[4:], log
    )

    assert_rows(report, [(1, at(4), True, 1, 1, 1)])
    assert collect_as_dict(store.read("accounts"), "id", "watching_id") == {
        1: None,
        2: None,
        3: 1,
    }
    assert collect_as_dict(store.read("messages"), "id", "text") == {1: "in time"}
    assert_rows(store.read("chat_verdicts"), [(3, True, "ok"), (6, False, "ended")])


def test_late_call_does_not_restore_deleted_rows(spark, tmp_path):
    log = fill_seq_and_ts(
        [
            call("unfollow", user_id=2, peer_id=1),
            call("friend_request", user_id=1, peer_id=2),
            call("unfollow", user_id=2, peer_id=1),
            call("follow", user_id=2, peer_id=1),
            call("friend_request", user_id=2, peer_id=1),
            call("delete_user", user_id=2),
        ]
    )
    site = {
        "accounts": [account(1, followers=1), account(2)],
        "user_follows": [follow(2, 1)],
    }

    _, store = run_incrementally(
        spark, writes.replay_with_deletes, tmp_path, site, log[2:], log[:2]
    )

    assert collect_as_dict(store.read("accounts"), "id", "followers") == {1: 1}
    assert (
        store.read("user_follows").collect()
        == store.read("friendships").collect()
        == []
    )
    assert_rows(store.read("rejected_calls"), [(2, "friend_request", "invalid_row")])


def test_late_calls_backfill_completed_day_and_correct_later_days(spark, tmp_path):
    def make_call(op: str, seq: int, day: int, user_id: int) -> dict:
        return call(op, seq=seq, ts=at(day * 86_400), user_id=user_id, peer_id=1)

    on_time = [
        make_call("follow", 1, 0, 2),
        make_call("follow", 9, 1, 3),
        make_call("follow", 8, 1, 5),
        make_call("unfollow", 7, 1, 4),
    ]
    late = [
        make_call("follow", 2, 0, 4),
        make_call("unfollow", 3, 0, 3),
        make_call("follow", 20, 0, 5),
    ]
    site = {"accounts": [account(id) for id in range(1, 6)]}
    job = writes.resume_daily_follow_batches

    report, store = run_incrementally(
        spark, job, tmp_path, site, on_time, on_time + late
    )

    assert_rows(
        report, [(date(2024, 6, 1), 1, 3, 0, 3), (date(2024, 6, 2), 1, 1, 1, 3)]
    )
    assert_rows(store.read("rejected_calls"), [(8, "follow", "exists")])


def test_daily_batches_match_sql_with_late_calls_for_multiple_days(
    spark, messy, messy_dir, tmp_path
):
    calls = random.Random(0).sample(messy["call_log"], len(messy["call_log"]))
    report, _ = run_incrementally(
        spark, writes.resume_daily_follow_batches, tmp_path, messy, calls[::2], calls
    )
    assert_matches_sql(
        report, messy_dir, get_equivalent_sql("resume_daily_follow_batches")
    )
