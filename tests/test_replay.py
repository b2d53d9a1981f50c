"""Test that bulk replay produces the same tables as applying calls sequentially."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date

import pytest

from tallylight import TableStore, read_exports
from tallylight.operators.history import READ_OPS
from tallylight.operators.replay import WRITE_AND_DELETE_OPS, WRITE_OPS, replay
from tallylight.plans import discovery, get_equivalent_sql, loading, writes
from tallylight.schema import EXPORT_TABLES
from tallylight.sources import files
from tallylight.sources.site import read_site
from tests.support.compare import (
    assert_matches_sql,
    assert_rows,
    to_multiset,
    collect_as_dict,
)
from tests.support.messy import generate_messy_site
from tests.support.rows import (
    account,
    call,
    follow,
    make_call_log,
    media,
    fill_seq_and_ts,
    read_export_rows,
    snapshot,
    fill_missing_columns,
    write_exports,
)
from tests.support.sequential import SequentialSite
from tests.support.work import measured


def assert_same_site(spark, data_dir: str, out_dir, expected: SequentialSite) -> None:
    store = TableStore(spark, out_dir)
    site = store.snapshot(read_exports(spark, data_dir))
    for table in EXPORT_TABLES:
        assert site[table.name].columns == table.columns
        actual = (
            set(to_multiset(site[table.name])) if table.has_copies else site[table.name]
        )
        assert_rows(actual, expected.tables[table.name].values())
    assert_rows(store.read("rejected_calls"), expected.rejected)


@pytest.mark.usefixtures("everything_is_hot")
def test_replay_with_deletes_matches_sequential_replay(
    spark, messy, messy_dir, tmp_path
):
    report = writes.replay_with_deletes(spark, messy_dir, tmp_path)

    expected = SequentialSite(messy).replay(messy["call_log"], WRITE_AND_DELETE_OPS)
    assert_same_site(spark, messy_dir, tmp_path, expected)
    assert collect_as_dict(report, "id", "viewers") == {
        id: row["viewers"] for id, row in expected.media.items()
    }


@pytest.mark.parametrize(
    ("job", "ops", "seed"),
    [
        (writes.replay_call_log, WRITE_OPS, 2),
        (writes.replay_with_deletes, WRITE_AND_DELETE_OPS, 3),
    ],
)
def test_resume_and_rerun_apply_each_call_exactly_once(spark, tmp_path, job, ops, seed):
    tables = generate_messy_site(seed)
    data_dir = write_exports(tmp_path / "data", tables)
    out_dir = tmp_path / "out"

    job(spark, data_dir, out_dir, until_seq=3_000)
    job(spark, data_dir, out_dir)
    job(spark, data_dir, out_dir)

    assert_same_site(
        spark, data_dir, out_dir, SequentialSite(tables).replay(tables["call_log"], ops)
    )


def test_single_operation_jobs_compose_in_shared_store(
    spark, messy, messy_dir, tmp_path
):
    expected = SequentialSite(messy)
    for job, op in (
        (writes.apply_unfollows, "unfollow"),
        (writes.apply_follows, "follow"),
        (writes.apply_watch_changes, "watch"),
        (writes.post_messages, "post_message"),
        (writes.append_posted_messages, None),
        (writes.end_lives, "end_live"),
        (writes.send_friend_requests, "friend_request"),
    ):
        job(spark, messy_dir, tmp_path)
        expected.replay(messy["call_log"], (op,))

    assert_same_site(spark, messy_dir, tmp_path, expected)


def test_end_live_decrements_viewers_only_for_users_not_yet_deleted(spark):
    site = snapshot(
        spark,
        {
            "accounts": [account(1, followers=1), account(2), account(3)],
            "media": [media(1), media(2)],
            "user_follows": [follow(2, 1)],
        },
    )
    log = make_call_log(
        spark,
        call("end_live", media_id=1, publish=True),
        call("watch", user_id=2, media_id=1),
        call("watch", user_id=3, media_id=2),
        call("end_live", media_id=2, publish=True),
        call("delete_user", user_id=2),
        call("delete_user", user_id=3),
        call("end_live", media_id=1, publish=True),
        call("end_live", media_id=2, publish=True),
        call("unfollow", user_id=2, peer_id=1),
    )

    updated_site = site.after(replay(site, log, with_deletes=True))

    assert collect_as_dict(updated_site["media"], "id", "viewers") == {1: 1, 2: 0}
    assert collect_as_dict(updated_site["accounts"], "id", "followers") == {1: 1}


def test_daily_batches_resume_after_partial_run_and_failed_commit(
    spark, messy_dir, tmp_path, monkeypatch
):
    partial_report = writes.resume_daily_follow_batches(
        spark, messy_dir, tmp_path, last_day=date(2024, 6, 1)
    )
    assert max(row.batch_date for row in partial_report.collect()) == date(2024, 6, 1)

    def fail_publish(*_):
        raise OSError("made-up failure after the tables were written")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(files, "publish", fail_publish)
        writes.resume_daily_follow_batches(spark, messy_dir, tmp_path)

    for _ in range(2):
        result = writes.resume_daily_follow_batches(spark, messy_dir, tmp_path)
        assert_matches_sql(
            result, messy_dir, get_equivalent_sql("resume_daily_follow_batches")
        )


@pytest.mark.parametrize("data", ["sample_dir", "messy_dir"])
def test_read_calls_use_state_as_of_their_seq(request, spark, data):
    data_dir = request.getfixturevalue(data)
    if data == "messy_dir":
        request.getfixturevalue("everything_is_hot")
    tables = read_export_rows(
        data_dir, "call_log", *[table.name for table in EXPORT_TABLES]
    )
    expected = SequentialSite(tables).replay(
        tables["call_log"], (*READ_OPS, "watch", "end_live", "follow", "unfollow")
    )

    assert {op for _, op, answer in expected.answers if answer} == set(READ_OPS)
    assert_rows(discovery.replay_read_calls(spark, data_dir), expected.answers)


def test_frequent_reads_by_high_degree_user_avoid_row_explosion(spark, tmp_path):
    rng = random.Random(0)
    streamer_ids = range(1, 1_001)
    read_count = 1_000
    ops = (
        ["top_followed_live"] * read_count
        + ["watch"] * 600
        + ["follow", "unfollow"] * 15
        + ["end_live"] * 5
    )
    log = [
        call(
            op,
            user_id=rng.choice(streamer_ids) * (op == "watch"),
            peer_id=streamer_id,
            media_id=streamer_id,
            publish=True,
        )
        for op in rng.sample(ops, len(ops))
        for streamer_id in [rng.choice(streamer_ids[-25:])]
    ]
    site = {
        "accounts": [account(id) for id in (0, *streamer_ids)],
        "media": [media(id, streamer_id=id, viewers=id // 4) for id in streamer_ids],
        "user_follows": [follow(0, id) for id in streamer_ids],
        "call_log": fill_seq_and_ts(log),
    }
    with measured(spark) as metrics:
        answers = discovery.replay_read_calls(
            spark, write_exports(tmp_path, site)
        ).collect()

    tables = {
        name: [fill_missing_columns(name, row) for row in rows]
        for name, rows in {**site, "messages": []}.items()
    }
    assert_rows(
        answers, SequentialSite(tables).replay(tables["call_log"], tuple(ops)).answers
    )
    assert metrics.rows_written < read_count * len(streamer_ids) / 4


def test_load_replay_audit_reports_counter_drift_from_deletes(
    spark, sample_dir, tmp_path
):
    def audit_counters(site: SequentialSite) -> dict:
        viewer_counts = Counter(user["watching_id"] for user in site.accounts.values())
        follower_counts = Counter(streamer for _, streamer in site.follows)
        counter_specs = (
            ("viewers", site.media, viewer_counts),
            ("followers", site.accounts, follower_counts),
        )
        return {
            (counter, id): (row[counter], actual[id], row[counter] - actual[id])
            for counter, rows, actual in counter_specs
            for id, row in rows.items()
        }

    loading.load_snapshot(spark, sample_dir, tmp_path)
    loaded_site = read_site(spark, str(tmp_path))
    reference = SequentialSite(
        {
            table.name: loaded_site[table.name].toArrow().to_pylist()
            for table in EXPORT_TABLES
        }
    )
    before = audit_counters(reference)
    after = audit_counters(
        reference.replay(
            read_export_rows(sample_dir, "call_log")["call_log"], WRITE_AND_DELETE_OPS
        )
    )

    for _ in range(2):
        report = loading.load_replay_audit(spark, sample_dir, tmp_path)
        assert_rows(
            report, [(*key, *values, before[key][2]) for key, values in after.items()]
        )
