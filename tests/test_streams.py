"""Tests that streams produce the same tables regardless of arrival order, batch boundaries and restarts."""

from __future__ import annotations

import random
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from tallylight import TableStore, read_exports
from tallylight.plans import get_equivalent_sql, streams, writes
from tallylight.plans.catalog import JOBS
from tallylight.sources.exports import stream_table
from tallylight.streaming import calls, ingest
from tests.support.ahead import submit_selected_cases
from tests.support.compare import assert_rows, to_multiset
from tests.support.rows import (
    account,
    at,
    call,
    append_file,
    follow,
    friendship,
    media,
    message,
    fill_seq_and_ts,
    write_exports,
)


@pytest.fixture(scope="module")
def piecemeal_results(request, spark, messy, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")

    def run_in_batches(job: str):
        source_table = "messages" if job == "stream_chat_sessions" else "call_log"
        rows = random.Random(job).sample(messy[source_table], len(messy[source_table]))
        data_dir = write_exports(root / job / "data", {**messy, source_table: []})
        for batch in (rows[0::3], rows[1::3] + rows[0::6], rows[2::3] + rows[0::5]):
            append_file(data_dir, source_table, batch)
            result_df = JOBS[job](spark, data_dir, root / job / "out")
        return result_df

    return submit_selected_cases(request, run_in_batches)


def test_batch_failing_after_commit_is_not_applied_twice(spark, tmp_path):
    # The message text is synthetic.
    post_calls = fill_seq_and_ts(
        call("post_message", user_id=1, media_id=media_id, text="hi")
        for media_id in (1, 9, 1)
    )
    tables = {
        "accounts": [account(1)],
        "media": [media(1)],
        "messages": [message(7, at(0))],
        "call_log": post_calls,
    }
    data_dir = write_exports(tmp_path / "data", tables)
    out_dir = tmp_path / "out"

    def fail_after_commit(_):
        raise RuntimeError("made-up crash")

    failing_stream = replace(
        calls.chat_gate(read_exports(spark, data_dir)), derive=fail_after_commit
    )
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        failing_stream.catch_up(
            stream_table(spark, data_dir, "call_log"), TableStore(spark, out_dir)
        )
    append_file(data_dir, "call_log", [post_calls[0], {**post_calls[0], "seq": 0}])
    streams.stream_chat_gate(spark, data_dir, out_dir)

    store = TableStore(spark, out_dir)
    assert_rows(
        store.read("messages").select("id", "sent_at"),
        [(7, at(0)), (8, at(1)), (9, at(3)), (10, at(1))],
    )
    assert_rows(store.read("rejected_calls"), [(2, "post_message", "unknown_media")])


def test_stream_and_batch_job_with_separate_logs_apply_calls_in_seq_order(
    spark, tmp_path
):
    tables = {"accounts": [account(1)], "media": [media(id) for id in (1, 2, 3)]}
    data_dir = write_exports(tmp_path / "data", tables)
    batch_log_dir = str(tmp_path / "other")
    out_dir = tmp_path / "out"

    def append_watch_calls(log_dir: str, *watches: tuple[int, int]) -> None:
        append_file(
            log_dir,
            "call_log",
            fill_seq_and_ts(
                call("watch", seq=seq, user_id=1, media_id=media_id)
                for seq, media_id in watches
            ),
        )

    append_watch_calls(data_dir, (2, 1))
    streams.stream_viewer_counts(spark, data_dir, out_dir)
    append_watch_calls(batch_log_dir, (1, 3), (9, 2))
    writes.replay_call_log(spark, data_dir, out_dir, log_dir=batch_log_dir)
    append_watch_calls(data_dir, (1, 3), (5, 3))

    assert_rows(
        streams.stream_viewer_counts(spark, data_dir, out_dir), [(1, 0), (2, 1), (3, 0)]
    )
    assert_rows(
        TableStore(spark, out_dir).read("handled_calls").select("seq"),
        [(1,), (2,), (5,), (9,)],
    )


def test_stream_reprocesses_all_input_after_store_reset(spark, tmp_path):
    data_dir = write_exports(tmp_path / "data", {"messages": [message(1, at(0))]})
    out_dir = tmp_path / "out"
    streams.stream_chat_sessions(spark, data_dir, out_dir)

    TableStore(spark, out_dir).commit({}, start_over=True)

    assert_rows(
        streams.stream_chat_sessions(spark, data_dir, out_dir),
        [(1, 1, at(0), at(0), 1)],
    )


def test_stream_without_input_files_returns_stored_counters(spark, tmp_path):
    append_file(tmp_path, "accounts", [account(1)])
    append_file(tmp_path, "media", [media(1, viewers=4)])
    (tmp_path / "call_log.parquet").mkdir()

    assert_rows(streams.stream_viewer_counts(spark, str(tmp_path)), [(1, 4)])


def test_late_message_merges_sessions_without_leaving_stale_rows(spark, tmp_path):
    append_file(tmp_path, "messages", [message(1, at(0)), message(2, at(1_200))])
    assert (
        streams.stream_chat_sessions(spark, str(tmp_path), tmp_path / "out").count()
        == 2
    )

    append_file(tmp_path, "messages", [message(3, at(600)), message(4, at(1_801))])
    sessions_df = streams.stream_chat_sessions(spark, str(tmp_path), tmp_path / "out")
    assert_rows(
        sessions_df, [(1, 1, at(0), at(1_200), 3), (1, 1, at(1_801), at(1_801), 1)]
    )


def test_friend_requests_append_new_pairs_and_rewrite_only_reversed_pairs(
    spark, tmp_path
):
    tables = {
        "accounts": [account(id) for id in (1, 2, 3)],
        "friendships": [friendship(3, 1)],
    }
    data_dir = write_exports(tmp_path / "data", tables)
    out_dir = tmp_path / "out"
    folders_by_batch = []

    for batch in (
        [(9, 1, 2)],
        [(7, 1, 2), (8, 2, 1), (1, 1, 3), (2, 1, 99), (10, 2, 3)],
        [(4, 2, 1), (2, 1, 99)],
    ):
        friend_requests = (
            call("friend_request", seq=seq, user_id=sender, peer_id=receiver)
            for seq, sender, receiver in batch
        )
        append_file(data_dir, "call_log", fill_seq_and_ts(friend_requests))
        pending_df = streams.stream_friend_requests(spark, data_dir, out_dir)
        folders_by_batch.append(
            set((store := TableStore(spark, out_dir)).folders("friendships"))
        )

    assert (
        folders_by_batch[0] < folders_by_batch[1]
        and len(folders_by_batch[1] - folders_by_batch[2]) == 1
    )
    assert_rows(pending_df, [(2, 1, 4, False), (2, 3, 10, False)])
    assert_rows(store.read("friendships"), [(3, 1, True), (2, 1, False), (2, 3, False)])
    expected_rejections = [
        (2, "invalid_row"),
        *[(seq, "exists") for seq in (1, 7, 8, 9)],
    ]
    assert_rows(store.read("rejected_calls").drop("op"), expected_rejections)


def test_follow_attribution_looks_back_exactly_one_hour_at_any_alignment(
    spark, tmp_path
):
    delays = (-1, 0, 1, 1_023, 1_800, 3_599, 3_600, 3_601)
    cases = list(
        enumerate((second, delay) for second in range(0, 4_096, 37) for delay in delays)
    )
    watches = [
        call("watch", user_id=user_id, media_id=1, ts=at(second - delay))
        for user_id, (second, delay) in cases
    ]
    follows = [
        call("follow", user_id=user_id, peer_id=1, ts=at(second))
        for user_id, (second, _) in cases
    ]
    data_dir = write_exports(
        tmp_path,
        {"media": [media(1)], "call_log": fill_seq_and_ts([*watches, *follows])},
    )

    attributions_df = streams.stream_watch_to_follow(spark, data_dir).select(
        "user_id", "wait_seconds"
    )

    assert_rows(
        attributions_df,
        [(user_id, delay) for user_id, (_, delay) in cases if 0 <= delay <= 3_600],
    )


def test_malformed_calls_are_quarantined_with_a_reason(spark, tmp_path):
    call_log = fill_seq_and_ts(
        [
            call("watch", user_id=1),
            call("WATCH", user_id=1),
            call("end_live", media_id=1),
        ]
    )
    streams.stream_ingest_calls(
        spark,
        write_exports(tmp_path / "data", {"call_log": call_log}),
        tmp_path / "out",
    )

    store = TableStore(spark, tmp_path / "out")
    assert set(to_multiset(store.read(ingest.ACCEPTED_CALLS).select("seq"))) == {(1,)}
    quarantined_df = store.read(ingest.QUARANTINED_CALLS).select("seq", "reason")
    assert_rows(quarantined_df, [(2, "unknown_op"), (3, "missing_publish")])
