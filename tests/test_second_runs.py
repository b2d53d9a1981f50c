"""Tests for retries, resumed runs, late-arriving calls and consecutive jobs sharing a store."""

from __future__ import annotations

import pytest

from tallylight import TableStore
from tallylight.plans import streams, writes
from tallylight.plans.catalog import JOBS
from tests.support.ahead import submit_selected_cases
from tests.support.compare import assert_rows
from tests.support.rows import account, at, call, write_exports
from tests.support.work import measured

RETRIED_JOBS = [
    "replay_call_log",
    "replay_with_deletes",
    "post_messages",
    "append_posted_messages",
    "send_friend_requests",
]


@pytest.fixture(scope="module")
def retries(request, spark, messy_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("retries")

    def run_retry_and_baseline(job: str):
        JOBS[job](
            spark,
            messy_dir,
            root / job,
            **({"until_seq": 3_000} if job.startswith("replay") else {}),
        )
        return (
            JOBS[job](spark, messy_dir, root / job).collect(),
            JOBS[job](spark, messy_dir).collect(),
        )

    return submit_selected_cases(request, run_retry_and_baseline)


@pytest.mark.parametrize("job", RETRIED_JOBS)
def test_retried_or_resumed_job_matches_single_run(retries, job):
    retry_rows, baseline_rows = retries[job].result()
    assert baseline_rows
    assert_rows(retry_rows, baseline_rows)


def test_stream_after_batch_job_does_not_duplicate_messages(spark, messy_dir, tmp_path):
    batch_result_df = writes.post_messages(spark, messy_dir, tmp_path)
    messages_df = TableStore(spark, tmp_path).read("messages")

    assert_rows(streams.stream_chat_gate(spark, messy_dir, tmp_path), batch_result_df)
    assert_rows(TableStore(spark, tmp_path).read("messages"), messages_df)


def test_replay_scans_raw_log_once(spark, tmp_path):
    # This op sorts between the write ops, so Parquet min/max statistics cannot skip its rows.
    search_calls = [call("search_media", seq=seq, ts=at(0)) for seq in range(2, 20_000)]
    tables = {
        "accounts": [account(1)],
        "call_log": [call("watch", seq=1, ts=at(0), user_id=1), *search_calls],
    }
    with measured(spark) as metrics:
        writes.replay_with_deletes(spark, write_exports(tmp_path, tables)).collect()
    assert len(search_calls) < metrics.rows_read < 1.1 * len(search_calls)
