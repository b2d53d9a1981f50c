"""Tests that micro-batch cost depends on the data the batch affects, not on the size of the history."""

from __future__ import annotations

from dataclasses import dataclass

import pytest

from tallylight import Snapshot, TableStore, read_exports
from tallylight.session import BUCKET_BYTES, STATE_BUCKETS
from tallylight.sources.exports import stream_table
from tallylight.sources.scratch import materialize
from tallylight.streaming import calls, directory, ingest, windows
from tests.support.ahead import submit_selected_cases
from tests.support.compare import settings
from tests.support.rows import (
    account,
    at,
    call,
    append_file,
    follow,
    friendship,
    media,
    message,
    write_exports,
)
from tests.support.work import WorkMetrics

ROWS, HOURS, BUCKETS = 4_000, 40, 40

# Maps each job to its stream factory and the op it consumes. Sessions read messages instead of calls.
STREAMS = {
    "followers": (calls.follower_counts, "follow"),
    "viewers": (calls.viewer_counts, "watch"),
    "chat gate": (calls.chat_gate, "post_message"),
    "friend requests": (calls.pending_friendships, "friend_request"),
    "ingest": (lambda _: ingest.ingest_calls_stream(), "watch"),
    "directory": (directory.live_directory, "watch"),
    "chat rate": (lambda _: windows.chat_rate(), "post_message"),
    "sessions": (lambda _: windows.chat_sessions(), None),
    "credits": (windows.follow_credits, "watch"),
}


@dataclass
class Cost:
    work: WorkMetrics
    state_rows: int
    rewritten: set[str]


def make_incoming_call(op: str | None, index: int, distance: int = 7) -> dict:
    user_id = index % ROWS
    target_id = (index + distance) % ROWS
    event_time = at(index % HOURS * 10_800 + 1_800)
    if op is None:
        return message(index, event_time, sender_id=user_id, media_id=target_id)
    # The message text is synthetic.
    return call(
        op,
        seq=2 * index,
        ts=event_time,
        user_id=user_id,
        peer_id=target_id,
        media_id=target_id,
        text="hi",
    )


@pytest.fixture(scope="module")
def cost_of_last(spark, tmp_path_factory):
    """Yield a function that runs batches through a stream and returns the cost of the last batch."""
    ids = range(ROWS)
    root = tmp_path_factory.mktemp("costs")
    tables = {
        "accounts": [account(id) for id in ids],
        "media": [media(id, streamer_id=id) for id in ids],
        "categories": [{"id": 1}],
        "user_follows": [follow(id, id + 1) for id in ids],
        "friendships": [friendship(id, id + 1) for id in ids],
        "messages": [make_incoming_call(None, id) for id in ids],
    }
    exports_dir = write_exports(root / "exports", tables)

    def measure_last_batch(job: str, *batches: list[dict]) -> Cost:
        (build_stream, op), run_dir = STREAMS[job], root / "-".join(
            [*job.split(), *[str(len(rows)) for rows in batches]]
        )
        store = TableStore(spark, run_dir / "out")
        source_table = "call_log" if op else "messages"
        for rows in batches:
            previous_folders = {name: set(store.folders(name)) for name in store.names}
            append_file(run_dir, source_table, rows)
            query = build_stream(read_exports(spark, exports_dir)).start(
                stream_table(spark, str(run_dir), source_table), store
            )
            query.awaitTermination()
        return Cost(
            WorkMetrics().add_group(spark, str(query.runId)),
            sum(
                state["numRowsUpdated"]
                for state in query.lastProgress["stateOperators"]
            ),
            {
                name
                for name, folders in previous_folders.items()
                if not folders.issubset(store.folders(name))
            },
        )

    with settings(
        spark, {STATE_BUCKETS.key: BUCKETS, "spark.sql.shuffle.partitions": 2}
    ):
        yield measure_last_batch


@pytest.fixture(scope="module")
def costs_of_one_row(request, cost_of_last):
    def measure(job: str) -> Cost:
        op = STREAMS[job][1]
        return cost_of_last(
            job,
            [make_incoming_call(op, index) for index in range(ROWS)],
            [make_incoming_call(op, ROWS, distance=8)],
        )

    return submit_selected_cases(request, measure)


@pytest.mark.parametrize("job", STREAMS)
def test_single_row_batch_reads_only_affected_partitions(costs_of_one_row, job):
    cost = costs_of_one_row[job].result()
    # Allow up to six partitions' worth of rows, each read once for the lookup and once for the rewrite.
    assert (
        0 < cost.work.rows_read < 2 * 6 * ROWS / BUCKETS
        and cost.work.rows_shuffled < ROWS / 5
    )
    assert 0 < cost.state_rows <= 5


@pytest.fixture(scope="module")
def costs_after_histories(request, cost_of_last):
    def measure(job: str) -> list[Cost]:
        op = STREAMS[job][1]
        batch = [
            make_incoming_call(op, 10 * ROWS + 37 * step, distance=9)
            for step in range(100)
        ]
        # Include two very late calls and one redelivered call to make the batch realistic.
        batch[:3] = (
            {**batch[0], "seq": 1},
            {**batch[1], "seq": 3},
            make_incoming_call(op, 2),
        )
        return [
            cost_of_last(
                job,
                [make_incoming_call(op, index) for index in range(scale * ROWS)],
                batch,
            )
            for scale in (1, 10)
        ]

    return submit_selected_cases(request, measure)


@pytest.mark.parametrize("job", list(STREAMS)[:5])
def test_batch_cost_is_stable_with_10x_history(costs_after_histories, job):
    baseline_cost, scaled_cost = costs_after_histories[job].result()

    # Each call updates one state row for its seq and at most one for its entity key.
    assert 99 <= baseline_cost.state_rows == scaled_cost.state_rows <= 200
    assert scaled_cost.work.rows_read <= 1.05 * baseline_cost.work.rows_read
    assert scaled_cost.work.rows_written <= 1.05 * baseline_cost.work.rows_written
    assert scaled_cost.rewritten == {
        "followers": {"accounts"},
        "viewers": {"accounts", "media"},
    }.get(job, set())


@pytest.fixture(scope="module")
def costs_of_an_overtaken_call(request, cost_of_last):
    def measure(job: str) -> Cost:
        op = STREAMS[job][1]
        newer_call = make_incoming_call(op, ROWS // 2)
        user_pair = newer_call["user_id"], newer_call["peer_id"]
        other_calls = [
            make_incoming_call(op, ROWS + user_id, distance=9)
            for user_id in range(ROWS)
            if user_id not in user_pair
        ]
        return cost_of_last(job, [newer_call], other_calls, [{**newer_call, "seq": 1}])

    return submit_selected_cases(request, measure)


@pytest.mark.parametrize("job", ["followers", "friend requests"])
def test_out_of_order_call_skips_history_of_unrelated_users(
    costs_of_an_overtaken_call, job
):
    cost = costs_of_an_overtaken_call[job].result()
    assert "handled_calls" in cost.rewritten and 0 < cost.work.rows_read < ROWS / 4


def test_batch_cost_is_stable_with_8x_table_size(spark, tmp_path):
    def measure(num_users: int) -> WorkMetrics:
        ids_df = spark.range(0, num_users, 1, 1)
        run_dir = tmp_path / str(num_users)
        accounts_df = materialize(ids_df.selectExpr("id", "0L AS followers"))
        follows_df = ids_df.selectExpr(
            "id follower_id",
            "id + 7 streamer_id",
            "CAST(NULL AS TIMESTAMP_NTZ) begin_at",
        )
        stream = calls.follower_counts(
            Snapshot({"accounts": accounts_df, "user_follows": materialize(follows_df)})
        )
        store = TableStore(spark, run_dir / "out")
        for batch in (
            [],
            [
                make_incoming_call("unfollow", 1),
                make_incoming_call("follow", 2, distance=3),
            ],
        ):
            append_file(run_dir, "call_log", batch)
            query = stream.start(stream_table(spark, str(run_dir), "call_log"), store)
            query.awaitTermination()
        return WorkMetrics().add_group(spark, str(query.runId))

    with settings(spark, {STATE_BUCKETS.key: 1, BUCKET_BYTES.key: 30_000}):
        baseline_metrics = measure(20_000)
        scaled_metrics = measure(160_000)

    assert (
        scaled_metrics.rows_read < 1.5 * baseline_metrics.rows_read
        and 0 < scaled_metrics.rows_written < 1.5 * baseline_metrics.rows_written
    )
