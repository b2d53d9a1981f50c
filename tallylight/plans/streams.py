"""Jobs that keep tables current from the files arriving in `call_log.parquet` or `messages.parquet`.

Each works off what has arrived and returns its result as stored. Run it again on the same `out_dir` to go on from
there, or `start` its stream to keep it running. Neither the order of arrival, nor batch boundaries, nor restarts
change the result.

The jobs that make calls change the site's own tables, so every read job on `out_dir` sees them between batches. Like
the batch jobs, they start from what the store holds, and from `data_dir` for the rest. The log lies beside the
exports, unless `log_dir` names another folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylight.functions.columns import zero_if_null
from tallylight.operators.chat import CHAT_VERDICTS
from tallylight.operators.common import get_broadcasts
from tallylight.operators.discovery import get_all_lookup_results
from tallylight.operators.friend_requests import REQUEST_VERDICTS
from tallylight.snapshot import Snapshot
from tallylight.sources.exports import stream_table
from tallylight.sources.site import resolve_exports_folder, open_site, read_site
from tallylight.sources.store import TableStore, build_bucketed_writes
from tallylight.streaming import calls, directory, ingest, windows
from tallylight.streaming.runner import Stream


def _run_call_log_stream(
    spark: SparkSession,
    stream: Callable[[Snapshot], Stream],
    data_dir: str,
    out_dir: str | None,
    log_dir: str | None,
) -> TableStore:
    store, site = open_site(spark, data_dir, out_dir)
    return stream(site).catch_up(
        stream_table(
            spark, resolve_exports_folder(spark, log_dir or data_dir), "call_log"
        ),
        store,
    )


def stream_ingest_calls(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest each call exactly once, quarantine malformed calls, and count both by day and op."""
    log = stream_table(spark, data_dir, "call_log")
    return ingest.build_ingest_report(
        ingest.ingest_calls_stream().catch_up(log, TableStore(spark, out_dir))
    )


def stream_chat_gate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    log_dir: str | None = None,
) -> DataFrame:
    """Validate incoming chat attempts, append each allowed message exactly once, and return the verdicts."""
    return _run_call_log_stream(
        spark, calls.chat_gate, data_dir, out_dir, log_dir
    ).read(CHAT_VERDICTS)


def stream_friend_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    log_dir: str | None = None,
) -> DataFrame:
    """Insert pending friendships as requests arrive, and return each with the seq of the request that created it."""
    store = _run_call_log_stream(
        spark, calls.pending_friendships, data_dir, out_dir, log_dir
    )
    successful_requests = (
        store.read(REQUEST_VERDICTS)
        .filter("created")
        .select("sender_id", "receiver_id", "seq")
    )
    return successful_requests.join(
        store.read("friendships"), ["sender_id", "receiver_id"]
    )


def stream_viewer_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    log_dir: str | None = None,
) -> DataFrame:
    """Maintain each account's watch state and each broadcast's viewer count."""
    store = _run_call_log_stream(spark, calls.viewer_counts, data_dir, out_dir, log_dir)
    return get_broadcasts(store.snapshot()).select("media_id", "viewers")


def stream_follower_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    log_dir: str | None = None,
) -> DataFrame:
    """Maintain the follows table and each account's follower count."""
    accounts = _run_call_log_stream(
        spark, calls.follower_counts, data_dir, out_dir, log_dir
    ).read("accounts")
    return accounts.select(
        F.col("id").alias("streamer_id"), zero_if_null("followers").alias("followers")
    )


def stream_site_reads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    log_dir: str | None = None,
) -> DataFrame:
    """Maintain accounts, media and follows, and return the site's lookup results on the updated tables."""
    store = _run_call_log_stream(spark, calls.audiences, data_dir, out_dir, log_dir)
    site = read_site(spark, store.root)
    # Copy these tables so that the store can serve all lookups without depending on the exports.
    if missing_tables := {
        name: site[name] for name in ("categories", "friendships") if name not in store
    }:
        store.commit(build_bucketed_writes(missing_tables))
    return get_all_lookup_results(store.snapshot())


def stream_live_directory(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    log_dir: str | None = None,
) -> DataFrame:
    """Apply `watch` and `end_live` calls, and maintain each category's live count, audience and top live broadcast."""
    return _run_call_log_stream(
        spark, directory.live_directory, data_dir, out_dir, log_dir
    ).read(directory.LIVE_DIRECTORY)


def stream_chat_rate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count chat attempts and their senders per broadcast, in ten-minute windows sliding every five minutes."""
    log = stream_table(spark, data_dir, "call_log")
    return (
        windows.chat_rate()
        .catch_up(log, TableStore(spark, out_dir))
        .read(windows.CHAT_RATE)
    )


def stream_chat_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize messages per user and broadcast, using a ten-minute inactivity gap."""
    messages = stream_table(spark, data_dir, "messages")
    return (
        windows.chat_sessions()
        .catch_up(messages, TableStore(spark, out_dir))
        .read(windows.CHAT_SESSIONS)
    )


def stream_watch_to_follow(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    log_dir: str | None = None,
) -> DataFrame:
    """Attribute each follow to the streamer's broadcast that the user started watching in the preceding hour."""
    return _run_call_log_stream(
        spark, windows.follow_credits, data_dir, out_dir, log_dir
    ).read(windows.FOLLOW_CREDITS)
