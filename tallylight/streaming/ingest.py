"""Deduplicate the raw call stream and ingest it into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylight.functions.frames import union_all
from tallylight.operators.calls import malformed_reason
from tallylight.sources.journal import Update
from tallylight.sources.store import Append, TableStore
from tallylight.streaming.runner import Batch, Stream

ACCEPTED_CALLS = "accepted_calls"
QUARANTINED_CALLS = "quarantined_calls"


def _ingest_batch(_: TableStore, batch: Batch) -> Update:
    validated = batch.rows.withColumn("reason", malformed_reason())
    accepted = validated.filter(F.isnull("reason")).drop("reason")
    malformed = validated.filter(F.isnotnull("reason"))
    return Update(
        {ACCEPTED_CALLS: Append(accepted), QUARANTINED_CALLS: Append(malformed)}
    )


def ingest_calls_stream() -> Stream:
    """Build a stream that deduplicates calls, appends valid ones and quarantines malformed ones with a reason."""
    return Stream(
        "landed_calls", lambda log: log.dropDuplicates(["seq"]), _ingest_batch
    )


def build_ingest_report(store: TableStore) -> DataFrame:
    """Return (call_date, op, accepted, quarantined) counts for all calls ingested so far."""
    outcome_tables = {"accepted": ACCEPTED_CALLS, "quarantined": QUARANTINED_CALLS}
    calls = union_all(
        store.read(table).select("ts", "op", F.lit(1).alias(outcome))
        for outcome, table in outcome_tables.items()
    )
    return calls.groupBy(F.col("ts").cast("date").alias("call_date"), "op").agg(
        *[F.count(outcome).alias(outcome) for outcome in outcome_tables]
    )
