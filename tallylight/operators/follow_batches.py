"""Append batches of follows in order, each one atomically.

Whether a batch is accepted depends on which earlier batches were, since they may have inserted one of its pairs. Most
batches share no pair and are resolved immediately; `functions.contests` resolves conflicts among the rest.

Every submitted row is recorded with its validation error and outcome. A late-arriving row is validated with the
rest of its batch, so a rejected batch stays rejected, and an accepted batch that becomes invalid is rolled back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylight.functions.contests import find_losing_claimants
from tallylight.functions.frames import (
    filter_grouped_by_keys,
    join_aggregate,
    group_after_join,
)
from tallylight.operators.common import (
    filter_by_foreign_key,
    get_follow_pairs,
    select_ids,
)
from tallylight.operators.following import FOLLOW_KEY, insert_follows, remove_follows
from tallylight.snapshot import Change, Snapshot
from tallylight.sources.scratch import materialize

# Recorded with every change: each submitted row with its validation error (`fault`), if any, and its `outcome`.
SUBMITTED_FOLLOWS = "offered_follows"
APPENDED, DUPLICATE = "appended", "duplicate_pair"

_FOLLOW_COLUMNS = [*FOLLOW_KEY, "begin_at"]


def _with_validation_errors(
    site: Snapshot, submitted: DataFrame, provisional_pairs: DataFrame | None
) -> DataFrame:
    """Add `fault`: each row's first validation error against the snapshot, or null. `provisional_pairs` count as absent."""
    existing_pairs = filter_grouped_by_keys(
        get_follow_pairs(site), submitted.select(*FOLLOW_KEY)
    )
    if provisional_pairs is not None:
        existing_pairs = existing_pairs.join(provisional_pairs, FOLLOW_KEY, "left_anti")
    df = join_aggregate(
        submitted, existing_pairs.withColumn("stored", F.lit(True)), FOLLOW_KEY
    )
    for id_column in FOLLOW_KEY:
        df = join_aggregate(
            df,
            select_ids(site, "accounts", id_column).withColumn(
                f"known_{id_column}", F.lit(True)
            ),
            id_column,
        )
    error = (
        F.when(
            F.isnull("follower_id") | F.isnull("streamer_id") | F.isnull("begin_at"),
            "null_value",
        )
        .when(
            F.isnull("known_follower_id") | F.isnull("known_streamer_id"),
            "unknown_account",
        )
        .when(F.col("stored"), DUPLICATE)
    )
    return df.select(*submitted.columns, error.alias("fault"))


def _with_outcomes(df: DataFrame) -> DataFrame:
    """Add `outcome` to the materialized rows of complete batches, and flag duplicate pairs within a batch."""
    first_rows = group_after_join(df, "batch_id", *FOLLOW_KEY).agg(
        F.min("id").alias("first_id")
    )
    error = F.coalesce("fault", F.when(F.col("id") > F.col("first_id"), DUPLICATE))
    df = materialize(
        join_aggregate(df, first_rows, ["batch_id", *FOLLOW_KEY])
        .withColumn("fault", error)
        .select(*df.columns)
    )

    invalid_batches = df.filter(F.isnotnull("fault")).select("batch_id").distinct()
    valid_rows = materialize(
        join_aggregate(df, invalid_batches, "batch_id", "left_anti").select(
            "batch_id", *FOLLOW_KEY
        )
    )
    accepted_rows = join_aggregate(
        valid_rows,
        find_losing_claimants(
            valid_rows.select("batch_id", F.struct(*FOLLOW_KEY))
        ).toDF("batch_id"),
        "batch_id",
        "left_anti",
    )

    accepted_batch_id = F.col("taker")
    batch_id = F.col("batch_id")
    outcome = (
        F.when(accepted_batch_id < batch_id, DUPLICATE)
        .when(accepted_batch_id == batch_id, APPENDED)
        .otherwise("batch_refused")
    )
    joined = df.join(
        accepted_rows.withColumnRenamed("batch_id", "taker"), FOLLOW_KEY, "left"
    )
    return materialize(
        joined.select(*df.columns, F.coalesce("fault", outcome).alias("outcome"))
    )


def _filter_appended(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter(F.col("outcome") == APPENDED)


def append_follow_batches(
    site: Snapshot, submitted: DataFrame, prior_outcomes: DataFrame | None = None
) -> Change:
    """Append new (id, batch_id, follower_id, streamer_id, begin_at) rows in batch order and update follower counts.

    `prior_outcomes` holds the previously submitted rows, from the lowest batch id in `submitted` onward. Their batches
    are re-evaluated as if all rows had arrived together, and only those whose outcome changes modify the snapshot.
    The report and record contain all these rows with their `outcome`: a validation error, `batch_refused` or `appended`.
    """
    submitted = materialize(submitted.distinct())
    if prior_outcomes is None:
        outcomes = _with_outcomes(
            materialize(_with_validation_errors(site, submitted, None))
        )
        change = insert_follows(
            site, _filter_appended(outcomes).select(*_FOLLOW_COLUMNS)
        )
    else:
        all_rows = _with_validation_errors(
            site, submitted, _filter_appended(prior_outcomes)
        ).unionByName(prior_outcomes.drop("outcome"))
        outcomes = _with_outcomes(materialize(all_rows))
        # The snapshot may have changed since the prior run: a pair may have been re-followed, or an account deleted.
        to_delete = _filter_appended(prior_outcomes).join(
            _filter_appended(outcomes), "id", "left_anti"
        )
        site = site.after(
            remove_follows(
                site, to_delete.join(site["user_follows"], _FOLLOW_COLUMNS, "left_semi")
            )
        )
        to_insert = (
            _filter_appended(outcomes)
            .join(_filter_appended(prior_outcomes), "id", "left_anti")
            .join(get_follow_pairs(site), FOLLOW_KEY, "left_anti")
        )
        for id_column in FOLLOW_KEY:
            to_insert = filter_by_foreign_key(to_insert, id_column, site, "accounts")
        change = insert_follows(
            site, materialize(to_insert.select(*_FOLLOW_COLUMNS))
        ).but(inserted={})
    return change.but(report=outcomes, records={SUBMITTED_FOLLOWS: outcomes})
