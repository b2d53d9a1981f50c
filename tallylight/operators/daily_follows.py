"""Process follows and unfollows in daily batches by event time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylight.functions.columns import zero_if_null
from tallylight.functions.frames import union_all
from tallylight.operators.calls import get_rejections, build_user_timeline
from tallylight.operators.following import (
    FOLLOW_OPS,
    apply_follow_log,
    get_follow_deltas,
)
from tallylight.snapshot import Change, Snapshot
from tallylight.sources.scratch import materialize

# Because of clock skew, a call on a later day may have a lower seq. The date takes precedence.
DAILY_CALL_ORDER = "struct(CAST(ts AS DATE) AS day, seq)"


def call_day() -> Column:
    return F.col("ts").cast("date")


def apply_day_by_day(site: Snapshot, log: DataFrame) -> Change:
    """Apply calls one day at a time, in call order within each day. The log must not be empty."""
    days = sorted(
        row.day
        for row in log.select(call_day().cast("string").alias("day"))
        .distinct()
        .collect()
    )
    user_timeline = build_user_timeline(log, *FOLLOW_OPS)
    changes = []
    for day in days:
        if changes:
            site = site.replace(
                **{name: materialize(df) for name, df in changes[-1].tables.items()}
            )
        changes.append(
            apply_follow_log(site, log.filter(call_day() == day), user_timeline)
        )
    verdicts = union_all(change.verdicts for change in changes)
    return changes[-1].but(rejected=get_rejections(verdicts), verdicts=verdicts)


def compute_daily_changes(site: Snapshot, verdicts: DataFrame) -> DataFrame:
    """Return (batch_date, streamer_id, gained, lost, followers) from validated calls already applied to `site`.

    Each day's follower count is the current counter minus the net change on later days, so a
    late-arriving call corrects its own day and all subsequent days.
    """
    delta = F.col("step")
    daily_changes = get_follow_deltas(verdicts).groupBy(
        call_day().alias("batch_date"), "streamer_id"
    )
    daily_changes = daily_changes.agg(
        F.count_if(delta > 0).alias("gained"), F.count_if(delta < 0).alias("lost")
    )
    date_desc_window = Window.partitionBy("streamer_id").orderBy(F.desc("batch_date"))
    later_net_change = F.sum(F.col("gained") - F.col("lost")).over(
        date_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    counters = site["accounts"].select(F.col("id").alias("streamer_id"), "followers")
    return daily_changes.join(counters, "streamer_id").select(
        "batch_date",
        "streamer_id",
        "gained",
        "lost",
        (zero_if_null("followers") - zero_if_null(later_net_change)).alias("followers"),
    )
