"""Last-touch attribution of follows to the broadcast that the user had just watched.

A follow is attributed to the preceding watch call with the highest seq among those in the hour before it.
That is the previous watch whenever it falls in the window. Otherwise, clock skew means an earlier watch
may still qualify, and a range join to find it would be quadratic for a bot's watches and follows. For those
follows, time is split into bins of 1, 4, 16 ... seconds. Each watch is assigned to its bin of every size,
each follow to the few bins that exactly cover its window, and the previous watch is looked up per bin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylight.functions.columns import floor_div, seconds_between, to_seconds
from tallylight.functions.frames import semi_join, union_all
from tallylight.functions.timeline import Timeline
from tallylight.operators.calls import get_distinct_calls
from tallylight.snapshot import Snapshot
from tallylight.sources.scratch import materialize_measured

ATTRIBUTION_WINDOW_SECONDS = 3_600
BIN_SIZE_FACTOR = 4
# The largest size times `BIN_SIZE_FACTOR` must exceed `ATTRIBUTION_WINDOW_SECONDS`.
BIN_SIZES_SECONDS = (1, 4, 16, 64, 256, 1_024)

_PAIR_KEY = ["user_id", "streamer_id"]


def get_watch_and_follow_calls(site: Snapshot, log: DataFrame) -> DataFrame:
    """Return deduplicated watch and follow calls with their `streamer_id`, dropping those with no user or streamer."""
    media_streamers = site["media"].select(F.col("id").alias("media_id"), "streamer_id")
    watches = get_distinct_calls(log, "watch", "ts", "op", "user_id", "media_id").join(
        media_streamers, "media_id"
    )
    follows = get_distinct_calls(
        log, "follow", "ts", "op", "user_id", "peer_id"
    ).withColumnRenamed("peer_id", "streamer_id")
    return union_all([follows, watches]).dropna(subset=_PAIR_KEY)


def _attribute_to_previous_watch(calls: DataFrame, timeline: Timeline) -> DataFrame:
    """Attribute each follow to the previous watch in its group, ignoring the attribution window."""
    is_watch = F.col("op") == "watch"
    return (
        timeline.annotate(
            calls, before={"watch": F.when(is_watch, F.struct("seq", "media_id", "ts"))}
        )
        .filter(~is_watch & F.col("watch").isNotNull())
        .select(
            F.col("seq").alias("follow_seq"),
            *_PAIR_KEY,
            F.col("watch.seq").alias("watch_seq"),
            "watch.media_id",
            seconds_between("watch.ts", "ts").alias("wait_seconds"),
        )
    )


def _explode_bin_sizes(calls: DataFrame) -> DataFrame:
    return calls.withColumn("second", to_seconds("ts")).withColumn(
        "size", F.explode(F.lit(list(BIN_SIZES_SECONDS)))
    )


def _split_window_into_bins(follows: DataFrame) -> DataFrame:
    """Explode each follow into the bins that fit inside its attribution window but whose parent bin does not."""
    second, bin_size, first_bin, last_bin, offset = map(
        F.col, ("second", "size", "first", "last", "nth")
    )
    # Of the bins of each size that fit in the window, only the first and last few can qualify.
    bin_index = F.when(offset >= 0, first_bin + offset).otherwise(last_bin + 1 + offset)
    parent_start_bin = floor_div("cell", BIN_SIZE_FACTOR) * BIN_SIZE_FACTOR
    return (
        _explode_bin_sizes(follows)
        .withColumns(
            {
                "first": -floor_div(ATTRIBUTION_WINDOW_SECONDS - second, bin_size),
                "last": floor_div(second + 1, bin_size) - 1,
            }
        )
        .withColumn(
            "nth",
            F.explode(F.lit(list(range(1 - BIN_SIZE_FACTOR, BIN_SIZE_FACTOR - 1)))),
        )
        .withColumn("cell", bin_index)
        .filter(
            F.col("cell").between(first_bin, last_bin)
            & ~parent_start_bin.between(first_bin, last_bin - BIN_SIZE_FACTOR + 1)
        )
        .drop("first", "last", "nth")
    )


def attribute_follows(calls: DataFrame) -> DataFrame:
    """Attribute follows to watches, given the output of `get_watch_and_follow_calls`.

    Returns (follow_seq, user_id, streamer_id, watch_seq, media_id, wait_seconds).
    """
    timeline = Timeline.fit(calls, _PAIR_KEY, "seq")
    in_window = F.col("wait_seconds").between(0, ATTRIBUTION_WINDOW_SECONDS)
    attributions, metrics = materialize_measured(
        _attribute_to_previous_watch(calls, timeline), open=F.count_if(~in_window)
    )
    if not metrics["open"]:
        return attributions

    unresolved = attributions.filter(~in_window).withColumnRenamed("follow_seq", "seq")
    follows = calls.join(unresolved, "seq", "left_semi")
    watches = semi_join(
        calls.filter(F.col("op") == "watch"), unresolved.select(*_PAIR_KEY)
    )
    binned_watches = _explode_bin_sizes(watches).withColumn(
        "cell", floor_div("second", F.col("size"))
    )
    fallback_attributions = (
        _attribute_to_previous_watch(
            binned_watches.unionByName(_split_window_into_bins(follows)),
            timeline.per("size", "cell"),
        )
        .groupBy("follow_seq", *_PAIR_KEY)
        .agg(
            *[
                F.max_by(name, "watch_seq").alias(name)
                for name in ("watch_seq", "media_id", "wait_seconds")
            ]
        )
    )
    return attributions.filter(in_window).unionByName(fallback_attributions)
