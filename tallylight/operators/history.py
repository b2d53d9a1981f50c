"""Compute the point-in-time result of each logged lookup.

State is not rebuilt per call. Writes are converted to ordered change events for each watch state, counter and follow.
Each lookup expands to one query row per key that its result depends on. An as-of join then merges queries and
changes into one timeline per key, where each query reads the state accumulated from the preceding changes.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylight.functions.columns import is_true, zero_if_null
from tallylight.functions.frames import join_aggregate, semi_join, top_k, union_all
from tallylight.functions.parallel import run_concurrently
from tallylight.functions.timeline import Timeline
from tallylight.operators import following, watching
from tallylight.operators.calls import (
    RowLifetimes,
    filter_accepted,
    get_distinct_calls,
    with_op,
)
from tallylight.operators.common import (
    get_broadcasts,
    filter_by_foreign_key,
    get_follow_pairs,
    get_friends,
    get_live_broadcasts,
    most_watched_order,
)
from tallylight.operators.discovery import TOP_FOLLOWED_LIVES, category_viewers
from tallylight.snapshot import Snapshot
from tallylight.sources.scratch import materialize, materialize_counted

READ_OPS = ("category_viewers", "friends_watching", "top_followed_live")
# For users with more top_followed_live calls than this, candidates are pruned for each segment of their calls.
FREQUENT_CALLER_THRESHOLD = 32

_PAIR_KEY = ["user_id", "streamer_id"]
_SEGMENT_KEY = ["user_id", "stretch"]


def _join_as_of(
    queries: DataFrame,
    changes: DataFrame,
    keys: list[str],
    **annotation_specs: dict[str, Column],
) -> DataFrame:
    """As-of join `queries` to `changes` on `keys`, ordered by `seq`, adding the columns from `Timeline.annotate`."""
    events = materialize(union_all([queries.withColumn("asks", F.lit(True)), changes]))
    annotated = (
        Timeline.fit(events, keys, "seq")
        .annotate(events, **annotation_specs)
        .filter("asks")
    )
    return annotated.select(
        *queries.columns, *[name for spec in annotation_specs.values() for name in spec]
    )


def _get_watch_transitions(
    site: Snapshot, log: DataFrame, end_events: DataFrame
) -> DataFrame:
    """Return (seq, user_id, old_media_id, new_media_id) per accepted watch call and per viewer evicted when a broadcast ends."""
    watch_calls = filter_accepted(
        watching.validate_watch_calls(log, RowLifetimes(site))
    ).select("seq", "user_id", "media_id")
    sessions = _join_as_of(
        watch_calls,
        end_events,
        ["media_id"],
        after={"ended": F.when(F.isnull("user_id"), F.col("seq"))},
    )
    sessions = materialize(sessions)
    user_timeline = Timeline.fit(sessions, ["user_id"], "seq")
    sessions = materialize(
        user_timeline.annotate(sessions, after={"left": F.col("seq")})
    )

    initial_state = watching.get_stored_watch_state(site).withColumnRenamed(
        "old_media_id", "media_id"
    )
    initial_sessions = join_aggregate(
        initial_state,
        end_events.groupBy("media_id").agg(F.min("seq").alias("ended")),
        "media_id",
        "inner",
    )
    initial_sessions = initial_sessions.join(
        sessions.groupBy("user_id").agg(F.min("seq").alias("left")), "user_id", "left"
    )
    interrupted_sessions = union_all([sessions, initial_sessions]).filter(
        F.isnotnull("ended") & ~is_true(F.col("left") < F.col("ended"))
    )

    evictions = interrupted_sessions.select(F.col("ended").alias("seq"), "user_id")
    watch_events = union_all([sessions.select("seq", "user_id", "media_id"), evictions])
    transitions = user_timeline.annotate(
        watch_events, before={"came_from": F.struct("media_id")}
    )
    transitions = join_aggregate(
        transitions,
        initial_state.select("user_id", F.struct("media_id").alias("stored")),
        "user_id",
    )
    return transitions.select(
        "seq", "user_id", F.coalesce("came_from", "stored")["media_id"], "media_id"
    ).toDF("seq", "user_id", "old_media_id", "new_media_id")


def _replay_category_viewers(
    site: Snapshot, read_calls: DataFrame, viewer_deltas: DataFrame
) -> DataFrame:
    initial_views = category_viewers(site).select(
        F.col("id").alias("category_id"), "views"
    )
    changes = viewer_deltas.join(
        get_broadcasts(site).select("media_id", "category_id"), "media_id"
    )
    viewer_counts = _join_as_of(
        read_calls.join(initial_views, "category_id"),
        changes,
        ["category_id"],
        totals={"net": F.col("step")},
    )
    return viewer_counts.select(
        "seq", F.array(F.col("views") + zero_if_null("net")).alias("answer")
    )


def _replay_friends_watching(
    site: Snapshot, read_calls: DataFrame, transitions: DataFrame
) -> DataFrame:
    visible_media = filter_by_foreign_key(
        filter_by_foreign_key(site["media"], "streamer_id", site, "accounts"),
        "category_id",
        site,
        "categories",
    )
    visible_media = visible_media.select(
        F.col("id").alias("media_id"), F.lit(True).alias("shown")
    )
    online_users = (
        site["accounts"]
        .filter("status = 'online'")
        .select("id", "watching_id")
        .toDF("friend_id", "media_id")
    )
    online_users = join_aggregate(online_users, visible_media, "media_id").select(
        "friend_id", is_true("shown").alias("at_first")
    )
    changes = join_aggregate(
        transitions.withColumnsRenamed(
            {"user_id": "friend_id", "new_media_id": "media_id"}
        ),
        visible_media,
        "media_id",
    )

    queries = join_aggregate(
        read_calls.select("seq", "user_id"),
        get_friends(site).join(online_users, "friend_id"),
        "user_id",
        "inner",
    )
    changes = changes.select("seq", "friend_id", is_true("shown").alias("shown"))
    friend_states = _join_as_of(
        queries, changes, ["friend_id"], before={"now": F.col("shown")}
    )
    return (
        friend_states.filter(F.coalesce("now", "at_first"))
        .groupBy("seq")
        .agg(F.sort_array(F.collect_list("friend_id")).alias("answer"))
    )


def _get_top_live_candidates(
    read_calls: DataFrame,
    follow_pairs: DataFrame,
    follow_events: DataFrame,
    live_broadcasts: DataFrame,
    viewer_deltas: DataFrame,
) -> DataFrame:
    """Join each call to the `follow_pairs` whose streamer could rank in its result. `read_calls` needs a per-user `calls` count.

    A user's n calls are split into about sqrt(n) segments. Within a segment, a viewer count is bounded by its initial value
    plus or minus its churn. A broadcast is pruned if its upper bound ranks below the lower bounds of ten that stay live and followed.
    """
    segmented_calls = Timeline.fit(read_calls, ["user_id"], "seq").annotate(
        read_calls, totals={"nth": F.lit(1)}
    )
    segmented_calls = materialize(
        segmented_calls.select(
            "seq", "user_id", F.floor(F.col("nth") / F.sqrt("calls")).alias("stretch")
        )
    )
    segments = segmented_calls.groupBy(*_SEGMENT_KEY).agg(
        F.min("seq").alias("seq"), F.max("seq").alias("until")
    )

    annotation_specs = {
        "before": {"now": F.col("follows")},
        "after": {"changed": F.when(F.isnotnull("follows"), F.col("seq"))},
    }
    follow_states = _join_as_of(
        join_aggregate(segments, follow_pairs, "user_id", "inner"),
        follow_events,
        _PAIR_KEY,
        **annotation_specs,
    )
    has_follow_event, has_end_event = (
        is_true(F.col(event) < F.col("until")) for event in ("changed", "ended")
    )
    segment_endpoints = (
        join_aggregate(
            follow_states.filter(F.coalesce("now", "at_first") | has_follow_event),
            live_broadcasts,
            "streamer_id",
            "inner",
        )
        .filter(~is_true(F.col("ended") < F.col("seq")))
        .withColumn("steady", ~has_follow_event & ~has_end_event)
        .withColumn("seq", F.explode(F.array("seq", "until")))
    )
    viewer_counts = _join_as_of(
        segment_endpoints,
        viewer_deltas,
        ["media_id"],
        totals={"net": F.col("step"), "churn": F.abs("step")},
    )
    initial_viewers = F.min_by(F.col("viewers") + zero_if_null("net"), "seq")
    churn = F.max(zero_if_null("churn")) - F.min(zero_if_null("churn"))
    viewer_bounds = viewer_counts.groupBy(
        *_SEGMENT_KEY, "streamer_id", "at_first", "media_id", "steady"
    )
    viewer_bounds = materialize(
        viewer_bounds.agg(
            (initial_viewers - churn).alias("viewers"),
            (initial_viewers + churn).alias("highest"),
        )
    )

    def build_rank_key(viewers_column: str) -> Column:
        return F.struct(
            F.col(viewers_column).alias("viewers"),
            F.bitwise_not("media_id").alias("earlier"),
        )

    top_stable = top_k(
        viewer_bounds.filter("steady"),
        _SEGMENT_KEY,
        most_watched_order(),
        TOP_FOLLOWED_LIVES,
    )
    thresholds = top_stable.filter(F.col("place") == TOP_FOLLOWED_LIVES).select(
        *_SEGMENT_KEY, build_rank_key("viewers").alias("bar")
    )
    candidates = join_aggregate(viewer_bounds, thresholds, _SEGMENT_KEY).filter(
        ~is_true(build_rank_key("highest") < F.col("bar"))
    )
    return segmented_calls.join(
        candidates.select("stretch", *follow_pairs.columns).distinct(), _SEGMENT_KEY
    ).drop("stretch")


def _replay_top_followed_live(
    site: Snapshot,
    read_calls: DataFrame,
    log: DataFrame,
    viewer_deltas: DataFrame,
    end_events: DataFrame,
) -> DataFrame:
    live_broadcasts = filter_by_foreign_key(
        get_live_broadcasts(site), "streamer_id", site, "accounts"
    ).select("media_id", "streamer_id", "viewers")
    live_broadcasts = materialize(
        live_broadcasts.join(
            end_events.groupBy("media_id").agg(F.min("seq").alias("ended")),
            "media_id",
            "left",
        )
    )

    follow_calls = following.with_target_state(
        get_distinct_calls(log, following.FOLLOW_OPS, "op", "user_id", "peer_id"),
        RowLifetimes(site),
    )
    changes = (
        follow_calls.select("seq", "user_id", "peer_id", "follows")
        .toDF("seq", *_PAIR_KEY, "follows")
        .dropna()
    )
    follow_events = union_all([changes, get_follow_pairs(site).toDF(*_PAIR_KEY)])
    follow_events = materialize(
        semi_join(
            semi_join(follow_events, live_broadcasts.select("streamer_id")),
            read_calls.select("user_id"),
        )
    )
    follow_pairs = follow_events.groupBy(*_PAIR_KEY).agg(
        F.bool_or(F.isnull("seq")).alias("at_first")
    )
    call_counts = read_calls.groupBy("user_id").agg(F.count("user_id").alias("calls"))
    frequent_callers, frequent_caller_count = materialize_counted(
        call_counts.filter(F.col("calls") > FREQUENT_CALLER_THRESHOLD)
    )
    read_calls = read_calls.select("seq", "user_id")
    queries = join_aggregate(
        read_calls.join(frequent_callers, "user_id", "left_anti"),
        follow_pairs,
        "user_id",
        "inner",
    )
    if frequent_caller_count:
        pruned_queries = _get_top_live_candidates(
            read_calls.join(frequent_callers, "user_id"),
            follow_pairs,
            follow_events.dropna(),
            live_broadcasts,
            viewer_deltas,
        )
        queries = queries.unionByName(pruned_queries)
    active_follows = _join_as_of(
        queries, follow_events.dropna(), _PAIR_KEY, before={"now": F.col("follows")}
    )
    active_follows = active_follows.filter(F.coalesce("now", "at_first"))

    candidates = join_aggregate(
        active_follows, live_broadcasts, "streamer_id", "inner"
    ).filter(~is_true(F.col("ended") < F.col("seq")))
    viewer_counts = _join_as_of(
        candidates.select("seq", "media_id", "viewers"),
        viewer_deltas,
        ["media_id"],
        totals={"net": F.col("step")},
    )
    viewer_counts = viewer_counts.withColumn(
        "viewers", F.col("viewers") + zero_if_null("net")
    )
    return (
        top_k(viewer_counts, ["seq"], most_watched_order(), TOP_FOLLOWED_LIVES)
        .groupBy("seq")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "media_id")))[
                "media_id"
            ].alias("answer")
        )
    )


def replay_read_calls(site: Snapshot, log: DataFrame) -> DataFrame:
    """Return (seq, op, answer) for each lookup, reflecting the preceding watch, end_live, follow and unfollow calls.

    The results have the same format as those of `discovery.answer_read_calls`.
    """
    log = materialize(
        with_op(log, *READ_OPS, "watch", "end_live", *following.FOLLOW_OPS).drop(
            "text"
        ),
        "op",
    )
    get_read_calls = partial(
        with_op,
        materialize(get_distinct_calls(log, READ_OPS, "op", "user_id", "category_id")),
    )
    end_events = materialize(
        filter_accepted(watching.validate_end_calls(log, RowLifetimes(site))).select(
            "seq", "media_id"
        )
    )
    transitions = materialize(_get_watch_transitions(site, log, end_events))
    viewer_deltas = (
        watching.get_viewer_deltas(transitions)
        .groupBy("seq", "media_id")
        .agg(F.sum("step").alias("step"))
    )
    lookups = {
        "audiences": lambda: _replay_category_viewers(
            site, get_read_calls("category_viewers"), viewer_deltas
        ),
        "friends": lambda: _replay_friends_watching(
            site, get_read_calls("friends_watching"), transitions
        ),
        "lives": lambda: _replay_top_followed_live(
            site, get_read_calls("top_followed_live"), log, viewer_deltas, end_events
        ),
    }
    call_results = get_read_calls(*READ_OPS).join(
        union_all(run_concurrently(site.spark, lookups).values()), "seq", "left"
    )
    return call_results.select(
        "seq",
        "op",
        F.coalesce("answer", F.array().cast("array<bigint>")).alias("answer"),
    )
