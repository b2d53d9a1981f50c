"""Discovery queries. Each runs for a single id, a DataFrame of ids, or all ids at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylight.functions.columns import zero_if_null, total
from tallylight.functions.frames import (
    Ids,
    join_aggregate,
    filter_by_ids,
    top_k,
    union_all,
)
from tallylight.operators.calls import get_distinct_calls, with_op
from tallylight.operators.common import (
    get_broadcasts,
    get_category_names,
    get_follow_pairs,
    get_friends,
    is_live,
    get_live_broadcasts,
    most_watched_order,
    get_usernames,
)
from tallylight.snapshot import Snapshot

TOP_FOLLOWED_LIVES = 10


def category_viewers(site: Snapshot, category_ids: Ids = None) -> DataFrame:
    """Return (id, name, views, live_viewers) for each category that has media.

    `views` sums the viewer counts of all its media, including ended broadcasts; `live_viewers` sums only live ones.
    """
    viewer_totals = (
        filter_by_ids(site["media"], "category_id", category_ids)
        .groupBy(F.col("category_id").alias("id"))
        .agg(
            total("viewers").alias("views"),
            total(F.when(is_live(), F.col("viewers"))).alias("live_viewers"),
        )
    )
    return viewer_totals.join(site["categories"], "id").select(
        "id", "name", "views", "live_viewers"
    )


def get_online_watchers(site: Snapshot) -> DataFrame:
    """Return (friend_id, media_id, friend_username) for each online account that is watching media."""
    return (
        site["accounts"]
        .filter((F.col("status") == "online") & F.col("watching_id").isNotNull())
        .select(
            F.col("id").alias("friend_id"),
            F.col("watching_id").alias("media_id"),
            F.col("username").alias("friend_username"),
        )
    )


def search_friends_watching(
    site: Snapshot, user_ids: Ids = None, live_only: bool = False
) -> DataFrame:
    """Return the broadcasts that each user's online friends are watching, with streamer and category.

    Friends still watching an ended broadcast are included unless `live_only` is set. Watchers are
    enriched once, before the fan-out join to their friends.
    """
    broadcast_details = (
        (get_live_broadcasts(site) if live_only else get_broadcasts(site))
        .select("media_id", "streamer_id", "category_id", is_live().alias("is_live"))
        .join(get_category_names(site), "category_id")
        .join(get_usernames(site, "streamer_id", "watching_username"), "streamer_id")
    )
    watchers = get_online_watchers(site).join(broadcast_details, "media_id")
    return (
        get_friends(site, user_ids)
        .join(watchers, "friend_id")
        .select(
            "user_id",
            "friend_id",
            "friend_username",
            "watching_username",
            F.col("media_id").alias("live_id"),
            "category_id",
            "category_name",
            "is_live",
        )
    )


def search_top_followed_live(
    site: Snapshot, user_ids: Ids = None, k: int = TOP_FOLLOWED_LIVES
) -> DataFrame:
    """Return each user's `k` most-watched live broadcasts from followed streamers, with the rank in `place`.

    Only a streamer's own top `k` broadcasts can rank for any user, so each follow joins to at most `k` rows.
    """
    candidates = get_live_broadcasts(site).select(
        "media_id", "title", "viewers", "streamer_id"
    )
    top_per_streamer = top_k(candidates, ["streamer_id"], most_watched_order(), k).drop(
        "place"
    )
    enriched = top_per_streamer.join(
        get_usernames(site, "streamer_id", "streamer_username"), "streamer_id"
    )
    follows = filter_by_ids(
        get_follow_pairs(site).withColumnRenamed("follower_id", "user_id"),
        "user_id",
        user_ids,
    )
    ranked = top_k(
        join_aggregate(follows, enriched, "streamer_id", "inner"),
        ["user_id"],
        most_watched_order(),
        k,
    ).select(
        "user_id",
        "place",
        "streamer_username",
        F.col("media_id").alias("id"),
        "title",
        "viewers",
    )
    return ranked.orderBy("place") if isinstance(user_ids, int) else ranked


def get_top_media_per_category(media: DataFrame, *columns: str) -> DataFrame:
    """Return each category's most-watched `media` row with `columns`, plus the category's `media_count` and `audience`."""
    # Bitwise NOT reverses the sort order of an integer and, unlike negation, cannot overflow.
    top_media = F.min(
        F.struct(
            F.bitwise_not("viewers").alias("_rank"), "media_id", "viewers", *columns
        )
    )
    return (
        media.groupBy("category_id")
        .agg(
            top_media.alias("leader"),
            F.count("*").alias("media_count"),
            F.sum("viewers").alias("audience"),
        )
        .select("category_id", "leader.*", "media_count", "audience")
        .drop("_rank")
    )


def search_top_live_by_category(site: Snapshot, live_only: bool = False) -> DataFrame:
    """Return each category's most-watched media, if that media is live.

    Unless `live_only` is set, a category is omitted when an ended broadcast with a stale viewer count ranks first.
    """
    top_media = get_top_media_per_category(
        get_live_broadcasts(site) if live_only else get_broadcasts(site),
        "title",
        "end_at",
    )
    return (
        top_media.filter(is_live())
        .join(get_category_names(site), "category_id")
        .select("category_id", "category_name", "media_id", "title")
    )


def top_live_among_lives(site: Snapshot) -> DataFrame:
    """Return each category's most-watched live broadcast, with its share of the category's live audience."""
    audience_share = F.when(F.col("audience") > 0, F.col("viewers") / F.col("audience"))
    return (
        get_top_media_per_category(get_live_broadcasts(site), "title")
        .join(get_category_names(site), "category_id")
        .withColumns({"lives": F.col("media_count"), "audience_share": audience_share})
        .select(
            "category_id",
            "category_name",
            "media_id",
            "title",
            "viewers",
            "lives",
            "audience_share",
        )
    )


def answer_read_calls(site: Snapshot, log: DataFrame) -> DataFrame:
    """Return (seq, op, answer) for the logged calls to the three lookups that take an id.

    `answer` is an array: the category's viewer count, the ids of the watching friends, or the ids of the
    top live broadcasts in rank order. Each distinct argument is looked up once, however many calls use it.
    """

    def get_requested_ids(op: str, id_column: str) -> DataFrame:
        return with_op(log, op).select(id_column)

    viewer_totals = category_viewers(
        site, get_requested_ids("category_viewers", "category_id")
    ).select(F.col("id").alias("category_id"), F.array("views").alias("answer"))
    friends_watching = (
        search_friends_watching(site, get_requested_ids("friends_watching", "user_id"))
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list("friend_id")).alias("answer"))
    )
    top_broadcasts = (
        search_top_followed_live(
            site, get_requested_ids("top_followed_live", "user_id")
        )
        .groupBy("user_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "id")))["id"].alias("answer")
        )
    )
    call_results = union_all(
        join_aggregate(
            get_distinct_calls(log, op, "op", id_column), lookup_results, id_column
        )
        for op, id_column, lookup_results in (
            ("category_viewers", "category_id", viewer_totals),
            ("friends_watching", "user_id", friends_watching),
            ("top_followed_live", "user_id", top_broadcasts),
        )
    )
    return call_results.select(
        "seq",
        "op",
        F.coalesce("answer", F.array().cast("array<bigint>")).alias("answer"),
    )


def get_all_lookup_results(site: Snapshot) -> DataFrame:
    """Return the results of all four lookups and the follower counts as (lookup, subject_id, item_id, value)."""
    top_per_category = search_top_live_by_category(site).join(
        get_broadcasts(site).select("media_id", "viewers"), "media_id"
    )
    results_by_lookup = {
        "category_viewers": category_viewers(site).select("id", "id", "views"),
        "search_top_followed_live": search_top_followed_live(site).select(
            "user_id", "id", "viewers"
        ),
        "search_top_live_by_category": top_per_category.select(
            "category_id", "media_id", "viewers"
        ),
        "search_friends_watching": search_friends_watching(site).select(
            "user_id", "friend_id", "live_id"
        ),
        "followers": site["accounts"].select("id", "id", zero_if_null("followers")),
    }
    return union_all(
        df.toDF("subject_id", "item_id", "value").select(
            F.lit(name).alias("lookup"), "*"
        )
        for name, df in results_by_lookup.items()
    )
