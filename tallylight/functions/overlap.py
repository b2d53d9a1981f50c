"""Set overlap and similarity joins on group memberships, such as mutual friends or common followers.

The input is a table of distinct (group, member) rows. A self-join on the group gives both top-k overlap and Jaccard
similarity, but would never finish if one group held a third of the rows. Both public functions therefore
self-join only the regular groups, while still counting overlap in the very large groups (hubs) exactly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylight.functions.columns import zero_if_null
from tallylight.functions.frames import (
    symmetrize_pairs,
    join_with_fanout,
    join_aggregate,
    repartition_for_fanout,
    top_k,
    union_all,
)
from tallylight.functions.timeline import add_row_numbers
from tallylight.session import HUB_MEMBERS
from tallylight.sources.scratch import materialize, materialize_counted

# Size of a hub's candidate shortlist as a multiple of `k`, leaving headroom for excluded partners.
SHORTLIST_FACTOR = 4
# A group's self-join is salted into one tile per this many members, up to `MAX_TILES` tiles.
TILE_MEMBERS = 500
MAX_TILES = 1_024
# Maximum fraction of a similar pair's required overlap that may come from groups omitted from the self-join.
UNPAIRED_SHARE = 0.8

_PAIR = ["member", "partner"]


def _group_sizes(memberships: DataFrame) -> DataFrame:
    return memberships.groupBy("group").agg(F.count("*").alias("group_size"))


def _join_within_groups(members: DataFrame, partners: DataFrame) -> DataFrame:
    """Join two (group, group_size, member, ...) DataFrames on the group, salting large groups across tasks.

    On the right side, `member` is renamed to `partner` and any extra columns are prefixed with `partner_`.
    """
    num_tiles = F.least(F.ceil(F.col("group_size") / TILE_MEMBERS), F.lit(MAX_TILES))
    extra_cols = [
        name
        for name in partners.columns
        if name not in ("group", "group_size", "member")
    ]
    partners = partners.select(
        "group",
        F.pmod(F.xxhash64("member"), num_tiles).alias("tile"),
        F.col("member").alias("partner"),
        *[F.col(name).alias(f"partner_{name}") for name in extra_cols],
    )
    members = members.withColumn("tile", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
    return join_with_fanout(members, partners, "group", "tile")


def top_partners(
    memberships: DataFrame, k: int, barred: DataFrame | None = None
) -> DataFrame:
    """Return each member's top `k` partners by number of shared groups, as (member, partner, shared, place).

    Ties are broken by the lower partner id. `barred` holds distinct (lower id, higher id) pairs to exclude.
    `memberships` is read several times, so it should be materialized.
    """

    def filter_allowed(pairs: DataFrame) -> DataFrame:
        pairs = pairs.filter(F.col("member") != F.col("partner"))
        if barred is None:
            return pairs
        keyed_pairs = pairs.withColumns(
            {"_low": F.least(*_PAIR), "_high": F.greatest(*_PAIR)}
        )
        return join_aggregate(
            keyed_pairs, barred.toDF("_low", "_high"), ["_low", "_high"], "left_anti"
        ).drop("_low", "_high")

    is_hub = F.col("group_size") > HUB_MEMBERS.of(memberships.sparkSession)
    hubs, hub_count = materialize_counted(_group_sizes(memberships).filter(is_hub))
    if hub_count:
        # A hash breaks ties between hubs of equal size and also distributes them across slices.
        largest_first = -F.col("group_size") * 2**20 + F.pmod(
            F.xxhash64("group"), F.lit(2**20)
        )
        ranked_hubs, _ = add_row_numbers(
            hubs.withColumn("order", largest_first), "order", "hub"
        )
        candidates = _find_candidates_with_hubs(
            memberships, materialize(ranked_hubs.drop("order")), k, filter_allowed
        )
    else:
        pairs = join_with_fanout(
            memberships, memberships.withColumnRenamed("member", "partner"), "group"
        )
        pair_counts = (
            pairs.filter(F.col("member") < F.col("partner"))
            .groupBy(*_PAIR)
            .agg(F.count("*").alias("shared"))
        )
        candidates = symmetrize_pairs(filter_allowed(pair_counts), *_PAIR)
    return top_k(candidates, ["member"], [F.desc("shared"), "partner"], k)


def _count_shared_hubs() -> Column:
    both_have_hubs = F.col("hubs").isNotNull() & F.col("partner_hubs").isNotNull()
    return F.when(
        both_have_hubs, F.size(F.array_intersect("hubs", "partner_hubs"))
    ).otherwise(0)


def _find_candidates_with_hubs(
    memberships: DataFrame,
    hubs: DataFrame,
    k: int,
    filter_allowed: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return (member, partner, shared) candidates that include each member's top `k`, with exact counts for those.

    Pairs that share a regular group come from the self-join, and their shared hubs are counted by intersecting
    the two members' hub lists. Pairs that share only hubs are found in their smallest shared hub.
    """
    hub_memberships = memberships.join(hubs, "group")
    hub_lists = materialize(
        hub_memberships.groupBy("member").agg(
            F.sort_array(F.collect_list("hub")).alias("hubs")
        )
    )

    regular_members = memberships.join(hubs, "group", "left_anti")
    regular_members = materialize(
        join_aggregate(regular_members, _group_sizes(regular_members), "group").join(
            hub_lists, "member", "left"
        )
    )
    regular_pairs = (
        _join_within_groups(regular_members, regular_members)
        .filter(F.col("member") < F.col("partner"))
        .groupBy(*_PAIR)
        .agg((F.count("*") + F.max(_count_shared_hubs())).alias("shared"))
    )

    larger_hubs = F.filter("hubs", lambda other_hub: other_hub < F.col("hub"))
    hub_members = hub_memberships.join(hub_lists, "member").select(
        "group", "group_size", "member", larger_hubs.alias("hubs")
    )
    hub_pairs = _top_partners_in_hubs(materialize(hub_members), k, filter_allowed)
    return (
        union_all([symmetrize_pairs(filter_allowed(regular_pairs), *_PAIR), hub_pairs])
        .groupBy(*_PAIR)
        .agg(F.max("shared").alias("shared"))
    )


def _top_partners_in_hubs(
    hub_members: DataFrame, k: int, filter_allowed: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return at least the top `k` allowed partners for each member within each hub.

    Within a hub, a pair's overlap counts that hub plus any larger hubs they share. Members of the same
    larger hubs therefore rank partners identically and form an equivalence class with one shortlist. The largest
    hub has a single class, the next at most two, and so on, regardless of member count. If exclusions
    exhaust a member's shortlist, that member is compared against the entire hub as a fallback.
    """
    shortlist_size = SHORTLIST_FACTOR * k
    member_keys = ["group", "member"]
    class_keys = ["group", "hubs"]
    shared_count = (1 + _count_shared_hubs()).cast("long").alias("shared")

    top_members = top_k(hub_members, class_keys, ["member"], shortlist_size).drop(
        "group_size"
    )
    top_members = join_aggregate(top_members, _group_sizes(top_members), "group")
    classes = top_members.filter(F.col("place") == 1).select(*class_keys, "group_size")
    class_candidates = _join_within_groups(classes, top_members.drop("place")).select(
        *class_keys, "partner", shared_count
    )
    shortlists = materialize(
        top_k(
            class_candidates, class_keys, [F.desc("shared"), "partner"], shortlist_size
        )
    )
    candidates = materialize(
        filter_allowed(
            repartition_for_fanout(hub_members, *member_keys)
            .join(shortlists, class_keys)
            .select(*member_keys, "partner", "shared")
        )
    )

    covered_members = (
        candidates.groupBy(*member_keys)
        .agg(F.count("*").alias("offers"))
        .filter(F.col("offers") >= k)
    )
    fallback_members = materialize(
        hub_members.join(covered_members, member_keys, "left_anti")
    )
    fallback_candidates = filter_allowed(
        _join_within_groups(fallback_members, hub_members).select(*_PAIR, shared_count)
    )
    return candidates.drop("group").unionByName(fallback_candidates)


def similar_members(
    memberships: DataFrame, min_jaccard: float, min_groups: int
) -> DataFrame:
    """Return (member, partner, shared, jaccard) for all pairs whose group sets have similarity >= `min_jaccard`.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006). Each member's largest groups are omitted
    from the self-join, but fewer than a similar pair must share, so such a pair still matches on a smaller
    group. Pairs that cannot reach the threshold even with all omitted groups are pruned, and the few
    remaining candidates are verified exactly. `memberships` should be materialized.
    """
    size = F.col("size")
    partner_size = F.col("partner_size")
    set_sizes = (
        memberships.groupBy("member")
        .agg(F.count("*").alias("size"))
        .filter(size >= min_groups)
    )
    with_sizes = materialize(
        join_aggregate(
            join_aggregate(memberships, set_sizes, "member", "inner"),
            _group_sizes(memberships),
            "group",
        )
    )

    # One row per distinct group size keeps this window small: n rows have at most sqrt(2n) distinct sizes.
    cumulative_groups = F.sum("groups").over(
        Window.partitionBy("member").orderBy(F.desc("group_size"))
    )
    is_suffix = F.col("this_or_larger") <= size * min_jaccard * UNPAIRED_SHARE
    prefix_bounds = (
        with_sizes.groupBy("member", "size", "group_size")
        .agg(F.count("*").alias("groups"))
        .withColumn("this_or_larger", cumulative_groups)
        .groupBy("member")
        .agg(
            F.max(F.when(~is_suffix, F.col("group_size"))).alias("largest_paired"),
            zero_if_null(F.max(F.when(is_suffix, F.col("this_or_larger")))).alias(
                "unpaired"
            ),
        )
    )
    prefixes = join_aggregate(with_sizes, prefix_bounds, "member").filter(
        F.col("group_size").between(2, F.col("largest_paired"))
    )

    def jaccard(shared_count: Column) -> Column:
        return shared_count / (size + partner_size - shared_count)

    max_overlap = F.least(
        F.col("met") + F.greatest("unpaired", "partner_unpaired"), size, partner_size
    )
    candidates = (
        _join_within_groups(prefixes, prefixes)
        .filter(
            (F.col("member") < F.col("partner"))
            & (jaccard(F.least(size, partner_size)) >= min_jaccard)
        )
        .groupBy(*_PAIR, "size", "partner_size", "unpaired", "partner_unpaired")
        .agg(F.count("*").alias("met"))
        .filter(jaccard(max_overlap) >= min_jaccard)
    )
    return (
        materialize(candidates)
        .join(memberships, "member")
        .join(
            memberships.withColumnRenamed("member", "partner"),
            ["group", "partner"],
            "left_semi",
        )
        .groupBy(*_PAIR, "size", "partner_size")
        .agg(F.count("*").alias("shared"))
        .select(*_PAIR, "shared", jaccard(F.col("shared")).alias("jaccard"))
        .filter(F.col("jaccard") >= min_jaccard)
    )
