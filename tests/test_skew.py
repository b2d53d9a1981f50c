"""Tests that the skew-handling utilities return exact results and distribute work across tasks."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallylight.functions import overlap
from tallylight.functions.frames import (
    filter_grouped_by_keys,
    join_aggregate,
    group_after_join,
    top_k,
)
from tallylight.functions.sieve import BloomFilter
from tallylight.functions.timeline import Timeline
from tallylight.plans.catalog import JOBS
from tallylight.session import HOT_KEY_ROWS, HUB_MEMBERS, SIEVE_BYTES
from tallylight.sources.scratch import materialize
from tests.support.compare import assert_rows, settings
from tests.support.rows import table
from tests.support.work import measured


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("hot_key_rows", [1, 100, 10_000])
def test_timeline_matches_brute_force(spark, hot_key_rows):
    rng = random.Random(hot_key_rows)
    order_values = sorted([-(10**15), *rng.sample(range(-400, 400), 600), 10**15])
    rows = [
        (
            rng.choice([None, 1, rng.randint(2, 40)]),
            order,
            rng.choice([None] * 9 + [order]),
        )
        for order in order_values
    ]
    expected = []
    for key, order, _ in rows:
        values = [
            value
            for other_key, _, value in rows
            if other_key == key and value is not None
        ]
        preceding_values = [value for value in values if value < order]
        running_values = [value for value in values if value <= order]
        next_value = min((value for value in values if value > order), default=None)
        expected.append(
            (
                key,
                order,
                max(preceding_values, default=None),
                next_value,
                sum(running_values) if running_values else None,
            )
        )

    df = table(spark, **dict(zip(("key", "order", "value"), zip(*rows))))
    value = F.col("value")
    with settings(spark, {HOT_KEY_ROWS.key: hot_key_rows}):
        timeline = Timeline.fit(df, ["key"], "order")
    annotated_df = timeline.annotate(
        df, before={"before": value}, after={"after": value}, totals={"total": value}
    )

    assert (timeline.slice_widths is None) == (hot_key_rows == 10_000)
    assert_rows(
        annotated_df.select("key", "order", "before", "after", "total"), expected
    )


def test_timeline_distributes_hot_key_across_tasks(spark):
    skewed_df = spark.range(900_000).selectExpr("IF(id % 3 = 0, -1, id) AS key", "id")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        annotated_df = Timeline.fit(skewed_df, ["key"], "id").annotate(
            skewed_df, totals={"nth": F.lit(1)}
        )
        partition_counts = (
            annotated_df.groupBy(F.spark_partition_id()).agg(F.count("nth")).collect()
        )
    assert max(count for _, count in partition_counts) < 900_000 / 5


def test_aqe_splits_skewed_aggregate_join_followed_by_group_by(spark):
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key", "xxhash64(id) AS value"
    )
    joined_df = join_aggregate(skewed_df, skewed_df.groupBy("key").count(), "key")
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    }
    with settings(spark, skew_conf):
        assert "skew=true" in get_executed_plan(
            group_after_join(joined_df, "key").agg(F.max("value"), F.max("count"))
        )


def test_small_key_set_filters_stored_table_before_deduplication(spark):
    stored_df = spark.range(10**9).selectExpr("id % 1000 AS key").distinct()
    small_keys_df = materialize(spark.range(5).toDF("key"))
    large_keys_df = spark.range(10**9).toDF("key")

    def get_plan_root_name(keys_df) -> str:
        return (
            filter_grouped_by_keys(stored_df, keys_df)
            ._jdf.queryExecution()
            .optimizedPlan()
            .nodeName()
        )

    assert get_plan_root_name(small_keys_df) == "Aggregate"
    assert get_plan_root_name(large_keys_df) == "Join"


@pytest.mark.parametrize(
    ("keys", "limit", "passing"),
    [(0, 1, 0), (35_000_000, None, 0.01), (100_000, 25_000, 0.45)],
)
def test_bloom_filter_scales_with_key_count_and_still_filters_at_size_limit(
    spark, keys, limit, passing
):
    with settings(spark, {SIEVE_BYTES.key: limit or SIEVE_BYTES.default}):
        bloom_filter = BloomFilter(spark.range(keys))
    hit_counts = dict(
        bloom_filter.hits(spark.range(-50_000, min(keys, 50_000)))
        .groupBy(F.col("id") >= 0)
        .count()
        .collect()
    )
    assert (
        hit_counts.get(True, 0) == min(keys, 50_000)
        and hit_counts.get(False, 0) <= passing * 50_000
    )


def test_top_k_applies_partial_limit_before_shuffle(spark):
    plan = get_executed_plan(
        top_k(spark.range(100).selectExpr("id % 3 AS key", "id"), ["key"], ["id"], 2)
    )
    assert "row_number(), 2, Partial" in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1_000}):
        plan = get_executed_plan(
            JOBS["search_friends_watching"](spark, sample_dir, user_id=7)
        )
    assert "EqualTo(status,online)" in plan
    assert "EqualTo(sender_id,7)" in plan
    assert "profile_picture" not in plan


@pytest.mark.parametrize(
    "job", ["search_media", "clip_chat_activity", "check_foreign_keys", "home_feed"]
)
def test_plans_use_equi_joins_and_no_python_udfs(spark, messy_dir, job):
    plan = get_executed_plan(JOBS[job](spark, messy_dir))
    assert not any(
        node in plan for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
    )


def random_memberships(seed: int) -> dict[int, set[int]]:
    rng = random.Random(seed)
    groups_by_member = defaultdict(set)
    for group, size in enumerate(
        [110, 90, 60, 30, 30, 12, *[rng.randint(1, 6) for _ in range(40)]]
    ):
        for member in rng.sample(range(-10, 110), size):
            groups_by_member[member].add(group)
    return groups_by_member


def make_membership_table(spark, groups_by_member: dict[int, set[int]]):
    groups, members = zip(
        *[
            (group, member)
            for member, groups in groups_by_member.items()
            for group in groups
        ]
    )
    return table(spark, group=groups, member=members)


@pytest.mark.parametrize(
    ("hub_members", "seed"), [(1_000, 1_000), (4, 1_000), (4, 3), (40, 3)]
)
def test_top_partners_matches_brute_force(spark, monkeypatch, hub_members, seed):
    monkeypatch.setattr(overlap, "TILE_MEMBERS", 7)
    groups_by_member = random_memberships(seed)
    rng = random.Random(0)
    pairs = itertools.combinations(sorted(groups_by_member), 2)
    excluded_pairs = {
        pair
        for pair in pairs
        if rng.random() < (0.95 if 50 in pair or -10 in pair else 0.3)
    }
    expected = []
    for member, groups in groups_by_member.items():
        candidates = [
            other
            for other in groups_by_member
            if other != member and tuple(sorted((member, other))) not in excluded_pairs
        ]
        ranked = sorted(
            (-len(groups & groups_by_member[other]), other)
            for other in candidates
            if groups & groups_by_member[other]
        )
        expected += [
            (member, other, -negated_overlap, rank)
            for rank, (negated_overlap, other) in enumerate(ranked[:3], 1)
        ]

    with settings(spark, {HUB_MEMBERS.key: hub_members}):
        low_ids, high_ids = zip(*excluded_pairs)
        partners_df = overlap.top_partners(
            make_membership_table(spark, groups_by_member),
            3,
            table(spark, low=low_ids, high=high_ids),
        )

    assert_rows(partners_df.select("member", "partner", "shared", "place"), expected)


def test_top_partners_is_exact_for_two_hubs_with_billions_of_pairs(spark):
    memberships_df = spark.range(100_000).selectExpr(
        "explode(IF(id >= 50000, array(1L, 2L), array(1L))) AS `group`", "id AS member"
    )
    partners_df = overlap.top_partners(materialize(memberships_df), 1)
    counts_df = partners_df.groupBy("partner", "shared").count()
    assert_rows(
        counts_df, [(0, 1, 49_999), (1, 1, 1), (50_000, 2, 49_999), (50_001, 2, 1)]
    )


def test_top_partners_avoids_pair_explosion_with_many_hubs(spark):
    num_hubs, hub_size = 1_500, 200
    memberships_df = materialize(
        spark.range(num_hubs * hub_size).selectExpr(
            f"id div {hub_size} AS `group`", "id AS member"
        )
    )
    with settings(spark, {HUB_MEMBERS.key: 100}), measured(spark) as metrics:
        partners_df = overlap.top_partners(memberships_df, 1)
        counts = (
            partners_df.groupBy(
                F.col("partner") - F.col("member") + F.col("member") % hub_size
            )
            .count()
            .collect()
        )
    assert_rows(counts, [(0, num_hubs * (hub_size - 1)), (1, num_hubs)])
    assert metrics.rows_shuffled < 20 * num_hubs * hub_size


@pytest.mark.parametrize("min_jaccard", [0.3, 0.5, 1.0])
def test_similar_members_matches_brute_force(spark, min_jaccard):
    groups_by_member = random_memberships(5)
    expected = [
        (
            member,
            other,
            len(groups & other_groups),
            len(groups & other_groups) / len(groups | other_groups),
        )
        for (member, groups), (other, other_groups) in itertools.combinations(
            sorted(groups_by_member.items()), 2
        )
        if min(len(groups), len(other_groups)) >= 3
        and len(groups & other_groups) / len(groups | other_groups) >= min_jaccard
    ]
    assert expected
    assert_rows(
        overlap.similar_members(
            make_membership_table(spark, groups_by_member), min_jaccard, 3
        ),
        expected,
    )
