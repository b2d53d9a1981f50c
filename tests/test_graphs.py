"""Test graph algorithms against local references on graphs with a hub, a long chain, cycles and invalid edges."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tallylight.graph import friends, influence
from tests.support.compare import assert_rows, collect_as_dict
from tests.support.rows import account, at, follow, friendship, media, snapshot

ACCOUNT_IDS = list(range(-5, 400))


@pytest.fixture(scope="module")
def pairs() -> list[tuple[int, int]]:
    rng = random.Random(3)
    chain = rng.sample(range(100, 390), 290)
    random_edges = [(rng.randint(-7, 90), rng.randint(-7, 90)) for _ in range(90)]
    hub = [(50, dst) for dst in range(0, 90, 3)]
    return [
        *random_edges,
        *hub,
        *hub,
        *zip(chain, chain[1:]),
        (391, 392),
        (392, 391),
        (393, 391),
        (394, 394),
        (395, 999),
    ]


@pytest.fixture(scope="module")
def neighbours(pairs) -> dict[int, set[int]]:
    adjacency = {node: set() for node in ACCOUNT_IDS}
    for src, dst in pairs:
        if src != dst and src in adjacency and dst in adjacency:
            adjacency[src].add(dst)
            adjacency[dst].add(src)
    return adjacency


def make_site(spark, pairs, live_streamer_ids=()):
    live_media = [
        media(id, streamer_id=streamer) for id, streamer in enumerate(live_streamer_ids)
    ]
    tables = {
        "accounts": [account(id) for id in ACCOUNT_IDS],
        "friendships": [
            *(friendship(*pair) for pair in pairs),
            friendship(396, 1, False),
            friendship(397, 1, None),
        ],
        "user_follows": [follow(*pair) for pair in pairs],
        "media": [*live_media, media(-1, streamer_id=391, end_at=at(0))],
    }
    return snapshot(spark, tables)


def distances_from(start: int, neighbours) -> dict[int, int]:
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def test_connected_components_match_bfs(spark, pairs, neighbours):
    reachable = {node: distances_from(node, neighbours) for node in ACCOUNT_IDS}
    expected = [
        (node, min(component), len(component)) for node, component in reachable.items()
    ]
    assert_rows(friends.friend_components(make_site(spark, pairs)), expected)


def test_communities_match_label_propagation(spark, pairs, neighbours):
    labels = {node: node for node in ACCOUNT_IDS}
    for _ in range(10):
        votes = {
            node: Counter(labels[voter] for voter in {node, *neighbours[node]})
            for node in ACCOUNT_IDS
        }
        labels = {
            node: min(sorted(counts), key=lambda label: -counts[label])
            for node, counts in votes.items()
        }
    sizes = Counter(labels.values())

    expected = [(node, label, sizes[label]) for node, label in labels.items()]
    assert_rows(friends.friend_communities(make_site(spark, pairs)), expected)


def test_hops_to_nearest_live_streamer_match_bfs(spark, pairs, neighbours):
    live_streamer_ids = [3, 3, 6, 71, 200, 201, 399, 999]
    distances = {
        source: distances_from(source, neighbours)
        for source in live_streamer_ids
        if source in neighbours
    }
    expected = [
        (
            node,
            *min(
                (
                    (hops[node], source)
                    for source, hops in distances.items()
                    if node in hops
                ),
                default=(None, None),
            ),
        )
        for node in ACCOUNT_IDS
    ]
    assert max(hops or 0 for _, hops, _ in expected) > 70
    assert_rows(
        friends.friend_hops_to_streamer(make_site(spark, pairs, live_streamer_ids)),
        expected,
    )


def test_influence_matches_exact_pagerank(spark, pairs):
    index = {node: i for i, node in enumerate(ACCOUNT_IDS)}
    size = len(ACCOUNT_IDS)
    adjacency = np.zeros((size, size))
    for follower, streamer in pairs:
        if follower != streamer and follower in index and streamer in index:
            adjacency[index[streamer], index[follower]] = 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    expected = np.linalg.solve(
        np.eye(size) - 0.85 * adjacency / adjacency.sum(axis=0), np.full(size, 0.15)
    )

    scores = collect_as_dict(
        influence.follow_influence(make_site(spark, pairs)), "user_id", "score"
    )

    assert scores == pytest.approx(dict(zip(ACCOUNT_IDS, expected)), rel=1e-6)


def test_influence_scores_are_one_without_follows(spark):
    assert set(
        collect_as_dict(
            influence.follow_influence(make_site(spark, [])), "user_id", "score"
        ).values()
    ) == {1.0}


def test_influence_iterations_do_not_broadcast(spark, monkeypatch):
    plans = []
    original_materialize = influence.materialize_measured

    def capture_plan(df, **metrics):
        if "moved" in metrics:
            df.collect()
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_materialize(df, **metrics)

    monkeypatch.setattr(influence, "materialize_measured", capture_plan)
    influence.follow_influence(make_site(spark, [(1, 2), (2, 3), (3, 1), (4, 1)]))

    assert len(plans) > 1 and not any("Broadcast" in plan for plan in plans)
