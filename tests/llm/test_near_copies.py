import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallylight.llm import queries, voronoi
from tallylight.llm.buffers import Texts
from tallylight.llm.corpus import select_valid_docs
from tallylight.llm.metric_join import join_spaces
from tallylight.llm.near_copies import (
    TASK_LOAD,
    drop_near_duplicates,
    find_near_duplicates,
)
from tallylight.llm.neighbourhoods import compute_shingle_stats, assign_regions
from tallylight.llm.shingles import shingle_sets
from tallylight.llm.voronoi import JaccardSpace, join_region, partition
from tests.llm.support import (
    assert_matches_sql,
    corpus,
    replace_random_words,
    random_text,
)
from tests.support.compare import assert_rows
from tests.support.work import measured


def get_shingles(text: str | None, size: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def find_similar_pairs(sets: list[set], percent: int) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= percent * len(a | b)
    ]


def reference_components(sets: list[set], labels: list[int], percent: int) -> list[int]:
    for i, j in find_similar_pairs(sets, percent):
        low, high = sorted((labels[i], labels[j]))
        labels = (
            labels
            if low == high
            else [low if label == high else label for label in labels]
        )
    return labels


def assert_matches_reference(spark, rows, percent=75, size=5, **options):
    ids, sets = zip(
        *[
            (doc_id, get_shingles(text, size))
            for doc_id, text in rows
            if doc_id is not None
        ]
    )
    expected = zip(
        ids, map(len, sets), reference_components(list(sets), list(ids), percent)
    )
    assert_rows(
        find_near_duplicates(corpus(spark, rows), percent, size, **options), expected
    )


def generate_mutated_sets(seed: int, count: int) -> list[set]:
    """Generate each set by mutating a few elements of an earlier one, to cover the full range of distances."""
    rng, sets = random.Random(seed), [set(range(30))]
    while len(sets) < count:
        parent = rng.choice(sets[-8:])
        num_changes = rng.randint(1, 7)
        sets.append(
            {
                *rng.sample(sorted(parent), min(len(parent), 30 - num_changes)),
                *rng.sample(range(900), num_changes),
            }
        )
    return rng.sample(sets, count)


@pytest.mark.parametrize("percent", [40, 75, 90])
@pytest.mark.parametrize("seed", range(4))
def test_similar_sets_share_voronoi_cell_and_component_label(seed, percent):
    sets = generate_mutated_sets(seed, 300)
    space = JaccardSpace(pa.array(map(sorted, sets)), percent)
    pivots = list(range(24))
    _, cells = partition(space.distances(pivots), pivots, space.radius)
    assert all(
        (cells[:, i] & cells[:, j]).any() for i, j in find_similar_pairs(sets, percent)
    )

    labels = np.arange(len(sets))
    join_region(space, labels)
    assert labels.tolist() == reference_components(
        sets, list(range(len(sets))), percent
    )


def test_join_requires_cells_and_boundary_replicas_at_default_settings(monkeypatch):
    texts = []
    for seed in range(450):
        texts.append(
            replace_random_words(texts[-1], seed, 2)
            if seed % 9
            else random_text(seed, 90)
        )
    sets = shingle_sets(Texts.of(pa.array(texts)), 5)
    batch = pa.record_batch({"node": np.arange(450), "shingles": sets})
    group_offsets = np.arange(0, 451, 9)

    def compute_components(filter_cells) -> list[int]:
        monkeypatch.setattr(
            voronoi,
            "partition",
            lambda *args: (None, filter_cells(partition(*args)[1])),
        )
        (edges,) = join_spaces(75, TASK_LOAD, batch, group_offsets)
        component_by_node = dict(zip(*edges.to_pydict().values()))
        return [component_by_node.get(node, node) for node in range(450)]

    def drop_replicas(cells: np.ndarray) -> np.ndarray:
        return cells & (np.cumsum(cells, axis=0) == 1)

    expected = reference_components(
        [get_shingles(text, 5) for text in texts], list(range(450)), 75
    )
    assert compute_components(lambda cells: cells) == expected
    assert (
        compute_components(drop_replicas) != expected
        and compute_components(lambda cells: cells[-1:]) != expected
    )


def test_matches_equivalent_sql(spark, sample_dir):
    assert_matches_sql(
        queries.near_copies(spark, sample_dir),
        sample_dir,
        queries.equivalent_sql("near_copies"),
    )


def test_edge_case_rows_and_threshold_boundaries(spark):
    long_text = random_text(1, 60_000)
    rows = [
        (1, "a b c d e f g h"),
        (2, "A\tb  c\nd e f g"),
        (3, "i j k l m n o"),
        (4, "i j k l m n"),
        (5, "Few words"),
        (6, " few WORDS "),
        (7, "few\xa0words"),
        (8, "É"),
        (9, "é"),
        (10, None),
        (11, ""),
        (12, " \n"),
        (13, long_text),
        (-14, replace_random_words(long_text, 1, 1_000)),
        (15, replace_random_words(long_text, 2, 3_000)),
        (16, random_text(2, 50)),
        (16, random_text(2, 50)),
        (17, "la " * 500),
        (18, "la " * 5),
        (19, "w" * 5_000 + "1"),
        (20, "w" * 5_000 + "2"),
        (None, "few words"),
    ]
    assert_matches_reference(spark, rows)


def test_regions_exceeding_task_load_are_split_and_tiled(spark):
    near_duplicates = [
        replace_random_words(random_text(3, 90), seed, 1 + seed % 4)
        for seed in range(200)
    ]
    boilerplate_texts = [
        f"{random_text(4, 60)} {random_text(seed, seed % 25)}"
        for seed in range(100, 200)
    ]
    assert_matches_reference(
        spark, list(enumerate(near_duplicates + boilerplate_texts)), task_load=3_000
    )


def test_shuffle_size_scales_linearly_with_duplicate_group_size(spark):
    def count_shuffled_rows(num_docs: int) -> int:
        docs = corpus(
            spark,
            [
                (seed, replace_random_words(random_text(3, 90), seed, seed % 3))
                for seed in range(num_docs)
            ],
        )
        with measured(spark) as metrics:
            assert_rows(
                find_near_duplicates(docs, task_load=20_000)
                .select("component_id")
                .distinct(),
                [(0,)],
            )
        return metrics.rows_shuffled

    assert count_shuffled_rows(8_000) < 4.2 * count_shuffled_rows(2_000)


def make_overlapping_text(
    doc_id: int, num_shared: int, num_unique: int, group_id: int = 0
) -> str:
    return " ".join(
        [f"s{group_id}.{i}" for i in range(num_shared)]
        + [f"o{doc_id}.{i}" for i in range(num_unique)]
    )


def test_documents_below_similarity_threshold_are_not_assigned_a_region(spark):
    similar_rows = [
        (doc_id, make_overlapping_text(doc_id, 120, 20)) for doc_id in range(50)
    ]
    dissimilar_rows = [
        (doc_id, make_overlapping_text(doc_id, 112, 28)) for doc_id in range(50, 100)
    ]
    docs = select_valid_docs(corpus(spark, similar_rows + dissimilar_rows))
    assignments = assign_regions(docs, compute_shingle_stats(docs, 1)[1], 1, 75)
    assert_rows(assignments.select("doc_id"), zip(range(50)))


def test_similarity_threshold_is_exact_across_size_ratios(spark):
    pair_sizes = [
        (num_shared, num_unique, num_shared // 3 + excess - num_unique)
        for num_shared in (1, 2, 3, 6, 24, 30, 33, 63, 96, 300)
        for excess in (0, 1)
        for num_unique in range(0, num_shared // 3 + 1, 1 + num_shared // 50)
    ]
    texts = [
        make_overlapping_text(2 * group_id + side, num_shared, num_unique, group_id)
        for group_id, (num_shared, *unique_counts) in enumerate(pair_sizes)
        for side, num_unique in enumerate(unique_counts)
    ]
    assert_matches_reference(spark, list(enumerate(texts)), size=1)


def test_regions_are_split_recursively(spark):
    texts = [
        " ".join(f"w{member}" for member in members)
        for members in generate_mutated_sets(5, 500)
    ]
    assert_matches_reference(
        spark, list(enumerate(texts)), percent=75, size=1, task_load=400
    )


def test_deduplication_keeps_lowest_doc_id_per_component(spark):
    docs = corpus(
        spark,
        [
            (3, random_text(1, 99)),
            (2, random_text(1, 100)),
            (4, random_text(2, 99)),
            (5, None),
            (6, None),
            (None, "x"),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows(
        deduplicated.select("doc_id", "node"),
        [(doc_id, "node") for doc_id in (2, 4, 5, 6)],
    )


def test_empty_table(spark):
    assert find_near_duplicates(corpus(spark, [])).collect() == []
