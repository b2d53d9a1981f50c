import hashlib

import pytest

from tallylight.llm import queries
from tallylight.llm.exact_copies import drop_exact_duplicates, find_exact_duplicates
from tests.llm.support import assert_matches_sql, corpus, random_text
from tests.support.compare import assert_rows

LONG_TEXT = random_text(0, 100_000)
EDGE_CASE_ROWS = [
    (1, "Élan Vital"),
    (2, "ÉLAN VITAL"),
    (3, "élan vital"),
    (4, None),
    (5, ""),
    (6, " "),
    (7, LONG_TEXT + "a"),
    (8, LONG_TEXT + "b"),
    (9, LONG_TEXT + "A"),
    (10, "twice"),
    (10, "twice"),
    (None, "twice"),
]


def test_matches_equivalent_sql(spark, sample_dir):
    assert_matches_sql(
        queries.exact_copies(spark, sample_dir),
        sample_dir,
        queries.equivalent_sql("exact_copies"),
    )


def test_edge_case_rows(spark):
    actual = find_exact_duplicates(corpus(spark, EDGE_CASE_ROWS)).collect()
    groups = [
        (1, 2, 2),
        (2, 2, 2),
        (3, 3, 1),
        (4, 5, 2),
        (5, 5, 2),
        (6, 6, 1),
        (7, 9, 2),
        (8, 8, 1),
        (9, 9, 2),
    ]
    assert_rows([row[:3] for row in actual], [*groups, (10, 10, 2), (10, 10, 2)])
    assert {row.text_sha256 for row in actual if row.keep_id == 5} == {
        hashlib.sha256(b"").hexdigest()
    }


@pytest.mark.parametrize("salts", [1, 4])
def test_hash_collisions_do_not_merge_distinct_texts(spark, salts):
    rows = [
        (doc_id, f"text {doc_id % 7 if doc_id % 3 else 'hot'}") for doc_id in range(300)
    ]
    ids_by_text = {
        text: [doc_id for doc_id, other_text in rows if other_text == text]
        for _, text in rows
    }
    actual = find_exact_duplicates(
        corpus(spark, rows).repartition(8), salts, digest=lambda content: "the same"
    )
    expected = [
        (doc_id, max(ids_by_text[text]), len(ids_by_text[text]))
        for doc_id, text in rows
    ]
    assert_rows(actual.select("doc_id", "keep_id", "group_size"), expected)


def test_deduplication_keeps_one_full_row_per_group(spark):
    docs = corpus(spark, EDGE_CASE_ROWS)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows(
        deduplicated.select("doc_id", "kept"),
        [(doc_id, "kept") for doc_id in (2, 3, 5, 6, 8, 9, 10)],
    )


def test_empty_table(spark):
    assert find_exact_duplicates(corpus(spark, [])).collect() == []
