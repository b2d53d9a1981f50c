"""Phrase counts and collocations match a brute-force reference, regardless of how suffixes are bucketed."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallylight.llm import phrase_counts, queries
from tallylight.llm.collocations import find_collocations, score_phrases, top_phrases
from tallylight.llm.phrase_counts import count_phrases, repartition_buckets
from tallylight.llm.suffix_sort import frequent_prefixes
from tests.llm.support import CONFLICTING_COLUMNS, assert_matches_sql
from tests.support.compare import assert_rows


def make_documents(spark, rows):
    langs, texts = (
        pa.array([row[column] for row in rows], pa.string()) for column in range(2)
    )
    docs = spark.createDataFrame(pa.table({"lang": langs, "text": texts})).repartition(
        3
    )
    return docs.withColumns(
        {name: F.lit(name) for name in (*CONFLICTING_COLUMNS, "phrase", "route", "a")}
    )


def random_chat_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    vocabulary = [
        "a",
        "A",
        "b",
        "c",
        "new york",
        "São",
        "SÃO paulo",
        "one two three four five six",
        "\0",
        "x y",
    ]
    return "".join(
        rng.choice(vocabulary) + rng.choice([*"      \t", "  ", ", ", ".", "\r\n"])
        for _ in range(num_words)
    )


ROWS = [
    (lang, random_chat_text(seed, 10 * seed))
    for seed, lang in enumerate(["en", "de", None, "und", "", "a b"] * 5)
]
ROWS += [
    ("en", None),
    ("xx", ""),
    ("xx", " ,. "),
    ("fr", "ha " * 3_000),
    ("fr", "w" * 70_000),
]
ROWS += [("fr", "the same line again")] * 40


def count_ngrams(rows, max_words: int) -> Counter:
    counts = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            counts[lang, ()] += len(words)
            for size in range(1, max_words + 1):
                counts.update(
                    (lang, tuple(words[i : i + size]))
                    for i in range(len(words) - size + 1)
                )
    return counts


def reference_collocations(rows, min_count: int, percent: int) -> list[tuple]:
    counts, collocations = count_ngrams(rows, 5), []
    candidates = {
        key: count
        for key, count in counts.items()
        if count >= min_count and len(key[1]) > 1
    }
    for (lang, words), a in candidates.items():
        phrase, n = " ".join(words), counts[lang, ()]
        containing_counts = [
            freq
            for key, freq in candidates.items()
            if key[0] == lang and f" {phrase} " in f" {' '.join(key[1])} "
        ]
        splits = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        left, right = min(
            splits, key=lambda split: 1000 * a * n // (split[0] * split[1])
        )
        if sum(100 * freq >= percent * a for freq in containing_counts) == 1:
            collocations.append(
                (lang, phrase, a, left, right, n, 1000 * a * n // (left * right))
            )
    return collocations


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.lists(st.integers(0, 3), min_size=1, max_size=4), st.integers(1, 3)
        ),
        max_size=40,
    ),
    st.integers(1, 12),
)
def test_suffix_sort_emits_each_frequent_or_partial_prefix_once(suffixes, min_count):
    prefixes = [
        (tuple(words[: i + 1]), words, weight)
        for words, weight in suffixes
        for i in range(len(words))
    ]
    words = np.array([prefix[-1] for prefix, _, _ in prefixes], np.int32)
    is_last = np.array(
        [len(prefix) == len(suffix) for prefix, suffix, _ in prefixes], bool
    )
    is_partial = np.array([not any(prefix) for prefix, _, _ in prefixes], bool)
    expected = Counter(prefix for prefix, _, weight in prefixes for _ in range(weight))

    steps = frequent_prefixes(
        words,
        is_last,
        np.array([row[2] for row in prefixes], float),
        is_partial,
        min_count,
    )

    actual = [
        (tuple(words[end - length + 1 : end + 1].tolist()), count)
        for step in steps
        for end, length, count in zip(step.ends, step.lengths, step.counts)
    ]
    assert sorted(actual) == sorted(
        item for item in expected.items() if item[1] >= min_count or not any(item[0])
    )


def test_suffix_sort_prunes_partitions_below_min_count():
    words = np.arange(100_000)
    flags = np.ones(100_000, bool)
    step_counts = [
        len(list(frequent_prefixes(words, flags, 1.0 * flags, ~flags, min_count)))
        for min_count in (1, 30_000)
    ]
    assert step_counts[1] < step_counts[0] / 4


@pytest.mark.parametrize(
    "route_load, max_words", [(phrase_counts.BUCKET_LOAD, 5), (40, 5), (40, 1), (40, 7)]
)
def test_counts_are_exact_regardless_of_bucket_bounds(spark, route_load, max_words):
    counts = count_phrases(make_documents(spark, ROWS), 4, max_words, route_load)

    expected = count_ngrams(ROWS, max_words).items()
    assert_rows(
        counts,
        [
            (lang, " ".join(words), len(words), count)
            for (lang, words), count in expected
            if count >= 4
        ],
    )


def test_skewed_leading_bigram_is_spread_across_buckets(spark):
    rows = [
        ("en", " ".join(f"of the w{doc}x{word}" for word in range(200)))
        for doc in range(60)
    ]
    bounds = phrase_counts._sample_bucket_bounds(
        make_documents(spark, rows).select("lang", "text"), 5, 1_000
    )

    batch = pa.record_batch(
        {"lang": [lang for lang, _ in rows], "text": [text for _, text in rows]}
    )
    ((lang, suffixes),) = phrase_counts._iter_suffix_chunks([batch], 5)
    assert (
        np.bincount(np.searchsorted(bounds, suffixes.keys(lang, 5), "right")).max()
        < 2_000
    )
    assert_rows(
        find_collocations(make_documents(spark, rows), route_load=1_000).select(
            "phrase", "a"
        ),
        [("of the", 12_000)],
    )


def test_unpack_blocks_merges_duplicate_suffixes_across_chunks():
    ((lang, suffixes),) = phrase_counts._iter_suffix_chunks(
        [pa.record_batch({"lang": ["en"], "text": ["a b. a b. c"]})], 5
    )
    merged, weights = phrase_counts._unpack_blocks(
        [phrase_counts._pack_blocks(lang, suffixes, 5, np.array([1 << 61]))] * 500, 5
    )
    assert len(merged.firsts) <= 10 and weights.sum() == 5 * 500


@pytest.mark.parametrize("percent", [100, 60])
def test_scores_absorption_and_ranks_match_reference(spark, percent):
    actual = find_collocations(
        make_documents(spark, ROWS), min_count=6, absorb_percent=percent
    )

    expected = sorted(
        reference_collocations(ROWS, 6, percent),
        key=lambda row: (-row[6], -row[2], row[1].encode()),
    )
    assert_rows(actual, expected)
    top_by_lang = {
        lang: [row for row in expected if row[0] == lang][:7] for lang, *_ in expected
    }
    ranked = [
        (lang, rank, *row[1:])
        for lang, rows in top_by_lang.items()
        for rank, row in enumerate(rows, 1)
    ]
    assert_rows(top_phrases(actual, 7), ranked)


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    n, a = 9 * 10**15 + 7, 10**14 + 3
    counts = {
        "": n,
        "x": 5 * a,
        "y": 9 * a,
        "z": 2 * a + 1,
        "x y": 5 * a + 1,
        "y z": 2 * a + 1,
        "x y z": a,
    }
    rows = [
        ("en", phrase, len(phrase.split()), count) for phrase, count in counts.items()
    ]

    actual = score_phrases(
        spark.createDataFrame(
            rows, "lang string, phrase string, words long, count long"
        )
    )

    score = 1000 * a * n // (5 * a * (2 * a + 1))
    assert_rows(
        actual.filter("phrase = 'x y z'"),
        [("en", "x y z", a, 5 * a, 2 * a + 1, n, score)],
    )


@pytest.mark.parametrize("rows", [[], [("en", None), (None, "")]])
def test_input_without_words_returns_no_rows(spark, rows):
    assert (
        top_phrases(find_collocations(make_documents(spark, rows)), 5).collect() == []
    )


def test_report_matches_equivalent_sql(spark, sample_dir):
    assert_matches_sql(
        queries.collocations(spark, sample_dir),
        sample_dir,
        queries.equivalent_sql("collocations"),
    )


def test_repartition_distributes_whole_buckets_evenly(spark):
    blocks = spark.range(600).selectExpr("id % 200 AS route")
    assignments = (
        repartition_buckets(blocks, 200)
        .selectExpr("route", "spark_partition_id() AS task")
        .collect()
    )

    assert Counter(task for _, task in set(assignments)) == dict.fromkeys(range(50), 4)
