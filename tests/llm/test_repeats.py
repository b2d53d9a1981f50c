import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallylight.llm import queries
from tallylight.llm.buffers import Texts
from tallylight.llm.repeats import remove_repeats
from tallylight.llm.run_index import RunLengthIndex, suffix_array
from tallylight.llm.segments import iter_segments
from tests.llm.support import corpus, replace_random_words, random_text, read_texts
from tests.support.compare import assert_rows

small_text = st.lists(st.sampled_from(b"ab\0\xff"), min_size=1, max_size=25).map(bytes)
small_texts = st.lists(small_text, min_size=1, max_size=5)


def reference_remove_repeats(
    texts: list[str | None], window: int
) -> list[tuple[list, bytes]]:
    encoded_texts = [(text or "").encode() for text in texts]
    window_hashes = [
        [hash(data[i : i + window]) for i in range(len(data) - window + 1)]
        for data in encoded_texts
    ]
    counts = Counter(h for doc_hashes in window_hashes for h in doc_hashes)
    results = []
    for data, doc_hashes in zip(encoded_texts, window_hashes):
        repeat_mask = bytearray(len(data))
        for offset in (i for i, h in enumerate(doc_hashes) if counts[h] > 1):
            repeat_mask[offset : offset + window] = b"\1" * window
        retained = b"".join(
            data[slice(*run.span())] for run in re.finditer(b"\0+", repeat_mask)
        )
        results.append(
            ([run.span() for run in re.finditer(b"\1+", repeat_mask)], retained)
        )
    return results


def assert_matches_reference(spark, rows, window, **options):
    valid_rows = [row for row in rows if row[0] is not None]
    expected = [
        (row[0], *result)
        for row, result in zip(
            valid_rows, reference_remove_repeats([row[1] for row in valid_rows], window)
        )
    ]
    assert_rows(remove_repeats(corpus(spark, rows), window, **options), expected)


@given(st.lists(st.integers(1, 3), min_size=1, max_size=200))
@settings(deadline=None, database=None)
def test_suffix_array_sorts_suffixes(symbols):
    assert suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@given(small_texts, st.lists(st.integers(1, 2), min_size=5, max_size=5))
@settings(deadline=None, database=None, max_examples=300)
def test_matching_statistics_equal_longest_repeated_prefix_lengths(texts, copies):
    expanded_texts = [text for text, count in zip(texts, copies) for _ in range(count)]
    counts = Counter(
        text[a:b]
        for text in expanded_texts
        for a in range(len(text))
        for b in range(a + 1, len(text) + 1)
    )
    suffixes = [text[start:] for text in texts for start in range(len(text))]
    expected = [
        sum(counts[suffix[: length + 1]] > 1 for length in range(len(suffix)))
        for suffix in suffixes
    ]
    index = RunLengthIndex(Texts.of(pa.array(texts)), np.array(copies[: len(texts)]))
    assert index.matching_statistics().tolist() == expected


def test_repetitive_shard_has_few_runs():
    texts = Texts.of(
        pa.array(
            [replace_random_words(random_text(1, 200), seed, 1) for seed in range(100)]
        )
    )
    assert RunLengthIndex(texts, np.ones(100, int)).n_runs < len(texts.data) / 20


def test_each_window_belongs_to_exactly_one_segment():
    texts = [random_text(1, 20_000), "", "short", "ab" * 500, random_text(2, 30)]
    window_starts = Counter(
        (row, start + offset)
        for block in iter_segments(Texts.of(pa.array(texts)), 50, 10)
        for row, start, length in zip(block.rows, block.starts, block.lengths)
        for offset in range(length - 49)
    )
    assert window_starts == Counter(
        (row, i)
        for row, text in enumerate(texts)
        for i in range(len(text.encode()) - 49)
    )


def test_edge_case_rows_and_window_boundaries(spark):
    ascii_text = random_text(5, 400).encode("ascii", "ignore").decode()
    exact_window = ascii_text[:400]
    below_window = ascii_text[500:899]
    split_passage = ascii_text[1000:1600]
    rows = [
        (1, f"<{exact_window}>"),
        (2, f"[{exact_window}]"),
        (3, f"<{below_window}>"),
        (4, f"[{below_window}]"),
        (5, split_passage),
        (6, split_passage[:300]),
        (7, split_passage[300:]),
        (8, "z" * 400),
        (9, "y" * 401),
        (10, None),
        (11, ""),
        (12, random_text(6, 40_000) + random_text(7, 90) + "|" + random_text(7, 90)),
        (13, random_text(8, 100)),
        (13, random_text(8, 100)),
        (14, "€" * 30_000),
        (None, split_passage),
    ]
    assert_matches_reference(spark, rows, 400)


@pytest.mark.parametrize("window", [1, 60])
def test_skewed_anchors_are_resegmented(spark, window):
    rng = random.Random(1)
    boilerplate = random_text(0, 20)
    rows = [
        (
            doc_id,
            random_text(doc_id % 50, 9)
            + boilerplate[rng.randrange(60) :][: rng.randrange(30, 90)]
            + random_text(doc_id, 9),
        )
        for doc_id in range(300)
    ]
    assert_matches_reference(spark, rows, window, anchor_bytes=150)


def test_sample_matches_brute_force(spark, sample_dir):
    texts = read_texts(sample_dir)
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for (doc_id, text), (spans, retained) in zip(
            texts.items(), reference_remove_repeats(list(texts.values()), 400)
        )
    ]
    repeat_flags = [
        int(bool(spans))
        for spans, _ in reference_remove_repeats(list(texts.values()), 250)
    ]
    assert sum(repeat_flags) > sum(row[2] > 0 for row in expected)
    assert_rows(
        queries.repeated_passages(spark, sample_dir),
        [(*row, flag) for row, flag in zip(expected, repeat_flags)],
    )


def test_empty_table(spark):
    assert remove_repeats(corpus(spark, [])).collect() == []
