import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallylight.llm import decontamination, queries
from tallylight.llm.decontamination import drop_leaks, find_leaks
from tallylight.llm.simhash import block_keys, window_fingerprints, window_sizes
from tests.llm.support import corpus, replace_random_words, random_text, read_texts
from tests.support.compare import assert_rows, to_multiset
from tests.support.work import measured


def make_benchmark(spark, items):
    return corpus(spark, items).withColumnRenamed("doc_id", "item_id")


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def test_fingerprints_match_bitwise_majority_of_feature_hashes(spark):
    df = spark.createDataFrame([(random_text(1, 150).split(),)], "words array<string>")
    sizes = window_sizes(140)

    features = [
        "xxhash64(word)",
        "xxhash64(xxhash64(word), xxhash64(get(words, at + 1)))",
    ]
    hashes = df.selectExpr(
        *[f"transform(words, (word, at) -> {feature})" for feature in features]
    ).first()

    def bitwise_majority(window: list[int]) -> int:
        return to_signed_int64(
            sum(
                (2 * sum(value >> bit & 1 for value in window) > len(window)) << bit
                for bit in range(64)
            )
        )

    expected = [
        (
            start,
            size.words,
            bitwise_majority(
                hashes[size.level > 0][start : start + (size.tiles << size.level)]
            ),
        )
        for size in sizes
        for start in range(0, 151 - size.words, size.stride)
    ]
    assert_rows(window_fingerprints(df, sizes), expected)


def test_window_size_scales_with_item_and_word_insertion_flips_few_bits(spark):
    assert all(
        length / 2 < window_sizes(length)[-1].words <= length
        for length in range(1, 5_000)
    )
    words = random_text(1, 300).split()
    size = window_sizes(300)[-1]
    df = spark.createDataFrame(
        [(words,), ([words[0], "inserted", *words[1:]],)], "words array<string>"
    )

    first_windows = window_fingerprints(df, [size]).filter("start = 0")
    (hamming_distance,) = first_windows.agg(
        F.bit_count(F.bit_xor("fingerprint"))
    ).first()

    assert size.words == 257 and hamming_distance < 8


def test_generated_code_stays_below_jit_method_size_limit(spark, capsys):
    df = spark.range(1).select(
        "id", F.split(F.col("id").cast("string"), " ").alias("words")
    )
    window_fingerprints(df, window_sizes(2_000)).select("*", block_keys(2)).explain(
        "codegen"
    )
    # The JVM does not JIT-compile methods larger than 8,000 bytes.
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 7_500
    )


@pytest.mark.parametrize("radius", [3, 7, 11])
def test_index_finds_all_fingerprints_within_hamming_radius(spark, radius):
    def build_index(fingerprints: set[int]):
        df = spark.createDataFrame(
            [(9, value) for value in fingerprints], "size int, fingerprint long"
        )
        return df.select("fingerprint", block_keys(radius))

    rng = random.Random(radius)
    centre = rng.getrandbits(64)
    neighbours = {
        to_signed_int64(centre ^ sum(1 << bit for bit in rng.sample(range(64), radius)))
        for _ in range(2_000)
    }
    assert {
        row.fingerprint
        for row in build_index(neighbours)
        .join(build_index({to_signed_int64(centre)}), "block_key", "semi")
        .collect()
    } == neighbours


@pytest.mark.parametrize(
    ("lengths", "broadcast"),
    [([*range(17, 90), 136, 263, 700], 2_000_000), (range(1, 20), 0)],
)
def test_finds_verbatim_items_at_every_length_and_offset(
    spark, monkeypatch, lengths, broadcast
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_KEYS", broadcast)
    items = {
        length: replace_random_words(random_text(0, length), length, length)
        for length in lengths
    }
    cases = [(length, offset) for length in lengths for offset in range(9)]
    docs = [
        f"{random_text(1, offset)} {items[length].upper()}!! {random_text(2, offset % 2)}"
        for length, offset in cases
    ]
    leaks = find_leaks(
        corpus(spark, enumerate(docs)), make_benchmark(spark, items.items())
    )
    assert_rows(leaks, [(doc_id, *case, 1.0) for doc_id, case in enumerate(cases)])


@pytest.mark.parametrize("lengths", [range(8, 45), range(16, 45), range(20, 45)])
def test_finds_items_truncated_by_document_boundary_at_every_alignment(spark, lengths):
    items = {
        length: replace_random_words(random_text(0, length), length, length)
        for length in lengths
    }
    docs, expected = [], []
    for length, item in items.items():
        words, min_words = item.split(), math.ceil(0.75 * (length - 4)) + 4
        for num_words in (min_words - 1, min_words, min_words + 1):
            doc_end_cases = [
                (offset, [random_text(1, offset), *words[:num_words]])
                for offset in range(12, 20)
            ]
            for offset, parts in [
                *doc_end_cases,
                (0, [*words[-num_words:], random_text(2, 12)]),
                (0, words[:num_words]),
            ]:
                if num_words >= min_words:
                    expected.append(
                        (len(docs), length, offset, (num_words - 4) / (length - 4))
                    )
                docs.append(" ".join(parts))
    assert_rows(
        find_leaks(
            corpus(spark, enumerate(docs)), make_benchmark(spark, items.items())
        ),
        expected,
    )


def test_finds_lightly_edited_items_and_ignores_heavily_edited_items(spark):
    items = [random_text(seed, 45 + seed % 15) for seed in range(120)]

    def apply_single_edit(item_id: int) -> str:
        words = items[item_id].split()
        pos = item_id // 3 + 1
        words[pos : pos + 1] = [["changed"], [], [words[pos], "added"]][item_id % 3]
        return " ".join(words)

    shuffled = [" ".join(random.Random(1).sample(item.split(), 45)) for item in items]
    passages = [
        *map(apply_single_edit, range(120)),
        *(replace_random_words(item, 1, 8) for item in items),
        *shuffled,
    ]
    docs = [
        f"{random_text(200, 1 + i % 7)} {passage} {random_text(201, 9)}"
        for i, passage in enumerate(passages)
    ]
    leaks = find_leaks(
        corpus(spark, enumerate(docs)), make_benchmark(spark, enumerate(items))
    )
    assert_rows(leaks.select("doc_id", "item_id"), [(i, i) for i in range(120)])


def sliding_weighted_jaccard(docs: list[str], items: list[str]) -> set[tuple[int, int]]:
    def get_shingles(words: list[str]) -> set:
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}

    sets = [get_shingles(item.split()) for item in items]
    item_frequency = Counter(
        shingle for item_shingles in sets for shingle in item_shingles
    )

    def idf_weight(shingles: set) -> int:
        return sum(
            round(1000 * math.log1p(len(items) / max(item_frequency[shingle], 1)))
            for shingle in shingles
        )

    def contains_item(words: list[str], item_shingles: set, length: int) -> bool:
        passages = (
            get_shingles(words[max(start, 0) : start + length])
            for start in range(1 - length, len(words))
        )
        return any(
            idf_weight(item_shingles & passage)
            >= 0.75 * idf_weight(item_shingles | passage)
            for passage in passages
        )

    return {
        (doc_id, item_id)
        for doc_id, words in enumerate(map(str.split, docs))
        for item_id, item_shingles in enumerate(sets)
        if idf_weight(item_shingles & get_shingles(words))
        >= 0.75 * idf_weight(item_shingles)
        and contains_item(words, item_shingles, len(items[item_id].split()))
    }


def test_recall_on_edited_and_templated_items_against_sliding_window_reference(spark):
    rng = random.Random(5)
    items = [
        f"{random_text(0, 12) * (seed % 2)} {random_text(seed, rng.randint(10, 300))}".strip()
        for seed in range(1, 81)
    ]

    def apply_random_edits(item: str) -> str:
        words = item.split()
        for pos in rng.sample(range(len(words)), rng.randint(0, 1 + len(words) // 30)):
            words[pos : pos + 1] = rng.choice(
                [["changed"], [], [*words[pos : pos + 1], "added"]]
            )
        return " ".join(words)

    docs = [
        f"{random_text(100, rng.randrange(9))} {apply_random_edits(item)} {random_text(101, rng.randrange(3))}"
        for item in items * 2
    ]
    leaks = find_leaks(
        corpus(spark, enumerate(docs)), make_benchmark(spark, enumerate(items))
    )

    actual = to_multiset(leaks.select("doc_id", "item_id"))
    expected = sliding_weighted_jaccard(docs, items)
    assert (
        len(expected) > 100
        and actual.keys() <= expected
        and len(actual) >= 0.97 * len(expected)
    )


def test_short_item_does_not_affect_candidates_for_other_items(spark):
    items = [
        (item_id, random_text(item_id, 20 + item_id).split())
        for item_id in range(1, 30)
    ]
    docs = corpus(
        spark,
        [
            (item_id, replace_random_words(" ".join(words), item_id, 2))
            for item_id, words in items
        ],
    )

    def find_candidates(item_rows: list):
        return decontamination._find_candidate_passages(
            docs, spark.createDataFrame(item_rows, ["item", "words"]), 0.75, 5, 3
        )

    assert_rows(
        find_candidates([*items, (0, ["one", "two", "three"])]), find_candidates(items)
    )


def test_shuffles_few_corpus_windows_when_benchmark_exceeds_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_KEYS", 0)
    docs = corpus(spark, [(seed, random_text(seed, 2_000)) for seed in range(100)])
    items = [(1, random_text(7, 40))]
    with measured(spark) as metrics:
        assert_rows(find_leaks(docs, make_benchmark(spark, items)), [(7, 1, 0, 1.0)])
    assert metrics.rows_shuffled < 200_000 / 20


def test_downweights_shingles_shared_by_many_items(spark):
    instruction = random_text(1, 40)
    items = [
        (item_id, f"{instruction} {replace_random_words('a b c d', item_id, 4)}")
        for item_id in range(30)
    ]
    docs = [
        (1, f"{instruction} with no question here"),
        (2, items[5][1].partition(" ")[2]),
    ]
    shared_weight = round(1000 * math.log(2))
    unique_weight = round(1000 * math.log(31))
    similarity = (35 * shared_weight + 4 * unique_weight) / (
        36 * shared_weight + 4 * unique_weight
    )
    assert_rows(
        find_leaks(corpus(spark, docs), make_benchmark(spark, items)),
        [(2, 5, 0, similarity)],
    )


def test_edge_case_rows(spark):
    item = random_text(1, 20)
    items = make_benchmark(
        spark, [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "?!")]
    )
    rows = [
        (1, None),
        (2, ""),
        (3, f"{item} {item}"),
        (3, f"{item} {item}"),
        (4, f"{random_text(2, 90_000)} {item}"),
    ]
    docs = corpus(spark, [*rows, (None, item)])
    expected = [
        (doc_id, item_id, start, 1.0)
        for doc_id, start in ((3, 0), (4, 90_000))
        for item_id in (1, None)
    ]
    assert_rows(find_leaks(docs, items), expected)
    decontaminated = drop_leaks(docs, items)
    assert decontaminated.columns == docs.columns
    assert_rows(decontaminated.select("doc_id", "text"), rows[:2])


def test_sample_leaks_match_substring_search(spark, sample_dir):
    def read_normalised_texts(table: str) -> dict[int, str]:
        return {
            key: re.sub(r"[\W_]+", " ", f" {text.lower()} ")
            for key, text in read_texts(sample_dir, table).items()
        }

    items = read_normalised_texts("benchmark").items()
    expected = [
        (doc_id, key)
        for doc_id, text in read_normalised_texts("documents").items()
        for key, item in items
        if item in text
    ]
    assert_rows(
        queries.benchmark_leaks(spark, sample_dir).select("doc_id", "item_id"), expected
    )


def test_empty_tables(spark):
    rows = [(1, random_text(1, 20))]
    assert find_leaks(corpus(spark, []), make_benchmark(spark, rows)).collect() == []
    assert find_leaks(corpus(spark, rows), make_benchmark(spark, [])).collect() == []
