"""The insults in these tests are made-up words."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallylight.llm import queries, toxicity
from tallylight.llm.buffers import Texts
from tallylight.llm.corpus import held_out, read_table
from tallylight.llm.toxicity import (
    drop_toxic,
    risk_gradients,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.support import corpus, random_text
from tests.support.compare import assert_rows, to_multiset

INSULTS = ["grobbish", "snarkle", "fewmet", "wazzock"]


def insulting(seed: int) -> str:
    return f"{random_text(seed, 20)} {INSULTS[seed % 4]} {random_text(-seed, 20)} {INSULTS[seed % 3].upper()}!"


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on labelled positives and a disjoint unlabelled set that is 30% toxic."""
    positives = corpus(spark, [(None, insulting(seed)) for seed in range(2_000, 2_060)])
    unlabelled = corpus(
        spark,
        [
            (seed, insulting(seed) if seed % 10 < 3 else random_text(seed, 40))
            for seed in range(1_000)
        ],
    )
    return train_toxicity_model(positives, unlabelled, prior=0.3, min_deviations=2.5)


def test_unlabelled_toxic_texts_are_not_learned_as_clean(spark, model):
    docs = corpus(
        spark,
        [
            (seed, insulting(seed) if seed % 2 else random_text(seed, 40))
            for seed in range(5_000, 5_200)
        ],
    )
    for row in score_toxicity(docs, model).collect():
        assert row.toxicity > 0.7 if row.doc_id % 2 else row.toxicity < 0.15


def test_learns_rare_insult_among_many_frequent_words(spark):
    common_text = " ".join(f"{i:05x}" for i in range(300_000))
    positives = [
        *(f"{common_text} {i}" for i in range(4)),
        *(f"snarkle {i}" for i in range(3)),
    ]
    unlabelled = [
        *positives,
        *[common_text] * 8,
        *(random_text(seed, 5) for seed in range(45)),
    ]
    trained_model = train_toxicity_model(
        corpus(spark, enumerate(positives)),
        corpus(spark, enumerate(unlabelled)),
        7 / 60,
    )
    docs = corpus(spark, [(1, "you snarkle"), (2, random_text(99, 5))])
    assert_rows(drop_toxic(docs, trained_model, 0.3).select("doc_id"), [(2,)])


def test_large_lexicon_retains_all_predictive_words(spark):
    insults = [f"q{i:04}" for i in range(2_400)]
    positives = [
        f"{' '.join(insults[start::12])} {copy}"
        for start in range(12)
        for copy in range(8)
    ]
    unlabelled = [*positives[::8], *(random_text(seed, 9) for seed in range(588))]
    trained_model = train_toxicity_model(
        corpus(spark, enumerate(positives)), corpus(spark, enumerate(unlabelled)), 0.02
    )

    scores = trained_model.score(Texts.of(pa.array([*insults, "harmless"]))).to_numpy()
    assert (scores[:-1] > scores[-1]).all()


def test_sampling_drops_whole_rows_to_stay_within_value_limit(spark, model):
    texts = corpus(
        spark, [(seed, f"{' '.join(INSULTS)} {seed}") for seed in range(100)]
    ).select("text")
    full, truncated = (
        toxicity._sample_rate_matrix(texts, model.lexicon, 50, max_values)
        for max_values in (10_000, 100)
    )
    per_row = len(full.values) // 50
    assert (full.height, truncated.height, len(truncated.values)) == (
        50,
        100 // per_row,
        100 // per_row * per_row,
    )


def test_scores_match_reference_and_drop_threshold_is_inclusive(spark, model):
    def extract_word_features(word: str) -> list[int]:
        return toxicity._extract_features(Texts.of(pa.array([word])))[1].tolist()

    def reference_score(text: str) -> float:
        words = re.findall(r"[^\W_]+", text.lower())
        weights = dict(zip(model.lexicon.hashes, model.weights))
        counts = Counter(
            feature for word in words for feature in extract_word_features(word)
        )
        margin = sum(
            weights.get(feature, 0) * min(100 * n / (len(words) + 100), 1)
            for feature, n in counts.items()
        )
        return 1 / (1 + math.exp(-margin - model.bias))

    texts = [*map(insulting, range(20)), "grobbiest " * 300, random_text(1, 50), ""]
    docs = corpus(spark, enumerate(texts))
    scores = [
        row.toxicity for row in score_toxicity(docs, model).orderBy("doc_id").collect()
    ]
    assert scores == pytest.approx(list(map(reference_score, texts)))
    retained_ids = drop_toxic(docs, model, scores[0]).select("doc_id")
    assert_rows(
        retained_ids,
        [(doc_id,) for doc_id, score in enumerate(scores) if score < scores[0]],
    )


def test_gradients_match_finite_differences_of_prior_corrected_risk():
    def compute_risk(margins: np.ndarray) -> float:
        toxic, unlabelled = np.split(1 / (1 + np.exp(-margins)), [3])
        return 0.2 * np.mean((1 - toxic) ** 2) + max(
            0, np.mean(unlabelled**2) - 0.2 * np.mean(toxic**2)
        )

    margins = np.random.default_rng(0).normal(size=9)
    expected = [
        (compute_risk(margins + delta) - compute_risk(margins - delta)) / 2e-6
        for delta in 1e-6 * np.eye(9)
    ]
    assert np.concatenate(
        risk_gradients(margins[:3], margins[3:], prior=0.2)
    ) == pytest.approx(expected)


def test_gradient_reverses_when_clean_risk_estimate_is_negative():
    toxic = np.full(4, 3.0)
    unlabelled = np.full(8, -3.0)
    assert (risk_gradients(toxic, unlabelled, prior=0.3)[1] < 0).all()
    assert (risk_gradients(toxic, -unlabelled, prior=0.3)[1] > 0).all()


def test_scores_edge_case_rows_without_truncation(spark, model):
    toxic_at_the_end = (
        random_text(1, 30_000) + " " + " ".join(map(insulting, range(2_000)))
    )
    rows = [
        (1, None),
        (2, ""),
        (3, insulting(7)),
        (3, insulting(7)),
        (4, random_text(1, 30_000)),
        (None, toxic_at_the_end),
    ]
    docs = corpus(spark, rows).withColumnRenamed("kept", "toxicity")
    flagged = score_toxicity(docs, model).select("doc_id", F.col("toxicity") >= 0.3)
    assert_rows(
        flagged,
        [(1, False), (2, False), (3, True), (3, True), (4, False), (None, True)],
    )
    assert_rows(
        drop_toxic(docs, model, 0.3).select("doc_id", "toxicity"),
        [(1, "kept"), (2, "kept"), (4, "kept")],
    )


def test_precision_and_recall_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores = queries.toxicity_scores(spark, data_dir).filter("held_out")
    confusion_matrix = to_multiset(
        scores.join(read_table(spark, data_dir, "labels"), "doc_id").select(
            "toxic", "predicted"
        )
    )
    assert confusion_matrix[1, 1] >= 10 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1]
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    flipped = labels.withColumn(
        "toxic", F.when(held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    )
    baseline = queries.learn_toxicity(docs, labels)
    retrained = queries.learn_toxicity(docs.repartition(3), flipped)
    assert baseline.bias == retrained.bias and np.array_equal(
        baseline.weights, retrained.weights
    )


def test_high_prior_alone_drops_no_rows(spark):
    docs = corpus(spark, [(1, None), (2, random_text(1, 30))])
    untrained_model = train_toxicity_model(corpus(spark, []), docs, prior=0.5)
    assert_rows(drop_toxic(docs, untrained_model, 0.3).select("doc_id"), [(1,), (2,)])


def test_empty_tables(spark):
    docs = corpus(spark, [(1, insulting(1))])
    empty_docs = corpus(spark, [])
    for toxic, unlabelled in ((empty_docs, docs), (docs, empty_docs)):
        untrained_model = train_toxicity_model(toxic, unlabelled, prior=0.1)
        assert score_toxicity(docs, untrained_model).first().toxicity == pytest.approx(
            0.1
        )
    assert score_toxicity(empty_docs, untrained_model).collect() == []
