import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallylight.llm import queries
from tallylight.llm.buffers import Texts
from tallylight.llm.corpus import read_table
from tallylight.llm.gru import PAD, UPDATE, BidirectionalGru
from tallylight.llm.language import (
    LanguageModel,
    identify_language,
    train_language_model,
)
from tests.llm.support import corpus, random_text
from tests.support.compare import assert_rows, collect_as_dict


@pytest.fixture(scope="module")
def examples(spark):
    """Return training examples for two synthetic languages that differ only in character order."""
    docs = corpus(
        spark,
        [
            (doc_id, random_text(doc_id, 30)[:: 1 if doc_id % 2 else -1])
            for doc_id in range(200)
        ],
    )
    invalid_docs = spark.createDataFrame(
        [("words", None), (None, "void"), ("123", "digits")], "text string, lang string"
    )
    lang = F.when(F.col("doc_id") % 2 == 1, "forth").otherwise("back")
    return docs.select("text", lang.alias("lang")).union(invalid_docs)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = BidirectionalGru(4, 3, rng)
    labels = np.array([0, 2, 1])
    symbols = rng.integers(97, 101, (7, 3))
    symbols[4:, 1] = PAD

    def compute_loss() -> float:
        return -np.log(
            network.probabilities(symbols)[:, labels, np.arange(3)][symbols != PAD]
        ).mean(dtype=float)

    for parameter, gradient in zip(
        network.parameters, network.gradients(symbols, labels)
    ):
        delta = rng.normal(0, 0.003, parameter.shape)
        parameter += delta
        loss_plus = compute_loss()
        parameter -= 2 * delta
        assert (loss_plus - compute_loss()) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=0.02, abs=1e-6
        )
        parameter += delta


def test_byte_probabilities_use_bidirectional_context_and_ignore_padding():
    symbols = np.array([[1, 2, 3, PAD], [9, 2, 3, PAD], [1, 2, 9, PAD]]).T
    network = BidirectionalGru(4, 2, np.random.default_rng(1))
    padded_probs = network.probabilities(symbols)
    assert np.allclose(padded_probs.sum(axis=1), symbols != PAD)
    assert np.allclose(padded_probs[:3], network.probabilities(symbols[:3]))
    assert len(set(padded_probs[1, 0])) == 3


def reference_mean_probabilities(network: BidirectionalGru, text: str) -> np.ndarray:
    """Run the GRU one byte at a time and return the class probabilities averaged over the text."""
    *layers, bias = network.parameters

    def iter_logits(data: bytes, inputs, recurrent, outputs):
        state = np.zeros(len(recurrent[0]))
        for byte in data:
            reset, update = 1 / (
                1 + np.exp(-2 * (inputs[:2, byte] + state @ recurrent[:2]))
            )
            state = state + update * (
                np.tanh(inputs[2, byte] + reset * (state @ recurrent[2])) - state
            )
            yield outputs @ state

    forward = list(iter_logits(text.encode(), *layers[:3]))
    backward = list(iter_logits(text.encode()[::-1], *layers[3:]))
    exp_logits = np.exp(np.add(forward, backward[::-1]) + bias.T)
    return (exp_logits / exp_logits.sum(axis=1, keepdims=True)).mean(axis=0)


@pytest.mark.parametrize("inertia", [0, 4])
def test_predictions_match_full_sequence_reference_regardless_of_update_gate_bias(
    inertia,
):
    network = BidirectionalGru(4, 3, np.random.default_rng(2))
    for inputs in network.parameters[0:4:3]:
        inputs[UPDATE] -= inertia
    texts = [
        "a",
        "é" * 64,
        "b" * 129,
        "z" * 3_000 + random_text(1, 900),
        random_text(2, 30),
        random_text(3, 400),
    ]

    predictions = (
        LanguageModel(["x", "y", "z"], network)
        .predict(Texts.of(pa.array(texts)))
        .to_pylist()
    )

    mean_probs = [reference_mean_probabilities(network, text) for text in texts]
    assert predictions == [
        {"label": "xyz"[probs.argmax()], "score": pytest.approx(probs.max(), abs=1e-4)}
        for probs in mean_probs
    ]


def test_ties_are_broken_by_language_name():
    network = BidirectionalGru(4, 2, np.random.default_rng(2))
    for outputs in network.parameters[2::3]:
        outputs[:] = 0
    predictions = LanguageModel(["x", "y"], network).predict(
        Texts.of(pa.array(["word", "1"]))
    )
    assert predictions.to_pylist() == [
        {"label": "x", "score": 0.5},
        {"label": "und", "score": 0.0},
    ]


def test_training_covers_all_parts_of_long_texts(spark):
    rows = [
        ("".join(letter * 5_000 for letter in letters), letters)
        for letters in ("abcdef", "uvwxyz")
    ]
    model = train_language_model(
        spark.createDataFrame(rows, "text string, lang string"), steps=60
    )
    predictions = model.predict(
        Texts.of(pa.array([letter * 20 for letter in "abcdefuvwxyz"]))
    ).to_pylist()
    assert [row["label"] for row in predictions if row["score"] > 0.9] == [
        "abcdef"
    ] * 6 + ["uvwxyz"] * 6


def test_handles_edge_case_rows_and_classifies_full_text(spark, examples):
    model = train_language_model(examples, steps=150)
    assert model.languages == ["back", "forth"]
    mostly_reversed = random_text(1, 2_000) + random_text(2, 60_000)[::-1]
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?!"),
        (4, random_text(900, 9)),
        (4, random_text(900, 9)),
        (None, mostly_reversed),
    ]
    docs = corpus(spark, rows).withColumnRenamed("kept", "language")
    predictions = (
        identify_language(docs, model).select("doc_id", "language.*").collect()
    )
    expected = [
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (4, "forth"),
        (4, "forth"),
        (None, "back"),
    ]
    assert_rows([row[:2] for row in predictions], expected)
    assert all(
        row.score == 0 if row.label == "und" else 0.5 < row.score <= 1
        for row in predictions
    )


def test_model_is_independent_of_partitioning(examples):
    network_a, network_b = (
        train_language_model(examples.repartition(num_partitions), 20, steps=3).network
        for num_partitions in (1, 5)
    )
    assert all(map(np.array_equal, network_a.parameters, network_b.parameters))


def test_classifies_held_out_documents_correctly_despite_wrong_labels(
    spark, sample_dir, tmp_path
):
    docs = read_table(spark, sample_dir, "documents")
    true_labels = collect_as_dict(docs, "doc_id", "lang")
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    masked_lang = F.when(F.col("doc_id").isin(held_out_ids), "hidden").otherwise(
        F.col("lang")
    )
    docs.withColumn("lang", masked_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    predictions = collect_as_dict(
        queries.languages(spark, str(tmp_path)).filter("held_out"),
        "doc_id",
        "lang_pred",
    )
    assert predictions.keys() == held_out_ids
    assert (
        np.mean([predictions[doc_id] == true_labels[doc_id] for doc_id in held_out_ids])
        >= 0.98
    )


def test_empty_table(spark, examples):
    untrained_model = train_language_model(examples.limit(0))
    assert_rows(
        identify_language(corpus(spark, [(1, "words")]), untrained_model).select(
            "language.*"
        ),
        [("und", 0.0)],
    )
    assert identify_language(corpus(spark, []), untrained_model).collect() == []
