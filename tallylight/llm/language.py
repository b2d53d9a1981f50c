"""Language identification with a byte-level bidirectional GRU.

The network is trained on a bounded sample. It then labels every byte using the full text as context, and a
document's probabilities are the mean over its bytes. Prediction runs in a single pass with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylight.functions.frames import top_k
from tallylight.llm.adam import Adam
from tallylight.llm.buffers import Texts, expand_counts
from tallylight.llm.corpus import (
    sampling_hash,
    sampling_fraction,
    store,
    materialize_with_count,
)
from tallylight.llm.gru import PAD, BidirectionalGru
from tallylight.llm.workers import map_text_in_chunks
from tallylight.sources.scratch import materialize_with_join_hint

UNDETERMINED = "und"
# Window size in bytes for inference. It does not affect the results.
WINDOW_BYTES = 128
# Sequence length in bytes and batch size for each training step.
TRAINING_BYTES, TRAINING_WINDOWS = 32, 96
LEARNING_RATE = 0.04

_LETTER = r"\p{L}"


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """Return one column of `size` symbols per start offset, filled with `PAD` from its end offset onwards."""
    positions = starts + np.arange(size)[:, None]
    return np.where(positions < ends, data.take(positions, mode="clip"), np.intp(PAD))


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    network: BidirectionalGru

    def _pooled(self, texts: Texts) -> np.ndarray:
        text_indices, window_indices = expand_counts(-(-texts.lengths // WINDOW_BYTES))
        starts = texts.starts[text_indices] + window_indices * WINDOW_BYTES
        ends = texts.offsets[text_indices + 1]
        window_totals = self.network.label_totals(
            lambda batch: _extract_windows(
                texts.data, starts[batch], ends[batch], WINDOW_BYTES
            ),
            continues=window_indices > 0,
        )
        totals = np.zeros((len(texts), len(self.languages)))
        np.add.at(totals, text_indices, window_totals)
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1)

    def predict(self, texts: Texts) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            valid_indices = pc.indices_nonzero(
                pc.match_substring_regex(
                    texts.to_arrow().view(pa.large_string()), _LETTER
                )
            )
            probs = self._pooled(texts.take(valid_indices))
            labels[valid_indices], scores[valid_indices] = np.take(
                self.languages, probs.argmax(axis=1)
            ), probs.max(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["label", "score"]
        )


def _training_windows(sample: DataFrame, windows_per_text: int) -> pa.Table:
    """Sample `windows_per_text` byte windows from anywhere in each text and return (lang, window) in random order."""
    numbered = sample.select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(windows_per_text))).alias("number")
    )
    n_offsets = F.greatest(F.length("data") - TRAINING_BYTES + 1, F.lit(1))
    window = F.col("data").substr(
        F.pmod(F.hash("draw", "number"), n_offsets) + 1, F.lit(TRAINING_BYTES)
    )
    windows = numbered.select(
        "lang",
        window.alias("window"),
        F.xxhash64("lang", "draw", "number").alias("turn"),
    )
    return windows.toArrow().sort_by("turn")


def train_language_model(
    examples: DataFrame,
    rows_per_language: int = 1_000,
    max_rows: int = 50_000,
    hidden_size: int = 8,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict `lang` from `text`. Rows with a null language or no letters are ignored.

    The sample holds at most `rows_per_language` full texts per language and `max_rows` in total. Each step trains on
    new windows from anywhere in them. Both are sampled by hash, so the model does not depend on partitioning.
    Increase `hidden_size` and `steps` to distinguish dozens of languages; prediction cost scales with `hidden_size`.
    """
    texts = examples.select(F.col("lang").cast("string"), F.col("text").cast("string"))
    valid_texts = texts.filter(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
    candidates = valid_texts.join(
        materialize_with_join_hint(
            valid_texts.groupBy("lang").agg(sampling_fraction(rows_per_language))
        ),
        "lang",
    )
    candidates = candidates.filter(sampling_hash() < F.col("share"))
    candidates = store(
        candidates.select(
            "lang", sampling_hash(), F.col("text").cast("binary").alias("data")
        ).distinct()
    )
    ranked = top_k(
        candidates.select("lang", "draw"), ["lang"], ["draw"], rows_per_language
    )
    sample_keys, sample_size = materialize_with_count(
        ranked.orderBy("place", "lang").limit(max_rows)
    )
    sample = candidates.join(sample_keys, ["lang", "draw"], "left_semi")
    windows = _training_windows(
        sample, steps * TRAINING_WINDOWS // max(sample_size, 1) + 1
    )

    languages, labels = np.unique(windows["lang"].to_pylist(), return_inverse=True)
    network = BidirectionalGru(hidden_size, len(languages), np.random.default_rng(seed))
    optimiser = Adam(network.parameters)
    texts = Texts.of(windows["window"].combine_chunks())
    for step in range(steps if len(windows) else 0):
        batch = step * TRAINING_WINDOWS + np.arange(TRAINING_WINDOWS)
        symbols = _extract_windows(
            texts.data, texts.starts[batch], texts.offsets[batch + 1], TRAINING_BYTES
        )
        optimiser.step(
            network.gradients(symbols, labels[batch]),
            LEARNING_RATE * (1 - step / steps),
        )
    return LanguageModel(languages.tolist(), network)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add a `language` struct with the most likely `label` and its probability `score`. Texts are never truncated.

    Texts that are null, empty or have no letters get `und` with score 0, as do all texts if the model had no
    training examples. Ties go to the first language by name. All rows, including duplicates, and all other
    columns are preserved; an existing `language` column is replaced. Empty input gives an empty result.
    """
    language = map_text_in_chunks(
        docs.sparkSession,
        model.predict,
        "struct<label: string, score: double>",
        chunk_bytes=8 << 20,
    )
    return docs.withColumn("language", language)
