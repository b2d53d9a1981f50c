"""Toxicity scoring with non-negative positive-unlabelled learning (Kiryo et al., 2017).

Moderation labels some texts as toxic and leaves the rest unlabelled. Given the class prior, the loss on clean
texts can still be estimated as the loss on unlabelled texts minus the contribution of the toxic ones.
The estimate is constrained to be non-negative, because such a model overfits by driving it below zero.

Words and word stems are hashed to a fixed number of features. Spark counts them over the whole corpus to select
those over-represented in the toxic examples. A linear model on all selected features is fitted on a bounded sample,
and scores every text in one pass without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylight.llm.adam import Adam
from tallylight.llm.buffers import (
    Texts,
    UInt64Reader,
    run_start_mask,
    mix64,
    lengths_to_offsets,
    word_slices,
)
from tallylight.llm.corpus import (
    sampling_hash,
    sampling_fraction,
    store,
    materialize_with_count,
    text_or_empty,
)
from tallylight.llm.workers import CHUNK_BYTES, Batches, map_batches, map_text_in_chunks

STEM_BYTES = 5
# The feature hash width bounds the size of the counts and the model, regardless of vocabulary size.
FEATURE_BITS = 22
# Counts are normalised to rates per this many words. It is also added to each text's length to smooth short texts.
RATE_WORDS = 100
LEARNING_RATE, SHRINKAGE = 0.15, 2e-6
# L1 penalty per unit of weight, as a fraction of the loss from one missed toxic example.
SPARSITY = 0.1

_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_CELL = ["column", "value"]


def _extract_features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return text indices and feature hashes for all lower-cased words and long-word stems, plus words per text."""
    lowered = Texts.of(pc.utf8_lower(texts.to_arrow().view(pa.large_string())))
    starts, lengths, offsets = word_slices(lowered, _IS_WORD_BYTE)
    reader = UInt64Reader(lowered.data)
    text_ids = np.repeat(np.arange(len(texts)), np.diff(offsets))
    long_words = np.flatnonzero(lengths > STEM_BYTES)
    hashes = np.concatenate(
        [
            reader.hash(starts, lengths),
            mix64(reader.read(starts[long_words], STEM_BYTES)),
        ]
    )
    return (
        np.concatenate([text_ids, text_ids[long_words]]),
        (hashes >> 64 - FEATURE_BITS).view(np.int64),
        np.diff(offsets),
    )


class _RateMatrix(NamedTuple):
    """A sparse text-by-feature matrix in coordinate (COO) format, sorted by row."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)

    def transposed_times(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], n_columns
        )


@dataclass(frozen=True)
class _Lexicon:
    hashes: np.ndarray

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.hashes)

    def rates(self, texts: Texts) -> _RateMatrix:
        """Return each text's feature rates, capped at 1 so that one repeated word cannot dominate the score."""
        text_ids, hashes, n_words = _extract_features(texts)
        columns = self._index.get_indexer(hashes)
        packed_keys, counts = np.unique(
            (text_ids << 32 | columns)[columns >= 0], return_counts=True
        )
        rows = packed_keys >> 32
        rates = np.minimum(counts * RATE_WORDS / (n_words[rows] + RATE_WORDS), 1)
        return _RateMatrix(len(texts), rows, packed_keys & 0xFFFFFFFF, rates)


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: _Lexicon
    weights: np.ndarray
    bias: float

    def score(self, texts: Texts) -> pa.Array:
        return pa.array(
            _logistic(self.lexicon.rates(texts).times(self.weights) + self.bias)
        )


def _document_frequencies(
    df: DataFrame, feature_subset: np.ndarray | None = None
) -> pd.Series:
    """Count the texts containing each feature, optionally limited to `feature_subset`. Zero counts are omitted."""
    subset_bc = df.sparkSession.sparkContext.broadcast(feature_subset)

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(1 << FEATURE_BITS, np.uint32)
        for texts in (
            chunk
            for batch in batches
            for chunk in Texts.of(batch["text"]).chunks(CHUNK_BYTES)
        ):
            text_ids, features, _ = _extract_features(texts)
            packed_keys = np.sort(features << 32 | text_ids)
            np.add.at(
                counts, packed_keys[run_start_mask(packed_keys)] >> 32, np.uint32(1)
            )
        seen = (
            np.flatnonzero(counts)
            if subset_bc.value is None
            else subset_bc.value[counts[subset_bc.value] > 0]
        )
        yield pa.record_batch({"feature": seen, "texts": counts[seen].astype(np.int64)})

    totals = (
        map_batches(df, count_partition, "feature long, texts long")
        .groupBy("feature")
        .sum("texts")
        .toArrow()
    )
    return pd.Series(totals[1].to_numpy(), totals[0].to_numpy()).sort_index()


def _select_features(
    toxic_df: DataFrame, n_toxic: int, unlabelled_df: DataFrame, min_deviations: float
) -> _Lexicon:
    """Select all features over-represented in the toxic texts with a z-score of at least `min_deviations`.

    Every count excludes the one text that made the feature a candidate, since it is not independent evidence.
    """
    toxic_freq = _document_frequencies(toxic_df) - 1
    toxic_freq = toxic_freq[toxic_freq > 0]
    corpus_freq = (
        _document_frequencies(unlabelled_df, toxic_freq.index.to_numpy()) - 1
    ).reindex(toxic_freq.index, fill_value=0)
    base_rate = (corpus_freq + 0.5) / max(unlabelled_df.count(), 1)
    z_scores = (toxic_freq - (n_toxic - 1) * base_rate) / np.sqrt(
        (n_toxic - 1) * base_rate * (1 - base_rate)
    )
    return _Lexicon(toxic_freq.index[z_scores >= min_deviations].to_numpy())


def _sample_rate_matrix(
    df: DataFrame, lexicon: _Lexicon, max_rows: int, max_nonzeros: int
) -> _RateMatrix:
    """Build the rate matrix of a hash-based sample of distinct whole texts, within `max_rows` and `max_nonzeros`."""

    def to_sparse_rows(chunk: Texts) -> pa.Array:
        rates = lexicon.rates(chunk)
        entries = pa.StructArray.from_arrays(
            [rates.columns.astype(np.int32), rates.values.astype(np.float32)], _CELL
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(rates.rows, minlength=len(chunk))), entries
        )

    (fraction,) = df.agg(sampling_fraction(max_rows)).first()
    vectors = map_text_in_chunks(
        df.sparkSession, to_sparse_rows, "array<struct<column: int, value: float>>"
    ).alias("rates")
    sampled_df = store(
        df.where(sampling_hash() < fraction)
        .select(sampling_hash(), vectors)
        .dropDuplicates(["draw"])
    )
    sizes = (
        sampled_df.select("draw", F.size("rates")).toArrow().sort_by("draw")[:max_rows]
    )
    hash_cutoff = (
        sizes[0]
        .to_numpy()[np.cumsum(sizes[1].to_numpy()) <= max_nonzeros]
        .max(initial=-1)
    )
    vectors = (
        sampled_df.where(F.col("draw") <= float(hash_cutoff))
        .toArrow()
        .sort_by("draw")["rates"]
        .combine_chunks()
    )
    columns, values = (field.to_numpy() for field in vectors.flatten().flatten())
    return _RateMatrix(
        len(vectors),
        vectors.value_parent_indices().to_numpy(),
        columns.astype(np.intp),
        values,
    )


def risk_gradients(
    toxic: np.ndarray, unlabelled: np.ndarray, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the non-negative risk with respect to the logits of both samples.

    The loss is the squared error of the probability, which is bounded and keeps scores calibrated. When
    the estimated risk on clean texts is negative, the gradients push it back towards zero instead.
    """
    toxic = _logistic(toxic)
    unlabelled = _logistic(unlabelled)
    clean_risk = (unlabelled**2).mean() - prior * (toxic**2).mean()
    slope = 2 * prior * toxic * (1 - toxic) / len(toxic)
    d_unlabelled = 2 * unlabelled**2 * (1 - unlabelled) / len(unlabelled)
    return (slope * toxic, -d_unlabelled) if clean_risk < 0 else (-slope, d_unlabelled)


def train_toxicity_model(
    toxic_df: DataFrame,
    unlabelled_df: DataFrame,
    prior: float,
    max_toxic_rows: int = 10_000,
    max_unlabelled_rows: int = 30_000,
    max_nonzeros: int = 1 << 21,
    min_deviations: float = 3.5,
    steps: int = 400,
) -> ToxicityModel:
    """Train on the `text` of confirmed toxic rows and of unlabelled rows, of which a fraction `prior` is toxic.

    Training samples are deduplicated and limited to `max_toxic_rows` and `max_unlabelled_rows` whole texts, or fewer
    if a sample would exceed `max_nonzeros` non-zero entries. A feature is selected if it is at least `min_deviations`
    standard deviations more frequent in the toxic texts than expected by chance. If either input is empty, the model
    scores every text as `prior`.
    """
    toxic_df, n_toxic = materialize_with_count(
        toxic_df.select(text_or_empty().alias("text")).distinct()
    )
    unlabelled_df = unlabelled_df.select(text_or_empty().alias("text"))
    lexicon = _select_features(toxic_df, n_toxic, unlabelled_df, min_deviations)
    samples = [
        _sample_rate_matrix(df, lexicon, max_rows, max_nonzeros)
        for df, max_rows in (
            (toxic_df, max_toxic_rows),
            (unlabelled_df, max_unlabelled_rows),
        )
    ]

    prior = min(max(prior, 1e-6), 1 - 1e-6)
    weights = np.zeros(len(lexicon.hashes))
    bias = np.array([np.log(prior / (1 - prior))])
    optimiser = Adam([weights, bias])
    for step in range(steps if all(sample.height for sample in samples) else 0):
        d_logits = risk_gradients(
            *(sample.times(weights) + bias for sample in samples), prior
        )
        d_weights = sum(
            sample.transposed_times(grad, len(weights))
            for sample, grad in zip(samples, d_logits)
        )
        d_weights = (
            d_weights + SPARSITY * prior / samples[0].height + SHRINKAGE * weights
        )
        optimiser.step(
            [d_weights, sum(grad.sum() for grad in d_logits)],
            LEARNING_RATE * (1 - step / steps),
        )
        # Clip weights at zero so that benign words cannot offset toxic ones.
        np.maximum(weights, 0, out=weights)
    return ToxicityModel(
        _Lexicon(lexicon.hashes[weights > 0]), weights[weights > 0], bias.item()
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `toxicity`, the probability from 0 to 1 that each text is toxic. Texts of any length are scored in full.

    Null or empty texts score the same as any text with no model features. All rows, including duplicates, and all
    other columns are preserved; an existing `toxicity` column is replaced. Empty input gives empty output.
    """
    return docs.withColumn(
        "toxicity", map_text_in_chunks(docs.sparkSession, model.score, "double")
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows of `docs` that score below `threshold`, with all their columns.

    Texts with no model features are always kept, even if the prior alone reaches `threshold`.
    """
    baseline_score = float(_logistic(np.array(model.bias))) + 1e-9
    return docs.where(
        map_text_in_chunks(docs.sparkSession, model.score, "double")
        < max(threshold, baseline_score)
    )
