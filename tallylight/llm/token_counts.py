"""Exact token counts using a two-tier map-side lookup.

A text's token count is the sum of its pre-tokens' token counts. Counts for frequent pre-tokens are broadcast
in a fixed-size table. Misses fall back to a per-worker cache that persists across tasks, and only pre-tokens
that miss both tiers are encoded. Pre-tokens are never shuffled, and neither tier affects the result.
"""

from __future__ import annotations

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallylight.llm.bpe import encode_pretokens
from tallylight.llm.buffers import GOLDEN_RATIO, Texts, UInt64Reader, segment_sums
from tallylight.llm.corpus import sampling_hash, excerpt, text_or_empty
from tallylight.llm.pretokens import split_pretokens
from tallylight.llm.vocabulary import Vocabulary
from tallylight.llm.workers import map_text_in_chunks

# log2 of the slot counts of the broadcast table and the per-worker cache. Each slot takes 17 bytes.
FREQUENT_BITS = 17
CACHE_BITS = 21
# A key packs a pre-token of up to this many bytes with its length. Longer pre-tokens are rare and are not cached.
KEY_BYTES = 15
SAMPLE_CHARACTERS = 2_000
CHUNK_BYTES = 1 << 20


def _keys(pretokens: Texts) -> np.ndarray:
    """Pack the pre-tokens into two rows of 64-bit integers. Keys are collision-free up to `KEY_BYTES` bytes."""
    reader = UInt64Reader(pretokens.data)
    starts = pretokens.starts
    lengths = pretokens.lengths
    length_bits = np.minimum(lengths, KEY_BYTES + 1).view(np.uint64) << np.uint64(56)
    return np.stack(
        [
            reader.read(starts, lengths),
            reader.read(starts + 8, np.minimum(lengths - 8, 7)) | length_bits,
        ]
    )


class LengthTable:
    """A direct-mapped hash table from pre-tokens to token counts. On collision, the new entry evicts the old one."""

    def __init__(self, bits: int):
        self._shift = np.uint64(64 - bits)
        self._keys = np.zeros((1 << bits, 2), np.uint64)
        self._lengths = np.zeros(1 << bits, np.uint8)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys[0] * GOLDEN_RATIO ^ keys[1]) * GOLDEN_RATIO >> self._shift).view(
            np.int64
        )

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the token count for each key, or 0 on a miss."""
        slots = self._slots(keys)
        stored_keys = self._keys.take(slots, axis=0)
        return self._lengths.take(slots) * (
            (stored_keys[:, 0] == keys[0]) & (stored_keys[:, 1] == keys[1])
        )

    def put(self, pretokens: Texts, lengths: np.ndarray) -> None:
        """Insert the pre-tokens that fit in a key. If several hash to the same slot, only the first is stored."""
        fits_key = pretokens.lengths <= KEY_BYTES
        keys = _keys(pretokens)[:, fits_key]
        lengths = lengths[fits_key]
        slots, first_indices = np.unique(self._slots(keys), return_index=True)
        self._keys[slots], self._lengths[slots] = (
            keys.T[first_indices],
            lengths[first_indices],
        )


class TokenCounter:
    """Counts tokens per text. The first tier is populated with the pre-tokens of `sample`, most frequent first."""

    def __init__(self, vocabulary: Vocabulary, sample: Texts):
        self._vocabulary = vocabulary
        distinct, inverse = split_pretokens(sample)[0].distinct()
        by_frequency = distinct.take(np.argsort(-np.bincount(inverse), kind="stable"))
        self._frequent = LengthTable(FREQUENT_BITS)
        self._frequent.put(by_frequency, self._encoded_lengths(by_frequency))

    @cached_property
    def _cache(self) -> LengthTable:
        """Created lazily, so each worker has its own cache for as long as it holds the broadcast."""
        return LengthTable(CACHE_BITS)

    def _encoded_lengths(self, pretokens: Texts) -> np.ndarray:
        return encode_pretokens(pretokens, self._vocabulary).value_lengths().to_numpy()

    def _lengths(self, pretokens: Texts) -> np.ndarray:
        keys = _keys(pretokens)
        lengths = self._frequent.get(keys).astype(np.int64)
        misses = np.flatnonzero(lengths == 0)
        lengths[misses] = self._cache.get(keys[:, misses])
        misses = misses[lengths[misses] == 0]
        uncached, inverse = pretokens.take(misses).distinct()
        encoded_lengths = self._encoded_lengths(uncached)
        self._cache.put(uncached, encoded_lengths)
        lengths[misses] = encoded_lengths[inverse]
        return lengths

    def _special_spans(self, texts: Texts) -> np.ndarray:
        content = texts.data.tobytes()
        found_specials = sorted(
            (special for special in self._vocabulary.specials if special in content),
            key=len,
        )
        pattern = re.compile(b"|".join(map(re.escape, reversed(found_specials))))
        bounds = zip(texts.offsets[:-1], texts.offsets[1:]) if found_specials else ()
        spans = [
            match.span()
            for start, end in bounds
            for match in pattern.finditer(content, start, end)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def count(self, texts: Texts) -> np.ndarray:
        special_spans = self._special_spans(texts)
        segments = Texts(texts.data, np.union1d(texts.offsets, special_spans))
        pretokens, segment_offsets = split_pretokens(segments)
        counts = segment_sums(self._lengths(pretokens), segment_offsets)
        counts[np.searchsorted(segments.offsets, special_spans[:, 0])] = 1
        return segment_sums(counts, np.searchsorted(segments.offsets, texts.offsets))


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, sample_rows: int = 2_000
) -> DataFrame:
    """Add `n_tokens`, the token count of each text, without truncation. Each special token counts as one.

    Frequent pre-tokens are estimated from excerpts of at most `sample_rows` texts, which only affects performance.

    Null or empty texts have 0 tokens. All rows, including duplicates, and all other columns are preserved;
    an existing `n_tokens` column is replaced. Empty input gives empty output.
    """
    texts_df = docs.select(text_or_empty().alias("text"))
    sampled_df = texts_df.filter(
        sampling_hash() < sample_rows / max(texts_df.count(), 1)
    )
    excerpts_df = sampled_df.select(
        sampling_hash(), excerpt(SAMPLE_CHARACTERS).alias("text")
    ).distinct()
    sample = pa.array(
        [row.text for row in excerpts_df.orderBy("draw").take(sample_rows)], pa.string()
    )
    counter = docs.sparkSession.sparkContext.broadcast(
        TokenCounter(vocabulary, Texts.of(sample))
    )
    n_tokens = map_text_in_chunks(
        docs.sparkSession,
        lambda texts: pa.array(counter.value.count(texts)),
        "long",
        CHUNK_BYTES,
    )
    return docs.withColumn("n_tokens", n_tokens)
