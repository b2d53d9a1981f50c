"""Exact counts of all frequent phrases (word n-grams) in a corpus, per language.

Every word starts a suffix, truncated to the maximum phrase length. Suffixes are keyed by their leading words, so those
with a common prefix are adjacent, and range-partitioned into buckets of roughly equal size (the `route` column). Each
bucket sorts its suffixes and prunes the infrequent ones. A very common phrase such as "of the" spans many buckets;
each detects this from its bounds and emits its partial count, even if that is below the minimum.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylight.functions.timeline import add_row_numbers
from tallylight.llm.buffers import (
    GOLDEN_RATIO,
    Texts,
    UInt64Reader,
    run_start_mask,
    mix64,
    lengths_to_offsets,
    word_slices,
)
from tallylight.llm.corpus import store, materialize_with_count, text_or_empty
from tallylight.llm.suffix_sort import frequent_prefixes
from tallylight.llm.workers import Batches, map_batches

UNKNOWN_LANGUAGE = "und"
# Target number of suffixes to sort per bucket.
BUCKET_LOAD = 1 << 19
# Caps the broadcast table of bucket bounds at 32 MB. Beyond that, buckets get larger rather than more numerous.
MAX_BUCKETS = 1 << 22

_BUCKETS_PER_TASK = 4
_SAMPLES_PER_BUCKET = 128
_CHUNK_BYTES = 1 << 20
_KEY_BITS, _FIRST_WORD_BITS = 62, 22

_SPACE, _END = b" \n"
_PHRASE_BREAKS = list(b".,;:!?\n\v\f\r")
_IS_BREAK = np.isin(np.arange(256), _PHRASE_BREAKS)
_IS_WORD_BYTE = ~np.isin(np.arange(256), [*b" \t", *_PHRASE_BREAKS])


def _gather_slices(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Texts:
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(len(indices))
    return Texts(data.take(indices, mode="clip"), offsets)


def _gather_terminated_slices(
    terminator: int, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Texts:
    """Gather slices of `data`, appending the `terminator` byte to each."""
    slices = _gather_slices(data, starts, lengths + 1)
    slices.data[slices.offsets[1:] - 1] = terminator
    return slices


def _key_shifts(max_words: int) -> list[int]:
    """Return, for each prefix length in words, the number of low key bits that the prefix does not determine."""
    remaining_bits = _KEY_BITS - _FIRST_WORD_BITS
    return [
        remaining_bits - remaining_bits * word_index // max(max_words - 1, 1)
        for word_index in range(max_words)
    ]


@dataclass(frozen=True)
class _Suffixes:
    """Suffixes stored as ranges of `words`, by first word index and length. Every word has a trailing space."""

    words: Texts
    firsts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of_texts(cls, texts: Texts, max_words: int) -> _Suffixes:
        """Build one suffix per word, up to `max_words` long and never crossing a phrase break or the end of a text."""
        starts, lengths, text_starts = word_slices(texts, _IS_WORD_BYTE)
        is_segment_start = np.zeros(len(starts) + 1, bool)
        is_segment_start[text_starts] = is_segment_start[
            np.searchsorted(starts, np.flatnonzero(_IS_BREAK[texts.data]))
        ] = True
        bounds = np.flatnonzero(is_segment_start)
        first_indices = np.arange(len(starts))
        remaining = np.repeat(bounds[1:], np.diff(bounds)) - first_indices
        return cls(
            _gather_terminated_slices(_SPACE, texts.data, starts, lengths),
            first_indices,
            np.minimum(remaining, max_words),
        )

    @classmethod
    def of_lines(cls, lines: np.ndarray) -> _Suffixes:
        """Deserialize suffixes from the bytes produced by `as_lines`."""
        ends = np.flatnonzero((lines == _SPACE) | (lines == _END))
        bounds = np.r_[0, np.flatnonzero(lines[ends] == _END) + 1]
        return cls(
            Texts(np.where(lines == _END, _SPACE, lines), np.r_[0, ends + 1]),
            bounds[:-1],
            np.diff(bounds),
        )

    def as_lines(self, indices: np.ndarray) -> Texts:
        """Serialize the suffixes at `indices` as text, one per line."""
        starts = self.words.offsets[self.firsts[indices]]
        stops = self.words.offsets[(self.firsts + self.lengths)[indices]]
        return _gather_terminated_slices(
            _END, self.words.data, starts, stops - starts - 1
        )

    def keys(self, lang: str, max_words: int) -> np.ndarray:
        """Compute each suffix's partition key. Successive words determine successive bits, most significant first."""
        word_hashes = UInt64Reader(self.words.data).hash(
            self.words.starts, self.words.lengths
        )
        prefix_hashes = np.full(
            len(self.firsts), xxhash.xxh64_intdigest(lang.encode()), np.uint64
        )
        keys = np.zeros_like(prefix_hashes)
        remaining_bits = _KEY_BITS
        for word_index, shift in enumerate(_key_shifts(max_words)):
            prefix_hashes = mix64(
                prefix_hashes * GOLDEN_RATIO
                + word_hashes.take(self.firsts + word_index, mode="clip")
                * (self.lengths > word_index)
            )
            keys |= prefix_hashes & np.uint64((1 << remaining_bits) - (1 << shift))
            remaining_bits = shift
        return keys.view(np.int64)


def _iter_suffix_chunks(
    batches: Batches, max_words: int
) -> Iterator[tuple[str, _Suffixes]]:
    """Yield the suffixes of (lang, text) rows in single-language chunks."""
    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            texts = Texts.of(
                pc.ascii_lower(batch["text"].filter(pc.equal(batch["lang"], lang)))
            )
            for chunk in texts.chunks(_CHUNK_BYTES):
                if len((suffixes := _Suffixes.of_texts(chunk, max_words)).firsts):
                    yield lang, suffixes


def _sample_bucket_bounds(
    texts: DataFrame, max_words: int, bucket_load: int
) -> np.ndarray:
    """Choose bucket start keys by sampling evenly spaced keys from every chunk. They only affect partitioning."""
    stride = max(1, bucket_load // _SAMPLES_PER_BUCKET)

    def sample_keys(batches: Batches) -> Batches:
        for lang, suffixes in _iter_suffix_chunks(batches, max_words):
            keys = np.sort(suffixes.keys(lang, max_words))
            keys = keys[run_start_mask(keys)]
            yield pa.record_batch(
                {"key": keys[np.bitwise_xor.reduce(keys) % stride :: stride]}
            )

    sample, n_samples = materialize_with_count(
        map_batches(texts, sample_keys, "key long")
    )
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    n_buckets = min(
        max(n_samples * stride // bucket_load, _BUCKETS_PER_TASK * parallelism),
        MAX_BUCKETS,
    )
    numbered, _ = add_row_numbers(sample, "key", "place")
    bounds = numbered.filter(
        F.col("place") % max(1, math.ceil(n_samples / n_buckets)) == 0
    )
    return np.unique(bounds.select("key").toArrow()["key"].to_numpy())


def _merge_duplicate_lines(
    lines: Texts, weights: np.ndarray | None = None
) -> tuple[Texts, np.ndarray, np.ndarray]:
    """Return the distinct lines in first-seen order, their summed weights, and each input line's index among them."""
    distinct, inverse = lines.distinct()
    return distinct, np.bincount(inverse, weights).astype(np.int64), inverse


def _pack_blocks(
    lang: str, suffixes: _Suffixes, max_words: int, bounds: np.ndarray
) -> pa.RecordBatch:
    """Pack suffixes into one row per non-empty bucket. Duplicates are shuffled once, with their count as a weight."""
    keys = suffixes.keys(lang, max_words)
    order = np.argsort(keys)
    lines, weights, inverse = _merge_duplicate_lines(suffixes.as_lines(order))
    bucket_ids = np.empty(len(lines), np.int64)
    bucket_ids[inverse] = np.searchsorted(bounds, keys[order], "right")
    offsets = np.r_[np.flatnonzero(run_start_mask(bucket_ids)), len(bucket_ids)]
    # Most weights are 1, so store only the others, as (line index within the block, weight) pairs.
    repeated = np.flatnonzero(weights > 1)
    sparse_weights = np.column_stack(
        [
            repeated - np.repeat(offsets[:-1], np.diff(offsets))[repeated],
            weights[repeated],
        ]
    )
    return pa.record_batch(
        {
            "route": bucket_ids[offsets[:-1]],
            "lang": pa.repeat(lang, len(offsets) - 1),
            "lines": Texts(lines.data, lines.offsets[offsets])
            .to_arrow()
            .cast(pa.binary()),
            "repeats": pa.ListArray.from_arrays(
                2 * np.searchsorted(repeated, offsets), sparse_weights.ravel()
            ),
        }
    )


def repartition_buckets(blocks: DataFrame, n_buckets: int) -> DataFrame:
    """Assign buckets to partitions round-robin. Hash partitioning would give some tasks several times more buckets."""
    return blocks.repartitionById(
        math.ceil(n_buckets / _BUCKETS_PER_TASK), F.col("route").cast("int")
    )


def _iter_buckets(
    batches: Batches,
) -> Iterator[tuple[tuple[int, str], Iterable[pa.RecordBatch]]]:
    """Group blocks by bucket and language. The input must already be sorted by both."""

    def iter_runs() -> Batches:
        for batch in batches:
            lang_ids = batch["lang"].dictionary_encode().indices.to_numpy()
            offsets = [
                *np.flatnonzero(
                    run_start_mask(batch["route"].to_numpy()) | run_start_mask(lang_ids)
                ),
                len(batch),
            ]
            yield from (batch[start:stop] for start, stop in zip(offsets, offsets[1:]))

    return groupby(
        iter_runs(), lambda run: (run["route"][0].as_py(), run["lang"][0].as_py())
    )


def _split_lines(data: np.ndarray) -> Texts:
    return Texts(data, np.r_[0, np.flatnonzero(data == _END) + 1])


def _unpack_blocks(
    blocks: Iterable[pa.RecordBatch], bucket_load: int
) -> tuple[_Suffixes, np.ndarray]:
    """Return a bucket's suffixes and weights, merging duplicates across chunks whenever the buffer fills up."""
    data, weights, capacity = [], [], 2 * bucket_load
    for batch in blocks:
        packed, (line_indices, repeat_counts) = (
            Texts.of(batch["lines"]),
            batch["repeats"].flatten().to_numpy().reshape(-1, 2).T,
        )
        lines = _split_lines(packed.data)
        block_starts = np.searchsorted(lines.offsets, packed.starts)
        data.append(packed.data)
        weights.append(np.ones(len(lines), np.int64))
        weights[-1][
            line_indices
            + np.repeat(block_starts, batch["repeats"].value_lengths().to_numpy() // 2)
        ] = repeat_counts
        if sum(map(len, weights)) > capacity:
            lines, totals, _ = _merge_duplicate_lines(
                _split_lines(np.concatenate(data)), np.concatenate(weights)
            )
            data = [lines.data]
            weights = [totals]
            capacity = max(capacity, 2 * len(totals))
    return _Suffixes.of_lines(np.concatenate(data)), np.concatenate(weights)


def _crosses_bucket_bounds(
    suffixes: _Suffixes, lang: str, max_words: int, bucket_bounds: np.ndarray
) -> np.ndarray:
    """Return, for each word, whether the key range of the phrase ending at that word crosses a bucket bound."""
    keys = suffixes.keys(lang, max_words)
    crosses_bound = np.zeros(len(suffixes.words), bool)
    for word_index, shift in enumerate(_key_shifts(max_words)):
        at_bound = np.isin(keys >> shift, bucket_bounds >> shift) & (
            suffixes.lengths > word_index
        )
        crosses_bound[suffixes.firsts[at_bound] + word_index] = True
    return crosses_bound


def _count_bucket_phrases(
    lang: str,
    suffixes: _Suffixes,
    weights: np.ndarray,
    is_partial: np.ndarray,
    min_count: int,
) -> Batches:
    """Yield (lang, phrase, words, count) rows for one bucket, including its partial count for the empty phrase."""
    words = suffixes.words
    is_last = np.zeros(len(suffixes.words), bool)
    is_last[suffixes.firsts + suffixes.lengths - 1] = True
    word_weights = np.repeat(weights.astype(float), suffixes.lengths)
    yield pa.record_batch(
        {"lang": [lang], "phrase": [b""], "words": [0], "count": [weights.sum()]}
    )
    for prefixes in frequent_prefixes(
        words.distinct()[1], is_last, word_weights, is_partial, min_count
    ):
        starts = words.offsets[prefixes.ends - prefixes.lengths + 1]
        phrases = (
            _gather_slices(
                words.data, starts, words.offsets[prefixes.ends + 1] - starts - 1
            )
            .to_arrow()
            .cast(pa.binary())
        )
        langs = pa.repeat(lang, len(phrases))
        yield pa.record_batch(
            {
                "lang": langs,
                "phrase": phrases,
                "words": prefixes.lengths,
                "count": prefixes.counts,
            }
        )


def count_phrases(
    docs: DataFrame, min_count: int, max_words: int, bucket_load: int = BUCKET_LOAD
) -> DataFrame:
    """Count all phrases of up to `max_words` words that occur at least `min_count` times.

    Returns a materialized table of (lang, phrase, words, count). Texts are split into segments on `.,;:!?` and line
    breaks, then into words on spaces and tabs, with A-Z lowercased. Phrases never cross segments, and overlapping
    occurrences are counted. The empty phrase holds the total word count. Only `lang` and `text` are read: a null
    language becomes `und`, a null text is treated as empty, and duplicate rows are each counted. `bucket_load` does
    not affect the result.
    """
    if max_words < 1:
        raise ValueError("phrases need at least one word")
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    texts = docs.select(lang.alias("lang"), text_or_empty().alias("text"))
    bounds_bc = docs.sparkSession.sparkContext.broadcast(
        _sample_bucket_bounds(texts, max_words, bucket_load)
    )

    def pack_partition(batches: Batches) -> Batches:
        return (
            _pack_blocks(lang, suffixes, max_words, bounds_bc.value)
            for lang, suffixes in _iter_suffix_chunks(batches, max_words)
        )

    def count_partition(batches: Batches) -> Batches:
        for (bucket_id, lang), blocks in _iter_buckets(batches):
            suffixes, weights = _unpack_blocks(blocks, bucket_load)
            is_partial = _crosses_bucket_bounds(
                suffixes,
                lang,
                max_words,
                bounds_bc.value[max(bucket_id - 1, 0) : bucket_id + 1],
            )
            yield from _count_bucket_phrases(
                lang, suffixes, weights, is_partial, min_count
            )

    blocks = map_batches(
        texts,
        pack_partition,
        "route long, lang string, lines binary, repeats array<long>",
    )
    partitioned = repartition_buckets(
        blocks, len(bounds_bc.value) + 1
    ).sortWithinPartitions("route", "lang")
    partial_counts = map_batches(
        partitioned,
        count_partition,
        "lang string, phrase binary, words long, count long",
    )
    totals = partial_counts.groupBy(
        "lang", F.col("phrase").cast("string"), "words"
    ).agg(F.sum("count").alias("count"))
    return store(totals.filter(F.col("count") >= min_count))
