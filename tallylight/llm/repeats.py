"""Exact substring deduplication: remove long repeated passages from a corpus using run-length indexes.

The corpus is too large for one index, so it is sharded by content. Texts are split into segments such that all
occurrences of a window share an anchor, and segments are partitioned by anchor. Each shard builds a
run-length Burrows-Wheeler index, streams its segments through it, and reports the long matches.

Only segments with a repeated anchor are fetched, and identical segments are shuffled once, with a copy count.
If an anchor is skewed (too many distinct segments for one shard, as with boilerplate), its segments are re-split
with longer anchors. The longest is the window itself, whose segments are all identical, so no group stays oversized.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylight.functions.frames import join_aggregate
from tallylight.functions.sieve import BloomFilter
from tallylight.llm.buffers import Texts, run_start_mask, lengths_to_offsets
from tallylight.llm.corpus import (
    select_valid_docs,
    store,
    materialize_with_metrics,
    join_documents,
)
from tallylight.llm.run_index import MAX_SYMBOLS, RunLengthIndex
from tallylight.llm.segments import iter_segments
from tallylight.llm.workers import Batches, map_batches, map_groups
from tallylight.sources.scratch import release

# Target shard size. Anchors are added to a shard until it reaches this many bytes.
SHARD_BYTES = 1 << 19
MAX_ANCHOR_BYTES = MAX_SYMBOLS - SHARD_BYTES

_SEGMENT_KEYS = ["anchor", "digest"]
_RANGES_SCHEMA = "array<struct<start: long, end: long>>"


def _segment_texts(texts: DataFrame, window: int, anchor_length: int) -> DataFrame:
    column_names = ["start", "length", *_SEGMENT_KEYS, "periodic"]

    def segment_batches(batches: Batches) -> Batches:
        for batch in batches:
            if blocks := list(
                iter_segments(Texts.of(batch["data"]), window, anchor_length)
            ):
                rows, *columns = (
                    np.concatenate(parts).view(np.int64) for parts in zip(*blocks)
                )
                source_columns = [batch["id"].take(rows), batch["copies"].take(rows)]
                yield pa.record_batch(
                    [*source_columns, *columns], ["id", "copies", *column_names]
                )

    id_type = texts.schema["id"].dataType.simpleString()
    return map_batches(
        texts,
        segment_batches,
        f"id {id_type}, copies long, "
        + ", ".join(f"{name} long" for name in column_names),
    )


def _fetch_segment_data(segment_refs: DataFrame, texts: DataFrame) -> DataFrame:
    """Return (anchor, digest, copies, crowded, data) for the segments listed per text in `segment_refs`."""

    def extract_segments(batches: Batches) -> Batches:
        for batch in batches:
            contents, refs = batch[
                "data"
            ].to_pylist(), pa.RecordBatch.from_struct_array(batch["listed"].flatten())
            locations = (
                batch["listed"].value_parent_indices(),
                refs["start"],
                refs["length"],
            )
            locations = zip(*(column.to_numpy().tolist() for column in locations))
            data = pa.array(
                [
                    contents[row][start : start + length]
                    for row, start, length in locations
                ],
                pa.binary(),
            )
            yield refs.select([*_SEGMENT_KEYS, "copies", "crowded"]).append_column(
                "data", data
            )

    schema = "anchor long, digest long, copies long, crowded boolean, data binary"
    return map_batches(
        join_documents(segment_refs, texts, "id").select("data", "listed"),
        extract_segments,
        schema,
    )


def _find_match_ranges(segments: DataFrame, window: int) -> DataFrame:
    """Return (anchor, digest, start, end) for the segment ranges covered by matches of at least `window` bytes."""

    def match_shard(shard: pa.RecordBatch) -> pa.RecordBatch:
        texts = Texts.of(shard["data"])
        is_match = (
            RunLengthIndex(texts, shard["copies"].to_numpy()).matching_statistics()
            >= window
        )
        bounds = np.union1d(np.flatnonzero(run_start_mask(is_match)), texts.offsets)
        starts = bounds[:-1][is_match[bounds[:-1]]]
        stops = bounds[1:][is_match[bounds[:-1]]]
        rows = np.searchsorted(texts.offsets, starts, "right") - 1
        ranges = [
            starts - texts.offsets[rows],
            stops - 1 + window - texts.offsets[rows],
        ]
        return pa.record_batch(
            [*shard.select(_SEGMENT_KEYS).take(rows).columns, *ranges],
            [*_SEGMENT_KEYS, "start", "end"],
        )

    def match_batch(batch: pa.RecordBatch, anchor_bounds: np.ndarray) -> Batches:
        anchor_starts = anchor_bounds[:-1]
        shard_ids = (
            lengths_to_offsets(Texts.of(batch["data"]).lengths + 1)[anchor_starts]
            // SHARD_BYTES
        )
        for start, stop in pairwise(
            [*anchor_starts[run_start_mask(shard_ids)], len(batch)]
        ):
            yield match_shard(batch[start:stop])

    return map_groups(
        segments,
        "anchor",
        match_batch,
        "anchor long, digest long, start long, end long",
    )


def _find_repeated_ranges(
    texts: DataFrame,
    window: int,
    anchor_lengths: Sequence[int],
    anchor_bytes: int,
    known_ids: DataFrame | None = None,
) -> DataFrame:
    """Return overlapping (id, start, end) ranges that cover the repeated windows in (id, data, copies) rows.

    Windows shared only among texts in `known_ids` may be omitted.
    """
    anchor_length, *remaining_lengths = anchor_lengths
    all_segments = store(_segment_texts(texts, window, anchor_length))
    occurrences = F.sum(F.col("copies") + F.col("periodic")).alias("uses")
    if known_ids is None:
        anchor_counts = all_segments.groupBy("anchor").agg(occurrences)
    else:
        flagged = all_segments.join(
            known_ids.select("id", F.lit(True).alias("settled")), "id", "left"
        )
        anchor_counts = (
            flagged.groupBy("anchor")
            .agg(occurrences, F.bool_or(F.isnull("settled")).alias("open"))
            .filter("open")
        )
    repeated_anchors = store(anchor_counts.filter(F.col("uses") > 1).select("anchor"))

    # Cap the copy count at two, which is enough to detect a repeat.
    copies = F.least(F.sum("copies"), F.lit(2)).alias("copies")
    distinct_segments = (
        BloomFilter(repeated_anchors)
        .hits(all_segments)
        .groupBy(*_SEGMENT_KEYS, "length", "periodic")
    )
    distinct_segments = store(
        distinct_segments.agg(copies, F.min(F.struct("id", "start")).alias("source"))
    )
    anchor_stats = distinct_segments.groupBy("anchor").agg(
        occurrences, F.sum(F.col("length") + 1).alias("bytes")
    )
    is_skewed = (
        (F.col("bytes") > anchor_bytes) & F.lit(bool(remaining_lengths))
    ).alias("crowded")
    segment_refs = store(
        join_aggregate(
            distinct_segments, anchor_stats.filter(F.col("uses") > 1), "anchor", "inner"
        )
        .groupBy(F.col("source.id").alias("id"))
        .agg(
            F.collect_list(
                F.struct(*_SEGMENT_KEYS, "copies", is_skewed, "source.start", "length")
            ).alias("listed")
        )
    )
    segments, metrics = materialize_with_metrics(
        _fetch_segment_data(segment_refs, texts), crowded=F.bool_or("crowded")
    )

    matches = _find_match_ranges(segments.filter(~F.col("crowded")), window)
    if metrics["crowded"]:
        skewed = segments.filter("crowded").select(
            F.struct(*_SEGMENT_KEYS).alias("id"), "data", "copies"
        )
        matches = matches.union(
            _find_repeated_ranges(
                skewed, window, remaining_lengths, anchor_bytes
            ).select("id.*", "start", "end")
        )
    matches = store(matches.toDF(*_SEGMENT_KEYS, "first", "stop"))
    release(repeated_anchors, distinct_segments, segment_refs, segments)
    start = F.col("start")
    matched_segments = (
        BloomFilter(matches.select("digest"))
        .hits(all_segments)
        .join(matches, _SEGMENT_KEYS)
    )
    return matched_segments.select(
        "id",
        (start + F.col("first")).alias("start"),
        (start + F.col("stop")).alias("end"),
    )


def _remove_ranges(batches: Batches) -> Batches:
    for batch in batches:
        texts, ranges = Texts.of(batch["data"]), batch["ranges"]
        rows = ranges.value_parent_indices().to_numpy()
        starts, ends = (
            column.to_numpy() + texts.offsets[rows]
            for column in ranges.flatten().flatten()
        )
        max_ends = np.maximum.accumulate(ends)
        is_new_range = run_start_mask(rows) | (starts > np.roll(max_ends, 1))
        rows, starts, ends = (
            rows[is_new_range],
            starts[is_new_range],
            max_ends[np.roll(is_new_range, -1)],
        )

        bounds = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(texts.data)]]
        )
        keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
        span_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        deduplicated = Texts(
            texts.data[keep_mask],
            texts.offsets - lengths_to_offsets(ends - starts)[span_offsets],
        )
        spans = pa.StructArray.from_arrays(
            [starts - texts.offsets[rows], ends - texts.offsets[rows]], ["start", "end"]
        )
        columns = [
            batch["id"],
            pa.ListArray.from_arrays(span_offsets, spans),
            deduplicated.to_arrow().cast(pa.binary()),
        ]
        yield pa.record_batch(columns, ["doc_id", "removed", "kept"])


def _as_bytes(docs: DataFrame) -> DataFrame:
    return select_valid_docs(docs).select(
        F.col("doc_id").alias("id"),
        F.col("text").cast("binary").alias("data"),
        F.lit(1).cast("long").alias("copies"),
    )


def _anchor_lengths(window: int) -> list[int]:
    return sorted({-(-window // 4), window - window // 25, window})


def find_docs_with_repeats(
    docs: DataFrame, min_bytes: int, known: DataFrame
) -> DataFrame:
    """Return the distinct `doc_id`s whose text has a `min_bytes`-byte substring that occurs elsewhere in the input.

    `known` is a materialised table of `doc_id`s already known to have repeats, such as those with longer passages
    removed. Content shared only among them is not reindexed. Edge cases are handled as in `remove_repeats`.
    """
    known_ids = known.select(F.col("doc_id").alias("id")).distinct()
    ranges = _find_repeated_ranges(
        _as_bytes(docs),
        min_bytes,
        _anchor_lengths(min_bytes),
        MAX_ANCHOR_BYTES,
        known_ids,
    )
    return ranges.select("id").union(known_ids).distinct().toDF("doc_id")


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, anchor_bytes: int = MAX_ANCHOR_BYTES
) -> DataFrame:
    """Return (doc_id, removed, kept) per document: the maximal (start, end) byte ranges removed, and the bytes left.

    A byte is removed if it is part of a `min_bytes`-byte substring that occurs elsewhere in the input, including
    in the same document. All occurrences are removed, and a range may split a multi-byte character. `anchor_bytes`
    limits how many bytes one anchor can contribute to a shard and does not affect the result.

    Null or empty text yields no bytes, and long text is not truncated. A duplicate row counts as another occurrence
    of its text and produces a duplicate output row. Rows with a null `doc_id` are dropped, other columns are ignored,
    and empty input gives an empty result.
    """
    texts = _as_bytes(docs)
    ranges = _find_repeated_ranges(
        texts, min_bytes, _anchor_lengths(min_bytes), anchor_bytes
    )
    ranges = store(
        ranges.groupBy("id").agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("ranges")
        )
    )

    bloom_filter = BloomFilter(ranges.select("id"))
    candidates = bloom_filter.hits(texts).join(ranges, "id", "left")
    unchanged = bloom_filter.misses(texts).select(
        "id", F.array().cast(_RANGES_SCHEMA), "data"
    )
    return map_batches(
        candidates,
        _remove_ranges,
        f"doc_id long, removed {_RANGES_SCHEMA}, kept binary",
    ).union(unchanged)
