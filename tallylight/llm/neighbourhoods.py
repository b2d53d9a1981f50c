"""Blocking for the Jaccard join: assigns initial regions so that any two similar sets share at least one.

Nearly all documents are at distance 1 from each other, so pivots sampled from the whole corpus are uninformative.
Instead, each shingle maps to a pivot: the first document whose prefix (its rarest shingles) contains it. A document
is assigned to the few pivots of its own prefix. Prefix filtering (Bayardo, Ma and Srikant, 2007) guarantees that two
similar sets share several prefix shingles, and therefore a pivot. Documents that share too few get no region.

A shingle's position in the prefix bounds the overlap of any pair matched on it (Xiao et al., 2008). The shingle is
ignored if that bound is too low even for the smallest set containing it. This positional filter avoids comparing
heavily edited copies, which match nothing, with their whole group.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tallylight.functions.sieve import BloomFilter
from tallylight.llm.buffers import Texts, lengths_to_offsets
from tallylight.llm.corpus import store
from tallylight.llm.shingles import to_numpy_sets, shingle_sets
from tallylight.llm.workers import CHUNK_BYTES, Batches, map_batches, map_text_in_chunks
from tallylight.sources.files import get_input_bytes
from tallylight.sources.scratch import release

# Number of hash slots for counting shingles. The counts only order the shingles, and any order gives exact results.
SLOTS, SLOTS_PER_ROW = 1 << 22, 1 << 12
# Maximum input size per counting task, which limits the work recomputed after a task failure.
SHINGLE_STATS_BYTES = 512 << 20

_SHINGLE_STATS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "slots": pa.int64(),
        "counts": pa.binary(),
    }
)


def compute_shingle_stats(
    texts: DataFrame, shingle_words: int
) -> tuple[DataFrame, np.ndarray]:
    """Compute (doc_id, n_shingles, digest) per text and the log-scaled shingle frequency per hash slot in one pass."""

    def build_batch(n_rows: int, **columns) -> pa.RecordBatch:
        return pa.record_batch(
            [
                columns.get(field.name, pa.nulls(n_rows, field.type))
                for field in _SHINGLE_STATS_SCHEMA
            ],
            _SHINGLE_STATS_SCHEMA,
        )

    def compute_partition_stats(batches: Batches) -> Batches:
        counts = np.zeros(SLOTS, np.uint32)
        for batch in batches:
            sizes, digests = [], []
            for chunk in Texts.of(batch["text"]).chunks(CHUNK_BYTES):
                sets = shingle_sets(chunk, shingle_words)
                np.add.at(counts, sets.values.to_numpy() & SLOTS - 1, np.uint32(1))
                for shingles in to_numpy_sets(sets):
                    sizes.append(len(shingles))
                    digests.append(xxh3_128_digest(shingles))
            yield build_batch(
                len(batch), doc_id=batch["doc_id"], n_shingles=sizes, digest=digests
            )
        rows = {
            row_index: row.tobytes()
            for row_index, row in enumerate(counts.reshape(-1, SLOTS_PER_ROW))
            if row.any()
        }
        yield build_batch(len(rows), slots=list(rows), counts=list(rows.values()))

    def merge_counts(batches: Batches) -> Batches:
        totals = defaultdict(lambda: np.zeros(SLOTS_PER_ROW))
        for batch in batches:
            for row_index, counts in zip(batch["slots"].to_pylist(), batch["counts"]):
                totals[row_index] += np.frombuffer(counts.as_buffer(), np.uint32)
        for row_index, total in totals.items():
            yield pa.record_batch(
                {
                    "slots": [row_index],
                    "levels": [(1000 * np.log1p(total)).astype("<u2").tobytes()],
                }
            )

    # Every task shuffles all its counts, so coalesce to few tasks while still keeping every core busy.
    n_tasks = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        min(get_input_bytes(texts) // SHINGLE_STATS_BYTES, 2**30),
    )
    schema = "doc_id long, n_shingles long, digest binary, slots long, counts binary"
    stats = store(map_batches(texts.coalesce(n_tasks), compute_partition_stats, schema))
    partial_counts = (
        stats.filter(F.col("slots").isNotNull())
        .select("slots", "counts")
        .repartition("slots")
    )
    frequencies = np.zeros((SLOTS // SLOTS_PER_ROW, SLOTS_PER_ROW), np.uint16)
    for row_index, log_counts in map_batches(
        partial_counts, merge_counts, "slots long, levels binary"
    ).collect():
        frequencies[row_index] = np.frombuffer(log_counts, "<u2")
    doc_stats = store(
        stats.filter(F.col("doc_id").isNotNull()).select(
            "doc_id", "n_shingles", "digest"
        )
    )
    release(stats)
    return doc_stats, frequencies.ravel()


def _build_prefixes(
    texts: DataFrame, frequencies: np.ndarray, shingle_words: int, percent: int
) -> DataFrame:
    """Return each document's prefix as (doc_id, rarest, needed, size, slack).

    The prefix of any similar set contains at least `needed` of the shingles in `rarest`. At most `slack` of the
    shingles shared by the two sets precede the last of those.
    """
    frequencies_bc = texts.sparkSession.sparkContext.broadcast(frequencies)

    def min_overlap(sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * percent // 100)

    def prefix_margin(sizes: np.ndarray) -> np.ndarray:
        return np.minimum(min_overlap(sizes), 2 + sizes // 32)

    def extract_prefixes(chunk: Texts) -> pa.Array:
        sets = shingle_sets(chunk, shingle_words)
        sizes = sets.value_lengths().to_numpy().astype(np.int64)
        lengths = sizes - min_overlap(sizes) + prefix_margin(sizes)
        rarest = [
            shingles[
                frequencies_bc.value.take(shingles & SLOTS - 1).argsort(kind="stable")[
                    :length
                ]
            ]
            for shingles, length in zip(to_numpy_sets(sets), lengths.tolist())
        ]
        prefixes = pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), np.concatenate(rarest)
        )
        columns = [
            prefixes,
            prefix_margin(min_overlap(sizes)),
            sizes,
            prefix_margin(sizes) - 1,
        ]
        return pa.StructArray.from_arrays(
            columns, ["rarest", "needed", "size", "slack"]
        )

    prefix = map_text_in_chunks(
        texts.sparkSession,
        extract_prefixes,
        "struct<rarest: array<long>, needed: long, size: long, slack: long>",
    )
    return texts.select("doc_id", prefix.alias("prefix")).select("doc_id", "prefix.*")


def assign_regions(
    texts: DataFrame, frequencies: np.ndarray, shingle_words: int, percent: int
) -> DataFrame:
    """Return materialized (doc_id, regions). Texts with a Jaccard similarity of at least `percent` share a region."""
    prefixes = store(_build_prefixes(texts, frequencies, shingle_words, percent))
    postings = prefixes.select(
        "doc_id",
        "needed",
        "size",
        "slack",
        F.posexplode("rarest").alias("place", "shingle"),
    )
    posting_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        F.min("doc_id").alias("region"),
        F.min("size").alias("smallest"),
    )
    shared_shingles = store(posting_stats.filter(F.col("holders") > 1))

    size = F.col("size")
    max_overlap = F.least(size, size - F.col("place") + F.col("slack"))
    candidates = (
        BloomFilter(shared_shingles.select("shingle"))
        .hits(postings)
        .join(shared_shingles, "shingle")
    )
    candidates = candidates.filter(
        100 * max_overlap >= percent * (size + F.col("smallest") - max_overlap)
    )

    # Of the `needed` shingles that two similar sets share, the least frequent is enough to match them. Each set can
    # therefore skip its `needed - 1` most frequent shingles, which keeps it out of the regions of boilerplate phrases.
    frequency_window = Window.partitionBy("doc_id").orderBy(
        F.desc("holders"), F.desc("region")
    )
    region_counts = candidates.groupBy("doc_id", "needed", "holders", "region").count()
    assignments = region_counts.withColumn(
        "seen", F.sum("count").over(frequency_window)
    ).filter(F.col("seen") >= F.col("needed"))
    regions = store(
        assignments.groupBy("doc_id").agg(F.collect_set("region").alias("regions"))
    )
    release(prefixes, shared_shingles)
    return regions
