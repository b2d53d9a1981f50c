"""Exact deduplication, using salted aggregation to handle skew.

Duplicates are merged in three stages: within each partition, within each (digest, salt) group, and across
salts. Every stage groups by the full content as well as the digest, so hash collisions never merge distinct texts.
Even a text that makes up a third of the corpus is emitted once per task, and its final group has one row per salt.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylight.functions.sieve import BloomFilter
from tallylight.llm.buffers import Texts
from tallylight.llm.corpus import select_valid_docs, store
from tallylight.llm.workers import Batches, map_batches, map_text_in_chunks

# A task flushes its buffered groups once their texts and ids reach this many bytes.
LOCAL_BYTES = 16 << 20

Digest = Callable[[bytes], str]


def sha256_hex(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def _normalise_texts(texts: Texts) -> list[bytes]:
    return [content.lower() for content in texts.to_arrow().to_pylist()]


def _group_within_partitions(texts: DataFrame, digest: Digest) -> DataFrame:
    """Group the ids of equal texts within each partition, returning (text_sha256, content, members)."""

    def to_batch(groups: dict[bytes, list[int]]) -> pa.RecordBatch:
        columns = {
            "text_sha256": list(map(digest, groups)),
            "content": list(groups),
            "members": list(groups.values()),
        }
        return pa.record_batch(columns)

    def combine_partition(batches: Batches) -> Batches:
        groups, buffered_bytes = defaultdict(list), 0
        for batch in batches:
            for doc_id, content in zip(
                batch["doc_id"].to_pylist(), _normalise_texts(Texts.of(batch["text"]))
            ):
                buffered_bytes += 32 if content in groups else 256 + len(content)
                groups[content].append(doc_id)
            if buffered_bytes >= LOCAL_BYTES:
                yield to_batch(groups)
                groups, buffered_bytes = defaultdict(list), 0
        if groups:
            yield to_batch(groups)

    return map_batches(
        texts,
        combine_partition,
        "text_sha256 string, content binary, members array<long>",
    )


def _group_duplicates(texts: DataFrame, n_salts: int, digest: Digest) -> DataFrame:
    local_groups = _group_within_partitions(texts, digest).withColumn(
        "local_winner", F.array_max("members")
    )

    salt_window = Window.partitionBy(
        "text_sha256", F.pmod(F.xxhash64("local_winner"), F.lit(n_salts)), "content"
    )
    salted_groups = store(
        local_groups.select(
            "text_sha256",
            "members",
            F.max("local_winner").over(salt_window).alias("salt_winner"),
            F.sum(F.size("members")).over(salt_window).alias("salt_size"),
            F.when(
                F.row_number().over(salt_window.orderBy("local_winner")) == 1,
                F.col("content"),
            ).alias("carried"),
        )
    )

    content_window = Window.partitionBy("text_sha256", "carried")
    global_groups = salted_groups.filter(F.col("carried").isNotNull()).select(
        "salt_winner",
        "text_sha256",
        F.max("salt_winner").over(content_window).alias("keep_id"),
        F.sum("salt_size").over(content_window).alias("group_size"),
    )
    return salted_groups.join(global_groups, ["salt_winner", "text_sha256"]).select(
        F.explode("members").alias("doc_id"), "keep_id", "group_size", "text_sha256"
    )


def find_exact_duplicates(
    docs: DataFrame, n_salts: int = 256, digest: Digest = sha256_hex
) -> DataFrame:
    """Group exact duplicates and return (doc_id, keep_id, group_size, kept, text_sha256) for every document.

    Texts are duplicates if they are identical after lower-casing A-Z. The largest `doc_id` in each group is kept.
    An initial pass over the digests alone avoids shuffling most unique texts.

    Null and empty texts form one group, and long texts are compared in full. A repeated row is treated like any
    other duplicate: it counts towards `group_size` and is repeated in the output. Rows with a null `doc_id` are
    dropped, other columns are ignored, and empty input gives an empty result.
    """

    def hash_texts(texts: Texts) -> pa.Array:
        return pa.array(map(digest, _normalise_texts(texts)), pa.string())

    texts = select_valid_docs(docs)
    digests = store(
        texts.select(
            "doc_id",
            map_text_in_chunks(docs.sparkSession, hash_texts, "string").alias(
                "text_sha256"
            ),
        )
    )
    duplicate_digests = store(
        digests.groupBy("text_sha256")
        .count()
        .filter(F.col("count") > 1)
        .select("text_sha256")
    )
    candidate_filter = BloomFilter(
        store(BloomFilter(duplicate_digests).hits(digests).select("doc_id"))
    )

    unique_docs = candidate_filter.misses(digests).withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")}
    )
    return unique_docs.unionByName(
        _group_duplicates(candidate_filter.hits(texts), n_salts, digest)
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row of `docs`, with all columns, per `find_exact_duplicates` group. Repeated rows are deduplicated."""
    duplicates = store(
        find_exact_duplicates(docs)
        .filter(F.col("group_size") > 1)
        .select("doc_id", "kept")
    )
    docs = docs.filter(F.col("doc_id").isNotNull())
    candidate_filter = BloomFilter(duplicates.select("doc_id"))
    candidates = candidate_filter.hits(docs).dropDuplicates(["doc_id"])
    to_drop = duplicates.filter(~F.col("kept"))
    return candidate_filter.misses(docs).union(
        candidates.join(to_drop, candidates["doc_id"] == to_drop["doc_id"], "left_anti")
    )
