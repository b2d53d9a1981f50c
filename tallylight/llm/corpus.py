"""Helpers for reading a corpus, materializing intermediate tables and joining results back to their documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylight.functions.sieve import BloomFilter
from tallylight.sources.scratch import (
    materialize,
    materialize_counted,
    materialize_measured,
    scratch_scope,
)

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{directory}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_valid_docs(docs: DataFrame) -> DataFrame:
    """Select (doc_id, text) for rows with a non-null id, replacing null text with an empty string."""
    return docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )


def held_out() -> Column:
    """Return a predicate for the 25% of ids held out from training. Rows with a null `doc_id` are not held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def sampling_hash() -> Column:
    """Hash `text` to a value in [0, 1). Filtering on a threshold samples texts consistently across tasks.

    Apply this filter before limiting the sample size, or every task would send a full-size sample to one node.
    """
    return (F.shiftrightunsigned(F.xxhash64("text"), 11) / 2**53).alias("draw")


def sampling_fraction(rows: int) -> Column:
    """Return an aggregate for the `sampling_hash` threshold that keeps slightly more than `rows` distinct texts."""
    return (1.25 * rows / F.greatest(F.approx_count_distinct("text"), F.lit(1))).alias(
        "share"
    )


def excerpt(max_chars: int) -> Column:
    """Return up to `max_chars` characters of `text` from a hash-derived offset, to bound the size of samples."""
    n_positions = F.greatest(F.length("text") - max_chars + 1, F.lit(1))
    return F.col("text").substr(
        F.pmod(F.hash("text"), n_positions) + 1, F.lit(max_chars)
    )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def store(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to the shared checkpoint directory and clean up the shuffle files used to compute them."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return materialize(rows)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and count them in the same pass."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return materialize_counted(rows)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute global aggregates in the same pass."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return materialize_measured(rows, **metrics)


def materialize_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df` and delete the intermediate tables it created."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(store, build_df().select("*"))


def join_documents(
    findings: DataFrame, docs: DataFrame, join_key: str = "doc_id"
) -> DataFrame:
    """Inner join the materialized `findings` to `docs`, pre-filtering the documents with a Bloom filter."""
    return BloomFilter(findings.select(join_key)).hits(docs).join(findings, join_key)


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop rows of `docs` whose `doc_id` is null or in the materialized table `excluded`, keeping all columns."""
    docs = docs.filter(F.col("doc_id").isNotNull())
    ids = excluded.select("doc_id")
    bloom_filter = BloomFilter(ids)
    candidates = bloom_filter.hits(docs)
    return bloom_filter.misses(docs).union(
        candidates.join(ids, candidates["doc_id"] == ids["doc_id"], "left_anti")
    )
