"""Preprocess raw documents into training token ids: toxicity filtering, deduplication, decontamination and encoding.

Each stage is a function of `(spark, docs, data_dir)`, where `data_dir` contains `documents.parquet`,
`labels.parquet` and `benchmark.parquet`. Every stage except the last filters `docs` and preserves all of its columns,
whatever their names. Texts may be null, empty or of any length, and empty input produces empty output. Only the
exact deduplication stage removes duplicate rows; the other stages treat identical rows the same way.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallylight.cli import main
from tallylight.llm import bpe
from tallylight.llm.corpus import read_table, materialize_and_clean_up
from tallylight.llm.decontamination import drop_leaks
from tallylight.llm.exact_copies import drop_exact_duplicates
from tallylight.llm.near_copies import drop_near_duplicates
from tallylight.llm.queries import RANK_FILE, TOXICITY_THRESHOLD, learn_toxicity
from tallylight.llm.toxicity import drop_toxic
from tallylight.llm.vocabulary import load_vocabulary, tokenizer_file
from tallylight.llm.workers import release_memory
from tallylight.sources.files import fingerprint
from tallylight.sources.scratch import release, scratch_scope
from tallylight.sources.store import Replace, TableStore

INPUTS = ("documents", "labels", "benchmark")


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a toxicity model on `docs` and their labels, and drop flagged documents. Null and empty texts are kept."""
    return drop_toxic(
        docs,
        learn_toxicity(docs, read_table(spark, data_dir, "labels")),
        TOXICITY_THRESHOLD,
    )


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate by text, including null and empty texts, keeping the largest `doc_id`. Null ids are dropped."""
    return drop_exact_duplicates(docs)


def without_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest `doc_id` per near-duplicate cluster. Texts without words are kept; null ids are dropped."""
    return drop_near_duplicates(docs)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item or have a null `doc_id`. Texts without words are kept."""
    return drop_leaks(docs, read_table(spark, data_dir, "benchmark"))


def as_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each row as (doc_id, token_ids), verified by round-trip decoding. Null and empty texts have no tokens."""
    return bpe.encode(
        docs, load_vocabulary(tokenizer_file(RANK_FILE)), verify=True
    ).select("doc_id", "token_ids")


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("jaccard_join", without_near_copies),
    ("decontamination", without_benchmark_leaks),
    ("bpe_encoding", as_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in `data_dir`.

    Each stage's output is materialized as Parquet for the next stage, and earlier intermediate data is then deleted.
    """
    docs = read_table(spark, data_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        previous_docs = docs
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, data_dir))
        release_memory()
        if stage_index:
            release(previous_docs)
    return docs


def resume(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Run the stages that have no output in the store at `out_dir`, committing each output under its stage name.

    An interrupted run loses at most one stage, even if the whole application fails. Outputs are recomputed
    when the set of input files changes. Overwriting a file under the same name is not detected.
    """
    store = TableStore(spark, out_dir)
    inputs = {name: read_table(spark, data_dir, name) for name in INPUTS}
    docs = inputs["documents"]
    input_fingerprint = fingerprint(*inputs.values())
    for name, stage in STAGES:
        if store.properties.get(name) != input_fingerprint:
            with scratch_scope(spark):
                store.commit(
                    {name: Replace(stage(spark, docs, data_dir))},
                    {name: input_fingerprint},
                )
            release_memory()
        docs = store.read(name)
    return docs


if __name__ == "__main__":
    main(jobs={"run": run, "resume": resume}, program="corpus_pipeline")
