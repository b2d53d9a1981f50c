"""Queries that run the corpus operators on a directory of tables, each as a function of `(spark, data_dir)`.

The directory contains `documents.parquet` (doc_id, text, lang), `labels.parquet` (doc_id, toxic), `benchmark.parquet`
(item_id, text) and `embeddings.parquet` (vec_id, embedding). Reports contain digests in place of long values.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylight.llm import bpe
from tallylight.llm.collocations import find_collocations, top_phrases
from tallylight.llm.corpus import (
    held_out,
    select_valid_docs,
    read_table,
    store,
    text_or_empty,
    join_documents,
)
from tallylight.llm.decontamination import find_leaks
from tallylight.llm.exact_copies import find_exact_duplicates
from tallylight.llm.language import identify_language, train_language_model
from tallylight.llm.licences import scan_licences
from tallylight.llm.near_copies import find_near_duplicates
from tallylight.llm.personal_data import IDENTIFIER_KINDS, KINDS, find_personal_data
from tallylight.llm.repeats import find_docs_with_repeats, remove_repeats
from tallylight.llm.secret_scan import PATTERN_KINDS, find_secrets
from tallylight.llm.spans import format_spans, filter_by_kind
from tallylight.llm.token_counts import count_tokens
from tallylight.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from tallylight.llm.vocabulary import load_vocabulary, tokenizer_file
from tallylight.llm.whitening import (
    fit_whitening,
    identity_error,
    is_valid_vector,
    whiten,
)

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
TOXICITY_THRESHOLD = 0.3
# Approximate minimum size of fifty words of prose. This is below the threshold for removing a passage.
PASSAGE_BYTES = 250
# Embeddings are quantised to an integer grid so that equality checks and sums are exact.
GRID_STEPS, GRID_ORIGIN = 64, 1_000_000


def equivalent_sql(query: str) -> str:
    """Return the DuckDB SQL that produces the same rows as the named query from the same tables."""
    return (resources.files(__package__) / "sql" / f"{query}.sql").read_text(
        encoding="utf-8"
    )


def _n_bytes() -> Column:
    return F.octet_length(text_or_empty()).cast("long").alias("n_bytes")


def _span_report(spans_col: str, kinds: tuple[str, ...]) -> list[Column]:
    return [
        *[
            F.size(filter_by_kind(spans_col, kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ],
        F.sha2(format_spans(filter_by_kind(spans_col, *kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans_col).alias("spans"),
    ]


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is in repeated passages of at least 400 bytes, with a digest of the rest.

    `holds_repeat` is 1 if the document has a repeated passage of at least 250 bytes, removed or not, and 0 otherwise.
    """
    docs = read_table(spark, data_dir, "documents")
    n_removed = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    report = remove_repeats(docs).select(
        "doc_id",
        (F.length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
    report = store(report)
    repeat_ids = find_docs_with_repeats(
        docs, PASSAGE_BYTES, known=report.filter(F.col("n_removed") > 0)
    )
    return report.join(
        repeat_ids.withColumn("holds_repeat", F.lit(1)), "doc_id", "left"
    ).fillna(0, "holds_repeat")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: identifier counts by kind, and the spans of identifiers and sensitive terms."""
    docs = read_table(spark, data_dir, "documents")
    span = F.struct(
        F.array_position(F.lit(list(KINDS)), F.col("kind")), "start", "end", "kind"
    )
    matches = (
        find_personal_data(docs)
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(span)).alias("found"))
    )
    all_docs = (
        select_valid_docs(docs)
        .join(matches, "doc_id", "left")
        .withColumn("found", F.coalesce("found", F.array()))
    )
    return all_docs.select("doc_id", *_span_report("found", IDENTIFIER_KINDS))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents outside the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    labelled = identify_language(docs, train_language_model(docs.filter(~held_out())))
    return labelled.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("language.label").alias("lang_pred"),
        "language.score",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity of at least 0.75 over five-word shingles."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents too long for one training sequence."""
    vocabulary = load_vocabulary(tokenizer_file(TOKENIZER_FILE, tokenizer_dir))
    counted = count_tokens(read_table(spark, data_dir, "documents"), vocabulary)
    return counted.select(
        "doc_id",
        _n_bytes(),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contaminated (document, benchmark item) pair, with the match position and similarity."""
    return find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the row retained for that group."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts for each pattern-matched kind, and the spans of all secrets."""
    scanned = find_secrets(read_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", *_span_report("secrets", PATTERN_KINDS))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and of the decoded bytes."""
    vocabulary = load_vocabulary(tokenizer_file(RANK_FILE, tokenizer_dir))
    return bpe.add_round_trip(
        read_table(spark, data_dir, "documents"), vocabulary
    ).select("doc_id", "round_trip.*")


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model on rows outside the holdout set. Negative labels are only used to estimate the prior."""
    train_docs = select_valid_docs(docs).filter(~held_out())
    labels = labels.filter(~held_out())
    is_toxic = F.col("toxic").cast("int") == 1
    (prior,) = labels.agg(F.avg(is_toxic.cast("int"))).first()
    return train_toxicity_model(
        join_documents(labels.filter(is_toxic).select("doc_id"), train_docs),
        train_docs,
        prior or 0.0,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag those at or above the filtering threshold."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(
        docs, learn_toxicity(docs, read_table(spark, data_dir, "labels"))
    ).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def _quantise_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return (vec_id, embedding) quantised to integers, dropping vectors that are non-finite or overflow 64 bits."""
    quantised = F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * GRID_STEPS) + GRID_ORIGIN
    )
    return embeddings.filter(is_valid_vector("embedding", 2**62 / GRID_STEPS)).select(
        "vec_id", quantised.alias("embedding")
    )


def _scaled_squared_distance(vectors: DataFrame, count: int) -> Column:
    """Return the squared distance from the mean of `count` vectors, times `count` squared. Null on 64-bit overflow."""
    sums = (
        vectors.select(F.posexplode("embedding")).groupBy("pos").agg(F.try_sum("col"))
    )
    totals = F.lit([total for _, total in sorted(sums.collect())]).cast("array<long>")
    diffs = F.zip_with(
        "embedding",
        totals,
        lambda x, total: F.try_subtract(F.try_multiply(x, F.lit(count)), total),
    )
    return F.aggregate(
        diffs,
        F.lit(0).cast("long"),
        lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff)),
    )


def whitened_embeddings(
    spark: SparkSession, data_dir: str, components: int = 16
) -> DataFrame:
    """Project each embedding onto the top principal components of the distinct embeddings, scaled to unit variance."""
    vectors = _quantise_embeddings(read_table(spark, data_dir, "embeddings"))
    distinct_vectors = store(vectors.select("embedding").distinct())
    model = fit_whitening(distinct_vectors, components)
    deviation = _scaled_squared_distance(
        distinct_vectors.filter(F.size("embedding") == model.dimensions), model.rows
    )
    per_component = whiten(vectors.withColumn("deviation", deviation), model).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    )
    return per_component.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.rows).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(model.explained.tolist()).cast("array<double>"), "place").alias(
            "explained"
        ),
        F.lit(identity_error(distinct_vectors, model)).alias("identity_error"),
    )


def licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences each document names or quotes, and the positions of the four most common licence names."""
    scanned = scan_licences(read_table(spark, data_dir, "documents"))
    scanned = scanned.withColumn(
        "plain", F.filter("detections", lambda detection: detection["kind"] == "phrase")
    )

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        F.size("plain").cast("long").alias("n_base"),
        F.array_min("plain.start").alias("first_word"),
        F.array_max("plain.start").alias("last_word"),
        format_labels(F.col("plain.label")).alias("base_labels"),
        format_labels(F.concat("plain.label", "labels")).alias("labels"),
        "score",
    )


def collocations(
    spark: SparkSession, data_dir: str, min_count: int = 100, per_language: int = 2_000
) -> DataFrame:
    """Return the top-scoring collocations of two to five words for each language."""
    return top_phrases(
        find_collocations(read_table(spark, data_dir, "documents"), min_count),
        per_language,
    )
