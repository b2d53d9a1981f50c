"""Collocation extraction: find phrases whose words co-occur far more often than expected by chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylight.functions.frames import top_k
from tallylight.llm.corpus import store
from tallylight.llm.phrase_counts import BUCKET_LOAD, count_phrases
from tallylight.sources.scratch import materialize_with_join_hint

# Scores are in thousandths: this is the score of a phrase that occurs exactly as often as expected by chance.
CHANCE_SCORE = 1_000

# Number of salt buckets in the first top-k stage, so that no single task sorts all of a language's phrases.
_HEATS = 256


def _as_decimal(name: str) -> Column:
    return F.col(name).cast("decimal(19, 0)")


def _split_phrases(counts: DataFrame) -> DataFrame:
    """Return every split of a phrase after `k` words into `first` and `rest`, with their counts a (whole), l and r."""
    n_words = F.col("words").cast("int")
    k = F.col("k")
    splits = (
        counts.filter(n_words > 1)
        .select(
            "lang",
            "phrase",
            "words",
            F.col("count").alias("a"),
            F.explode(F.sequence(F.lit(1), n_words - 1)),
        )
        .withColumnRenamed("col", "k")
        .withColumn(
            "first", F.call_function("substring_index", "phrase", F.lit(" "), k)
        )
        .withColumn(
            "rest",
            F.call_function("substring_index", "phrase", F.lit(" "), k - n_words),
        )
    )
    # A subphrase is at least as frequent as the full phrase, so it is always present in `counts`.
    for part_col, count_col in (("first", "l"), ("rest", "r")):
        splits = splits.join(
            counts.select("lang", "phrase", "count").toDF("lang", part_col, count_col),
            ["lang", part_col],
        )
    return splits


def _find_subsumed_phrases(splits: DataFrame, min_percent: int) -> DataFrame:
    """Return (lang, phrase) for subphrases with at least `min_percent` of their occurrences in one longer phrase.

    Only prefixes and suffixes need checking: an interior subphrase is also subsumed by its one-sided extension.
    """
    subphrases = [
        F.when(
            100 * _as_decimal("a") >= min_percent * _as_decimal(count_col),
            F.col(part_col),
        )
        for part_col, count_col in (("first", "l"), ("rest", "r"))
    ]
    return splits.select(
        "lang", F.explode(F.array_compact(F.array(*subphrases))).alias("phrase")
    )


def score_phrases(counts: DataFrame, absorb_percent: int = 100) -> DataFrame:
    """Return (lang, phrase, a, l, r, n, score) for the multi-word phrases in the output of `count_phrases`.

    For a phrase that occurs `a` times in `n` words, the score is the minimum of floor(1000 * a * n / (l * r)) over
    all splits into parts that occur `l` and `r` times. Ties go to the first split. A phrase is dropped
    if a longer one accounts for at least `absorb_percent` of its occurrences.
    """
    splits = store(_split_phrases(counts))
    totals = counts.filter(F.col("words") == 0).select(
        "lang", F.col("count").alias("n")
    )
    score = F.call_function(
        "div",
        CHANCE_SCORE * _as_decimal("a") * _as_decimal("n"),
        _as_decimal("l") * _as_decimal("r"),
    )
    return (
        splits.join(materialize_with_join_hint(totals), "lang")
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("weakest"))
        .join(
            _find_subsumed_phrases(splits, absorb_percent),
            ["lang", "phrase"],
            "left_anti",
        )
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")
    )


def top_phrases(scored: DataFrame, per_language: int) -> DataFrame:
    """Return each language's top phrases with their `rank`, by descending score and count, then phrase byte order."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    salted = scored.withColumn("heat", F.pmod(F.xxhash64("phrase"), F.lit(_HEATS)))
    candidates = top_k(salted, ["lang", "heat"], order, per_language).drop(
        "heat", "place"
    )
    ranked = top_k(candidates, ["lang"], order, per_language)
    return ranked.select(
        "lang", F.col("place").cast("long").alias("rank"), *scored.columns[1:]
    )


def find_collocations(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    absorb_percent: int = 100,
    route_load: int = BUCKET_LOAD,
) -> DataFrame:
    """Score the phrases in `docs` per `lang`. See `count_phrases` for tokenisation and `score_phrases` for the output.

    A null language becomes `und`, null text is treated as empty, and duplicate rows are each counted. Other columns
    are not read. Languages with no frequent phrases produce no rows, so empty input produces empty output.
    """
    return score_phrases(
        count_phrases(docs, min_count, max_words, route_load), absorb_percent
    )
