"""Detect licences that are named or quoted in texts using only built-in DataFrame functions.

Texts are normalised to words, so case, punctuation, line wrapping and comment markers are ignored. A keyword
prefilter runs a signature's pattern only if the text contains one of its keywords; most texts run no patterns.
Overlapping detections are then resolved by priority and containment. Text is never shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylight.functions.columns import is_true
from tallylight.llm.corpus import select_valid_docs
from tallylight.llm.signatures import Signature, load_signatures

# Every non-alphanumeric ASCII character is a word separator.
_WORD_SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_RULES_SCHEMA = (
    "array<struct<rule: int, label: string, kind: string, priority: int, confidence: double,"
    " keywords: array<string>, pattern: string>>"
)


def _rules_literal(signatures: Sequence[Signature]) -> Column:
    """Encode the signatures as a single literal, which keeps the generated code small however many there are."""
    rules = [
        {
            **vars(signature),
            "rule": index,
            "pattern": f"(?i) (?:{signature.pattern})(?= )",
        }
        for index, signature in enumerate(signatures)
    ]
    return F.from_json(F.lit(json.dumps(rules)), _RULES_SCHEMA)


def _count_spaces(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))


def _segment_word_counts(rule: Column) -> Column:
    """Split the text into alternating non-matching and matching segments for `rule` and count the words in each."""
    delimited = F.regexp_replace("words", rule["pattern"], F.lit("\n$0\n"))
    return F.transform(F.split(delimited, "\n"), _count_spaces)


def _match_rules(docs: DataFrame, signatures: Sequence[Signature]) -> DataFrame:
    """Return (doc_id, n_words, match) for each rule matching a document, or one row with a null match if none does."""
    keywords = sorted(
        {keyword for signature in signatures for keyword in signature.keywords}
    )
    # Each word is preceded by exactly one space, so words can be counted by counting spaces.
    words = F.regexp_replace(
        F.concat(F.lit(" "), "text", F.lit(" ")), _WORD_SEPARATOR, " "
    )
    n_words = _count_spaces(F.col("words")) - 1
    found_keywords = F.array_intersect(
        F.split(F.lower("words"), " "), F.split(F.lit(" ".join(keywords)), " ")
    )
    candidate_rules = F.filter(
        _rules_literal(signatures),
        lambda rule: F.arrays_overlap(rule["keywords"], "present"),
    )
    evaluated_rules = F.transform(
        candidate_rules,
        lambda rule: rule.withField("stretches", _segment_word_counts(rule)),
    )
    matched_rules = F.filter(
        evaluated_rules, lambda rule: F.size(rule["stretches"]) > 1
    )
    # Explode single-element arrays so each step is evaluated once; the optimiser would otherwise inline it at every use.
    return (
        select_valid_docs(docs)
        .select("doc_id", F.explode(F.array(words)).alias("words"))
        .select(
            "*",
            F.inline(
                F.array(
                    F.struct(n_words.alias("n_words"), found_keywords.alias("present"))
                )
            ),
        )
        .select(
            "doc_id",
            "n_words",
            F.explode_outer(F.when(F.size("present") > 0, matched_rules)).alias(
                "match"
            ),
        )
        .withColumn("match", F.col("match").dropFields("keywords", "pattern"))
        .distinct()
    )


def _explode_match_spans(matches: DataFrame) -> DataFrame:
    """Return one row per match occurrence, with word offsets [`start`, `end`). Rows without a match are kept."""
    segment_window = Window.partitionBy("doc_id", "rule").orderBy("stretch")
    return (
        matches.repartition("doc_id")
        .select("doc_id", "n_words", "match.*")
        .select("*", F.posexplode_outer("stretches").alias("stretch", "length"))
        .drop("stretches")
        .withColumn("end", F.sum("length").over(segment_window))
        .filter(F.isnull("stretch") | (F.col("stretch") % 2 == 1))
        .withColumn("start", F.col("end") - F.col("length"))
    )


def _is_suppressed(priorities: Sequence[int]) -> Column:
    """Return whether a detection overlaps a higher-priority one or is contained in an earlier one of equal priority.

    Detections are sorted by start, longest first, so a running max of ends and min of starts avoids a self-join.
    """
    sort_keys = [F.col("start"), -F.col("end"), F.col("rule")]
    preceding, following = (
        Window.partitionBy("doc_id")
        .orderBy(*keys)
        .rowsBetween(Window.unboundedPreceding, -1)
        for keys in (sort_keys, [key.desc() for key in sort_keys])
    )

    def aggregate_bound(
        priority_filter: Callable[[int], Column],
        agg_func: Callable[[Column], Column],
        bound_col: str,
        window,
    ) -> Column:
        by_priority = [
            F.when(
                F.col("priority") == level,
                agg_func(F.when(priority_filter(level), F.col(bound_col))).over(window),
            )
            for level in priorities
        ]
        return F.coalesce(*by_priority, F.lit(None).cast("long"))

    priority = F.col("priority")
    overlaps_higher = aggregate_bound(priority.__gt__, F.max, "end", preceding) > F.col(
        "start"
    )
    overlaps_higher |= aggregate_bound(
        priority.__gt__, F.min, "start", following
    ) < F.col("end")
    return is_true(
        overlaps_higher
        | (aggregate_bound(priority.__eq__, F.max, "end", preceding) >= F.col("end"))
    )


def scan_licences(
    docs: DataFrame, signatures: Sequence[Signature] | None = None
) -> DataFrame:
    """Return (doc_id, n_words, detections, labels, score) for each document, using the given or built-in signatures.

    `detections` lists every match in text order as (start, end, rule, label, kind, confidence, suppressed). Word
    offsets are zero-based, `end` is exclusive, and `rule` is the signature's index. A match is suppressed if it overlaps
    one of higher priority or is contained in one of equal priority; for identical spans, the earlier rule is kept.
    `labels` holds the sorted labels of the unsuppressed matches, and `score` is their highest confidence.

    Texts with no detections, including null and empty ones, get empty lists and a score of 0. Rows that share a `doc_id`
    are treated as duplicates and produce one row. Rows with a null `doc_id` are dropped. Other columns are not read.
    """
    signatures = load_signatures() if signatures is None else signatures
    priorities = sorted({signature.priority for signature in signatures})
    spans = _explode_match_spans(_match_rules(docs, signatures)).withColumn(
        "suppressed", _is_suppressed(priorities)
    )

    detection = F.struct(
        "start", "end", "rule", "label", "kind", "confidence", "suppressed"
    )
    is_accepted = ~F.col("suppressed") & F.isnotnull("label")
    return spans.groupBy("doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.sort_array(F.collect_list(F.when(F.isnotnull("rule"), detection))).alias(
            "detections"
        ),
        F.sort_array(F.collect_set(F.when(is_accepted, F.col("label")))).alias(
            "labels"
        ),
        F.max(F.when(is_accepted, F.col("confidence")).otherwise(0.0)).alias("score"),
    )
