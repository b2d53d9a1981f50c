"""Detect e-mail addresses, IP addresses, card numbers and phone numbers using only built-in DataFrame functions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Regex for each kind of identifier. The lookbehinds and possessive quantifiers do not change what matches, but they
# keep matching linear-time and the stack shallow on very long runs of characters.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_TERM_CHARS = r"\p{L}\p{M}\p{N}"
TERM = f"[{_TERM_CHARS}]+"


def _first_words(text: Column, words: int) -> Column:
    """Return the first `words` words of `text`, including any separators around them."""
    return F.regexp_extract(
        text, rf"\A(?:[^{_TERM_CHARS}]*+{TERM}+){{0,{words}}}+[^{_TERM_CHARS}]*+", 0
    )


def _last_words(text: Column, words: int) -> Column:
    return F.reverse(_first_words(F.reverse(text), words))


def _split_at_matches(
    texts: DataFrame, patterns: Mapping[str, str], context_words: int
) -> DataFrame:
    """Return (doc_id, kind, pos, gap, value, start, end) per match, plus a null-`value` row for the trailing text.

    `gap` is the text since the previous match, truncated to its first and last `context_words` words.
    """

    def extract_segments(kind: str, pattern: str) -> Column:
        return F.zip_with(
            F.split("text", pattern),
            F.regexp_extract_all("text", F.lit(pattern), 0),
            lambda gap, value: F.struct(
                F.lit(kind).alias("kind"), value.alias("value"), gap.alias("gap")
            ),
        )

    segment_array = F.concat(
        *[extract_segments(kind, pattern) for kind, pattern in patterns.items()]
    )
    segments = texts.select("doc_id", F.posexplode(segment_array)).select(
        "doc_id", "pos", "col.*"
    )
    head, tail = (
        take_words(F.col("gap"), context_words)
        for take_words in (_first_words, _last_words)
    )
    segments = segments.withColumns(
        {"gap_length": F.length("gap"), "ends": F.concat_ws(" ", head, tail)}
    )
    truncated_gap = F.when(
        F.length("ends") > F.col("gap_length"), F.col("gap")
    ).otherwise(F.col("ends"))
    segments = segments.withColumn(
        "gap", truncated_gap if context_words else F.lit("")
    ).drop("ends")

    end = F.sum(F.col("gap_length") + F.length("value")).over(
        _match_order_window().rowsBetween(Window.unboundedPreceding, 0)
    )
    segments = segments.repartition("doc_id").dropDuplicates(["doc_id", "kind", "pos"])
    return segments.withColumns({"start": end - F.length("value"), "end": end}).drop(
        "gap_length"
    )


def _match_order_window() -> WindowSpec:
    return Window.partitionBy("doc_id", "kind").orderBy("pos")


def locate_matches(texts: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Return (doc_id, kind, value, start, end) for the leftmost non-overlapping matches of each pattern.

    Offsets are zero-based and in code points. They are cumulative sums of the match and gap lengths, so
    runtime is linear in the text length regardless of the number of matches.
    """
    return (
        _split_at_matches(texts, patterns, 0)
        .filter(F.col("value").isNotNull())
        .drop("pos", "gap")
    )


def _keep_valid_matches(segments: DataFrame, is_valid: Column) -> DataFrame:
    """Keep matches that satisfy `is_valid` and the trailing text. Merge invalid matches into the surrounding gap."""
    segments = segments.withColumn("kept", F.col("value").isNull() | is_valid)
    n_kept_before = F.count_if("kept").over(
        _match_order_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_part = F.struct(
        "pos",
        F.when(F.col("kept"), F.col("gap"))
        .otherwise(F.concat("gap", "value"))
        .alias("text"),
    )
    return (
        segments.withColumn("kept_before", n_kept_before)
        .groupBy("doc_id", "kind", "kept_before")
        .agg(
            F.array_join(F.sort_array(F.collect_list(gap_part))["text"], "").alias(
                "gap"
            ),
            *[
                F.max(F.when(F.col("kept"), F.col(name))).alias(name)
                for name in ("value", "start", "end")
            ],
        )
        .withColumnRenamed("kept_before", "pos")
    )


def _context(words: int) -> Column:
    """Return up to `words` words on each side of a match, extending into neighbouring segments as needed.

    Every match contains a word, so at most `words` neighbours are needed per side. This keeps long address lists linear.
    """

    def concat_segments(frame_start: int, frame_end: int) -> Column:
        segment_texts = F.collect_list(F.concat_ws("", "gap", "value")).over(
            _match_order_window().rowsBetween(frame_start, frame_end)
        )
        return F.array_join(segment_texts, "") if words else F.lit("")

    left_context = F.concat(concat_segments(-words, -1), "gap")
    right_context = F.concat_ws(
        "",
        concat_segments(1, words),
        F.lead("gap", words + 1).over(_match_order_window()),
    )
    return F.concat_ws(
        " ", _last_words(left_context, words), _first_words(right_context, words)
    ).alias("context")


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        scaled = (F.ascii(digit) - ord("0")) * (index % 2 + 1)
        return F.when(scaled > 9, scaled - 9).otherwise(scaled)

    return (
        F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), weight_digit),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        % 10
        == 0
    )


def find_identifiers(texts: DataFrame, context_words: int) -> DataFrame:
    """Find matches of `PATTERNS` in (doc_id, text), dropping those that fail range, length or checksum validation.

    Returns the same columns as `locate_matches`, plus a `context` of `context_words` words on each side of the match.
    A word is a run of letters, marks and digits.
    """
    kind = F.col("kind")
    digits = F.regexp_replace("value", "[^0-9]", "")
    is_valid = (
        F.when(
            kind == "ip",
            F.forall(
                F.split("value", r"\."), lambda octet: octet.try_cast("int") <= 255
            ),
        )
        .when(kind == "card", F.length(digits).between(16, 19) & _passes_luhn(digits))
        .when(kind == "phone", F.length(digits).between(8, 15))
        .otherwise(True)
    )
    segments = _keep_valid_matches(
        _split_at_matches(
            texts.filter(F.col("text").rlike("[0-9@]")), PATTERNS, context_words
        ),
        is_valid,
    )
    matches = segments.select(
        "doc_id", "kind", "value", "start", "end", _context(context_words)
    )
    return matches.filter(F.col("value").isNotNull())
