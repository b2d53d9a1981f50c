r"""Pattern matching for search terms, with n-gram indexing to match many terms in one equi-join.

A term is matched as the SQL `LIKE` pattern `%term%`: `%` matches any sequence of characters, `_` matches one
character, and a backslash escapes the next character, including the trailing `%`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A pattern is indexed by the largest n-gram size that fits within its literal text.
NGRAM_SIZES = (6, 3, 1)


def _extract_all(text: Column, regex: str, group: int = 0) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s){regex}"), group)


def _extract_ngrams(text: Column, size: int) -> Column:
    return _extract_all(text, f"(?=(.{{{size}}})).", 1)


def pattern_regex(term: Column) -> Column:
    """Return the regex for a term with wildcards or escapes, or null for a plain term.

    Each segment between two `%` wildcards becomes an atomic group that matches its first occurrence. Unlike the
    regex generated for `LIKE`, it cannot backtrack, so no search term can stall a task.
    """

    def token_to_regex(token: Column) -> Column:
        return (
            F.when(token == "%", ")(?>.*?")
            .when(token == "_", ".")
            .when(token == "\\", r"%\z")
            .otherwise(
                F.regexp_replace(F.right(token, F.lit(1)), r"\p{Punct}", r"\\$0")
            )
        )

    body = F.array_join(F.transform(_extract_all(term, r"\\.|."), token_to_regex), "")
    return F.when(
        term.rlike(r"[%_\\]"), F.concat(F.lit(r"(?s)\A(?>.*?"), body, F.lit(")"))
    )


def matches_pattern(text: Column, term: Column, regex: Column) -> Column:
    """Return whether `text` matches `%term%`, given the `regex` from `pattern_regex`."""
    return F.when(regex.isNull(), F.contains(text, term)).otherwise(
        F.rlike(text, regex)
    )


def join_on_ngrams(df: DataFrame, text_col: str, ngrams_df: DataFrame) -> DataFrame:
    """Join each row of `df` once to every row of `ngrams_df` whose `gram` may occur in `text_col`.

    Each n-gram must be empty or have a length in `NGRAM_SIZES`.
    """
    max_size = max(NGRAM_SIZES)
    # Pad the text so that every position has a full window, whose prefixes are the shorter n-grams.
    padded_df = df.withColumn("_padded", F.concat(text_col, F.lit(" " * max_size)))
    return (
        padded_df.select(
            "*",
            F.posexplode(_extract_ngrams(F.col("_padded"), max_size)).alias(
                "_offset", "_window"
            ),
        )
        .withColumn("_width", F.explode(F.lit([*NGRAM_SIZES, 0])))
        .filter("_width > 0 OR _offset = 0")
        .withColumn("gram", F.left("_window", "_width"))
        .join(ngrams_df, "gram")
        .filter("instr(_padded, gram) = _offset + 1")
        .select(*df.columns, *ngrams_df.columns)
    )


def text_ngrams(text: Column) -> Column:
    """Return the distinct n-grams of `text` for every indexed size, plus the empty n-gram."""
    return F.array_distinct(
        F.concat(
            F.array(F.lit("")), *[_extract_ngrams(text, size) for size in NGRAM_SIZES]
        )
    )


def pattern_ngrams(term: Column) -> Column:
    """Return n-grams that every text matching `term` must contain, or the empty n-gram if it has no literal text."""
    escaped_literals = _extract_all(F.concat(term, F.lit("%")), r"(?:\\.|[^%_\\])+")
    literals = F.transform(
        escaped_literals, lambda literal: F.regexp_replace(literal, r"(?s)\\(.)", "$1")
    )

    def extract_literal_ngrams(size: int) -> Column:
        ngrams = F.flatten(
            F.transform(literals, lambda literal: _extract_ngrams(literal, size))
        )
        return F.when(
            F.exists(literals, lambda literal: F.length(literal) >= size), ngrams
        )

    return F.array_distinct(
        F.coalesce(
            *[extract_literal_ngrams(size) for size in NGRAM_SIZES], F.array(F.lit(""))
        )
    )
