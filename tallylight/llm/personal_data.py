"""Information-theoretic sanitisation of PII (based on Sánchez and Batet, 2016), without Python on executors.

Redacting an address is not enough if the name next to it remains. Every detected identifier is a protected
entity with information content IC = -log P(entity). A term's pointwise mutual information with an entity is
PMI = log P(entity | term) - log P(entity), estimated from their co-occurrence in the corpus. A term whose PMI
reaches a given fraction of any entity's IC discloses that entity, wherever it occurs. It is replaced with a
generalised form if that is safe by the same measure, and removed otherwise.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylight.functions.frames import join_aggregate
from tallylight.functions.sieve import BloomFilter
from tallylight.llm.corpus import select_valid_docs, store, join_documents
from tallylight.llm.identifiers import PATTERNS, TERM, find_identifiers, locate_matches

IDENTIFIER_KINDS = tuple(PATTERNS)
KINDS = (*IDENTIFIER_KINDS, "generalised", "removed")

Generaliser = Callable[[Column], Column]


def first_letters(term: Column) -> Column:
    """Generalise a term by masking all but its first half, keeping at most three characters, e.g. `smi*`."""
    return F.concat(
        F.left(term, F.least(F.shiftright(F.length(term), 1), F.lit(3))), F.lit("*")
    )


def _explode_terms(text_col: str) -> Column:
    return F.explode(
        F.array_distinct(F.regexp_extract_all(F.lower(text_col), F.lit(TERM), 0))
    ).alias("term")


def term_disclosure(
    texts: DataFrame, mentions: DataFrame, generalise: Generaliser
) -> DataFrame:
    """Return (term, general, disclosure): the maximum PMI / IC over all entities for each term or generalised form.

    Every term-entity pair is included, even if it co-occurs in only one document. A generalised form is given the
    frequency of the most frequent term it covers, which can only overestimate its disclosure.
    """
    term = F.col("term")
    term_forms = F.posexplode(F.array(term, generalise(term))).alias("general", "term")
    entity = F.xxhash64("kind", F.lower("value")).alias("entity")

    term_counts = texts.select(_explode_terms("text")).groupBy("term").count()
    form_counts = (
        term_counts.select(term_forms, "count")
        .groupBy("general", "term")
        .agg(F.max("count").alias("n_term"))
    )
    entity_counts = mentions.groupBy(entity).agg(
        F.count_distinct("doc_id").alias("n_entity")
    )
    pair_counts = (
        mentions.select("doc_id", entity, _explode_terms("context"))
        .select("doc_id", "entity", term_forms)
        .groupBy("entity", "general", "term")
        .agg(F.count_distinct("doc_id").alias("n_both"))
    )

    information_content = -F.log(F.col("n_entity") / (texts.count() + 1))
    pmi = F.log(F.col("n_both") / F.greatest("n_term", "n_both")) + information_content
    pairs = join_aggregate(
        join_aggregate(pair_counts, entity_counts, "entity"),
        form_counts,
        ["general", "term"],
    )
    return pairs.groupBy("term", (F.col("general") == 1).alias("general")).agg(
        F.max(pmi / information_content).alias("disclosure")
    )


def _choose_replacements(
    disclosing_terms: DataFrame, generalise: Generaliser
) -> DataFrame:
    """Return (term, kind, replacement) for each disclosing term."""
    terms = disclosing_terms.filter(~F.col("general")).select(
        "term", generalise(F.col("term")).alias("form")
    )
    unsafe_forms = disclosing_terms.filter("general").select(
        F.col("term").alias("form"), "general"
    )
    is_safe = F.col("general").isNull() & F.col("form").isNotNull()
    return terms.join(unsafe_forms, "form", "left").select(
        "term",
        F.when(is_safe, "generalised").otherwise("removed").alias("kind"),
        F.when(is_safe, F.col("form")).otherwise("").alias("replacement"),
    )


def _max_previous_end() -> Column:
    """Return the maximum end offset of the preceding spans in the document, or 0 if there are none."""
    window = Window.partitionBy("doc_id").orderBy("start", F.desc("end"), "kind")
    return F.coalesce(
        F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )


def find_personal_data(
    docs: DataFrame,
    max_disclosure: float = 0.95,
    context_words: int = 8,
    generalise: Generaliser = first_letters,
) -> DataFrame:
    """Return (doc_id, kind, start, end, replacement) for each identifier and disclosing term, with code point offsets.

    A term co-occurs with an entity when it is within `context_words` of it. Frequencies are counted over the full
    text of all documents, with map-side aggregation before the shuffle. `generalise` may look up a term in a
    taxonomy, and can return null to have it removed. A term scoring exactly `max_disclosure` counts as disclosing.

    Null or empty texts have no spans. Long texts are not truncated. Duplicate rows produce their spans once,
    but each counts towards term frequencies. Rows with a null `doc_id` are dropped, other columns are
    ignored, and empty input returns an empty result.
    """
    texts = select_valid_docs(docs)
    mentions = store(find_identifiers(texts, context_words))
    scores = term_disclosure(texts, mentions, generalise)
    disclosing_terms = store(scores.filter(F.col("disclosure") >= max_disclosure))
    replacements = _choose_replacements(disclosing_terms, generalise)
    bloom_filter = BloomFilter(disclosing_terms.select("term"))

    matches = bloom_filter.hits(texts.select("doc_id", _explode_terms("text"))).join(
        disclosing_terms, "term", "left_semi"
    )
    words = locate_matches(
        join_documents(store(matches.select("doc_id").distinct()), texts),
        {"word": TERM},
    )
    terms = bloom_filter.hits(
        words.select("doc_id", "start", "end", F.lower("value").alias("term"))
    ).join(replacements, "term")

    columns = ["doc_id", "kind", "start", "end", "replacement"]
    identifiers = mentions.withColumn("replacement", F.format_string("<%s>", "kind"))
    spans = (
        identifiers.select(columns)
        .union(terms.select(columns))
        .withColumn("covered", _max_previous_end())
    )
    return spans.filter(
        F.col("kind").isin(*IDENTIFIER_KINDS) | (F.col("end") > F.col("covered"))
    ).select(columns)


def sanitise(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return (doc_id, text) for every document, with its spans replaced.

    Overlapping spans are merged and use the first span's replacement. Null texts become empty strings, duplicate rows
    are preserved, and empty input returns an empty result. Rows with a null `doc_id` and all other columns are dropped.
    """
    edit = F.struct("start", "covered", "end", "replacement")
    edits = spans.withColumn("covered", _max_previous_end()).groupBy("doc_id")
    edits = store(
        edits.agg(
            F.array_sort(F.collect_list(edit)).alias("edits"),
            F.max("end").alias("last"),
        )
    )

    def render_segment(span: Column) -> Column:
        preceding_text = F.col("text").substr(
            span["covered"] + 1, span["start"] - span["covered"]
        )
        return F.when(
            span["start"] >= span["covered"],
            F.concat(preceding_text, span["replacement"]),
        )

    redacted_text = F.concat(
        F.array_join(F.transform("edits", render_segment), ""),
        F.substr("text", F.col("last") + 1),
    )
    texts = select_valid_docs(docs)
    bloom_filter = BloomFilter(edits.select("doc_id"))
    redacted_docs = (
        bloom_filter.hits(texts)
        .join(edits, "doc_id", "left")
        .select("doc_id", F.coalesce(redacted_text, "text"))
    )
    return bloom_filter.misses(texts).union(redacted_docs)
