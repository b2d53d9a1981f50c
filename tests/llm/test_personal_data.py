"""All names, addresses and numbers in these tests are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallylight.llm import queries
from tallylight.llm.corpus import select_valid_docs
from tallylight.llm.identifiers import find_identifiers
from tallylight.llm.personal_data import (
    IDENTIFIER_KINDS,
    find_personal_data,
    first_letters,
    sanitise,
    term_disclosure,
)
from tests.llm.support import corpus, random_text, read_texts
from tests.support.compare import assert_rows, collect_as_dict


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_digits = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    ]
    return 16 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}

PERSONAL_DATA_ROWS = [
    (1, "Write to Quillfeather at qf@example.org about the harpsichord"),
    (2, "the harpsichord of QUILLFEATHER, qf@example.org"),
    (3, "about the harvest"),
    *[
        (doc_id, f"Write to the office of the harbour at {random_text(doc_id, 5)}")
        for doc_id in range(4, 60)
    ],
]


def extract_terms(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text)


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    rules = REFERENCE_RULES.items()
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def test_identifiers_match_reference_patterns(spark):
    rng = random.Random(1)
    fragments = [
        *"_@.- +😀(",
        "a@b.c",
        "1.2.",
        "255",
        "256",
        "0007",
        "4111 1111 1111 1111",
        "+1 55",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(14))))
        for doc_id in range(4_000)
    ]
    expected = [
        (doc_id, *span) for doc_id, text in rows for span in reference_spans(text)
    ]
    assert {span[1] for span in expected} == set(IDENTIFIER_KINDS)
    assert_rows(
        find_identifiers(select_valid_docs(corpus(spark, rows)), 2).select(
            "doc_id", "kind", "start", "end"
        ),
        expected,
    )


@pytest.mark.parametrize("words", [0, 2, 8])
def test_context_includes_adjacent_and_rejected_matches(spark, words):
    rng = random.Random(words)
    fragments = [
        "42,",
        "a@b.c",
        "(1.2.3.4)",
        "1.2.3.256",
        "4111 1111 1111 1111;",
        "+1 555 010 0199,",
        "10/" * 12,
        "😀  ",
    ]
    fragments += [random_text(length, length) for length in (1, 3, 8, 9, 20)]
    rows = [
        (doc_id, rng.choice(" \n\t,").join(rng.choices(fragments, k=rng.randrange(14))))
        for doc_id in range(500)
    ]

    def reference_context(text: str, start: int, end: int) -> list[str]:
        return (
            extract_terms(text[:start])[::-1][:words][::-1]
            + extract_terms(text[end:])[:words]
        )

    expected = [
        (doc_id, *span, reference_context(text, *span[1:]))
        for doc_id, text in rows
        for span in reference_spans(text)
    ]
    actual = (
        find_identifiers(select_valid_docs(corpus(spark, rows)), words)
        .drop("value")
        .collect()
    )
    assert_rows([(*row[:-1], extract_terms(row.context)) for row in actual], expected)


def test_context_splits_comma_separated_emails_into_terms(spark):
    emails = [f"user{i}@example.org" for i in range(2_000)]
    identifiers = find_identifiers(
        select_valid_docs(corpus(spark, [(1, ",".join(emails))])), 9
    )
    contexts = collect_as_dict(identifiers, "value", "context")
    assert extract_terms(contexts[emails[100]]) == extract_terms(
        " ".join(emails[97:100] + emails[101:104])
    )


def test_newlines_and_tabs_delimit_words_like_spaces(spark):
    rows = [
        (i, sep.join([*(f"w{i}x{n}" for n in range(500)), f"a{i}@b.c"]))
        for i, sep in enumerate(" \n\t")
    ]
    assert_rows(
        find_personal_data(corpus(spark, rows)).groupBy("doc_id").count(),
        [(0, 9), (1, 9), (2, 9)],
    )


def test_term_spans_match_reference_and_disclosure_threshold_is_inclusive(
    spark, sample_dir
):
    texts = {
        doc_id: text
        for doc_id, text in read_texts(sample_dir).items()
        if len(text) < 2_000
    }
    doc_frequency = Counter(
        term for text in texts.values() for term in set(extract_terms(text.lower()))
    )
    cooccurrences = defaultdict(set)
    for doc_id, text in texts.items():
        for kind, start, end in reference_spans(text):
            for term in (
                extract_terms(text[:start].lower())[-8:]
                + extract_terms(text[end:].lower())[:8]
            ):
                cooccurrences[(kind, text[start:end].lower()), term].add(doc_id)
    # A term fully discloses an entity if it never occurs without that entity.
    disclosing_terms = {
        term
        for (_, term), doc_ids in cooccurrences.items()
        if len(doc_ids) >= doc_frequency[term]
    }
    expected = [
        (doc_id, *word.span())
        for doc_id, text in texts.items()
        for word in re.finditer(r"[^\W_]+", text)
        if word[0].lower() in disclosing_terms
        and not any(
            a <= word.start() and word.end() <= b for _, a, b in reference_spans(text)
        )
    ]

    spans = find_personal_data(corpus(spark, texts.items()), max_disclosure=1.0)
    assert expected
    assert_rows(
        spans.filter(~F.col("kind").isin(*IDENTIFIER_KINDS)).select(
            "doc_id", "start", "end"
        ),
        expected,
    )


def test_detects_name_separated_from_card_by_a_number(spark):
    docs = corpus(
        spark,
        [
            (1, "Quillfeather, 42, card 4111 1111 1111 1111"),
            (2, "card 42"),
            *PERSONAL_DATA_ROWS[2:],
        ],
    )
    assert_rows(
        find_personal_data(docs).drop("replacement"),
        [(1, "removed", 0, 12), (1, "card", 23, 42)],
    )


def test_disclosure_is_mutual_information_over_information_content(spark):
    texts = select_valid_docs(corpus(spark, PERSONAL_DATA_ROWS))
    disclosure = collect_as_dict(
        term_disclosure(texts, find_identifiers(texts, 8), first_letters),
        "term",
        "disclosure",
    )
    assert disclosure["quillfeather"] == disclosure["qui*"] == 1
    assert disclosure["the"] == pytest.approx(
        math.log(2 / 59 * 60 / 2) / math.log(60 / 2)
    )
    assert disclosure["about"] == pytest.approx(
        math.log(1 / 2 * 60 / 2) / math.log(60 / 2)
    )
    assert "harvest" not in disclosure


def test_redacts_name_near_single_occurrence_email(spark):
    rows = [(1, "Write to Quillfeather at qf@example.org"), *PERSONAL_DATA_ROWS[2:]]
    docs = corpus(spark, rows)
    expected = {**dict(rows), 1: "Write to  at <email>"}
    assert (
        collect_as_dict(sanitise(docs, find_personal_data(docs)), "doc_id", "text")
        == expected
    )


def test_disclosing_terms_are_generalised_when_safe_and_removed_otherwise(spark):
    docs = corpus(spark, PERSONAL_DATA_ROWS)
    expected = {
        **dict(PERSONAL_DATA_ROWS),
        1: "Write to  at <email> about the har*",
        2: "the har* of , <email>",
    }
    assert (
        collect_as_dict(sanitise(docs, find_personal_data(docs)), "doc_id", "text")
        == expected
    )


def test_redacts_disclosing_terms_corpus_wide_and_supports_custom_taxonomy(spark):
    docs = corpus(spark, [*PERSONAL_DATA_ROWS, (60, "Ask Quillfeather.")])
    spans = find_personal_data(
        docs,
        0.8,
        generalise=lambda term: F.when(term.isin("harpsichord", "office"), "thing"),
    )
    sanitised = collect_as_dict(sanitise(docs, spans), "doc_id", "text")
    assert (sanitised[2], sanitised[60]) == ("the thing of , <email>", "Ask .")


@pytest.mark.parametrize(("max_disclosure", "recall"), [(0.95, 0.75), (0.85, 1.0)])
def test_precision_and_recall_on_injected_names(
    spark, record_property, max_disclosure, recall
):
    rng = random.Random(0)
    vocabulary = list(dict.fromkeys(random_text(0, 3_000).split()))
    frequencies = [1 / rank for rank in range(1, len(vocabulary) + 1)]

    def pad_with_filler(words: str) -> str:
        filler = rng.choices(vocabulary, frequencies, k=100)
        return " ".join([*filler[:50], words, *filler[50:]])

    names = [f"Person{i}" for i in range(40)]
    names_with_emails = [
        f"{name} box{i}@example.org"
        for i, name in enumerate(names)
        for _ in range(1 + i % 3)
    ]
    # A quarter of the names also occur once without their email address, which lowers their disclosure score.
    texts = dict(
        enumerate(map(pad_with_filler, [*names_with_emails, *names[:10], *[""] * 500]))
    )

    spans = find_personal_data(corpus(spark, texts.items()), max_disclosure).collect()
    redacted_terms = [
        texts[span.doc_id][span.start : span.end]
        for span in spans
        if span.kind not in IDENTIFIER_KINDS
    ]
    precision = sum(word in names for word in redacted_terms) / len(redacted_terms)
    record_property("precision", precision)

    assert (
        len(set(names).intersection(redacted_terms)) / len(names) == recall
        and precision >= 0.8
    )


def test_edge_case_rows(spark):
    long_text = f"{'a' * 200_000} {'1 ' * 50_000}, x@y{'.z' * 50_000}"
    rows = [
        (1, None),
        (2, ""),
        *[(3, "é 10.0.0.1@example.org!")] * 2,
        (4, long_text),
        (None, "a@b.c"),
    ]
    docs = corpus(spark, rows)
    spans = find_personal_data(docs)
    expected_spans = [
        (3, "email", 2, 22),
        (3, "ip", 2, 10),
        (4, "email", long_text.index("x"), len(long_text)),
    ]
    assert_rows(spans.drop("replacement"), expected_spans)
    expected_docs = [
        (1, ""),
        (2, ""),
        (3, "é <email>!"),
        (3, "é <email>!"),
        (4, long_text[: long_text.index("x")] + "<email>"),
    ]
    assert_rows(sanitise(docs, spans), expected_docs)


def test_sample_report_lists_identifiers_before_terms(spark, sample_dir):
    texts = read_texts(sample_dir)
    report = queries.personal_data(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in report) == sorted(texts)
    for row in report:
        spans = reference_spans(texts[row.doc_id])
        serialised = ",".join(":".join(map(str, span)) for span in spans)
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        ]
        assert row.base_sha256 == hashlib.sha256(
            serialised.encode()
        ).hexdigest() and row.spans.startswith(serialised)


def test_empty_table(spark):
    docs = corpus(spark, [])
    assert sanitise(docs, find_personal_data(docs)).collect() == []
