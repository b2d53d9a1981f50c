"""The licence scan matches a reference that tries every rule and compares all detections. Notices are synthetic."""

from __future__ import annotations

import random
import re
from re import _constants as syntax
from re import _parser as patterns

import pytest

from tallylight.llm import queries
from tallylight.llm.licences import scan_licences
from tallylight.llm.signatures import Signature, load_signatures, parse_signatures
from tests.llm.support import assert_matches_sql, corpus, get_executed_plan, random_text
from tests.support.compare import assert_rows, collect_as_dict

SIGNATURES = load_signatures()

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0": ["apache-2.0"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "GNU Lesser General Public License, version 3": ["lgpl-3.0"],
    "the GNU Affero General Public License v3 or later": ["agpl-3.0-or-later"],
    "# GNU General Public License as published by\n# the Free Software Foundation; either version 2 of the\n"
    "# License, or (at your option) any later version.": ["gpl-2.0-or-later"],
    "Photo: CC BY-NC-SA 4.0. Text: CC-BY 4.0": ["cc-by-4.0", "cc-by-nc-sa-4.0"],
    "see https://creativecommons.org/licenses/by-nc-nd/4.0/": ["cc-by-nc-nd"],
    "Creative Commons Attribution-ShareAlike 3.0": ["cc-by-sa-3.0"],
    "Creative Commons Namensnennung - Nicht kommerziell": ["cc-by-nc"],
    "(c) Somebody. Tous droits réservés.": ["all-rights-reserved"],
    "This tool is not licensed under the MIT license. It uses the 3-clause BSD license.": [
        "bsd-3-clause"
    ],
    "Send it to me, with a cc by e-mail.": [],
    "Ein Haus mit Garten, summit licenses and apaches": [],
}


def example(parsed, rng: random.Random) -> str:
    """Generate a random string that matches a parsed regex."""
    parts = []
    for opcode, value in parsed:
        if opcode is syntax.LITERAL:
            parts.append(chr(value))
        elif opcode is syntax.NOT_LITERAL:
            parts.append("z")
        elif opcode is syntax.IN:
            parts.append(example([rng.choice(value)], rng))
        elif opcode is syntax.BRANCH:
            parts.append(example(rng.choice(value[1]), rng))
        elif opcode is syntax.MAX_REPEAT:
            parts += [
                example(value[2], rng)
                for _ in range(rng.randint(value[0], min(value[1], 3)))
            ]
        else:
            assert opcode is syntax.ASSERT_NOT
    return "".join(parts)


def generate_examples(signature: Signature, count: int) -> list[str]:
    parsed = patterns.parse(signature.pattern)
    rng = random.Random(signature.pattern)
    return [example(parsed, rng) for _ in range(count)]


def reference_licence_scan(text: str | None, signatures=SIGNATURES) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    normalised = " " + " ".join(words) + " "
    hits = sorted(
        (
            normalised.count(" ", 0, match.start()),
            normalised.count(" ", 0, match.end()),
            rule_index,
            rule,
        )
        for rule_index, rule in enumerate(signatures)
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalised)
    )

    def suppresses(hit, other) -> bool:
        if hit[3].priority != other[3].priority:
            return (
                hit[3].priority > other[3].priority
                and hit[0] < other[1]
                and other[0] < hit[1]
            )
        return (
            hit[2] < other[2]
            if hit[:2] == other[:2]
            else hit[0] <= other[0] and other[1] <= hit[1]
        )

    detections = [
        (
            *hit[:3],
            hit[3].label,
            hit[3].kind,
            hit[3].confidence,
            any(suppresses(other, hit) for other in hits),
        )
        for hit in hits
    ]
    unsuppressed = [hit for hit in detections if hit[3] and not hit[6]]
    return (
        len(words),
        detections,
        sorted({hit[3] for hit in unsuppressed}),
        max([0.0, *[hit[5] for hit in unsuppressed]]),
    )


def test_every_rule_match_contains_a_rule_keyword():
    assert len(SIGNATURES) > 300
    for signature in SIGNATURES:
        for text in generate_examples(signature, 60):
            assert set(text.split(" ")) & set(
                signature.keywords
            ) and "" not in text.split(" "), (signature, text)


def test_assigns_most_specific_labels_to_notices(spark):
    labels = collect_as_dict(
        scan_licences(corpus(spark, enumerate(NOTICES))), "doc_id", "labels"
    )
    assert {text: labels[doc_id] for doc_id, text in enumerate(NOTICES)} == NOTICES


def test_scan_matches_brute_force_reference(spark):
    rng = random.Random(3)
    phrases = [
        text for signature in SIGNATURES for text in generate_examples(signature, 2)
    ]
    texts = [
        f"{random_text(seed, 3)} {phrase} {rng.choice(phrases)}"
        for seed, phrase in enumerate(phrases)
    ]
    texts = [
        re.sub(" ", lambda _: rng.choice([" ", "-", "\n * ", "_", ".\t"]), text)
        for text in texts
    ]
    texts += [text.upper() for text in texts[::9]] + [
        None,
        "",
        "...",
        "cc by" * 3,
        "MİT LICENSE",
        "mit license",
    ]
    rows = list(enumerate(texts))

    actual = scan_licences(
        corpus(spark, [*rows, *rows[:5], (None, "mit license")])
    ).collect()

    assert_rows(
        actual, [(doc_id, *reference_licence_scan(text)) for doc_id, text in rows]
    )
    assert {hit.rule for row in actual for hit in row.detections} == set(
        range(len(SIGNATURES))
    )


def test_priority_overrides_match_length_and_rule_order_breaks_ties(spark):
    rules = [
        Signature("first", ("b",), "a b"),
        Signature("second", ("b",), "a b"),
        Signature("crossing", ("b",), "b c"),
        Signature("long", ("y",), "x y z"),
        Signature("strong", ("y",), "y", priority=1, confidence=0.25),
        Signature("gated", ("absent",), "q"),
    ]
    actual = scan_licences(corpus(spark, enumerate(["a b c", "x y z", "q"])), rules)
    assert_rows(
        actual.select("labels", "score"),
        [(["crossing", "first"], 1.0), (["strong"], 0.25), ([], 0.0)],
    )


def test_scans_long_text_without_truncation(spark):
    text = "CC BY-NC, " * 20_000 + random_text(1, 100_000) + " MIT License"
    (row,) = scan_licences(corpus(spark, [(1, text)])).collect()
    assert (row.n_words, row.labels, row.detections[-1].start) == (
        160_002,
        ["cc-by-nc", "mit"],
        160_000,
    )


def test_empty_tables_and_empty_rule_lists(spark):
    assert scan_licences(corpus(spark, [])).collect() == []
    assert_rows(
        scan_licences(corpus(spark, [(1, "mit license")]), []), [(1, 2, [], [], 0.0)]
    )


@pytest.mark.parametrize(
    "line",
    [
        "mit mit mit license",
        "[name priority=1 confidence=1]\nmit mit <what>",
        "<x> = (",
    ],
)
def test_rejects_malformed_rule_file(line):
    with pytest.raises(ValueError, match="is not a rule"):
        parse_signatures(line)


def test_report_matches_equivalent_sql_and_uses_no_python_udfs(spark, sample_dir):
    report = queries.licences(spark, sample_dir)

    assert not re.search("Python|Pandas|Arrow", get_executed_plan(report))
    assert_matches_sql(
        report.drop("labels", "score"),
        sample_dir,
        queries.equivalent_sql("licence_phrases"),
    )
    labels = {(row.base_labels, row.labels) for row in report.collect()}
    assert {
        ("cc-by", "cc-by,cc-by-nc-4.0"),
        ("gpl", "gpl,gpl-3.0"),
        ("", "all-rights-reserved"),
        ("", ""),
    } <= labels
