"""Detect secrets by pattern matching, and by decoding candidates and validating their structure.

Three regexes report assignments, access keys and long hex strings without further validation. Any other
base64 or hex string is reported only if it decodes to a private key or a signed token. A single regex pass
prefilters each batch for texts with candidates, so clean texts are never converted to Python strings.
"""

from __future__ import annotations

import binascii
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallylight.llm.buffers import Texts
from tallylight.llm.key_formats import is_signed_token, detect_key_kind
from tallylight.llm.spans import SPANS_SCHEMA
from tallylight.llm.workers import map_text_in_chunks

PATTERN_KINDS = ("assign", "access", "hex")

_ASSIGNED_NAME = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=]"""
_ASSIGN = re.compile(_ASSIGNED_NAME + r""" *["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_ANY_CANDIDATE = _ASSIGNED_NAME + r"|AKIA|-----BEGIN |[A-Za-z0-9+/_-]{24}"

_ARMOURED = re.compile(
    r"-----BEGIN ([A-Z0-9 ]+)-----((?:(?!-----).)*)-----END \1-----", re.DOTALL
)
_ARMOUR_NOISE = re.compile(r"^.*:.*$|^ *=.{4}\s*$|\s", re.MULTILINE)
_TOKEN = re.compile(r"(?<![\w-])(e[wy][\w-]{10,})\.[\w-]*\.([\w-]{40,})", re.ASCII)
_LINE_BREAK = re.compile(r"\r?\n|(?:\\r)?\\n")
_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

Span = tuple[str, int, int]
# Per-text cache that maps decoded bytes to their secret kind.
KindCache = dict[bytes, str | None]


def _from_base64(encoded: str) -> bytes:
    """Decode standard or URL-safe base64, with or without padding."""
    digits = re.sub(r"[^A-Za-z0-9+/]", "", encoded.replace("-", "+").replace("_", "/"))
    return binascii.a2b_base64(digits[: len(digits) - (len(digits) % 4 == 1)] + "==")


def _from_hex(encoded: str) -> bytes:
    return bytes.fromhex(encoded[: len(encoded) & ~1])


# Encoded strings long enough to contain the smallest key. Standard base64 may be line-wrapped.
_ENCODED_RUNS = (
    (re.compile(r"[0-9A-Fa-f]{64,}"), _from_hex),
    (re.compile(r"[A-Za-z0-9_-]{44,}={0,2}"), _from_base64),
    (re.compile(r"[A-Za-z0-9+/]{44,}={0,2}"), _from_base64),
    (
        re.compile(
            r"(?<![A-Za-z0-9+/])(?:[A-Za-z0-9+/]{60,76}\r?\n)+[A-Za-z0-9+/]+={0,2}"
        ),
        _from_base64,
    ),
)


def _pattern_spans(text: str) -> Iterator[Span]:
    yield from (
        ("assign", *match.span())
        for match in _ASSIGN.finditer(text)
        if len(match[1]) >= 6
    )
    yield from (("access", *match.span()) for match in _ACCESS.finditer(text))
    yield from (("hex", *match.span()) for match in _HEX.finditer(text))


def _classify_decoded(data: bytes, cache: KindCache) -> str | None:
    """Return the secret kind, decoding nested encodings recursively. Each layer is shorter and is scanned only once."""
    if data not in cache:
        nested_spans = _confirmed_spans(data.decode(), cache) if data.isascii() else ()
        cache[data] = detect_key_kind(data) or next(
            (kind for kind, _, _ in nested_spans), None
        )
    return cache[data]


def _classify_candidates(
    text: str, cache: KindCache
) -> Iterator[tuple[re.Match, str | None]]:
    for block in _ARMOURED.finditer(text):
        data = _from_base64(_ARMOUR_NOISE.sub("", _LINE_BREAK.sub("\n", block[2])))
        # Legacy PEM encryption hides all structure except the cipher's block size.
        is_encrypted = (
            block[1].endswith("PRIVATE KEY")
            and "DEK-Info:" in block[2]
            and len(data) >= 32
            and not len(data) % 8
        )
        yield block, "encrypted_key" if is_encrypted else detect_key_kind(data)
    for token in _TOKEN.finditer(text):
        yield token, (
            "signed_token"
            if is_signed_token(*map(_from_base64, token.groups()))
            else None
        )
    for pattern, decode in _ENCODED_RUNS:
        yield from (
            (match, _classify_decoded(decode(match[0]), cache))
            for match in pattern.finditer(text)
        )


def _confirmed_spans(text: str, cache: KindCache) -> Iterator[Span]:
    reported_mask = bytearray(len(text))
    for candidate, kind in _classify_candidates(text, cache):
        start, end = candidate.span()
        if kind and not reported_mask[start]:
            reported_mask[start:end] = b"\1" * (end - start)
            yield kind, start, end


def secret_spans(text: str) -> list[Span]:
    """Return (kind, start, end) spans sorted by start. On ties, pattern kinds come first, in `PATTERN_KINDS` order."""
    return sorted(
        [*_pattern_spans(text), *_confirmed_spans(text, {})], key=lambda span: span[1]
    )


def _scan_texts(texts: Texts) -> pa.Array:
    column = texts.to_arrow()
    spans: list[list[Span]] = [[]] * len(column)
    for row in pc.indices_nonzero(
        pc.match_substring_regex(column, _ANY_CANDIDATE)
    ).to_pylist():
        spans[row] = secret_spans(column[row].as_py().decode(errors="replace"))
    return pa.array(spans, pa.list_(_SPAN))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add a `secrets` column with the (kind, start, end) of every secret, in code points, sorted by start.

    Texts are scanned in full, in linear time, and null or empty text has no secrets. All rows (including duplicates)
    and columns are preserved, except that an existing `secrets` column is replaced. Empty input gives an empty result.
    """
    return docs.withColumn(
        "secrets",
        map_text_in_chunks(
            docs.sparkSession, _scan_texts, SPANS_SCHEMA, chunk_bytes=8 << 20
        ),
    )
