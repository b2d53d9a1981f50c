"""All keys, tokens and passwords in these tests are synthetic."""

import base64
import hashlib
import json
import random
import re
import textwrap

import pytest

from tallylight.llm import queries
from tallylight.llm.secret_scan import PATTERN_KINDS, find_secrets, secret_spans
from tests.llm.support import corpus, random_text, read_texts
from tests.support.compare import assert_rows


def random_bytes(size: int) -> bytes:
    return random.Random(size).randbytes(size)


def encode_der(tag: int, *parts: bytes) -> bytes:
    content = b"".join(parts)
    length = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2)
    )
    return bytes([tag]) + length + content


def integers(*values: int) -> bytes:
    return b"".join(
        encode_der(2, value.to_bytes(value.bit_length() // 8 + 1)) for value in values
    )


def encode_ssh_strings(*strings: bytes) -> bytes:
    return b"".join(len(string).to_bytes(4) + string for string in strings)


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def encode_pem(label: str, data: bytes, headers: str = "") -> str:
    return f"-----BEGIN {label}-----\n{headers}{textwrap.fill(b64(data), 64)}\n-----END {label}-----"


def make_jwt(header: object, signature: bytes) -> str:
    parts = (json.dumps(header).encode(), b'{"sub":"nobody"}', signature)
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


P = int.from_bytes(random_bytes(64))
Q = int.from_bytes(random_bytes(65))
CURVE = encode_der(0x30, encode_der(6, bytes.fromhex("2b6570")))
KEYS = {
    "rsa_key": encode_der(0x30, integers(0, P * Q, 65537, 5, P, Q, 7, 11, 13)),
    "dsa_key": encode_der(0x30, integers(0, P, Q, 2, 3, 5)),
    "ec_key": encode_der(0x30, integers(1), encode_der(4, random_bytes(32))),
    "pkcs8_key": encode_der(
        0x30, integers(0), CURVE, encode_der(4, encode_der(4, random_bytes(32)))
    ),
    "encrypted_key": encode_der(
        0x30,
        encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
        encode_der(4, random_bytes(80)),
    ),
    "key_store": encode_der(
        0x30,
        integers(3),
        encode_der(
            0x30,
            encode_der(6, bytes.fromhex("2a864886f70d010701")),
            encode_der(0xA0, random_bytes(90)),
        ),
    ),
    "openssh_key": b"openssh-key-v1\0"
    + encode_ssh_strings(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_ssh_strings(encode_ssh_strings(b"ssh-rsa"), b"abcd" * 9),
    "pgp_key": b"\x94\x33\x04" + random_bytes(50) + b"\xcd\x06nobody",
}
TOKEN = make_jwt({"alg": "HS256"}, random_bytes(32))


def find_validated_secrets(text: str) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end])
        for kind, start, end in secret_spans(text)
        if kind not in PATTERN_KINDS
    ]


@pytest.mark.parametrize("kind", KEYS)
def test_validates_keys_in_every_encoding(kind):
    key = KEYS[kind]
    pem = encode_pem("PRIVATE KEY", key)
    encodings = [
        b64(key),
        key.hex().upper(),
        pem,
        pem.replace("\n", "\\n"),
        b64(pem.encode()),
    ]
    for encoded in [
        *encodings,
        base64.urlsafe_b64encode(key).decode(),
        textwrap.fill(b64(key), 64),
    ]:
        assert find_validated_secrets(f"né 😀 ({encoded}) and on") == [(kind, encoded)]


@pytest.mark.parametrize("kind", KEYS)
def test_truncated_key_is_not_reported(kind):
    assert find_validated_secrets(encode_pem("PRIVATE KEY", KEYS[kind][:-3])) == []


@pytest.mark.parametrize("layers", [5, 25])
def test_detects_keys_and_ignores_noise_in_nested_base64(layers):
    key = KEYS["ec_key"].hex().upper()
    noise = random_bytes(40).hex().upper()
    for _ in range(layers):
        key = b64(key.encode())
        noise = b64(noise.encode())
    assert find_validated_secrets(f"{noise} {key} {key}") == [("ec_key", key)] * 2


def test_validated_spans_match_injected_secrets(spark):
    rng, rows, expected = random.Random(0), [], []
    secrets = [
        (kind, encode(key))
        for kind, key in KEYS.items()
        for encode in (b64, lambda key: encode_pem("KEY", key))
    ]
    for doc_id in range(200):
        text = ""
        for kind, payload in rng.choices(
            [*secrets, ("signed_token", TOKEN), (None, b64(random_bytes(90)))],
            k=doc_id % 4,
        ):
            text += f"{random_text(doc_id, rng.randrange(9))} "
            expected += (
                [(doc_id, kind, len(text), len(text) + len(payload))] if kind else []
            )
            text += f"{payload} "
        rows.append((doc_id, text))

    spans = find_secrets(corpus(spark, rows)).selectExpr("doc_id", "inline(secrets)")
    assert_rows(spans.filter(~spans["kind"].isin(*PATTERN_KINDS)), expected)


def test_look_alikes_are_not_reported():
    look_alikes = [
        encode_pem(
            "PUBLIC KEY", encode_der(0x30, CURVE, encode_der(3, random_bytes(33)))
        ),
        b64(encode_der(0x30, integers(0, P * Q + 1, 65537, 5, P, Q, 7, 11, 13))),
        "-----BEGIN PRIVATE KEY-----\nyour key here\n-----END PRIVATE KEY-----",
        make_jwt({"alg": "none"}, random_bytes(32)),
        make_jwt({"alg": "HS512"}, random_bytes(32)),
        make_jwt({"typ": "JWT"}, random_bytes(32)),
        *(b64(random_bytes(size)) for size in range(33, 1500)),
    ]
    assert find_validated_secrets(" ".join(look_alikes)) == []


def test_detects_signed_tokens_and_encrypted_keys():
    encrypted_pem = encode_pem(
        "RSA PRIVATE KEY",
        random_bytes(160),
        "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n",
    )
    assert find_validated_secrets(f"Bearer {TOKEN}\n{encrypted_pem}") == [
        ("signed_token", TOKEN),
        ("encrypted_key", encrypted_pem),
    ]


def test_edge_case_rows_and_pattern_boundaries(spark):
    long_text = (
        random_text(1, 100_000) + " " + "Z" * 300_000 + " -----BEGIN A-----" * 5_000
    )
    cases = {
        "API_KEY = 'abc123'": [("assign", 0, 17)],
        "paſſword: abc123, passwd: abc12": [],
        "token=" + "0f" * 12: [("assign", 0, 30), ("hex", 6, 30)],
        "😀AKIA" + "Q" * 16 + " AKIA" + "Q" * 15 + " " + "e" * 23: [("access", 1, 21)],
        f"{long_text} {TOKEN}": [
            ("signed_token", len(long_text) + 1, len(long_text) + 1 + len(TOKEN))
        ],
        "": [],
        None: [],
    }
    docs = corpus(
        spark, [*enumerate(cases), (0, "API_KEY = 'abc123'"), (None, "")]
    ).withColumnRenamed("kept", "secrets")
    expected = [*enumerate(cases.values()), (0, [("assign", 0, 17)]), (None, [])]
    assert_rows(find_secrets(docs).select("doc_id", "secrets"), expected)


def test_sample_matches_reference_patterns(spark, sample_dir):
    assign_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    expected = []
    for doc_id, text in read_texts(sample_dir).items():
        spans_by_kind = [
            [
                match.span()
                for match in re.finditer(pattern, text)
                if len(match[group]) >= min_length
            ]
            for pattern, group, min_length in (
                (assign_pattern, 2, 6),
                ("AKIA[A-Z0-9]+", 0, 20),
                ("[0-9a-f]+", 0, 24),
            )
        ]
        spans = sorted(
            (start, kind, end)
            for kind, kind_spans in enumerate(spans_by_kind)
            for start, end in kind_spans
        )
        serialised = ",".join(
            f"{PATTERN_KINDS[kind]}:{start}:{end}" for start, kind, end in spans
        )
        expected.append(
            (
                doc_id,
                *map(len, spans_by_kind),
                hashlib.sha256(serialised.encode()).hexdigest(),
                serialised,
            )
        )
    assert_rows(queries.secret_scan(spark, sample_dir), expected)


def test_empty_table(spark):
    assert find_secrets(corpus(spark, [])).collect() == []
