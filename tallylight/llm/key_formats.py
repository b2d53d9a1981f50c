"""Distinguish private keys and signed tokens from random bytes by validating their structure.

Each parser reads the nested length fields of one standard format and raises `ValueError` if they are inconsistent.
Public keys and certificates are also well formed, but they are not secrets and are not reported.
"""

from __future__ import annotations

import json
from contextlib import suppress

# ASN.1 tags (X.690).
INTEGER = 0x02
OCTETS = 0x04
OBJECT_ID = 0x06
SEQUENCE = 0x30
# DER-encoded OID prefixes for the PKCS #5 and PKCS #12 encryption schemes, and for PKCS #7 content types.
PASSWORD_SCHEMES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)
CONTENT_TYPES = bytes.fromhex("2a864886f70d0107")
OPENSSH_MAGIC = b"openssh-key-v1\0"
PGP_SECRET_KEY, PGP_USER_ID = 5, 13


class _ByteReader:
    def __init__(self, data: bytes):
        self.rest = memoryview(data)

    def take(self, size: int) -> bytes:
        if size > len(self.rest):
            raise ValueError("a length runs past the end")
        chunk, self.rest = self.rest[:size], self.rest[size:]
        return bytes(chunk)

    def number(self, size: int) -> int:
        return int.from_bytes(self.take(size), "big")

    def ssh_string(self) -> bytes:
        return self.take(self.number(4))

    def der_element(self) -> tuple[int, bytes]:
        tag, size = self.take(2)
        return tag, self.take(self.number(size & 0x7F) if size & 0x80 else size)

    def pgp_packet(self) -> tuple[int, bytes]:
        header = self.number(1)
        if not header & 0x80:
            raise ValueError("not a packet")
        if not header & 0x40:
            return header >> 2 & 0x0F, self.take(self.number(1 << (header & 3)))
        size = self.number(1)
        if size >= 192:
            size = (
                self.number(4)
                if size == 255
                else (size - 192 << 8) + self.number(1) + 192
            )
        return header & 0x3F, self.take(size)


def _parse_der_fields(content: bytes) -> tuple[list[int], list[bytes]]:
    """Parse all of `content` as consecutive DER elements and return their tags and values."""
    reader, elements = _ByteReader(content), []
    while reader.rest:
        elements.append(reader.der_element())
    return [tag for tag, _ in elements], [value for _, value in elements]


def _parse_algorithm_oid(content: bytes) -> bytes:
    tags, values = _parse_der_fields(content)
    if tags[:1] != [OBJECT_ID]:
        raise ValueError("no object identifier")
    return values[0]


def _detect_der_key(data: bytes) -> str | None:
    tag, content = _ByteReader(data).der_element()
    tags, values = _parse_der_fields(content if tag == SEQUENCE else b"")
    if tags == [INTEGER] * 9:
        modulus, p, q = (int.from_bytes(values[field], "big") for field in (1, 4, 5))
        return "rsa_key" if modulus == p * q > 0 else None
    if tags == [INTEGER] * 6 and values[0] == b"\0":
        return "dsa_key"
    if tags[:2] == [INTEGER, OCTETS] and values[0] == b"\1" and len(values[1]) >= 20:
        return "ec_key"
    if (
        tags[:3] == [INTEGER, SEQUENCE, OCTETS]
        and values[0] in (b"\0", b"\1")
        and _parse_algorithm_oid(values[1])
    ):
        return "pkcs8_key" if len(_parse_der_fields(values[2])[0]) == 1 else None
    if tags == [SEQUENCE, OCTETS] and _parse_algorithm_oid(values[0]).startswith(
        PASSWORD_SCHEMES
    ):
        return "encrypted_key"
    if (
        tags[:2] == [INTEGER, SEQUENCE]
        and values[0] == b"\3"
        and _parse_algorithm_oid(values[1]).startswith(CONTENT_TYPES)
    ):
        return "key_store"
    return None


def _detect_openssh_key(data: bytes) -> str | None:
    reader = _ByteReader(data)
    if reader.take(len(OPENSSH_MAGIC)) != OPENSSH_MAGIC:
        return None
    cipher, _, _ = (reader.ssh_string() for _ in range(3))
    key_types = [
        _ByteReader(reader.ssh_string()).ssh_string() for _ in range(reader.number(4))
    ]
    private_section = reader.ssh_string()
    # An unencrypted private section starts with two identical check integers.
    is_valid = len(private_section) >= 8 and (
        cipher != b"none" or private_section[:4] == private_section[4:8]
    )
    return "openssh_key" if key_types and is_valid else None


def _detect_pgp_key(data: bytes) -> str | None:
    reader = _ByteReader(data)
    tag, body = reader.pgp_packet()
    if tag != PGP_SECRET_KEY or body[:1] not in (b"\4", b"\5", b"\6"):
        return None
    while tag != PGP_USER_ID:
        tag, _ = reader.pgp_packet()
    return "pgp_key"


def detect_key_kind(data: bytes) -> str | None:
    """Return the kind of private key at the start of `data`, or None if there is none."""
    for detector in (_detect_der_key, _detect_openssh_key, _detect_pgp_key):
        with suppress(ValueError):
            if kind := detector(data):
                return kind
    return None


def is_signed_token(header: bytes, signature: bytes) -> bool:
    """Return whether a JWT header names a signing algorithm and the signature length matches that algorithm."""
    try:
        algorithm = str(json.loads(header)["alg"])
    except (ValueError, KeyError, TypeError, RecursionError):
        return False
    # Signature sizes in bytes (RFC 7518, RFC 8037). An RSA signature is as long as its key.
    sizes = {
        "HS256": 32,
        "HS384": 48,
        "HS512": 64,
        "ES256": 64,
        "ES256K": 64,
        "ES384": 96,
        "ES512": 132,
    }
    if algorithm[:2] in ("RS", "PS") and algorithm[2:] in ("256", "384", "512"):
        return len(signature) >= 128
    return len(signature) in (
        (64, 114) if algorithm == "EdDSA" else (sizes.get(algorithm),)
    )
