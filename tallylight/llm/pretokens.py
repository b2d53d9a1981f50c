r"""Vectorised pre-tokenisation for byte-level BPE, applied to a whole batch of texts at once.

The token boundaries match those of the standard split pattern,

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

but are found by comparing the classes of adjacent characters, which avoids allocating a string per pre-token.
"""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pyarrow.compute as pc

from tallylight.llm.buffers import Texts

OTHER, LETTER, NUMBER, SPACE = range(4)
# Suffixes that can follow the apostrophe in a contraction.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_SURROGATES = np.arange(0xD800, 0xE000)
# Arrow treats these four control characters as whitespace, but Unicode does not.
_SEPARATOR_CONTROLS = np.arange(0x1C, 0x20)


@cache
def _character_classes() -> np.ndarray:
    code_points = np.setdiff1d(
        np.arange(sys.maxunicode + 1), _SURROGATES, assume_unique=True
    )
    data = np.frombuffer(
        code_points.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8
    )
    characters = (
        Texts(data, np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data)))
        .to_arrow()
        .cast("large_string")
    )
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for char_class, predicate in (
        (LETTER, pc.utf8_is_alpha),
        (NUMBER, pc.utf8_is_numeric),
        (SPACE, pc.utf8_is_space),
    ):
        classes[code_points[pc.indices_nonzero(predicate(characters))]] = char_class
    classes[_SEPARATOR_CONTROLS] = OTHER
    return classes


def _byte_classes(data: np.ndarray) -> np.ndarray:
    """Return, for each byte of UTF-8 text, the class of the character it belongs to."""
    classes = _character_classes().take(data)
    lead_positions = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_positions] >= 0xE0) + (data[lead_positions] >= 0xF0)
    for width in (2, 3, 4):
        positions = np.minimum(
            lead_positions[widths == width] + np.arange(width)[:, None], len(data) - 1
        )
        code_points = data[positions[0]].astype(np.int32) & (0x7F >> width)
        for continuation_positions in positions[1:]:
            code_points = code_points << 6 | data[continuation_positions] & 0x3F
        classes[positions] = _character_classes().take(code_points, mode="clip")
    return classes


def _split_contractions(
    data: np.ndarray, is_token_boundary: np.ndarray, is_text_boundary: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & is_token_boundary[:-1])
    for suffix in CONTRACTIONS if len(apostrophes) else ():
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_token_boundary[matches + 1] = False
        is_token_boundary[matches + 1 + len(suffix)] = True


def split_pretokens(texts: Texts) -> tuple[Texts, np.ndarray]:
    """Return the pre-tokens of all texts, in order, and the offsets that delimit each text's pre-tokens."""
    data = texts.data
    classes = _byte_classes(texts.data)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[texts.offsets] = True
    is_token_boundary = is_text_boundary.copy()
    is_token_boundary[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before a word, and attach it to the word if it is an ASCII space.
    is_last_space = (classes == SPACE) & is_token_boundary[1:] & ~is_text_boundary[1:]
    is_token_boundary[1:] &= ~(is_last_space & (data == ord(" ")))
    is_token_boundary[:-1] |= is_last_space & (data < 0x80)
    multibyte_ends = np.flatnonzero(is_last_space & (data >= 0x80))
    is_token_boundary[
        np.where(
            data[multibyte_ends - 1] >= 0xC0, multibyte_ends - 1, multibyte_ends - 2
        )
    ] = True

    _split_contractions(data, is_token_boundary, is_text_boundary)
    offsets = np.flatnonzero(is_token_boundary)
    return Texts(data, offsets), np.searchsorted(offsets, texts.offsets)
