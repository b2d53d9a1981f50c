"""Parse the ordered licence detection rules. See `rules/licences.txt` for the format."""

from __future__ import annotations

import re
from dataclasses import dataclass
from importlib import resources

_SECTION = re.compile(
    r"\[(?P<kind>\w+) priority=(?P<priority>\d+) confidence=(?P<confidence>[\d.]+)]"
)
_SHORTHAND = re.compile(r"<\w+>")
_NO_LABEL = "-"


@dataclass(frozen=True)
class Signature:
    """A regex `pattern` over lowercase words separated by single spaces. Every match contains one of the `keywords`.

    A signature without a `label` matches false positives and is used to suppress other matches.
    """

    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    kind: str = "name"
    priority: int = 0
    confidence: float = 1.0


def parse_signatures(text: str) -> list[Signature]:
    """Parse a rule file into signatures, preserving their order. Raise `ValueError` on a malformed line."""
    signatures, shorthands, section = [], {}, None

    def expand_shorthands(pattern: str) -> str:
        return re.compile(
            _SHORTHAND.sub(lambda match: f"(?:{shorthands[match[0]]})", pattern)
        ).pattern

    for line_number, line in enumerate(map(str.strip, text.splitlines()), 1):
        try:
            if header := _SECTION.fullmatch(line):
                section = (
                    header["kind"],
                    int(header["priority"]),
                    float(header["confidence"]),
                )
            elif line.startswith("<"):
                name, _, pattern = line.split(None, 2)
                shorthands[name] = expand_shorthands(pattern)
            elif line and not line.startswith("#"):
                label, keywords, pattern = line.split(None, 2)
                label = None if label == _NO_LABEL else label
                signatures.append(
                    Signature(
                        label,
                        tuple(keywords.split(",")),
                        expand_shorthands(pattern),
                        *section,
                    )
                )
        except (KeyError, TypeError, ValueError, re.error) as exc:
            raise ValueError(f"line {line_number} is not a rule: {line}") from exc
    return signatures


def load_signatures() -> list[Signature]:
    """Load the built-in signatures."""
    return parse_signatures(
        (resources.files(__package__) / "rules" / "licences.txt").read_text(
            encoding="utf-8"
        )
    )
