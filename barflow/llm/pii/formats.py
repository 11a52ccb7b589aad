"""Format-based detection of PII entities and candidate identifiers.

All formats are ASCII, so these functions work on UTF-8 bytes. Each runs in linear time on any input.
"""

import re
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barflow.llm.words import as_bytes

VALIDATED_KINDS = ("email", "ip", "card", "phone")

_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
_MAILBOX_CHARACTERS = _ALPHANUMERIC + b"._%+-"
_IDENTIFIER_PUNCTUATION = b"._%+@/-"
_MIN_IDENTIFIER_LENGTH = 6

_MAIL_DOMAIN = re.compile(rb"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(rb"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(rb"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")
# Matches an identifier from its first digit or @ onward. Allows spaces and parentheses between digit groups.
_IDENTIFIER_TAIL = re.compile(
    rb"[0-9@](?:[A-Za-z0-9._%+@/-]+|(?<=[0-9])(?:\) ?| \(?)(?=[0-9]))*"
)
_NOT_A_DIGIT = re.compile(rb"[^0-9]")


class Span(NamedTuple):
    kind: str | None
    start: int
    end: int


def texts_to_scan(texts: pa.Array) -> Iterator[tuple[int, bytes]]:
    """Return the index and bytes of each text with a digit or an @. Others cannot contain an entity or identifier."""
    indices = pc.indices_nonzero(pc.match_substring_regex(texts, "[0-9@]"))
    return zip(indices.to_pylist(), as_bytes(texts.take(indices)))


def validated_spans(text: bytes) -> list[Span]:
    """Return each format's leftmost non-overlapping matches that pass validation, ordered by kind and start."""
    formats = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    numeric_spans = [
        Span(kind, *match.span())
        for kind, regex, check in formats
        for match in regex.finditer(text)
        if check(match[0])
    ]
    return [*_find_emails(text), *numeric_spans]


def candidate_spans(text: bytes, known_spans: Sequence[Span]) -> Iterator[Span]:
    """Yield unclassified spans of six or more characters, with a digit or an @, outside ``known_spans``."""
    masked, cursor = bytearray(text), 0
    for _, start, end in known_spans:
        masked[start:end] = bytes(end - start)
    for tail in _IDENTIFIER_TAIL.finditer(masked):
        start = cursor + len(
            masked[cursor : tail.start()].rstrip(
                _ALPHANUMERIC + _IDENTIFIER_PUNCTUATION
            )
        )
        cursor = tail.end()
        token = masked[start:cursor].lstrip(_IDENTIFIER_PUNCTUATION.replace(b"@", b""))
        start = cursor - len(token)
        end = start + len(token.rstrip(_IDENTIFIER_PUNCTUATION))
        if end - start >= _MIN_IDENTIFIER_LENGTH:
            include_open_paren = (
                token.count(b")") > token.count(b"(")
                and masked[start - 1 : start] == b"("
            )
            yield Span(None, start - include_open_paren, end)


def to_code_point_offsets(text: bytes, spans: Sequence[Span]) -> list[Span]:
    """Convert span offsets from bytes to code points."""
    if not spans or text.isascii():
        return list(spans)
    continuation_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 == 0x80)
    shifts = np.searchsorted(
        continuation_offsets, [span.start for span in spans]
    ).tolist()
    return [
        Span(kind, start - shift, end - shift)
        for (kind, start, end), shift in zip(spans, shifts)
    ]


def _find_emails(text: bytes) -> Iterator[Span]:
    """Find emails by scanning back from the @. Trying the local part at every position is quadratic on long words."""
    cursor = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_MAILBOX_CHARACTERS))
        cursor = domain.start()
        if start < cursor:
            cursor = domain.end()
            yield Span("email", start, cursor)


def _is_ip(match: bytes) -> bool:
    return all(int(octet.lstrip(b"0")[:4] or 0) <= 255 for octet in match.split(b"."))


def _is_card(match: bytes) -> bool:
    digits = [int(digit) for digit in _NOT_A_DIGIT.sub(b"", match).decode()]
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: bytes) -> bool:
    return 9 <= len(_NOT_A_DIGIT.sub(b"", match)) <= 15
