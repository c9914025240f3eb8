"""PII matching rules: strict rules that produce the seeds, and loose patterns that match similar candidates.

Every search runs in time linear in the text length, for any input.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import regex

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL_PART_REVERSE = regex.compile(r"(?r)[A-Za-z0-9._%+-]+")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# A candidate extends from its first digit or "@" over word characters, isolated punctuation, and spaces between digits.
_CANDIDATE_TAIL = re.compile(
    r"[0-9@](?:[\w@*]|[.:/+-]{1,2}(?=[\w*])|(?<=[0-9*])\)? ?\(?(?<![0-9*])(?=[0-9*]))*+"
)
_CANDIDATE_HEAD_REVERSE = regex.compile(r"(?r)[(+]?(?:[\w*]++[.:+-]?)*+")
_MIN_CANDIDATE_LENGTH = 6
_LOOSE_PATTERNS = {
    "email": re.compile(r"[^@ ]+@[^@ ]+"),
    "ip": re.compile(
        r"[0-9]{1,3}(?:[.-][0-9]{1,3}){3}|[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}"
    ),
    "card": re.compile(r"[0-9Xx*](?:[ .-]?[0-9Xx*]){11,18}"),
    "phone": re.compile(r"[(+]?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}"),
}

_CONTEXT_TOKEN = re.compile(r"\w+")
_CONTEXT_CHARACTERS = 60
_CONTEXT_WINDOWS = ((1, 0), (2, 0), (3, 0), (1, 1), (0, 2))


class Span(NamedTuple):
    """A range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: int
    end: int
    kind: str


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def _is_ip(text: str) -> bool:
    return all(
        (len(octet), octet) <= (3, "255")
        for octet in (octet.lstrip("0") for octet in text.split("."))
    )


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


def _find_emails(text: str) -> Iterator[Span]:
    cursor = 0
    for domain in _DOMAIN.finditer(text):
        if local_part := _LOCAL_PART_REVERSE.match(text, cursor, domain.start()):
            cursor = domain.end()
            yield Span(local_part.start(), cursor, "email")


def find_seed_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation, sorted by start and then kind."""
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += (
            Span(*match.span(), kind)
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )
    return sorted(spans, key=lambda span: span.start)


def find_candidate_ranges(text: str, seeds: list[Span]) -> Iterator[tuple[int, int]]:
    """Yield the ranges of candidate identifiers of any kind: tokens with a digit or "@" that overlap no seed."""
    starts = [seed.start for seed in seeds]
    max_ends = list(accumulate((seed.end for seed in seeds), max, initial=0))
    end = 0
    for tail in _CANDIDATE_TAIL.finditer(text):
        start = _CANDIDATE_HEAD_REVERSE.match(text, end, tail.start()).start()
        end = tail.end()
        if (
            end - start >= _MIN_CANDIDATE_LENGTH
            and max_ends[bisect_left(starts, end)] <= start
        ):
            yield start, end


def possible_kinds(candidate: str) -> list[str]:
    return [
        kind
        for kind, pattern in _LOOSE_PATTERNS.items()
        if pattern.fullmatch(candidate)
    ]


def extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return the context patterns around a mention, such as "call <>" or "me at <>", with numbers normalized to 0."""

    def tokenize(context: str) -> list[str]:
        return [
            "0" if token.isdigit() else token
            for token in _CONTEXT_TOKEN.findall(context.lower())
        ]

    left = tokenize(text[max(start - _CONTEXT_CHARACTERS, 0) : start])
    right = tokenize(text[end : end + _CONTEXT_CHARACTERS])
    return [
        " ".join([*left[len(left) - before :], "<>", *right[:after]])
        for before, after in _CONTEXT_WINDOWS
        if before <= len(left) and after <= len(right)
    ]
