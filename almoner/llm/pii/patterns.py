"""Rule-based PII detection using regular expressions and validators."""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
import regex

Span = tuple[str, int, int]

# Contribution of each digit to the Luhn checksum when it is in a doubled position.
LUHN_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def extract_digits(text: str) -> list[int]:
    """Return the ASCII digits in ``text`` as integers."""
    return [int(char) for char in text if "0" <= char <= "9"]


def passes_luhn(digits: list[int]) -> bool:
    """Return whether the digits pass the Luhn checksum."""
    return (
        sum(digits[::-2]) + sum(LUHN_DOUBLED[digit] for digit in digits[-2::-2])
    ) % 10 == 0


def _is_ip_address(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card_number(match: str) -> bool:
    return 16 <= len(digits := extract_digits(match)) <= 19 and passes_luhn(digits)


def _is_phone_number(match: str) -> bool:
    return 8 <= len(extract_digits(match)) <= 15


# Regex and validator for each PII kind. If matching fails at the start of a character run, it also fails at every
# position inside that run, so (*SKIP) keeps the search linear without changing the results.
PATTERNS: dict[str, tuple[regex.Pattern, Callable[[str], bool]]] = {
    "email": (
        regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]+){3}"), _is_ip_address),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card_number),
    "phone": (regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone_number),
}

# A character that every match of the given kind contains. Checking for it is much faster than running the regex.
REQUIRED_CHARACTERS = {"email": "@", "phone": "+"}

# A subpattern that every valid match of the given kind contains. Arrow scans a batch for all of them in one fast pass.
PREFILTER_PATTERNS = {
    "email": r"@[A-Za-z0-9-]+\.[A-Za-z0-9-]",
    "ip": r"[0-9](?:\.[0-9]+){3}",
    "card": r"[0-9](?:[ -]?[0-9]){15}",
    "phone": r"\+[0-9][ ().0-9-]{7}",
}


def may_have_spans(texts: pa.Array) -> list[bool]:
    """Return whether each text passes the prefilter. ``find_pattern_spans`` finds nothing in texts that fail it."""
    return pc.match_substring_regex(
        texts, "|".join(PREFILTER_PATTERNS[kind] for kind in PATTERNS)
    ).to_pylist()


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each PII kind. Invalid matches are dropped, not retried."""
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        if REQUIRED_CHARACTERS.get(kind, "") in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
