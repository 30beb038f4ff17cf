"""Text normalization for contact matching, and helpers for quoting and deduplicating column names."""

import unicodedata
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    exists,
    length,
    levenshtein,
    lit,
    lower,
    nullif,
    overlay,
    regexp_replace,
    reverse,
    sequence,
    substring,
    translate,
    trim,
    upper,
    when,
)

# Entered when the email address is unknown, so it cannot be used as a match key.
PLACEHOLDER_EMAIL = "unknown@mail.example"

MIN_PHONE_DIGITS = 7

# Maps accented letters in the Latin-1 and Latin Extended blocks to their base letters.
_BASE_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xC0, 0x250))
    if letter.islower() and not unicodedata.is_normalized("NFD", letter)
}


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def normalize_email(email: Column | str) -> Column:
    """Trim and lowercase an email address. Return null if it has no ``@`` or is the placeholder."""
    address = lower(trim(email))
    return when(address.contains("@") & (address != PLACEHOLDER_EMAIL), address)


def normalize_phone(phone: Column | str) -> Column:
    """Extract a phone number's digits. Return null if there are too few or they are all zeros."""
    digits = regexp_replace(phone, "[^0-9]", "")
    return when((length(digits) >= MIN_PHONE_DIGITS) & digits.rlike("[1-9]"), digits)


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name and strip accents and non-letters. Return null if the result is empty."""
    unaccented = translate(
        lower(name), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    return trim_to_null(regexp_replace(unaccented, r"\P{L}", ""))


def is_one_edit_apart(left: Column, right: Column) -> Column:
    """Check whether two strings differ by exactly one insertion, deletion, substitution or adjacent transposition."""

    def is_transposed_at(pos: Column) -> Column:
        return overlay(left, reverse(substring(left, pos, 2)), pos) == right

    distance = levenshtein(left, right, 2)
    return (distance == 1) | (
        (distance == 2) & exists(sequence(lit(1), length(left)), is_transposed_at)
    )


def normalize_postal_code(postal_code: Column | str) -> Column:
    """Uppercase a postal code and strip spaces, leading zeros and any hyphenated suffix. Return null if empty."""
    return trim_to_null(regexp_replace(upper(postal_code), r"^[ 0]+|-.*| ", ""))


def quoted(name: str) -> str:
    """Quote a Spark identifier that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def deduplicate_column_names(
    names: Iterable[str], reserved: Iterable[str] = ()
) -> list[str]:
    """Make column names unique and distinct from ``reserved``, comparing case-insensitively as Spark does.

    Conflicting names get a numeric suffix. When names differ only by case, the lowercase one takes priority.
    """
    base_names = [name or "unnamed" for name in names]
    used_names = {name.lower() for name in reserved}
    base_names_lower = {name.lower() for name in base_names}
    resolved_names = {}
    for position in sorted(
        range(len(base_names)), key=lambda i: base_names[i] != base_names[i].lower()
    ):
        name, suffix = base_names[position], 1
        while name.lower() in used_names or (
            suffix > 1 and name.lower() in base_names_lower
        ):
            suffix += 1
            name = f"{base_names[position]}__{suffix}"
        used_names.add(name.lower())
        resolved_names[position] = name
    return [resolved_names[position] for position in range(len(base_names))]
