"""Predicates and normalization for names, codes and contact details."""

import string
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    translate,
    trim,
    upper,
    when,
)

# No character beyond the Letterlike Symbols block decomposes canonically into A to Z.
_LAST_ACCENTED_LETTER = 0x214F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``; return a ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the entire text matches. Unlike with ``$``, a trailing newline counts."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def null_unless_matches(text: Column | str, pattern: str) -> Column:
    """Return the text if it fully matches ``pattern``, otherwise null."""
    return when(is_full_match(text, pattern), as_column(text))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or contains only spaces."""
    return trim(text) == ""


def contains_word(text: Column | str, word: str) -> Column:
    """Check whether the text contains ``word`` as a case-insensitive substring."""
    return upper(text).contains(word.upper())


def tidy_name(name: Column | str) -> Column:
    """Trim and uppercase a name and collapse repeated spaces; return null if blank."""
    return when(~is_blank(name), regexp_replace(upper(trim(name)), " {2,}", " "))


def letters_only(name: Column | str) -> Column:
    """Uppercase a name, strip accents and remove all characters except A to Z."""
    uppercased = upper(name)
    is_ascii = length(name) == octet_length(name)
    unaccented = when(is_ascii, uppercased).otherwise(
        translate(uppercased, *_build_accent_translation())
    )
    return regexp_replace(unaccented, "[^A-Z]+", "")


def normalize_postal_code(text: Column | str) -> Column:
    """Strip hyphens from a postal code; return null unless the result is eight digits."""
    return null_unless_matches(replace(text, lit("-")), "[0-9]{8}")


def normalize_state_code(text: Column | str) -> Column:
    """Uppercase a two-letter state code; return null for any other input."""
    return upper(null_unless_matches(text, "[A-Za-z]{2}"))


def normalize_email(text: Column | str) -> Column:
    """Trim and lowercase an email address; return null if blank."""
    return when(~is_blank(text), lower(trim(text)))


def usable_email(text: Column | str) -> Column:
    """Normalize an email; return null unless it has a user, one ``@``, a dotted domain, no space."""
    return when(
        is_full_match(trim(text), r"[^ @]++@[^ @.]*+\.[^ @]*+"), normalize_email(text)
    )


@cache
def _build_accent_translation() -> tuple[str, str]:
    """Return the characters that decompose into A to Z plus marks (NFD), and their base letters."""
    characters = map(chr, range(0x80, _LAST_ACCENTED_LETTER + 1))
    bases = {
        character: unicodedata.normalize("NFD", character)[0]
        for character in characters
    }
    mapping = {
        accented: base
        for accented, base in bases.items()
        if base in string.ascii_uppercase
    }
    return "".join(mapping), "".join(mapping.values())
