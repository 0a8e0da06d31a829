"""The register's CSV dialect, and expressions that validate and parse a single line.

The patterns use possessive quantifiers, so they take linear time and constant stack on any line.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_csv,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import StructType

from registrum.functions.text import as_column, is_full_match

# Fields are semicolon-delimited and double-quoted; a literal quote is escaped by doubling it.
DIALECT = {"sep": ";", "quote": '"', "escape": '"'}

CSV_OPTIONS = {
    **DIALECT,
    # With column pruning, Spark's parser can misalign columns after an empty quoted field.
    "columnPruning": "false",
    # A line with more fields than this fails the job instead of being truncated.
    "maxColumns": "1000000",
}

_QUOTED_TEXT = '[^"]*+(?:""[^"]*+)*+'
_FIELD = f'(?:"{_QUOTED_TEXT}"|[^";]*+)'


class QuoteEffect(NamedTuple):
    """A line's quote state transition: optionally close an open quote, then optionally toggle."""

    closes: Column
    toggles: Column


def is_well_quoted(line: Column | str) -> Column:
    """Check whether every field either has no quotes or is quoted with inner quotes doubled."""
    return is_full_match(line, f"{_FIELD}(?:;{_FIELD})*+")


def has_fields(line: Column | str, count: int) -> Column:
    """Check whether the line has valid quoting and exactly ``count`` fields."""
    return is_full_match(line, f"{_FIELD}(?:;{_FIELD}){{{count - 1}}}+")


def field_count(line: Column | str) -> Column:
    """Count the fields, including empty ones; return null if the quoting is malformed."""
    separators = regexp_replace(line, '"[^"]*+"|[^";]++', "")
    return when(is_well_quoted(line), length(separators) + 1)


def lacks_first_field(line: Column | str) -> Column:
    """Check whether the first field is empty, quoted or not."""
    return regexp_like(line, lit(r'\A(?:"")?(?:;|\z)'))


def get_quote_effect(line: Column | str) -> QuoteEffect:
    """Compute the line's quote state transition, independent of the state before the line.

    A doubled quote has no effect. An unescaped quote at the start or after a semicolon opens a
    field or closes the open one, so it toggles the state. Any other unescaped quote leaves the
    state closed.
    """
    without_escapes = replace(line, lit('""'))
    after_last_close = regexp_replace(without_escapes, r'(?s)\A.*[^;]"', "")
    return QuoteEffect(
        closes=after_last_close != without_escapes,
        toggles=regexp_count(after_last_close, lit('"')) % 2 == 1,
    )


def parse_record(text: Column | str, schema: StructType) -> Column:
    """Parse a CSV record into a struct of strings.

    Extra fields are dropped; missing and empty fields are null. An unclosed quote extends to the
    end of the record. Quotes followed by text, as in ``"O" BOM``, are kept as literal characters.
    """
    parsed = from_csv(text, schema.simpleString(), CSV_OPTIONS)
    return when(
        _needs_fallback_parser(text), _parse_with_regex(text, schema)
    ).otherwise(parsed)


def _needs_fallback_parser(text: Column | str) -> Column:
    """Check whether Spark's faster built-in CSV parser might misparse the record.

    That parser stops at U+FFFF, drops NULs and lines of control characters, and keeps an unmatched
    trailing quote.
    """
    record = as_column(text)
    has_unsafe_char = record.contains("\uffff") | record.contains("\0") | (record < " ")
    return (
        has_unsafe_char
        | record.startswith(" ")
        | record.endswith(';"')
        | (record == '"')
    )


def _parse_with_regex(text: Column | str, schema: StructType) -> Column:
    def parse_field(field: Column) -> Column:
        inner = regexp_extract(field, rf'\A"({_QUOTED_TEXT})', 1)
        with_quotes = concat(lit('"'), _unescape_quotes(substr(field, lit(2))))
        unquoted = when(
            is_full_match(field, f'"{_QUOTED_TEXT}"?'), _unescape_quotes(inner)
        )
        value = unquoted.when(field.startswith('"'), with_quotes).otherwise(field)
        return when(value != "", value)

    def to_struct(values: Column) -> Column:
        return struct(
            *(get(values, i).alias(name) for i, name in enumerate(schema.names))
        )

    pattern = lit(f';((?:"{_QUOTED_TEXT}"?+)?+[^;]*+)')
    values = transform(regexp_extract_all(concat(lit(";"), text), pattern), parse_field)
    return transform(array(values), to_struct)[0]


def _unescape_quotes(text: Column) -> Column:
    return replace(text, lit('""'), lit('"'))
