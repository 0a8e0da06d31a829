"""Conversions between the register's text formats and typed values.

Invalid input becomes null and never fails a job, whether or not ANSI mode is enabled.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_from_unix_date,
    floor,
    format_number,
    lit,
    regexp_replace,
    replace,
    translate,
    trim,
    unix_seconds,
    when,
)

from registrum.functions.text import as_column, is_full_match


def to_amount(value: Column | str) -> Column:
    """Parse a decimal-comma amount as a double: ``1000,50`` is 1000.5, ``1.000,50`` is null.

    Literals that a plain cast accepts, such as ``NaN`` or ``1d``, also return null.
    """
    text = as_column(value).cast("string")
    normalized = replace(text, lit(","), lit("."))
    return when(~text.rlike("[^0-9,.eE +-]"), normalized.try_cast("double"))


def to_exact_amount(value: Column | str) -> Column:
    """Parse an amount as ``decimal(18, 2)``, allowing thousands separators and a leading ``R$``.

    Unlike ``to_amount``, this accepts ``1.000,50`` and parses ``1.000`` as one thousand. A dot
    before the last one or two digits is a decimal point. Amounts with more decimal places return
    null instead of being rounded.
    """
    text = regexp_replace(trim(value), r"\AR\$ *", "")
    is_plain = is_full_match(text, r"-?[0-9]++(?:[,.][0-9]{1,2})?")
    is_grouped = is_full_match(
        text, r"-?[1-9][0-9]{0,2}(?:\.[0-9]{3})++(?:,[0-9]{1,2})?"
    )
    digits = when(is_plain, text).when(is_grouped, replace(text, lit(".")))
    return replace(digits, lit(","), lit(".")).try_cast("decimal(18, 2)")


def to_day(value: Column | str) -> Column:
    """Parse a ``yyyyMMdd`` string or integer; return null unless it is a valid eight-digit date.

    Casting an ISO string is independent of the session's time zone and time parser policy.
    """
    text = as_column(value).cast("string")
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(is_full_match(text, "(?!0000)[0-9]{8}"), iso_date.try_cast("date"))


def in_or_after_year(date_col: Column | str, year: int) -> Column:
    """Express ``year(date_col) >= year`` as a range predicate, so Parquet can skip row groups."""
    return as_column(date_col) >= lit(date(year, 1, 1).isoformat()).cast("date")


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def thousands_text(count: Column | str) -> Column:
    """Format an integer with dots as thousands separators: 1234567 becomes ``1.234.567``."""
    return translate(format_number(count, 0), ",", ".")
