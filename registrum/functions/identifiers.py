"""Registration numbers (CNPJ) and activity codes (CNAE)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    concat,
    length,
    lit,
    reverse,
    sequence,
    substring,
    when,
)

from registrum.functions.text import as_column, null_unless_matches

# Maximum number of digits guaranteed to fit in a 64-bit integer.
_INTEGER_DIGITS = 18


def format_cnpj(
    company: Column | str, branch: Column | str, checksum: Column | str
) -> Column:
    """Format a full CNPJ as ``12345678/0001-95``; return null if any part is null."""
    return concat(company, lit("/"), branch, lit("-"), checksum)


def company_of_number(number: Column | str) -> Column:
    """Extract the company id from a 14-digit CNPJ; return null for any other input."""
    return null_unless_matches(number, "[0-9]{14}").substr(1, 8)


def check_digits(digits: Column | str) -> Column:
    """Compute the two modulo-11 check digits for a digit string of any length."""
    reversed_digits = reverse(digits)

    def add_digit(sums: Column, pos: Column) -> Column:
        digit = F.ascii(substring(reversed_digits, pos + 1, 1)) - ord("0")
        return array(
            sums[0] + digit * _digit_weight(pos),
            sums[1] + digit * _digit_weight(pos + 1),
        )

    positions = sequence(lit(0), length(digits) - 1)
    return aggregate(
        positions,
        lit([0, 0]),
        add_digit,
        lambda sums: _check_digits_from_sums(sums[0], sums[1]),
    )


def short_check_digits(digits: Column | str) -> Column:
    """Compute ``check_digits`` for up to 18 digits, else null. Unrolled for fast generated code."""
    number = when(length(digits) <= _INTEGER_DIGITS, as_column(digits)).try_cast(
        "bigint"
    )
    reversed_digits = [
        call_function("div", number, lit(10**pos)) % 10
        for pos in range(_INTEGER_DIGITS)
    ]
    return _check_digits_from_sums(
        sum(digit * _digit_weight(pos) for pos, digit in enumerate(reversed_digits)),
        sum(
            digit * _digit_weight(pos + 1) for pos, digit in enumerate(reversed_digits)
        ),
    )


def parse_activity_code(text: Column | str) -> Column:
    """Return the text if it is a seven-digit activity code, otherwise null."""
    return null_unless_matches(text, "[0-9]{7}")


def division(activity_code: Column | str) -> Column:
    """Extract the economic division: the first two digits of a valid activity code."""
    return parse_activity_code(activity_code).substr(1, 2)


def _digit_weight(pos: Column | int) -> Column | int:
    """Return the weight for a digit position, cycling from 2 to 9 starting at the right."""
    return pos % 8 + 2


def _check_digits_from_sums(
    weighted_sum: Column, shifted_weighted_sum: Column
) -> Column:
    """Compute both check digits; the second is computed over the number with the first appended."""
    first = _check_digit(weighted_sum)
    second = _check_digit(shifted_weighted_sum + first * _digit_weight(0))
    return concat(first.cast("string"), second.cast("string"))


def _check_digit(weighted_sum: Column) -> Column:
    """Return 0 if the remainder modulo 11 is below 2, otherwise 11 minus the remainder."""
    return (11 - weighted_sum % 11) % 11 % 10
