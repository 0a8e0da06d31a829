"""Tests for column expressions on valid and invalid values. All malformed text is synthetic."""

import random
import re
import unicodedata
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import concat, lit, repeat

from registrum.functions import conversions, delimited, identifiers, text


@pytest.fixture
def check(spark):
    """Assert that a column function maps each key of ``cases`` to its value."""

    def assert_cases(function, cases, data_type="string"):
        df = spark.createDataFrame([(value,) for value in cases], f"value {data_type}")
        assert dict(df.select("value", function("value")).collect()) == cases

    return assert_cases


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_amounts(check, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    valid = {
        "1000,00": 1000.0,
        "2500.75": 2500.75,
        "-100,00": -100.0,
        " 50,00 ": 50.0,
        ",5": 0.5,
    }
    invalid = [
        "1.000,50",
        "1,000,00",
        "N/D",
        "R$ 500,00",
        "NaN",
        "Infinity",
        "1d",
        "0x1p3",
        "",
        None,
    ]
    check(conversions.to_amount, valid | dict.fromkeys(invalid))


def test_parses_decimal_amounts(check):
    valid = {
        "1.000,50": "1000.5",
        "1.000": "1000",
        "2500.75": "2500.75",
        " R$ -5,1 ": "-5.1",
    }
    valid["9.007.199.254.740.993,01"] = "9007199254740993.01"
    invalid = ["1.00,50", "0.500", "1,234", "1e3", "9" * 17, "R$", "N/D", "", None]
    decimals = {raw: Decimal(amount) for raw, amount in valid.items()}
    check(conversions.to_exact_amount, decimals | dict.fromkeys(invalid))


@pytest.mark.parametrize("policy", ["CORRECTED", "EXCEPTION", "LEGACY"])
def test_parses_dates(check, configure, policy):
    configure("spark.sql.legacy.timeParserPolicy", policy)
    valid = {
        "20180102": date(2018, 1, 2),
        "20200229": date(2020, 2, 29),
        "15821010": date(1582, 10, 10),
        "00010101": date(1, 1, 1),
        "99991231": date(9999, 12, 31),
    }
    invalid = [
        "0",
        "00000000",
        "00000101",
        "201801",
        "2018012",
        "20181301",
        "20230229",
        "201801022",
    ]
    invalid += [
        "2018-01-02",
        " 2018012",
        "20180102\n",
        "+2018012",
        "２０１８０１０２",
        "",
        None,
    ]
    check(conversions.to_day, valid | dict.fromkeys(invalid))


def test_parses_dates_from_integers(check):
    check(conversions.to_day, {20180102: date(2018, 1, 2), 0: None, None: None}, "int")


def test_formats_thousands_separators(check):
    cases = {
        0: "0",
        987: "987",
        1000: "1.000",
        1234567: "1.234.567",
        -1234: "-1.234",
        None: None,
    }
    check(
        conversions.thousands_text, cases | {2**53 + 1: "9.007.199.254.740.993"}, "long"
    )


def test_check_digits_for_any_input_length(check):
    def check_digit(digits):
        remainder = (
            sum(int(digit) * (2 + i % 8) for i, digit in enumerate(digits[::-1])) % 11
        )
        return str(0 if remainder < 2 else 11 - remainder)

    rng = random.Random(1)
    numbers = [
        "".join(rng.choices("0123456789", k=rng.randint(1, 40))) for _ in range(900)
    ]
    numbers += ["9" * 18, "9" * 19]
    cases = {
        base: check_digit(base) + check_digit(base + check_digit(base))
        for base in numbers
    }
    check(identifiers.check_digits, cases | {"112223330001": "81", None: None})
    short_cases = {
        base: digits if len(base) <= 18 else None for base, digits in cases.items()
    }
    check(identifiers.short_check_digits, short_cases)


def test_extracts_company_id_from_registration_number(check):
    cases = {
        "01234567000189": "01234567",
        "0123456700018": None,
        "***123456**": None,
        None: None,
    }
    check(identifiers.company_of_number, cases)


def test_letters_only_matches_unicode_decomposition(check):
    characters = (chr(code) for code in range(0x20, 0x30000))
    assigned = "".join(
        char for char in characters if unicodedata.category(char)[0] != "C"
    )
    names = [assigned[start : start + 500] for start in range(0, len(assigned), 500)]
    decomposed = {name: unicodedata.normalize("NFD", name.upper()) for name in names}
    check(
        text.letters_only,
        {name: re.sub("[^A-Z]", "", decomposed[name]) for name in names},
    )


def test_tidy_name_normalizes_only_ascii_spaces_and_case(check):
    check(text.tidy_name, {"  açaí   bar ": "AÇAÍ BAR", " a\t": " A\t", " ": None})


def test_usable_email(check):
    valid = {" Ana@Firm.Example ": "ana@firm.example", "a@.": "a@."}
    invalid = ["a b@c.example", "@c.example", "a.b@c", "a@b@c.example", "", None]
    check(text.usable_email, valid | dict.fromkeys(invalid))


def test_field_count(check):
    valid = {"a": 1, ";;": 3, '"a;b";c': 2, '"a"";""b";""': 2, '""""': 1}
    invalid = ['"a', 'a"b;c', '"a"b', ' "a"', '"a""']
    check(delimited.field_count, valid | dict.fromkeys(invalid))


def test_line_patterns_handle_very_long_lines(spark):
    quoted = concat(lit('"'), repeat(lit('x""'), 200_000), lit('"'))
    line = concat(quoted, repeat(lit(";y"), 200_000))
    result = spark.range(1).select(
        delimited.field_count(line), *delimited.get_quote_effect(line)
    )
    assert tuple(result.first()) == (200_001, True, False)
