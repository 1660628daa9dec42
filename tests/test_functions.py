"""Tests for cell parsing, text functions and exact arithmetic."""

import math
import random
import sys
from datetime import date
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal, localcontext
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from shelfline.functions import cells, numbers, text
from shelfline.session import literal_frame


def apply_column_function(spark, function, inputs):
    df = literal_frame(spark, [(value,) for value in inputs], "cell string")
    return dict(df.select("cell", function("cell")).collect())


def test_parse_number_enforces_strict_format(spark):
    valid = {
        cell: Decimal(cell) for cell in ("007", "-0", " 3.1000\t", "999999999.000001")
    }
    other_notations = ["+1", "1.", ".5", "1e3", "inf", "1,200", "1 2", "٣"]
    invalid = [*other_notations, "1000000000", "0.1234567", "", None]
    assert apply_column_function(
        spark, cells.parse_number, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_number_parsers_match_reference_on_random_input(spark):
    # Synthetic fuzz inputs, deliberately malformed.
    rng = random.Random(2)
    tokens = [*"00123456789..-+ed\x01 \xa0", "0000", "99999"]
    inputs = {"".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(20_000)}

    def reference_parse_number(cell):
        trimmed = cell.strip()
        integer_part, point, decimals = trimmed.removeprefix("-").partition(".")
        valid_decimals = not point or (decimals.isdigit() and len(decimals) <= 6)
        return (
            Decimal(trimmed)
            if integer_part.isdigit() and len(integer_part) <= 9 and valid_decimals
            else None
        )

    expected = {cell: reference_parse_number(cell) for cell in inputs}
    assert apply_column_function(spark, cells.parse_number, inputs) == expected
    expected_integers = {
        cell: None if n is None or n % 1 else n for cell, n in expected.items()
    }
    assert apply_column_function(spark, cells.parse_whole, inputs) == expected_integers


def test_only_null_and_whitespace_are_blank(spark):
    blank = [None, "", " \t", "\xa0\u3000"]
    non_blank = ["!", "~~", " a", "é", "\x01"]
    expected = dict.fromkeys(blank, True) | dict.fromkeys(non_blank, False)
    assert apply_column_function(spark, text.is_blank, expected) == expected


def test_parse_whole_accepts_zero_fractional_part(spark):
    expected = {
        "12.0": 12,
        "-3": -3,
        "5\n": 5,
        "12.5": None,
        "1.0000000": None,
        "1.000001": None,
    }
    assert apply_column_function(spark, cells.parse_whole, expected) == expected


def test_parse_date_accepts_only_valid_iso_dates_from_1900(spark):
    valid = {"2024-02-29": date(2024, 2, 29), "1900-01-01": date(1900, 1, 1)}
    invalid = ["2025-02-29", "1899-12-31", "2025-1-06", " 2025-01-06", "2025-01-06\n"]
    invalid += ["2025-01-06T00", "2025-01", None]
    assert apply_column_function(
        spark, cells.parse_date, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_trim_and_number_parsing_strip_same_whitespace(spark):
    separators = set("\x1c\x1d\x1e\x1f")
    spaces = {
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if chr(code_point).isspace()
    } - separators
    characters = [
        (chr(code_point),) for code_point in (*range(0xD800), *range(0xE000, 0x11000))
    ]
    whitespace_df = literal_frame(spark, characters, "cell string").filter(
        text.trim("cell") == ""
    )
    assert {row.cell for row in whitespace_df.collect()} == spaces
    padded = [f"{space}1{space}" for space in spaces]
    assert set(apply_column_function(spark, text.trim, padded).values()) == {"1"}
    assert set(apply_column_function(spark, cells.parse_whole, padded).values()) == {1}
    assert (
        apply_column_function(
            spark, cells.parse_whole, ["\N{ZERO WIDTH SPACE}1"]
        ).popitem()[1]
        is None
    )


def test_trim_preserves_long_inner_whitespace(spark):
    value = "a" + " " * 500_000 + "b"
    assert (
        apply_column_function(spark, text.trim, [f"\t{value}\n"]).popitem()[1] == value
    )


def test_title_case_capitalizes_after_any_non_letter(spark):
    labels = [
        "ready-to-eat",
        "KIDS' o'CORNER",
        "café éCLAIR",
        "4x4 oil",
        "",
        "ΟΔΟΣ",
        "İÇECEK",
    ]
    assert apply_column_function(spark, text.title_case, labels) == {
        label: label.title() for label in labels
    }


@pytest.mark.parametrize("half_even", [False, True])
def test_rounded_ratio_is_exact_at_and_near_ties(spark, half_even):
    near_ties = [(5 * 10**14 + offset, 10**17) for offset in (-1, 0, 1)]
    pairs = [(a, b) for a in range(-30, 31) for b in (-8, 3, 8, 40, 200)] + near_ties
    df = literal_frame(spark, [*pairs, (1, 0)], "a bigint, b bigint")
    rounded_df = df.select(
        "a", "b", numbers.rounded_ratio("a", "b", half_even=half_even)
    )

    mode = ROUND_HALF_EVEN if half_even else ROUND_HALF_UP
    with localcontext(prec=60):
        expected = {
            (a, b): (Decimal(a) / b).quantize(Decimal("0.01"), mode) for a, b in pairs
        }
    assert {(a, b): value for a, b, value in rounded_df.collect()} == expected | {
        (1, 0): None
    }


def test_ceiling_div_rounds_up_positive_and_negative_values(spark):
    counts = [-29, -28, -1, 0, 1, 28, 29, 28 * 10**16 + 1]
    df = literal_frame(spark, [(count,) for count in counts], "n bigint")
    actual = dict(df.select("n", numbers.ceiling_div(F.col("n"), 28)).collect())
    assert actual == {count: math.ceil(Fraction(count, 28)) for count in counts}


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        ([(1.0, 6.0), (2.0, 4.0), (3.0, 2.0)], pytest.approx(-1)),
        ([(1.0, 0.1), (2.0, 0.1), (3.0, 0.1)], None),
        ([(1.0, 1.0)], None),
        ([(1.0, 1.0), (math.nan, 2.0), (3.0, 4.0)], None),
    ],
)
def test_correlation_is_null_where_undefined(spark, points, expected):
    df = literal_frame(spark, points, "x double, y double")
    assert df.agg(numbers.correlation("x", "y")).first()[0] == expected
