"""Test column expressions and window dates against hand-computed values."""

import math
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from churnloom.config import FIRST_WINDOW, ObservationWindow, PlanRules, shift_months
from churnloom.functions.dates import year_month
from churnloom.functions.geo import distance_km
from churnloom.functions.numbers import fallback_key, percent, unit_bin
from churnloom.functions.text import row_key, text_length, tokens, zip5
from churnloom.sources.scratch import create_local_dataframe


def evaluate_expression(spark, schema, rows, expression):
    return [
        row[0]
        for row in create_local_dataframe(spark, rows, schema)
        .select(expression)
        .collect()
    ]


def test_distance(spark):
    coords = [
        (0, 0, 0, 1),
        (0, 60, 1, 60),
        (0, 0, 180, 0),
        (12.3, 45.6, 12.3, 45.6),
        (0, 100, 180, 80),
    ]
    invalid = [
        (None, 0, 0, 0),
        (0, math.nan, 0, 0),
        (0, 0, math.inf, 0),
        (0, 0, 0, -math.inf),
    ]
    actual = evaluate_expression(
        spark,
        "a double, b double, c double, d double",
        coords + invalid,
        distance_km(*"abcd"),
    )
    assert actual == pytest.approx(
        [111.195066, 55.597004, 20015.111929, 0, 0] + [None] * 4, abs=1e-4
    )


def test_unit_bin_uses_double_precision_edges(spark):
    scores = [0, 0.58, 0.7, 0.82, 0.94, 1] + [edge * 0.02 for edge in range(50)]
    actual = evaluate_expression(
        spark, "score double", [[score] for score in scores], unit_bin(col("score"), 50)
    )
    assert actual == [0, 29, 34, 40, 46, 49, *range(50)]


def test_percent_rounds_half_to_even(spark):
    rows = [(1, 800), (3, 800), (1, 3), (2, 3), (201, 20_000), (5, 5), (0, 0)]
    actual = evaluate_expression(
        spark, "part long, whole long", rows, percent(col("part"), col("whole"))
    )
    assert actual == [0.12, 0.38, 33.33, 66.67, 1.0, 100.0, None]


def test_zip5_keeps_leading_zeros_and_text_length_ignores_trailing_spaces(spark):
    rows = [["01234-5678"], ["012  "], ["  123"], [None]]
    assert evaluate_expression(spark, "zip string", rows, zip5("zip")) == [
        "01234",
        "012  ",
        "  123",
        None,
    ]
    assert evaluate_expression(spark, "zip string", rows, text_length("zip")) == [
        10,
        3,
        5,
        None,
    ]


def test_tokens_split_on_unicode_whitespace(spark):
    rows = [["b\tb\u00a0A\u2003c:d\n"], [" "], [None]]
    assert evaluate_expression(spark, "text string", rows, tokens("text")) == [
        ["b", "b", "A", "c:d"],
        [],
        [],
    ]


def test_year_month(spark):
    assert evaluate_expression(
        spark, "key int", [[20200815], [-1], [None]], year_month("key")
    ) == [202008, -1, None]


def test_fallback_key(spark):
    rows = [(5, 9), (0, 9), (None, 9), (0, None)]
    assert evaluate_expression(
        spark, "own long, other long", rows, fallback_key("own", "other")
    ) == [5, 9, 9, None]


def test_row_key_avoids_concatenation_collisions(spark):
    rows = [("ab", ""), ("a", "b"), ("ab", None), (None, "ab")]
    assert (
        len(
            set(
                evaluate_expression(
                    spark, "x string, y string", rows, row_key("x", "y")
                )
            )
        )
        == 4
    )


def test_window_dates():
    assert PlanRules().claim_lookback(FIRST_WINDOW) == (
        date(2018, 12, 1),
        date(2020, 5, 31),
    )
    assert (FIRST_WINDOW.snapshot_month, FIRST_WINDOW.label_month) == (
        date(2020, 8, 1),
        date(2021, 8, 1),
    )
    leap_window = ObservationWindow(date(2020, 1, 1), date(2020, 2, 29))
    assert leap_window.yearly(2)[1] == ObservationWindow(
        date(2021, 1, 1), date(2021, 2, 28)
    )
    with pytest.raises(ValueError, match="before its start"):
        ObservationWindow(date(2020, 2, 1), date(2020, 1, 1))


@given(st.dates(date(1900, 1, 1), date(2200, 1, 1)), st.integers(-600, 600))
def test_shift_months_clamps_to_month_end(start_date, months):
    shifted = shift_months(start_date, months)
    assert (
        shifted.year - start_date.year
    ) * 12 + shifted.month - start_date.month == months
    assert shifted.day == start_date.day or 28 <= shifted.day < start_date.day
