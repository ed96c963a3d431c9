"""Numeric expressions that handle missing values and division by zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    exp,
    floor,
    lit,
    nanvl,
    nullif,
    try_divide,
    when,
)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null."""
    return nanvl(value, lit(None).cast("double"))


def fallback_key(
    key: Column | str, fallback: Column | str, unknown_key: int = 0
) -> Column:
    """Return `key`, or `fallback` if it is null or the warehouse's sentinel for unknown."""
    return coalesce(nullif(key, lit(unknown_key)), fallback)


def safe_divide(
    numerator: Column | str, denominator: Column | str, if_empty: float | None = None
) -> Column:
    """Return `numerator / denominator`, or `if_empty` if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(if_empty))


def f1(
    true_positives: Column, predicted_positives: Column, actual_positives: Column
) -> Column:
    """Compute the F1 score from counts, returning 0 if precision or recall is undefined."""
    return safe_divide(
        2 * true_positives, predicted_positives + actual_positives, if_empty=0.0
    )


def percent(count: Column, total: Column) -> Column:
    """Return `count` as a percentage of `total`, rounded half-even to two decimals, or null if `total` is 0.

    Rounding uses integer arithmetic because a double cannot represent most ties exactly.
    """
    divisor = nullif(total, lit(0))
    basis_points = call_function("div", count * 10_000, divisor)
    rounds_up = 2 * (count * 10_000 % divisor) + basis_points % 2 > divisor
    return (basis_points + rounds_up.cast("int")) / 100


def sigmoid(margin: Column) -> Column:
    """Convert the log odds `margin` to a probability."""
    return 1 / (1 + exp(-margin))


def unit_bin(value: Column, num_bins: int) -> Column:
    """Return the zero-based index of the value's equal-width bin over [0, 1]. The last bin includes 1.

    Bin edges are the doubles `i * (1 / num_bins)`. Floating-point error can put the scaled value off
    by one bin, so the initial estimate is checked against both of its edges.
    """
    width = 1 / num_bins
    estimate = floor(value * num_bins)
    too_high = (value < estimate * width).cast("int")
    too_low = (value >= (estimate + 1) * width).cast("int")
    return (
        when(value == 1, num_bins - 1)
        .otherwise(estimate - too_high + too_low)
        .cast("int")
    )
