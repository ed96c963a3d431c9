"""Fixed-size approximate aggregates for inputs too large to count or sort exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, hll_sketch_agg, percentile_approx

# 2**14 registers give distinct counts a standard error of about 0.8%.
REGISTER_BITS = 14

# The rank error of an approximate quantile is at most the row count divided by this value.
RANK_ACCURACY = 10_000


def distinct_sketch(value: Column | str) -> Column:
    """Build a mergeable HyperLogLog sketch of the non-null values."""
    return hll_sketch_agg(value, REGISTER_BITS)


def approx_quantiles(value: Column | str, quantiles: Sequence[float]) -> Column:
    """Return an array of approximate quantiles, each of which is a value from the input."""
    quantile_array = expr(
        f"array({', '.join(f'{float(quantile)!r}D' for quantile in quantiles)})"
    )
    return percentile_approx(value, quantile_array, RANK_ACCURACY)
