"""Exact quantiles computed without collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    struct,
    when,
)

from churnloom.functions.sketches import RANK_ACCURACY, approx_quantiles
from churnloom.operators.joins import broadcast_if_small, is_small
from churnloom.operators.ordering import with_running_totals

# Half-width of the bracket around each quantile, set to several times the sketch's rank error.
_BRACKET_MARGIN = 5 / RANK_ACCURACY


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    quantiles: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute `row_count` and the named quantiles per group, interpolating linearly and ignoring nulls."""
    df = df.select(*by, value_col).filter(col(value_col).isNotNull())
    if not is_small(df):
        df = _collapse_between_quantiles(df, value_col, list(quantiles.values()), by)
    cumulative_df = with_running_totals(
        _value_counts(df, value_col, by), [value_col], ["occurrences"], by
    )
    return cumulative_df.groupBy(*by).agg(
        F.sum("occurrences").alias("row_count"),
        *(
            _interpolate_quantile(value_col, quantile).alias(name)
            for name, quantile in quantiles.items()
        ),
    )


def equal_frequency_splits(
    df: DataFrame, value_col: str, num_bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return split points (inclusive upper bounds) for at most `num_bins` equal-frequency bins per group.

    A group with at most `num_bins` distinct values is split after every value except its largest.
    """
    counts = _value_counts(df, value_col, by).withColumn("distinct_values", lit(1))
    cumulative_df = with_running_totals(
        counts, [value_col], ["occurrences", "distinct_values"], by
    )
    running_count = col("running_occurrences")
    total = col("total_occurrences")
    preceding_count = running_count - col("occurrences")
    crosses_boundary = floor(running_count * num_bins / total) > floor(
        preceding_count * num_bins / total
    )
    is_split = (running_count < total) & (
        crosses_boundary | (col("total_distinct_values") <= num_bins)
    )
    return cumulative_df.filter(is_split).select(*by, value_col)


def _collapse_between_quantiles(
    df: DataFrame, value_col: str, quantiles: Sequence[float], by: Sequence[str]
) -> DataFrame:
    """Collapse values between the requested quantiles to reduce the number of distinct values to sort.

    A sketch gives a narrow bracket around each quantile. Values outside the brackets are replaced with
    the nearest edge below them, or the first edge if there is none. This preserves ranks within brackets.
    """
    probabilities = [
        min(max(q + margin, 0), 1)
        for q in sorted(quantiles)
        for margin in (-_BRACKET_MARGIN, _BRACKET_MARGIN)
    ]
    keyed_df = df.withColumn("_group", struct(lit(0), *by))
    brackets = (
        keyed_df.groupBy("_group")
        .agg(
            approx_quantiles(value_col, probabilities).alias("_edges"),
            count("*").alias("_size"),
        )
        .filter(col("_size") >= RANK_ACCURACY)
    )
    value, edges = col(value_col), col("_edges")
    clamped = (
        when(value >= edges[i], least(value, edges[i + 1]))
        for i in range(0, len(probabilities), 2)
    )
    collapsed = coalesce(greatest(edges[0], *clamped), value)
    if not by:
        return df.withColumn("_edges", brackets.select("_edges").scalar()).select(
            collapsed.alias(value_col)
        )
    return keyed_df.join(broadcast_if_small(brackets), "_group", "left").select(
        *by, collapsed.alias(value_col)
    )


def _value_counts(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*by, value_col)
        .agg(count("*").alias("occurrences"))
    )


def _interpolate_quantile(value_col: str, quantile: float) -> Column:
    target_rank = (col("total_occurrences") - 1) * float(quantile)
    first_rank = col("running_occurrences") - col("occurrences")
    low = F.max(when(first_rank <= floor(target_rank), col(value_col)))
    high = F.max(when(first_rank <= ceil(target_rank), col(value_col)))
    fraction = F.max(target_rank % 1)
    return least(greatest(low * (1 - fraction) + high * fraction, low), high)
