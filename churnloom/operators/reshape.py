"""Reshaping and type conversions that do not require a shuffle."""

from __future__ import annotations

import operator
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, when

from churnloom.config import ObservationWindow


def explode_by_window(
    df: DataFrame,
    windows: Sequence[ObservationWindow],
    window_predicate: Callable[[ObservationWindow], Column],
) -> DataFrame:
    """Emit each row once per matching observation window, identified by `window_stop`.

    The windows share a single table scan, and their predicates are pushed down to that scan.
    """
    if not windows or len({window.stop for window in windows}) < len(windows):
        raise ValueError(
            "One or more windows are needed, each with a different last day"
        )
    conditions = [window_predicate(window) for window in windows]
    window_stops = array(
        *(
            when(condition, lit(window.stop))
            for condition, window in zip(conditions, windows)
        )
    )
    return (
        df.filter(reduce(operator.or_, conditions))
        .withColumn("window_stop", explode(window_stops))
        .filter(col("window_stop").isNotNull())
    )


def unpivot_features(
    df: DataFrame,
    feature_exprs: Mapping[str, str],
    value_col: str,
    id_cols: Sequence[str] = (),
) -> DataFrame:
    """Evaluate each feature's SQL expression and unpivot to `id_cols`, `feature` and `value_col`."""
    if not feature_exprs:
        return df.selectExpr(*id_cols, "'' AS feature", f"NULL AS {value_col}").filter(
            "false"
        )
    wide_df = df.selectExpr(
        *id_cols, *(f"{sql} AS `{feature}`" for feature, sql in feature_exprs.items())
    )
    return wide_df.unpivot(list(id_cols), None, "feature", value_col)


def normalize_types(df: DataFrame, nominal: Collection[str]) -> DataFrame:
    """Replace NaN with null and cast nominal columns to string, leaving other values unchanged."""

    def normalize_column(name: str, dtype: str) -> str:
        expr = f"nanvl(`{name}`, NULL)" if dtype in ("double", "float") else f"`{name}`"
        return f"CAST({expr} AS string)" if name in nominal else expr

    return df.selectExpr(
        *(f"{normalize_column(name, dtype)} AS `{name}`" for name, dtype in df.dtypes)
    )
