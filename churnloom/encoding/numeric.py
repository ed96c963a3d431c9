"""Imputation and scaling of numeric features.

MLlib's Imputer uses an approximate median and its StandardScaler uses the sample standard deviation,
so the exact median and the population standard deviation are computed here.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, stddev_pop

from churnloom.encoding.spec import FeatureSpec
from churnloom.operators.quantiles import exact_quantiles
from churnloom.operators.reshape import unpivot_features


@dataclass(frozen=True)
class NumericRule:
    """A column's imputation and scaling parameters. `fill` is None if there were no values to fit."""

    name: str
    fill: float | None
    mean: float = 0.0
    deviation: float = 1.0

    def sql(self) -> str:
        """Return the SQL expression for the imputed and scaled value."""
        if self.fill is None:
            return "CAST(NULL AS double)"
        imputed_sql = (
            f"coalesce({finite_or_null_sql(self.name)}, double('{self.fill}'))"
        )
        return f"({imputed_sql} - double('{self.mean}')) / double('{self.deviation}')"


def finite_or_null_sql(col_name: str) -> str:
    """Return a SQL expression that casts a column to double and maps non-finite values to null."""
    return f"if(abs(double(`{col_name}`)) < double('inf'), double(`{col_name}`), NULL)"


def fit_numeric(
    train_df: DataFrame, spec: FeatureSpec, standardize: bool
) -> list[NumericRule]:
    """Fit imputation rules (median for intervals, 0 for counts), with optional z-score scaling."""
    medians = _compute_medians(train_df, spec.names("interval"))
    rules = [NumericRule(name, medians.get(name)) for name in spec.names("interval")]
    rules += [NumericRule(name, 0.0) for name in spec.names("count")]
    return _fit_scaling(train_df, rules) if standardize and rules else rules


def apply_numeric(
    df: DataFrame, rules: list[NumericRule], keep: list[str]
) -> DataFrame:
    """Select the `keep` columns, followed by each rule's transformed column as a double."""
    return df.selectExpr(*keep, *(f"{rule.sql()} AS `{rule.name}`" for rule in rules))


def unpivot_numeric(
    df: DataFrame, col_names: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the given columns into `feature` and `value`, mapping non-finite values to null."""
    long_df = unpivot_features(
        df, {name: finite_or_null_sql(name) for name in col_names}, "value", keep
    )
    return long_df.withColumn("value", col("value").cast("double"))


def _compute_medians(df: DataFrame, col_names: list[str]) -> dict[str, float]:
    medians_df = exact_quantiles(
        unpivot_numeric(df, col_names), "value", {"median": 0.5}, by=["feature"]
    )
    return {row.feature: row.median for row in medians_df.collect()}


def _fit_scaling(df: DataFrame, rules: list[NumericRule]) -> list[NumericRule]:
    imputed_df = unpivot_features(
        df, {rule.name: rule.sql() for rule in rules}, "value"
    ).dropna()
    stats_df = imputed_df.groupBy("feature").agg(
        F.min("value"), F.max("value"), avg("value"), stddev_pop("value")
    )
    rules_by_name = {rule.name: rule for rule in rules}
    for name, min_value, max_value, mean, stddev in stats_df.collect():
        # Floating-point error can give a constant column a non-zero stddev, so compare min and max.
        if min_value == max_value:
            mean, stddev = min_value, 1.0
        rules_by_name[name] = replace(
            rules_by_name[name], mean=mean, deviation=stddev or 1.0
        )
    return list(rules_by_name.values())
