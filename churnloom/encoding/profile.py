"""Feature profiling reports: missing values, unseen values and churn by segment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    when,
)

from churnloom.config import KEY, LABEL
from churnloom.encoding.numeric import unpivot_numeric
from churnloom.encoding.spec import FeatureSpec
from churnloom.encoding.vocabulary import MISSING_CATEGORY, explode_terms
from churnloom.functions.sketches import approx_quantiles
from churnloom.operators.joins import Dimension, join_star
from churnloom.operators.reshape import unpivot_features
from churnloom.sources.scratch import create_local_dataframe


def compute_feature_coverage(
    df: DataFrame, spec: FeatureSpec, is_training: Column
) -> DataFrame:
    """Count missing values and values unseen in training for each numeric or nominal feature.

    A number is unseen if it is outside the training range, and a category if no training row has it.
    """
    df = df.withColumn("training", is_training)
    counts_df = _compute_numeric_coverage(df, spec).unionByName(
        _compute_nominal_coverage(df, spec), allowMissingColumns=True
    )
    report_df = (
        _create_feature_list_df(df, spec, spec.numeric + spec.nominal)
        .join(counts_df, "feature", "left")
        .fillna(0)
    )
    return report_df.select(
        "feature",
        "kind",
        "training_missing",
        "later_missing",
        when(col("kind") == "nominal", col("categories")).alias("categories"),
        "later_unseen",
    )


def estimate_medians(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Return present and missing counts and an approximate median for each interval column."""
    interval_cols = spec.names("interval")
    estimates_df = (
        unpivot_numeric(df, interval_cols)
        .groupBy("feature")
        .agg(
            count("value").alias("present"),
            count_if(col("value").isNull()).alias("missing"),
            approx_quantiles("value", [0.5])[0].alias("median_estimate"),
        )
    )
    report_df = (
        _create_feature_list_df(df, spec, interval_cols)
        .drop("kind")
        .join(estimates_df, "feature", "left")
    )
    return report_df.fillna(0, ["present", "missing"])


def compute_segment_churn(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Compute member count, churn count and churn rate by window, nominal feature and category.

    Only the few members with multiple rows in a window keep their ID as a shuffle key. All other rows
    are pre-aggregated, which avoids shuffling the full table once per column.
    """
    duplicates_df = df.groupBy("window_stop", "member_id").count().filter("count > 1")
    duplicates_df = duplicates_df.selectExpr(
        "member_id", "member_id AS repeating_id"
    ).distinct()
    flagged_df = join_star(
        df, [Dimension(duplicates_df, "member_id", "left")], spread_by=[KEY]
    )

    segment_cols = ["window_stop", "feature", "category"]
    return (
        explode_terms(
            flagged_df,
            FeatureSpec.of(nominal=spec.nominal),
            ["window_stop", "repeating_id", LABEL],
        )
        .withColumnRenamed("term", "category")
        .groupBy(*segment_cols, "repeating_id")
        .agg(
            expr("if(repeating_id IS NULL, count(*), 1) AS members"),
            expr(f"if(repeating_id IS NULL, sum({LABEL}), max({LABEL})) AS leavers"),
        )
        .groupBy(*segment_cols)
        .agg(F.sum("members").alias("members"), F.sum("leavers").alias("leavers"))
        .withColumn("churn_rate", col("leavers") / col("members"))
    )


def _create_feature_list_df(
    df: DataFrame, spec: FeatureSpec, col_names: list[str]
) -> DataFrame:
    """Create one row per feature, so that reports list every feature even for empty input."""
    features = [(name, spec.kind_of(name)) for name in col_names]
    return create_local_dataframe(
        df.sparkSession, features, "feature string, kind string"
    )


def _compute_numeric_coverage(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    long_df = unpivot_numeric(df, spec.numeric, ["training"])
    ranges_df = (
        long_df.filter("training")
        .groupBy("feature")
        .agg(F.min("value").alias("lowest"), F.max("value").alias("highest"))
    )
    is_training = col("training")
    is_missing = col("value").isNull()
    in_range = col("value").between(col("lowest"), col("highest")).eqNullSafe(True)
    # Safe to broadcast: there is one range per feature, regardless of the input size.
    return (
        long_df.join(broadcast(ranges_df), "feature", "left")
        .groupBy("feature")
        .agg(
            count_if(is_training & is_missing).alias("training_missing"),
            count_if(~is_training & is_missing).alias("later_missing"),
            count_if(~is_training & ~is_missing & ~in_range).alias("later_unseen"),
        )
    )


def _compute_nominal_coverage(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    long_df = unpivot_features(
        df, {name: f"string(`{name}`)" for name in spec.nominal}, "value", ["training"]
    )
    is_training = col("training")
    is_missing = col("value").isNull()
    is_seen = col("seen")
    return (
        long_df.groupBy("feature", coalesce("value", lit(MISSING_CATEGORY)))
        .agg(
            count_if(is_training & is_missing).alias("training_missing"),
            count_if(~is_training & is_missing).alias("later_missing"),
            count_if(~is_training).alias("later_rows"),
            bool_or(is_training).alias("seen"),
        )
        .groupBy("feature")
        .agg(
            F.sum("training_missing").alias("training_missing"),
            F.sum("later_missing").alias("later_missing"),
            count_if(is_seen).alias("categories"),
            F.sum(when(~is_seen, col("later_rows"))).alias("later_unseen"),
        )
    )
