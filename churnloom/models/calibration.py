"""Platt scaling: convert margins or raw scores to probabilities with a fitted sigmoid (Platt, 1999)."""

from __future__ import annotations

import math
from collections.abc import Hashable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    map_from_entries,
    stddev_pop,
    struct,
    try_element_at,
)

from churnloom.config import KEY, LABEL, SCORE
from churnloom.evaluation.usable import (
    filter_result_sets,
    labelled,
    filter_valid_scores,
)
from churnloom.functions.numbers import sigmoid
from churnloom.models.newton import LossDerivatives, Points, minimize
from churnloom.sources.scratch import stage

_TOLERANCE = 1e-11
_RIDGE = 1e-12 * np.eye(2)


class SigmoidCalibration(NamedTuple):
    """Parameters of the calibrated log odds, `slope * (value - centre) + level`."""

    slope: float
    centre: float
    level: float


def fit_sigmoids(
    rows: DataFrame, value: Column, model: Column
) -> dict[Hashable, SigmoidCalibration]:
    """Fit a sigmoid of `value` for each model by minimising cross-entropy against smoothed labels.

    Each Newton step runs one aggregation over all models. Values are standardised during fitting so
    that a narrow score range does not hurt convergence.
    """
    counts_df = stage(
        rows.groupBy(model.alias("model"), value.alias("value")).agg(
            count_if(col(LABEL) == 1).alias("positives"), count("*").alias("rows")
        )
    )
    stats_df = counts_df.groupBy("model").agg(
        F.sum("positives"), F.sum("rows"), avg("value"), stddev_pop("value")
    )
    constants, initial_params = {}, {}
    for model_id, positives, total, mean, stddev in stats_df.collect():
        negatives = total - positives
        constants[model_id] = (
            mean,
            stddev or 1.0,
            (positives + 1) / (positives + 2),
            1 / (negatives + 2),
        )
        initial_params[model_id] = np.array(
            [0.0, math.log((positives + 1) / (negatives + 1))]
        )

    def evaluate_loss(params: Points) -> dict[Hashable, LossDerivatives]:
        return _cross_entropy(
            counts_df, {key: (*params[key], *constants[key]) for key in params}
        )

    return {
        model_id: SigmoidCalibration(
            slope / constants[model_id][1], constants[model_id][0], intercept
        )
        for model_id, (slope, intercept) in minimize(
            evaluate_loss, initial_params, _TOLERANCE
        ).items()
    }


def calibrate_scores(scores_df: DataFrame) -> DataFrame:
    """Fit a calibration on each model's test set and apply it to that model's scoring runs."""
    sigmoids = fit_sigmoids(
        labelled(filter_result_sets(scores_df, "test")), col(SCORE), col("model_id")
    )
    future_df = _with_lookup_columns(
        filter_valid_scores(filter_result_sets(scores_df, "future")),
        "model_id",
        sigmoids,
        SigmoidCalibration._fields,
    )
    calibrated = sigmoid(col("slope") * (col(SCORE) - col("centre")) + col("level"))
    return future_df.select(
        KEY, "model_id", "run_id", SCORE, calibrated.alias("calibrated_score")
    )


def _cross_entropy(
    counts_df: DataFrame, params_by_model: Mapping[Hashable, Sequence[float]]
) -> dict[Hashable, LossDerivatives]:
    param_cols = (
        "slope",
        "level",
        "centre",
        "spread",
        "positive_target",
        "negative_target",
    )
    terms_df = _with_lookup_columns(
        counts_df, "model", params_by_model, param_cols
    ).selectExpr(
        "model",
        "(value - centre) / spread AS x",
        "slope * x + level AS margin",
        "1 / (1 + exp(-margin)) AS chance",
        "positives * positive_target + (rows - positives) * negative_target AS target",
        "rows * (greatest(margin, 0) + log1p(exp(-abs(margin)))) - target * margin AS loss",
        "rows * chance - target AS error",
        "rows * chance * (1 - chance) AS bend",
    )
    sum_terms = ("loss", "error * x", "error", "bend * x * x", "bend * x", "bend")
    totals_df = terms_df.groupBy("model").agg(
        *(expr(f"sum({term})") for term in sum_terms)
    )
    return {
        model_id: LossDerivatives(
            loss,
            np.array([d_slope, d_intercept]),
            np.array([[h00, h01], [h01, h11]]) + _RIDGE,
        )
        for model_id, loss, d_slope, d_intercept, h00, h01, h11 in totals_df.collect()
    }


def _with_lookup_columns(
    df: DataFrame,
    key_col: str,
    lookup: Mapping[Hashable, Sequence[float]],
    output_cols: Sequence[str],
) -> DataFrame:
    """Filter to rows whose key is in `lookup` and add the matching values as `output_cols`."""
    entries = [
        struct(lit(model_id), lit([float(value) for value in values]))
        for model_id, values in lookup.items()
    ]
    typed_entries = array(*entries).cast(
        "array<struct<model: string, numbers: array<double>>>"
    )
    matched_values = try_element_at(map_from_entries(typed_entries), col(key_col))
    return df.filter(matched_values.isNotNull()).withColumns(
        {name: matched_values[i] for i, name in enumerate(output_cols)}
    )
