"""ROC and precision-recall curves and their AUCs, computed from a single threshold sweep."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    struct,
    when,
)

from churnloom.config import LABEL, SCORE
from churnloom.evaluation.usable import labelled
from churnloom.functions.numbers import f1, safe_divide
from churnloom.functions.sketches import approx_quantiles
from churnloom.operators.ordering import with_running_totals
from churnloom.sources.scratch import stage

# Number of quantiles used to approximate each label's score distribution when estimating ROC AUC.
SUMMARY_POINTS = 2000


@dataclass(frozen=True)
class ThresholdSweep:
    """Label counts per group and distinct score, accumulated in descending score order.

    `positives` and `negatives` count the records with exactly that score, while `tp` and `fp` count
    those at or above it. Scores are never rounded or binned.
    """

    points: DataFrame
    by: Sequence[str]

    @classmethod
    def of(cls, scores: DataFrame, by: Sequence[str] = ()) -> ThresholdSweep:
        """Build a sweep from the rows that have both a label and a valid score."""
        return cls.of_counts(
            labelled(scores).groupBy(*by, SCORE).agg(*_label_counts()), by
        )

    @classmethod
    def of_counts(cls, counts: DataFrame, by: Sequence[str] = ()) -> ThresholdSweep:
        """Build a sweep from `positives` and `negatives` counts pre-aggregated by group and score."""
        points = with_running_totals(
            counts, [desc(SCORE)], ["positives", "negatives"], by
        )
        column_mapping = {"running_positives": "tp", "running_negatives": "fp"}
        return cls(points.withColumnsRenamed(column_mapping), by)

    def staged(self) -> ThresholdSweep:
        """Return a materialized sweep that several report tables can reuse without recomputation."""
        return replace(self, points=stage(self.points))

    def roc_curve(self) -> DataFrame:
        """Return the ROC points, including the origin and dropping collinear points between equal steps."""
        is_redundant = (col("positives") == col("next_positives")) & (
            col("negatives") == col("next_negatives")
        )
        vertices = self.points.filter(
            _is_highest_score() | _is_lowest_score() | ~is_redundant
        )
        points = _with_curve_endpoint(
            vertices,
            at=_is_highest_score(),
            own={"tp": col("tp"), "fp": col("fp"), "threshold": col(SCORE)},
            extra={"tp": lit(0), "fp": lit(0), "threshold": lit(None)},
        )
        return points.select(
            *self.by,
            "tp",
            "fp",
            "threshold",
            safe_divide("fp", "total_negatives").alias("fpr"),
            safe_divide("tp", "total_positives").alias("tpr"),
        )

    def pr_curve(self) -> DataFrame:
        """Return precision and recall when flagging the rows strictly above each score.

        Includes an endpoint at threshold 0 where every row is flagged.
        """
        points = _with_curve_endpoint(
            self.points,
            at=_is_lowest_score(),
            own={
                "flagged": _count_above(),
                "hits": _tp_above(),
                "threshold": col(SCORE),
            },
            extra={
                "flagged": _count_at_or_above(),
                "hits": col("tp"),
                "threshold": lit(0.0),
            },
        )
        return points.select(
            *self.by,
            "flagged",
            "threshold",
            safe_divide("hits", "flagged", if_empty=1.0).alias("precision"),
            safe_divide("hits", "total_positives").alias("recall"),
        )

    def threshold_curves(self) -> DataFrame:
        """Return precision and recall at every threshold above 0, in long format."""
        curve = self.pr_curve().filter(col("threshold") > 0)
        return curve.unpivot(
            [*self.by, "threshold"], ["precision", "recall"], "metric", "value"
        )

    def summary(self, *extra_aggs: Column) -> DataFrame:
        """Return row counts, AUC metrics and the best-F1 threshold for each group.

        F1 is computed with `score >= threshold`, and ties go to the lowest threshold. The confusion
        counts use `score > threshold` to match the outreach lists. `extra_aggs` are additional
        aggregates over the points, computed in the same pass.
        """
        positives = col("positives")
        negatives = col("negatives")
        total_positives = F.sum(positives)
        total_negatives = F.sum(negatives)
        u_statistic = F.sum(negatives * (col("tp") - positives / 2))
        precision = col("tp") / _count_at_or_above()
        prev_precision = safe_divide(_tp_above(), _count_above(), if_empty=1.0)
        best_point = F.max(
            struct(
                f1(col("tp"), _count_at_or_above(), col("total_positives")).alias("f1"),
                _count_at_or_above().alias("reached"),
                col(SCORE),
                _tp_above().alias("tp"),
                (col("fp") - negatives).alias("fp"),
            )
        )
        return self.points.groupBy(*self.by).agg(
            (total_positives + total_negatives).alias("row_count"),
            total_positives.alias("positives"),
            total_negatives.alias("negatives"),
            safe_divide(
                u_statistic, total_positives.cast("double") * total_negatives
            ).alias("roc_auc"),
            safe_divide(
                F.sum(positives * (precision + prev_precision) / 2), total_positives
            ).alias("pr_auc"),
            safe_divide(F.sum(positives * precision), total_positives).alias(
                "average_precision"
            ),
            best_point[SCORE].alias("best_threshold"),
            best_point["f1"].alias("best_f1"),
            best_point["tp"].alias("tp"),
            best_point["fp"].alias("fp"),
            (total_positives - best_point["tp"]).alias("fn"),
            (total_negatives - best_point["fp"]).alias("tn"),
            *extra_aggs,
        )

    def figures(self, *metric_names: str) -> DataFrame:
        """Select the grouping columns and the given metrics from `summary`. Spark prunes the rest."""
        return self.summary().select(*self.by, *metric_names)


def estimate_roc_auc(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Estimate ROC AUC to within 0.001, in one pass and without sorting the scores.

    Evenly spaced quantiles approximate each label's score distribution. Unlike fixed bins, they
    adapt to scores concentrated in a narrow range and preserve ties.
    """
    midpoints = [(i + 0.5) / SUMMARY_POINTS for i in range(SUMMARY_POINTS)]
    label_quantiles = (
        labelled(scores)
        .groupBy(*by, LABEL)
        .agg(
            count("*").alias("rows"), approx_quantiles(SCORE, midpoints).alias("points")
        )
    )
    is_positive = col(LABEL) == 1
    cumulative_window = Window.partitionBy(*by).orderBy(desc(SCORE))
    tie_window = cumulative_window.rangeBetween(Window.currentRow, Window.currentRow)
    positives_above = (
        F.sum(LABEL).over(cumulative_window) - F.sum(LABEL).over(tie_window) / 2
    )
    pair_count = count_if(is_positive) * count_if(~is_positive)
    return (
        label_quantiles.select(*by, LABEL, "rows", explode("points").alias(SCORE))
        .withColumn("beaten_by", positives_above)
        .groupBy(*by)
        .agg(
            F.max(when(is_positive, col("rows")).otherwise(0)).alias("positives"),
            F.max(when(~is_positive, col("rows")).otherwise(0)).alias("negatives"),
            safe_divide(F.sum(when(~is_positive, col("beaten_by"))), pair_count).alias(
                "roc_auc_estimate"
            ),
        )
    )


def _label_counts() -> list[Column]:
    return [
        count_if(col(LABEL) == 1).alias("positives"),
        count_if(col(LABEL) == 0).alias("negatives"),
    ]


def _count_at_or_above() -> Column:
    return expr("tp + fp")


def _count_above() -> Column:
    return expr("tp + fp - positives - negatives")


def _tp_above() -> Column:
    return expr("tp - positives")


def _is_highest_score() -> Column:
    return _count_above() == 0


def _is_lowest_score() -> Column:
    return expr("tp + fp = total_positives + total_negatives")


def _with_curve_endpoint(
    points: DataFrame, at: Column, own: dict[str, Column], extra: dict[str, Column]
) -> DataFrame:
    """Add a curve endpoint by exploding the row matching `at` into two, avoiding a second scan.

    Original rows take their column values from `own`, and the endpoint takes them from `extra`.
    """
    endpoint_flags = when(at, lit([False, True])).otherwise(lit([False]))
    return points.withColumn("is_extra", explode(endpoint_flags)).withColumns(
        {name: when(col("is_extra"), extra[name]).otherwise(own[name]) for name in own}
    )
