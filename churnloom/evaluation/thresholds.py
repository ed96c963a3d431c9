"""Classification metrics at fixed thresholds. Only scores strictly above a threshold are flagged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, inline

from churnloom.config import LABEL, OPERATING_THRESHOLD, SCORE
from churnloom.evaluation.usable import labelled
from churnloom.functions.numbers import f1, safe_divide

THRESHOLD_GRID = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)
CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")


def flag_above_threshold(threshold: float = OPERATING_THRESHOLD) -> Column:
    """Return a column that is 1 for scores above the threshold and 0 for scores at or below it."""
    return (col(SCORE) > threshold).cast("int")


def confusion_grid(
    scores: DataFrame,
    by: Sequence[str] = (),
    thresholds: Sequence[float] = THRESHOLD_GRID,
) -> DataFrame:
    """Compute the confusion matrix for each group at each threshold.

    All thresholds are counted in one aggregation without duplicating rows, so `scores` may be a
    streaming DataFrame.
    """

    def build_confusion_sql(threshold: float) -> str:
        above_threshold = f"{SCORE} > {float(threshold)!r}D"
        return f"""struct(
            {float(threshold)!r}D AS threshold,
            count_if({above_threshold} AND {LABEL} = 1) AS tp,
            count_if({above_threshold} AND {LABEL} = 0) AS fp,
            count_if(NOT {above_threshold} AND {LABEL} = 1) AS fn,
            count_if(NOT {above_threshold} AND {LABEL} = 0) AS tn
        )"""

    grid = expr(f"array({', '.join(map(build_confusion_sql, thresholds))})")
    return (
        labelled(scores)
        .groupBy(*by)
        .agg(grid.alias("grid"))
        .select(*by, inline("grid"))
    )


def with_classification_metrics(confusion_counts: DataFrame) -> DataFrame:
    """Add `flagged`, `precision`, `recall` and `f1` to confusion counts. Undefined metrics default to 0."""
    flagged_count = col("tp") + col("fp")
    positive_count = col("tp") + col("fn")
    return confusion_counts.withColumns(
        {
            "flagged": flagged_count,
            "precision": safe_divide("tp", flagged_count, if_empty=0.0),
            "recall": safe_divide("tp", positive_count, if_empty=0.0),
            "f1": f1(col("tp"), flagged_count, positive_count),
        }
    )


def precision_recall_grid(
    scores: DataFrame,
    by: Sequence[str] = (),
    thresholds: Sequence[float] = THRESHOLD_GRID,
) -> DataFrame:
    """Return the flagged row count, precision and recall for each group at each threshold."""
    metrics = with_classification_metrics(confusion_grid(scores, by, thresholds))
    return metrics.select(*by, "threshold", "flagged", "precision", "recall")
