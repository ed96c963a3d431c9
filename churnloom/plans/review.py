"""Reconciliation of stored scoring runs and evaluation at each model's own threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from churnloom.config import LABEL, SCORE
from churnloom.evaluation.curves import ThresholdSweep
from churnloom.evaluation.thresholds import CONFUSION_COLUMNS
from churnloom.evaluation.usable import filter_result_sets
from churnloom.operators.joins import broadcast_if_small
from churnloom.plans.holdout import (
    read_outcomes,
    new_report_timestamp,
    with_run_thresholds,
    unpaired_keys,
)
from churnloom.sources.run_store import Run, RunStore
from churnloom.sources.scratch import stage_as_table


def import_thresholds(store: RunStore, scores: DataFrame) -> None:
    """Save the threshold with the best test-set F1 for each model that has no stored threshold."""
    best_thresholds = ThresholdSweep.of(
        filter_result_sets(scores, "test"), ["model_id"]
    ).figures("best_threshold")
    models = (
        scores.select("model_id", "model_type")
        .distinct()
        .join(best_thresholds, "model_id")
    )
    for model in models.collect():
        if store.threshold_of(model.model_type, model.model_id) is None:
            store.save_threshold(model.model_type, model.model_id, model.best_threshold)


def review_runs(
    store: RunStore, run: Run = Run(), skip_unfinished: bool = False
) -> DataFrame:
    """Return one row per matching run, with label/score match counts and metrics at its model's threshold.

    `flagged` counts every stored score above the threshold; confusion counts cover only matched rows.
    Keys missing a label or score are written to a new report in the run's folder. An unfinished run
    raises an error naming it unless `skip_unfinished` is set.
    """
    runs = with_run_thresholds(store, store.finished_runs(run, skip_unfinished))
    outcomes = stage_as_table(
        read_outcomes(store, run).join(broadcast_if_small(runs), list(Run._fields))
    )
    store.write_table(
        "unpaired_keys", unpaired_keys(outcomes), report=new_report_timestamp()
    )

    missing_side = col("lacking")
    is_flagged = col(SCORE) > col("threshold")
    label = col(LABEL)
    conditions = {
        "paired": missing_side.isNull(),
        "label_only": missing_side == "scores",
        "score_only": missing_side == "labels",
        "flagged": is_flagged,
        "tp": is_flagged & (label == 1),
        "fp": is_flagged & (label == 0),
        "fn": ~is_flagged & (label == 1),
        "tn": ~is_flagged & (label == 0),
    }
    id_cols = ["model_id", "run_id"]
    threshold_cols = ["threshold", "threshold_source"]
    count_exprs = (
        count_if(condition).alias(name) for name, condition in conditions.items()
    )
    counts = outcomes.groupBy(*id_cols, *threshold_cols).agg(*count_exprs)
    summary = (
        runs.select(*id_cols, *threshold_cols)
        .distinct()
        .join(counts, [*id_cols, *threshold_cols], "left")
        .fillna(0)
    )
    return summary.select(
        *id_cols,
        "paired",
        "label_only",
        "score_only",
        *threshold_cols,
        "flagged",
        *CONFUSION_COLUMNS,
    )
