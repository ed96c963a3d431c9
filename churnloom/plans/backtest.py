"""Resumable out-of-time backtest in three stages: train, score a later year and evaluate."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from churnloom.config import ObservationWindow
from churnloom.evaluation.curves import ThresholdSweep
from churnloom.evaluation.thresholds import CONFUSION_COLUMNS, confusion_grid
from churnloom.evaluation.usable import filter_result_sets
from churnloom.plans.feature_store import FeatureStore
from churnloom.plans.holdout import read_run_scores, report_holdout
from churnloom.plans.scoring import score_cohort
from churnloom.plans.training import (
    BY_RESULT_SET,
    TrainingPlan,
    read_training_scores,
    train,
)
from churnloom.session import run_concurrently
from churnloom.sources.folders import Folder
from churnloom.sources.run_store import Run, RunStore
from churnloom.sources.scratch import stage, stage_as_table
from churnloom.sources.stored_table import VersionedTable
from churnloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def backtest(
    source: Warehouse | FeatureStore,
    folder: Folder,
    plan: TrainingPlan,
    later_window: ObservationWindow,
    run_date: date,
) -> DataFrame:
    """Evaluate the test set's best threshold on the train, test and out-of-time ('future') sets.

    Stages share state only through the files under `folder`. Rerunning with the same folder
    resumes from the first incomplete stage.
    """
    store = RunStore(folder)
    request = repr((plan, later_window, run_date))
    if _run_stage_once(folder, "request", lambda: request) != request:
        raise ValueError(
            f"{folder.path} holds a backtest that was started with other arguments"
        )

    model_id = _run_stage_once(
        folder, "training", lambda: train(source, store, plan).model_id
    )

    def run_scoring() -> str:
        return score_cohort(
            source, store, plan.model_type, model_id, later_window, run_date
        ).run.run_id

    run = Run(
        plan.model_type,
        model_id,
        run_date,
        _run_stage_once(folder, "scoring", run_scoring),
    )
    result_table = VersionedTable(folder / "backtest")
    if not result_table.exists():
        steps = [lambda: _evaluate_run(store, run), lambda: report_holdout(store, run)]
        result_table.replace(run_concurrently(folder.spark, steps)[0])
    return result_table.read()


def _run_stage_once(folder: Folder, name: str, run_stage: Callable[[], str]) -> str:
    """Run a stage and save its result, or return the saved result if it has already completed."""
    stages_folder = folder / "_stages"
    result = stages_folder.read_note(f"{name}.json")
    if result is None:
        result = run_stage()
        stages_folder.write_note(f"{name}.json", result)
    else:
        log.info("Reusing the finished %s stage", name)
    return result


def _evaluate_run(store: RunStore, run: Run) -> DataFrame:
    training_scores = read_training_scores(store, run.model_type, run.model_id)
    future_scores = read_run_scores(store, run).withColumn("result_set", lit("future"))
    scores = stage_as_table(
        training_scores.unionByName(future_scores.select(*training_scores.columns))
    )
    metrics = stage(
        ThresholdSweep.of(scores, BY_RESULT_SET).figures(
            "row_count", "positives", "roc_auc", "best_threshold"
        )
    )
    threshold = filter_result_sets(metrics, "test").first().best_threshold
    return metrics.join(
        confusion_grid(scores, BY_RESULT_SET, [threshold]), BY_RESULT_SET
    ).select(
        *BY_RESULT_SET,
        "row_count",
        "positives",
        "roc_auc",
        "threshold",
        *CONFUSION_COLUMNS,
    )
