"""Holdout evaluation of stored scoring runs once their labels are available."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from churnloom.config import KEY, LABEL, OPERATING_THRESHOLD, SCORE
from churnloom.evaluation import thresholds
from churnloom.evaluation.curves import ThresholdSweep
from churnloom.evaluation.usable import filter_valid_scores
from churnloom.functions.numbers import safe_divide
from churnloom.operators.joins import broadcast_if_small
from churnloom.sources.keyed_files import OUTCOME_SCHEMAS
from churnloom.sources.run_store import RUN_SCHEMA, Run, RunStore
from churnloom.sources.scratch import create_local_dataframe, stage, stage_as_table

BY_RUN = ["run_id"]


def import_runs(store: RunStore, scores: DataFrame) -> None:
    """Import runs from a scores table, writing label and score files in the scoring job's layout.

    Each file contains only rows with a valid value for it. Re-importing completes an interrupted run.
    """
    valid_dfs = {
        "labels": scores.filter(col(LABEL).isin(0, 1)),
        "scores": filter_valid_scores(scores),
    }
    store.add_runs(
        scores,
        {name: (schema, valid_dfs[name]) for name, schema in OUTCOME_SCHEMAS.items()},
    )


def read_outcomes(store: RunStore, run: Run) -> DataFrame:
    """Full outer join the matching runs' labels and scores. `lacking` names the file missing a key."""
    labels, scores = (
        store.read_table(name, schema, run)
        .fillna({KEY: ""})
        .withColumn(f"in_{name}", lit(True))
        for name, schema in OUTCOME_SCHEMAS.items()
    )
    missing_side = when(isnull("in_labels"), "labels").when(
        isnull("in_scores"), "scores"
    )
    joined_df = labels.join(scores, [KEY, *Run._fields], "full")
    return joined_df.withColumn("lacking", missing_side).drop("in_labels", "in_scores")


def read_run_scores(store: RunStore, run: Run) -> DataFrame:
    """Read the matching runs' labels and scores, joined by key. Raise if any run is unfinished."""
    store.finished_runs(run)
    return read_outcomes(store, run).filter("lacking IS NULL").drop("lacking")


def unpaired_keys(outcomes: DataFrame) -> DataFrame:
    """Return the keys that appear in only one of a run's label and score files."""
    return outcomes.filter("lacking IS NOT NULL").select(KEY, "lacking", *Run._fields)


def with_run_thresholds(store: RunStore, runs: Sequence[Run]) -> DataFrame:
    """Return each run with its model's threshold, falling back to the operating threshold."""
    model_thresholds = {
        model: store.threshold_of(*model) for model in {run[:2] for run in runs}
    }
    rows = [
        (
            (*run, OPERATING_THRESHOLD, "default")
            if model_thresholds[run[:2]] is None
            else (*run, model_thresholds[run[:2]], "model")
        )
        for run in runs
    ]
    return create_local_dataframe(
        store.root.spark,
        rows,
        f"{RUN_SCHEMA}, threshold double, threshold_source string",
    )


def new_report_timestamp() -> str:
    """Return a UTC timestamp for use as a report name that sorts chronologically."""
    return datetime.now(UTC).strftime("%Y%m%dT%H%M%S%f")


def report_holdout(
    store: RunStore,
    run: Run = Run(),
    threshold: float | None = OPERATING_THRESHOLD,
    skip_unfinished: bool = False,
) -> DataFrame:
    """Return one summary row per matching run, with ROC AUC and metrics at the given and best thresholds.

    If `threshold` is None, each model's own threshold is used. An unfinished run raises an error naming
    it unless `skip_unfinished` is set. The summary, ROC curve, threshold grids and any keys missing a
    label or score are also written to a new report in each run's folder.
    """
    runs = broadcast_if_small(
        with_run_thresholds(store, store.finished_runs(run, skip_unfinished))
    )
    run_keys = runs.select(*Run._fields)
    outcomes = stage_as_table(
        read_outcomes(store, run).join(run_keys, run_keys.columns, "left_semi")
    )
    scores = outcomes.filter("lacking IS NULL")
    sweep = ThresholdSweep.of(scores, BY_RUN)
    confusion = stage(thresholds.confusion_grid(scores, BY_RUN))

    if threshold is None:
        sweep = replace(
            sweep,
            points=sweep.points.join(
                runs.select(*BY_RUN, "threshold").distinct(), BY_RUN
            ),
        )
    is_flagged = col(SCORE) > (col("threshold") if threshold is None else threshold)
    flagged_count = F.sum(
        when(is_flagged, col("positives") + col("negatives")).otherwise(0)
    )
    precision = safe_divide(
        F.sum(when(is_flagged, col("positives"))), flagged_count, if_empty=0.0
    )
    summary = sweep.summary(
        flagged_count.alias("flagged"), precision.alias("flagged_precision")
    ).select(
        *BY_RUN,
        "row_count",
        "positives",
        "roc_auc",
        "flagged",
        "flagged_precision",
        "best_threshold",
        "best_f1",
        *thresholds.CONFUSION_COLUMNS,
    )
    tables = {
        "summary": stage(summary),
        "roc_curve": sweep.roc_curve(),
        "confusion_grid": confusion,
        "precision_recall_grid": thresholds.with_classification_metrics(confusion).drop(
            *thresholds.CONFUSION_COLUMNS, "f1"
        ),
    }
    report_timestamp = new_report_timestamp()
    for name, df in tables.items():
        store.write_table(name, df.join(run_keys, BY_RUN), report=report_timestamp)
    store.write_table("unpaired_keys", unpaired_keys(outcomes), report=report_timestamp)
    return tables["summary"]
