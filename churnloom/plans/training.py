"""Training pipeline: cross-validate a model on warehouse data and save it with its data, scores and metrics."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from churnloom.config import (
    DEFAULT_SEED,
    FIRST_WINDOW,
    KEY,
    SCORE,
    TRAINING_YEARS,
    ObservationWindow,
)
from churnloom.encoding.spec import MEMBER_SPEC, FeatureSpec
from churnloom.evaluation import distribution, thresholds
from churnloom.evaluation.curves import ThresholdSweep
from churnloom.evaluation.usable import filter_result_sets
from churnloom.functions.text import row_key
from churnloom.models import insight
from churnloom.models.churn_model import ChurnModel
from churnloom.models.classifiers import TreeEnsemble
from churnloom.models.learners import DEFAULT_MODEL_TYPE, ParamGrid
from churnloom.models.search import (
    MAX_SETTINGS,
    REFIT_METRICS,
    SearchResult,
    draw_settings,
    search,
)
from churnloom.operators.ordering import keep_first_per_key
from churnloom.operators.sampling import FOLDS, TEST_SHARE, stratified_split
from churnloom.plans.feature_store import FeatureStore, load_or_build_features
from churnloom.session import run_concurrently
from churnloom.sources.csv_files import read_csv
from churnloom.sources.folders import Folder
from churnloom.sources.keyed_files import (
    OUTCOME_SCHEMAS,
    join_on_key,
    write_keyed_tables,
    write_tables,
)
from churnloom.sources.run_store import RunStore, new_id
from churnloom.sources.scratch import stage, stage_as_table
from churnloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

BY_RESULT_SET = ["result_set"]


@dataclass(frozen=True)
class TrainingPlan:
    """Configuration for a training run.

    If `grid` is None, the model type's default grid is searched. A `test_share` fraction of members is
    held out. The hyperparameters with the best mean `refit_metric` across `folds` cross-validation folds
    are used to refit the model on the full training set.
    """

    model_type: str = DEFAULT_MODEL_TYPE
    first_window: ObservationWindow = FIRST_WINDOW
    years: int = TRAINING_YEARS
    seed: int = DEFAULT_SEED
    spec: FeatureSpec = MEMBER_SPEC
    grid: ParamGrid | None = None
    max_settings: int = MAX_SETTINGS
    test_share: float = TEST_SHARE
    folds: int = FOLDS
    refit_metric: str = REFIT_METRICS[0]

    def __post_init__(self) -> None:
        draw_settings(self.model_type, self.grid or {}, self.max_settings)
        if (
            not 0 < self.test_share < 1
            or self.folds < 2
            or self.refit_metric not in REFIT_METRICS
        ):
            raise ValueError(
                "A plan needs a test share between 0 and 1, at least two folds, "
                f"and a refit metric among {', '.join(REFIT_METRICS)}"
            )

    def search(self, train_df: DataFrame) -> SearchResult:
        """Run the hyperparameter search for this plan's model type."""
        search_args = (
            self.grid,
            self.max_settings,
            self.spec,
            self.seed,
            self.folds,
            self.refit_metric,
        )
        return search(train_df, self.model_type, *search_args)

    def controls(self) -> dict[str, object]:
        """Return the search settings to record in the model's metadata."""
        names = ("grid", "max_settings", "test_share", "folds", "refit_metric", "seed")
        return {name: getattr(self, name) for name in names}


@dataclass(frozen=True)
class TrainingRun:
    """Result of a training run: the model ID, scored rows and summary metrics per result set."""

    model_id: str
    scored: DataFrame
    summary: DataFrame


def get_latest_per_member(features: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Return one row per member from their latest window, with a row key added.

    Retained members reappear in later windows, so the rows remaining from earlier windows mostly belong
    to churned members. Ties within a window are broken by column values, model inputs first.
    """
    other_columns = [name for name in features.columns if name not in spec.inputs]
    latest = keep_first_per_key(
        features, ["member_id"], [desc("window_stop"), *spec.inputs, *other_columns]
    )
    return latest.select(row_key("window_stop", "member_id").alias(KEY), "*")


def prepare_training_set(
    source: Warehouse | FeatureStore,
    folder: Folder,
    plan: TrainingPlan = TrainingPlan(),
) -> DataFrame:
    """Union the yearly windows, split members into train and test (80/20 by default), and write both as CSV."""
    features = load_or_build_features(source, plan.first_window.yearly(plan.years))
    members = stage_as_table(get_latest_per_member(features, plan.spec))
    split_df = stratified_split(members, plan.test_share, plan.seed).select(
        KEY, "window_stop", "result_set", *features.drop("window_stop").columns
    )
    balance = stage(distribution.class_balance(split_df, BY_RESULT_SET))
    run_concurrently(
        folder.spark,
        [
            lambda: write_keyed_tables(
                split_df, plan.spec, folder, partition_by=BY_RESULT_SET
            ),
            lambda: write_tables({"class_balance": balance}, folder),
            lambda: _log_set_metrics(balance),
        ],
    )
    return split_df


def train(
    source: Warehouse | FeatureStore,
    store: RunStore,
    plan: TrainingPlan = TrainingPlan(),
) -> TrainingRun:
    """Tune on the training set, score the train and test sets, and save all artifacts under a new model ID."""
    model_id = new_id()
    folder = store.training_files(plan.model_type, model_id)
    log.info("Training %s model %s in %s", plan.model_type, model_id, folder.path)

    split_df = prepare_training_set(source, folder, plan)
    result = plan.search(filter_result_sets(split_df, "train"))
    scored = stage_as_table(result.model.score(split_df))
    summary, *_ = run_concurrently(
        folder.spark,
        [
            lambda: _write_curves(scored, folder),
            lambda: _write_distributions(scored, folder),
            lambda: _write_importances(
                result.model, filter_result_sets(split_df, "test"), folder, plan.seed
            ),
            lambda: write_tables(
                {"scores": scored.select(KEY, SCORE, *BY_RESULT_SET)},
                folder,
                BY_RESULT_SET,
            ),
            lambda: write_tables(
                {"search": result.ranking, "search_folds": result.per_fold}, folder
            ),
            lambda: result.model.save(store.model_files(plan.model_type, model_id)),
        ],
    )
    _log_set_metrics(summary)
    windows = [
        (str(window.start), str(window.stop))
        for window in plan.first_window.yearly(plan.years)
    ]
    store.save_threshold(
        plan.model_type,
        model_id,
        filter_result_sets(summary, "test").first().best_threshold,
    )
    store.mark_trained(plan.model_type, model_id, windows=windows, **plan.controls())
    return TrainingRun(model_id, scored, summary)


def read_training_scores(store: RunStore, model_type: str, model_id: str) -> DataFrame:
    """Read the saved labels and scores for a model's train and test sets."""
    folder = store.training_files(model_type, model_id)
    tables = [
        read_csv(folder.partition(table=name), f"{schema}, result_set string")
        for name, schema in OUTCOME_SCHEMAS.items()
    ]
    return join_on_key(tables, within=BY_RESULT_SET)


def _write_curves(scored: DataFrame, folder: Folder) -> DataFrame:
    sweep = ThresholdSweep.of(scored, BY_RESULT_SET).staged()
    summary = stage(sweep.summary())
    best = filter_result_sets(summary, "test").select(
        *BY_RESULT_SET, "best_threshold", "best_f1", *thresholds.CONFUSION_COLUMNS
    )
    tables = {
        "roc_curve": sweep.roc_curve(),
        "pr_curve": sweep.pr_curve(),
        "threshold_curves": sweep.threshold_curves(),
        "curve_areas": summary.select(
            *BY_RESULT_SET, "roc_auc", "pr_auc", "average_precision"
        ),
        "best_f1_threshold": best,
    }
    write_tables(tables, folder)
    return summary


def _write_distributions(scored: DataFrame, folder: Folder) -> None:
    tables = {
        "score_quantiles": distribution.compute_quantiles(scored, BY_RESULT_SET),
        "score_histogram": distribution.compute_histogram(scored, BY_RESULT_SET),
        "confusion_grid": thresholds.confusion_grid(
            filter_result_sets(scored, "test"), BY_RESULT_SET
        ),
        "precision_recall_grid": thresholds.precision_recall_grid(
            filter_result_sets(scored, "test"), BY_RESULT_SET
        ),
    }
    write_tables(tables, folder)


def _write_importances(
    model: ChurnModel, test_df: DataFrame, folder: Folder, seed: int
) -> None:
    if isinstance(model.classifier, TreeEnsemble):
        top_features = insight.compute_gain_importances(model)
    else:
        importances = insight.compute_permutation_importances(model, test_df, seed=seed)
        top_features = importances.filter(
            col("importance_rank") <= insight.TOP_FEATURES
        )
    write_tables({"feature_importances": top_features}, folder)


def _log_set_metrics(metrics: DataFrame) -> None:
    for row in metrics.collect():
        log.info(
            "%s", ", ".join(f"{name}={value}" for name, value in row.asDict().items())
        )
