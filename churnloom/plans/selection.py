"""Model selection: tune several model types and compare them on the same split."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from churnloom.config import KEY, LABEL, SCORE
from churnloom.evaluation.curves import ThresholdSweep
from churnloom.evaluation.usable import filter_result_sets
from churnloom.models.learners import ParamGrid
from churnloom.operators.ordering import keep_first_per_key
from churnloom.operators.sampling import stratified_split
from churnloom.plans.training import TrainingPlan
from churnloom.session import run_concurrently
from churnloom.sources.keyed_files import write_tables
from churnloom.sources.run_store import RunStore, new_id
from churnloom.sources.scratch import create_local_dataframe, stage_as_table

log = logging.getLogger(__name__)

_SCORED_COLUMNS = (KEY, "member_id", LABEL, "result_set", SCORE)
_CANDIDATE_SCHEMA = """
    model_type string, validation_roc_auc double, validation_average_precision double,
    chosen int, threshold double
"""


@dataclass(frozen=True)
class Selection:
    """The selected model's type and ID, per-candidate metrics, and all candidates' row-level scores."""

    model_type: str
    model_id: str
    candidates: DataFrame
    scored: DataFrame


def select_model(
    features: DataFrame,
    store: RunStore,
    grids: Mapping[str, ParamGrid | None],
    plan: TrainingPlan = TrainingPlan(),
) -> Selection:
    """Tune each model type on the same folds and save the one with the best validation metric.

    Only the latest row per member is used. An empty grid uses the model type's default hyperparameters,
    and None searches its full grid. `plan` supplies the feature spec and search settings. The test set is
    not used for fitting or selection, only to find each candidate's best-F1 threshold. Ties go to the
    model type listed first in `grids`.
    """
    if not grids:
        raise ValueError("At least one model type is needed")
    spark = features.sparkSession
    members = stage_as_table(
        keep_first_per_key(features, ["member_id"], [desc("window_stop"), KEY])
    )
    split_df = stratified_split(members, plan.test_share, plan.seed)

    plans = [
        replace(plan, model_type=model_type, grid=grid)
        for model_type, grid in grids.items()
    ]
    searches = [
        partial(candidate.search, filter_result_sets(split_df, "train"))
        for candidate in plans
    ]
    results = dict(zip(grids, run_concurrently(spark, searches)))
    best_plan = max(
        plans,
        key=lambda p: results[p.model_type].best[f"validation_{plan.refit_metric}"]
        or 0,
    )

    scored_dfs = (
        result.model.score(split_df).select(
            lit(model_type).alias("model_type"), *_SCORED_COLUMNS
        )
        for model_type, result in results.items()
    )
    scored = stage_as_table(reduce(DataFrame.union, scored_dfs))
    thresholds = dict(
        ThresholdSweep.of(filter_result_sets(scored, "test"), ["model_type"])
        .figures("best_threshold")
        .collect()
    )
    candidate_rows = [
        (
            model_type,
            result.best["validation_roc_auc"],
            result.best["validation_average_precision"],
            int(model_type == best_plan.model_type),
            thresholds.get(model_type),
        )
        for model_type, result in results.items()
    ]
    candidates = create_local_dataframe(spark, candidate_rows, _CANDIDATE_SCHEMA)

    model_key = (best_plan.model_type, new_id())
    results[best_plan.model_type].model.save(store.model_files(*model_key))
    store.save_threshold(*model_key, thresholds.get(best_plan.model_type))
    per_fold = {
        f"search_folds_{model_type}": result.per_fold
        for model_type, result in results.items()
    }
    write_tables(
        {"candidates": candidates, **per_fold}, store.training_files(*model_key)
    )
    store.mark_trained(*model_key, candidates=list(grids), **best_plan.controls())
    log.info("Stored %s model %s", *model_key)
    return Selection(*model_key, candidates, scored)
