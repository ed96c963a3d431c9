"""Batch scoring of a later cohort with a stored model, including a member export ranked by risk."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from churnloom.config import KEY, ObservationWindow
from churnloom.evaluation import distribution, outreach
from churnloom.functions.text import row_key
from churnloom.models.churn_model import ChurnModel
from churnloom.plans.feature_store import FeatureStore, load_or_build_features
from churnloom.session import run_concurrently
from churnloom.sources.folders import Folder
from churnloom.sources.keyed_files import write_keyed_tables, write_tables
from churnloom.sources.run_store import Run, RunStore, new_id
from churnloom.sources.scratch import stage_as_table
from churnloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScoringRun:
    """A finished scoring run's identifiers and its feature rows with `score` and `score_rank`."""

    run: Run
    ranked: DataFrame


def score_cohort(
    source: Warehouse | FeatureStore,
    store: RunStore,
    model_type: str,
    model_id: str,
    window: ObservationWindow,
    run_date: date,
) -> ScoringRun:
    """Score every feature row in the window and save the results under the model with a new run ID.

    The label is stored for later holdout evaluation but is never used as a model input. It is 1 for
    all members until data for the label month has been loaded.
    """
    model = ChurnModel.load(store.model_files(model_type, model_id))
    run = Run(model_type, model_id, run_date, new_id())
    folder = store.run_files(run)
    log.info("Scoring %s to %s into %s", window.start, window.stop, folder.path)

    features = load_or_build_features(source, [window])
    keyed_df = features.select(row_key("*").alias(KEY), "*").drop("window_stop")
    scored_df = stage_as_table(model.score(keyed_df))
    ranked_df, *_ = run_concurrently(
        folder.spark,
        [
            lambda: _export_by_risk(
                scored_df.withColumn("run_id", lit(run.run_id)), folder
            ),
            lambda: write_keyed_tables(scored_df, model.spec, folder),
            lambda: _write_summaries(scored_df, folder),
        ],
    )
    store.mark_scored(run, window=(str(window.start), str(window.stop)))
    return ScoringRun(run, ranked_df)


def _export_by_risk(scored_df: DataFrame, folder: Folder) -> DataFrame:
    ranked_df = outreach.rank_by_risk(scored_df)
    write_tables(
        {
            "member_list": ranked_df.orderBy("score_rank").select(
                *outreach.EXPORT_COLUMNS
            )
        },
        folder,
    )
    return ranked_df


def _write_summaries(scored_df: DataFrame, folder: Folder) -> None:
    tables = {
        "combined": scored_df,
        "score_quantiles": distribution.compute_quantiles(scored_df),
        "score_histogram": distribution.compute_histogram(scored_df),
    }
    write_tables(tables, folder)
