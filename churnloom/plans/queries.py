"""Job entry points with default arguments. Each takes a Spark session and the input table directory.

Output is written to new folders under `spark.checkpoint.dir`. To write to a permanent location,
use the CLI or call the jobs directly.
"""

from __future__ import annotations

import hashlib
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from churnloom.config import FIRST_WINDOW, KEY, LABEL, SCORE, SCORING_WINDOW
from churnloom.encoding.spec import MEMBER_SPEC, FeatureSpec
from churnloom.evaluation.usable import filter_result_sets
from churnloom.models.learners import DEFAULT_MODEL_TYPE, LEARNERS
from churnloom.operators.joins import broadcast_if_small
from churnloom.operators.reshape import normalize_types
from churnloom.plans import holdout, incremental, review
from churnloom.plans.backtest import backtest
from churnloom.plans.feature_store import FeatureStore
from churnloom.plans.scoring import score_cohort
from churnloom.plans.selection import select_model
from churnloom.plans.training import TrainingPlan, prepare_training_set, train
from churnloom.sources.folders import Folder
from churnloom.sources.keyed_files import read_keyed_tables, write_keyed_tables
from churnloom.sources.normalized import normalized_from_parquet
from churnloom.sources.schemas import TABLE_SCHEMAS
from churnloom.sources.scratch import scratch_folder, shared_folder
from churnloom.sources.warehouse import Warehouse, read_table

RUN_DATE = date(2023, 11, 22)
BACKFILL_YEARS = 4


def feature_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build, persist and return the labelled feature table for one observation window."""
    store = FeatureStore(
        Warehouse.from_parquet(spark, sf_dir), scratch_folder(spark, "features")
    )
    return store.rebuild([FIRST_WINDOW]).drop("window_stop")


def feature_table_from_normalized(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and persist the feature table from the 23 normalised tables instead of the ten wide tables."""
    store = FeatureStore(
        normalized_from_parquet(spark, sf_dir), scratch_folder(spark, "features")
    )
    return store.rebuild([FIRST_WINDOW]).drop("window_stop")


def feature_table_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill and return the feature table for four yearly windows."""
    store = FeatureStore(
        Warehouse.from_parquet(spark, sf_dir), scratch_folder(spark, "features")
    )
    return store.backfill(FIRST_WINDOW.yearly(BACKFILL_YEARS))


def training_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each member's latest feature row across two years as keyed CSV with an 80/20 train/test split."""
    warehouse = Warehouse.from_parquet(spark, sf_dir)
    return prepare_training_set(warehouse, scratch_folder(spark, "training-set"))


def out_of_time_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on two years, score the next, and evaluate the test set's best threshold on that year."""
    warehouse = Warehouse.from_parquet(spark, sf_dir)
    folder = scratch_folder(spark, "backtest")
    return backtest(warehouse, folder, TrainingPlan(), SCORING_WINDOW, RUN_DATE)


def claim_totals_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally build a stored table of monthly claim totals per member."""
    warehouse = Warehouse.from_parquet(spark, sf_dir)
    return incremental.update_claim_totals(
        warehouse, scratch_folder(spark, "claim-totals")
    )


def training_rows_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert archived features into a stored table one window at a time, keeping each member's latest row."""
    features = read_table(spark, sf_dir, "stored_features")
    return incremental.upsert_training_rows(
        features, scratch_folder(spark, "training-rows")
    )


def keyed_csv_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write archived features as separate keyed CSV tables, then read them back and join them."""
    features = read_table(spark, sf_dir, "stored_features")
    folder = scratch_folder(spark, "keyed")
    MEMBER_SPEC.save(folder / "feature_spec")
    write_keyed_tables(features, MEMBER_SPEC, folder)
    return read_keyed_tables(
        folder, FeatureSpec.load(folder / "feature_spec"), features.schema
    )
