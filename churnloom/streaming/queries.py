"""Queries that replay a table's full history through a stream and return the resulting sink table.

Each takes a Spark session and the directory containing the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnloom.models.churn_model import ChurnModel
from churnloom.sources.archive import FeatureArchive
from churnloom.sources.scratch import scratch_folder
from churnloom.sources.warehouse import Warehouse
from churnloom.streaming.arrivals import LandingZone
from churnloom.streaming.live_tables import LIVE_TABLES
from churnloom.streaming.scoring import start_scoring_stream
from churnloom.streaming.sinks import AppendSink


def stream_claim_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally compute each member's denied and paid claim features, including late-arriving lines."""
    return _replay_live_table(spark, sf_dir, "claim_totals")


def stream_contact_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally count monthly support contacts per member as cases arrive."""
    return _replay_live_table(spark, sf_dir, "contact_counts")


def stream_monthly_enrolment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally count eligible enrolment per month and product type, deduplicating reloaded rows."""
    return _replay_live_table(spark, sf_dir, "monthly_enrolment")


def stream_zip_modal_county(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track the county with the most members in each ZIP code as address versions arrive."""
    return _replay_live_table(spark, sf_dir, "zip_modal_county")


def stream_churn_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each August cohort, updating churned members to retained when their later enrolment arrives."""
    return _replay_live_table(spark, sf_dir, "churn_labels")


def stream_confusion_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally compute each run's confusion matrix counts at nine thresholds as scores arrive."""
    return _replay_live_table(spark, sf_dir, "confusion_grid")


def stream_latest_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track the latest score per member and model as scoring runs arrive."""
    return _replay_live_table(spark, sf_dir, "latest_scores")


def _replay_live_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    table = LIVE_TABLES[name]
    folder = scratch_folder(spark, name)
    landing_zone = LandingZone.replay(spark, location, table.source)
    table.start(
        Warehouse.from_parquet(spark, location), landing_zone, folder
    ).awaitTermination()
    return table.read(folder)
