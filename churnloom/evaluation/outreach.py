"""Ranked lists and counts of at-risk members for outreach teams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, desc

from churnloom.config import KEY, OPERATING_THRESHOLD, SCORE
from churnloom.evaluation.thresholds import flag_above_threshold
from churnloom.evaluation.usable import filter_valid_scores
from churnloom.operators.ordering import keep_first_per_key, with_rank
from churnloom.sources.csv_files import write_csv
from churnloom.sources.folders import Folder

EXPORT_COLUMNS = ("member_id", "age", "county_name", "state_code", SCORE)


def rank_by_risk(scores: DataFrame) -> DataFrame:
    """Add `score_rank`, ranking the rows with valid scores by descending score within each run."""
    return with_rank(
        filter_valid_scores(scores),
        [desc(SCORE), "member_id", KEY],
        "score_rank",
        ["run_id"],
    )


def build_outreach_list(
    scores: DataFrame, threshold: float = OPERATING_THRESHOLD
) -> DataFrame:
    """Rank each run's members by risk and flag those scoring above the threshold."""
    ranked = rank_by_risk(scores.select("run_id", KEY, *EXPORT_COLUMNS))
    return ranked.select(
        "run_id",
        "score_rank",
        *EXPORT_COLUMNS,
        flag_above_threshold(threshold).alias("flagged"),
    )


def export_lists(outreach_lists: DataFrame, folder: Folder) -> None:
    """Write CSV files partitioned by run. Reading a partition's files in name order preserves rank order."""
    write_csv(
        outreach_lists.orderBy("run_id", "score_rank"), folder, partition_by=["run_id"]
    )


def aggregate_risk_by_county(
    scores: DataFrame, threshold: float = OPERATING_THRESHOLD
) -> DataFrame:
    """Aggregate risk by run and county, deduplicating members by keeping their highest score per run."""
    members = keep_first_per_key(
        filter_valid_scores(scores), ["run_id", "member_id"], [desc(SCORE), KEY]
    )
    return members.groupBy("run_id", "state_code", "county_name").agg(
        count("*").alias("members"),
        F.sum(flag_above_threshold(threshold)).alias("flagged"),
        avg(flag_above_threshold(threshold)).alias("flagged_share"),
        avg(SCORE).alias("mean_score"),
    )
