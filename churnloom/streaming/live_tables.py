"""Incrementally updated tables. Each reads one source as a stream and any others as static tables.

Distinct counts store one small state row per distinct value rather than a set per group, so skewed
keys, such as a house account or a populous ZIP code, are spread across all state partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, desc, posexplode
from pyspark.sql.streaming import StreamingQuery

from churnloom.config import KEY, LABEL, SCORE, SCORING_WINDOW, ObservationWindow
from churnloom.evaluation.thresholds import confusion_grid, flag_above_threshold
from churnloom.evaluation.usable import filter_result_sets, filter_valid_scores
from churnloom.features import claims, contacts, enrolment, geography
from churnloom.features.enrolment import MONTH
from churnloom.operators.ordering import SortOrder
from churnloom.sources.folders import Folder
from churnloom.sources.warehouse import Warehouse
from churnloom.streaming.arrivals import LandingZone
from churnloom.streaming.sinks import UpsertSink, latest_batch_first


@dataclass(frozen=True)
class LiveTable:
    """An upserted table. `changes` computes its updates from a warehouse whose `source` table is a stream."""

    source: str
    changes: Callable[[Warehouse], DataFrame]
    key: Sequence[str]
    prefer: Callable[[], SortOrder] = latest_batch_first

    def start(
        self,
        warehouse: Warehouse,
        landing_zone: LandingZone,
        folder: Folder,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the streaming query that upserts into the table in `folder`."""
        stream_df = landing_zone.stream(warehouse.spark, self.source)
        changes_df = self.changes(warehouse.with_table(self.source, stream_df))
        return UpsertSink(folder, self.key, self.prefer).start(changes_df, every)

    def read(self, folder: Folder) -> DataFrame:
        """Read the table as of the last completed batch."""
        return UpsertSink(folder, self.key, self.prefer).read()


def claim_changes(
    warehouse: Warehouse, window: ObservationWindow = SCORING_WINDOW
) -> DataFrame:
    """Aggregate claim features per member, summing all line amounts and counting each claim once."""
    outcomes = claims.settled_outcomes(warehouse.rules)
    in_lookback = col(claims.SERVICE_DATE).between(
        *warehouse.rules.claim_lookback(window)
    )
    columns = ("member_id", claims.STATUS, "claim_number", *claims.LINE_AMOUNTS)
    # Both union branches share this shuffle, so each batch is scanned and joined once. Spark only
    # reuses the exchange if the first branch re-aliases its columns, hence the toDF call.
    lines_df = (
        claims.get_member_claim_lines(warehouse, outcomes, in_lookback)
        .select(*columns)
        .repartition(*columns)
    )
    amounts_df = lines_df.toDF(*columns).drop("claim_number")
    new_claims_df = lines_df.select(
        "member_id", claims.STATUS, "claim_number"
    ).dropDuplicates()
    totals_df = (
        amounts_df.unionByName(new_claims_df, allowMissingColumns=True)
        .groupBy("member_id")
        .agg(
            *claims.outcome_aggregates(
                outcomes, col("claim_number").isNotNull().cast("int")
            )
        )
    )
    return claims.format_totals_report(totals_df, outcomes)


def enrolment_changes(warehouse: Warehouse) -> DataFrame:
    """Count distinct eligible member-months and members per month and product type."""
    group_columns = [MONTH, "product_type_code"]
    id_array = array(col("member_month_key").cast("string"), "member_id")
    return (
        enrolment.get_eligible_rows(warehouse, warehouse.table("member_month_fact"))
        .select(*group_columns, posexplode(id_array).alias("kind", "identity"))
        .dropDuplicates()
        .groupBy(*group_columns)
        .agg(
            count_if(col("kind") == 0).alias("member_months"),
            count_if(col("kind") == 1).alias("members"),
        )
    )


def county_tally_changes(warehouse: Warehouse) -> DataFrame:
    """Count distinct members per ZIP code and county. Counts only grow, so the max gives the modal county."""
    return (
        geography.get_zip_county_records(warehouse)
        .drop("update_date")
        .dropDuplicates()
        .groupBy("zip_code", "county_key")
        .agg(count("*").alias("member_count"))
    )


def label_changes(
    warehouse: Warehouse, month: int = SCORING_WINDOW.stop.month
) -> DataFrame:
    """Label each cohort key for the given month of every year. A label can only change from 1 to 0."""
    member_months_df = warehouse.table("member_month_fact").filter(
        F.month(MONTH) == month
    )
    return enrolment.build_monthly_key_labels(warehouse, member_months_df).drop(
        "member_key"
    )


def confusion_changes(warehouse: Warehouse) -> DataFrame:
    """Compute confusion matrix counts at nine thresholds for each run and result set."""
    return confusion_grid(warehouse.table("stored_scores"), ["run_id", "result_set"])


def get_valid_scores(warehouse: Warehouse) -> DataFrame:
    """Return valid scores from scoring runs. No state is needed beyond the sink table."""
    scores_df = filter_valid_scores(
        filter_result_sets(warehouse.table("stored_scores"), "future")
    )
    return scores_df.select(
        "model_id",
        "member_id",
        "run_date",
        "run_id",
        KEY,
        SCORE,
        flag_above_threshold().alias("flagged"),
    )


LIVE_TABLES = {
    "claim_totals": LiveTable("claim_line_fact", claim_changes, ["member_id"]),
    "contact_counts": LiveTable(
        "member_crm_case_fact",
        contacts.count_monthly_contacts,
        ["member_key", "contact_month"],
    ),
    "monthly_enrolment": LiveTable(
        "member_month_fact", enrolment_changes, [MONTH, "product_type_code"]
    ),
    "zip_modal_county": LiveTable(
        "member_history_dim",
        county_tally_changes,
        ["zip_code"],
        prefer=lambda: [desc("member_count"), "county_key"],
    ),
    "churn_labels": LiveTable(
        "member_month_fact",
        label_changes,
        ["snapshot_month", "member_id"],
        prefer=lambda: [LABEL],
    ),
    "confusion_grid": LiveTable(
        "stored_scores", confusion_changes, ["run_id", "result_set", "threshold"]
    ),
    "latest_scores": LiveTable(
        "stored_scores",
        get_valid_scores,
        ["model_id", "member_id"],
        prefer=lambda: [desc("run_date"), desc(SCORE), KEY],
    ),
}
