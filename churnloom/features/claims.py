"""Denied and paid claim features per member.

Status is recorded per claim line, so a claim can be both denied and paid. Amounts are summed as
decimals and cast to double only at the end. Lines are aggregated by claim before member, which
mitigates skew from house accounts by distributing their claims across the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    explode,
    greatest,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    least,
    lit,
    months_between,
    sequence,
    when,
)

from churnloom.config import ObservationWindow, PlanRules, shift_months
from churnloom.features.cohort import MEMBER_ID_GRAIN
from churnloom.functions.dates import month_start
from churnloom.functions.sketches import distinct_sketch
from churnloom.operators.joins import Dimension, join_star
from churnloom.operators.partitions import aggregation_partitions
from churnloom.operators.reshape import explode_by_window
from churnloom.sources.warehouse import Warehouse

STATUS = "claim_status_code"
SERVICE_DATE = "service_thru_date"
LINE_AMOUNTS = ("billed_amt", "member_denial_amt", "net_allowed_amt")


@dataclass(frozen=True)
class ClaimOutcome:
    """A claim line settlement status and the count and amount features derived from it."""

    status: int
    count: str
    amounts: dict[str, str]

    def only(self, value: Column) -> Column:
        """Return `value` for rows with this status, and null otherwise."""
        return when(col(STATUS) == self.status, value)


def denied_outcome(rules: PlanRules) -> ClaimOutcome:
    """Return the outcome for denied lines, which tracks the billed amount."""
    return ClaimOutcome(
        rules.denied_status, "denied_count", {"denied_amt": "billed_amt"}
    )


def paid_outcome(rules: PlanRules) -> ClaimOutcome:
    """Return the outcome for paid lines, which tracks the member share and allowed amount."""
    amounts = {"member_amt": "member_denial_amt", "allowed_amt": "net_allowed_amt"}
    return ClaimOutcome(rules.paid_status, "paid_count", amounts)


def settled_outcomes(rules: PlanRules) -> list[ClaimOutcome]:
    """Return the denied and paid outcomes."""
    return [denied_outcome(rules), paid_outcome(rules)]


@dataclass(frozen=True)
class Snapshots:
    """A range of monthly snapshots, given as month start dates, with a lookback in whole months."""

    first: date
    last: date
    lookback_months: int = 18


def get_member_claim_lines(
    warehouse: Warehouse, outcomes: Sequence[ClaimOutcome], predicate: Column
) -> DataFrame:
    """Filter claim lines by configured claim type, outcome and `predicate`, and add `member_id`."""
    lines = (
        warehouse.table("claim_line_fact")
        .filter(col("claim_type_code").isin(*warehouse.rules.claim_types))
        .filter(col(STATUS).isin([outcome.status for outcome in outcomes]))
        .filter(predicate)
    )
    member_ids = warehouse.table("member_history_dim").select(
        "member_history_key", "member_id"
    )
    history_dim = Dimension(member_ids, "member_history_key", crowded=True)
    return join_star(lines, [history_dim], spread_by=["claim_number", SERVICE_DATE])


def outcome_aggregates(
    outcomes: Sequence[ClaimOutcome], claim_count: Column
) -> list[Column]:
    """Build each outcome's aggregate expressions. Each row adds `claim_count` to the count."""
    agg_exprs = []
    for outcome in outcomes:
        agg_exprs.append(F.sum(outcome.only(claim_count)).alias(outcome.count))
        agg_exprs += [
            F.sum(outcome.only(col(source_col))).alias(name)
            for name, source_col in outcome.amounts.items()
        ]
    return agg_exprs


def compute_lookback_totals(
    warehouse: Warehouse,
    windows: Sequence[ObservationWindow],
    outcomes: Sequence[ClaimOutcome],
) -> DataFrame:
    """Aggregate claims per member over each window's lookback. Outcomes with no lines are null."""
    lookbacks = {window: warehouse.rules.claim_lookback(window) for window in windows}
    starts, ends = zip(*lookbacks.values())
    lines = get_member_claim_lines(
        warehouse, outcomes, col(SERVICE_DATE).between(min(starts), max(ends))
    )
    return (
        explode_by_window(
            lines, windows, lambda window: col(SERVICE_DATE).between(*lookbacks[window])
        )
        .groupBy(*MEMBER_ID_GRAIN, STATUS, "claim_number")
        .agg(*_sum_amounts())
        .groupBy(*MEMBER_ID_GRAIN)
        .agg(*outcome_aggregates(outcomes, col("claim_number").isNotNull().cast("int")))
    )


def scale_amounts_by_cohort_rows(outcomes: Sequence[ClaimOutcome]) -> dict[str, Column]:
    """Build expressions that multiply each decimal total by `cohort_rows` and cast it to double."""
    return {
        name: (col(name) * col("cohort_rows")).cast("double")
        for outcome in outcomes
        for name in outcome.amounts
    }


def aggregate_cohort_claims(
    warehouse: Warehouse,
    cohort: DataFrame,
    windows: Sequence[ObservationWindow],
    outcome: ClaimOutcome,
) -> DataFrame:
    """Compute one outcome's features for cohort members with a matching line in the lookback."""
    cohort_counts = cohort.groupBy(*MEMBER_ID_GRAIN).agg(
        F.count("*").alias("cohort_rows")
    )
    return (
        compute_lookback_totals(warehouse, windows, [outcome])
        .join(cohort_counts, MEMBER_ID_GRAIN)
        .withColumns(scale_amounts_by_cohort_rows([outcome]))
        .drop("cohort_rows")
    )


def format_totals_report(
    totals: DataFrame, outcomes: Sequence[ClaimOutcome]
) -> DataFrame:
    """Format totals for reporting: fill null counts with 0 and cast amounts to double."""
    amount_casts = {
        name: col(name).cast("double")
        for outcome in outcomes
        for name in outcome.amounts
    }
    return totals.withColumns(amount_casts).fillna(
        0, [outcome.count for outcome in outcomes]
    )


def compute_rolling_totals(warehouse: Warehouse, snapshots: Snapshots) -> DataFrame:
    """Compute claim features for each member and snapshot with at least one line in the lookback.

    Lines are not duplicated per snapshot. Each claim is counted in its earliest month within a
    lookback, determined by a lag over the claim's months. This makes the counts additive, so only
    a few monthly aggregates per member are exploded to snapshots, after the final shuffle.
    """
    outcomes = settled_outcomes(warehouse.rules)
    num_partitions = aggregation_partitions(warehouse.table("claim_line_fact"))
    claim_window = Window.partitionBy("member_id", STATUS, "claim_number").orderBy(
        "enters"
    )
    previous_expiry = add_months(
        lag("enters").over(claim_window), snapshots.lookback_months
    )
    monthly = (
        _get_lookback_lines(warehouse, snapshots)
        .repartition(num_partitions, "member_id", STATUS, "claim_number", "enters")
        .groupBy("member_id", STATUS, "claim_number", "enters")
        .agg(*_sum_amounts())
        .repartition(num_partitions, "member_id", STATUS, "claim_number")
        .withColumn("counts_from", greatest("enters", previous_expiry))
        .groupBy("member_id", STATUS, "enters", "counts_from")
        .agg(F.count("claim_number").alias("claims"), *_sum_amounts())
        .repartition(num_partitions, "member_id")
    )
    claim_count = when(col("snapshot_month") >= col("counts_from"), col("claims"))
    totals = (
        _explode_to_snapshots(monthly, snapshots)
        .groupBy("member_id", "snapshot_month")
        .agg(*outcome_aggregates(outcomes, claim_count))
    )
    return format_totals_report(totals, outcomes)


def estimate_lookback_volumes(warehouse: Warehouse, snapshots: Snapshots) -> DataFrame:
    """Count lines per lookback and estimate distinct claims and members from monthly HLL sketches."""
    monthly = (
        _get_lookback_lines(warehouse, snapshots)
        .groupBy("enters", STATUS)
        .agg(
            F.count("*").alias("lines"),
            distinct_sketch("claim_number").alias("claims"),
            distinct_sketch("member_id").alias("members"),
        )
    )
    return (
        _explode_to_snapshots(monthly, snapshots)
        .groupBy("snapshot_month", STATUS)
        .agg(
            F.sum("lines").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("claims")).alias("claim_estimate"),
            hll_sketch_estimate(hll_union_agg("members")).alias("member_estimate"),
        )
    )


def compute_monthly_totals(warehouse: Warehouse) -> DataFrame:
    """Compute exact line counts and amounts per member, service month and status."""
    lines = get_member_claim_lines(
        warehouse, settled_outcomes(warehouse.rules), col(SERVICE_DATE).isNotNull()
    )
    totals_columns = {
        "service_month": month_start(SERVICE_DATE),
        "line_count": lit(1),
        "last_load_date": col("load_date"),
    }
    return merge_monthly_totals(lines.withColumns(totals_columns))


def merge_monthly_totals(totals: DataFrame) -> DataFrame:
    """Re-aggregate `compute_monthly_totals` rows from different loads."""
    return totals.groupBy("member_id", "service_month", STATUS).agg(
        F.sum("line_count").alias("line_count"),
        *(F.sum(amount).cast("decimal(28,2)").alias(amount) for amount in LINE_AMOUNTS),
        F.max("last_load_date").alias("last_load_date"),
    )


def _sum_amounts() -> list[Column]:
    return [F.sum(amount).alias(amount) for amount in LINE_AMOUNTS]


def _get_lookback_lines(warehouse: Warehouse, snapshots: Snapshots) -> DataFrame:
    """Return lines in any snapshot's lookback, with `enters` as the first month each qualifies."""
    settling_months = warehouse.rules.claim_settling_months
    start_date = shift_months(
        snapshots.first, 1 - settling_months - snapshots.lookback_months
    )
    end_exclusive = shift_months(snapshots.last, 1 - settling_months)
    in_lookback = (col(SERVICE_DATE) >= start_date) & (
        col(SERVICE_DATE) < end_exclusive
    )
    lines = get_member_claim_lines(
        warehouse, settled_outcomes(warehouse.rules), in_lookback
    )
    return lines.withColumn(
        "enters", add_months(month_start(SERVICE_DATE), settling_months)
    )


def _explode_to_snapshots(monthly: DataFrame, snapshots: Snapshots) -> DataFrame:
    first_month = greatest("enters", lit(snapshots.first))
    last_month = least(
        add_months("enters", snapshots.lookback_months - 1), lit(snapshots.last)
    )
    month_offsets = sequence(
        lit(0), months_between(last_month, first_month).cast("int")
    )
    return monthly.withColumn("step", explode(month_offsets)).withColumn(
        "snapshot_month", add_months(first_month, "step")
    )
