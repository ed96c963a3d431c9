"""Predefined warehouse queries. Each takes a SparkSession and the directory containing the tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from churnloom.config import FIRST_WINDOW, LABEL
from churnloom.features import (
    audits,
    claims,
    conditions,
    enrolment,
    geography,
    providers,
)
from churnloom.features.cohort import (
    label_members,
    select_cohort,
    get_retained_coverage_spans,
)
from churnloom.features.contacts import count_cohort_contacts
from churnloom.sources.scratch import stage_as_table
from churnloom.sources.warehouse import Warehouse

WINDOWS = [FIRST_WINDOW]
SNAPSHOTS = claims.Snapshots(date(2020, 1, 1), date(2023, 10, 1))


def zip_modal_county(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each ZIP code's counties ranked by members; the first stands in for an unknown county."""
    warehouse = Warehouse.from_parquet(spark, sf_dir)
    return geography.rank_counties_by_zip(warehouse, WINDOWS).drop("window_stop")


def member_cohort(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return members enrolled in the snapshot month, with product, address and county ranks."""
    _, cohort = _load_warehouse_and_cohort(spark, sf_dir)
    return cohort.drop("window_stop")


def next_year_cohort(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return cohort members still enrolled a year later, with their later coverage spans."""
    return get_retained_coverage_spans(
        *_load_warehouse_and_cohort(spark, sf_dir), WINDOWS
    ).drop("window_stop")


def churn_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label whether each cohort member had churned a year after the snapshot month."""
    return label_members(*_load_warehouse_and_cohort(spark, sf_dir), WINDOWS).select(
        "member_id", LABEL
    )


def condition_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cohort's chronic conditions, severities and usage flags in the snapshot month."""
    warehouse, cohort = _load_warehouse_and_cohort(spark, sf_dir)
    return conditions.build_condition_profile(warehouse, stage_as_table(cohort)).drop(
        "window_stop"
    )


def provider_attribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cohort's practitioners, practices, organisations and regions in the snapshot month."""
    warehouse, cohort = _load_warehouse_and_cohort(spark, sf_dir)
    return providers.attribute_providers(warehouse, stage_as_table(cohort)).drop(
        "window_stop"
    )


def contact_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each cohort member's support contacts in the observation window."""
    return count_cohort_contacts(
        *_load_warehouse_and_cohort(spark, sf_dir), WINDOWS
    ).drop("window_stop")


def denied_claims(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each cohort member's denied claim count and billed amount in the lookback period."""
    warehouse, cohort = _load_warehouse_and_cohort(spark, sf_dir)
    outcome = claims.denied_outcome(warehouse.rules)
    return claims.aggregate_cohort_claims(warehouse, cohort, WINDOWS, outcome).drop(
        "window_stop"
    )


def paid_claims(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each cohort member's paid claim count and amounts in the lookback period."""
    warehouse, cohort = _load_warehouse_and_cohort(spark, sf_dir)
    outcome = claims.paid_outcome(warehouse.rules)
    return claims.aggregate_cohort_claims(warehouse, cohort, WINDOWS, outcome).drop(
        "window_stop"
    )


def eligible_member_months(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the member months that pass the enrolment rules. All cohorts are derived from these."""
    return enrolment.get_eligible_months(Warehouse.from_parquet(spark, sf_dir))


def cohort_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the member months excluded by each cohort rule, per month."""
    return enrolment.build_cohort_funnel(Warehouse.from_parquet(spark, sf_dir))


def monthly_churn_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each month's twelve-month churn rate and whether its label month has been loaded."""
    return enrolment.monthly_churn(Warehouse.from_parquet(spark, sf_dir))


def member_month_vulnerability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the county vulnerability ranks in effect for each member month."""
    return geography.build_monthly_vulnerability(Warehouse.from_parquet(spark, sf_dir))


def practitioner_distance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the member-to-practitioner distance for each monthly assignment."""
    return providers.compute_monthly_distances(Warehouse.from_parquet(spark, sf_dir))


def rolling_claim_lookback(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return denied and paid claim features per member and monthly snapshot."""
    return claims.compute_rolling_totals(
        Warehouse.from_parquet(spark, sf_dir), SNAPSHOTS
    )


def approx_lookback_volumes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct claim and member counts in each monthly snapshot's lookback period."""
    return claims.estimate_lookback_volumes(
        Warehouse.from_parquet(spark, sf_dir), SNAPSHOTS
    )


def approx_zip_county_members(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate member counts per ZIP code and county, and identify the top county by that estimate."""
    warehouse = Warehouse.from_parquet(spark, sf_dir)
    return geography.estimate_county_members(warehouse, FIRST_WINDOW.stop)


def warehouse_link_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report null and unmatched join keys that the feature joins would silently drop."""
    return audits.broken_links(Warehouse.from_parquet(spark, sf_dir))


def member_fanout_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report members whose rows fan out in the feature build, with the cause."""
    warehouse, cohort = _load_warehouse_and_cohort(spark, sf_dir)
    return audits.multiplied_members(warehouse, stage_as_table(cohort)).drop(
        "window_stop"
    )


def _load_warehouse_and_cohort(
    spark: SparkSession, path: str
) -> tuple[Warehouse, DataFrame]:
    warehouse = Warehouse.from_parquet(spark, path)
    return warehouse, select_cohort(warehouse, WINDOWS)
