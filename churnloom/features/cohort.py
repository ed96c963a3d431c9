"""Cohort selection and twelve-month churn labels for members enrolled at the end of a window.

Functions process multiple observation windows at once, keyed by `window_stop`, so a multi-year
build scans each table only once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from churnloom.config import LABEL, ObservationWindow
from churnloom.features import geography
from churnloom.features.enrolment import MONTH, get_eligible_rows
from churnloom.functions.dates import valid_on
from churnloom.functions.numbers import fallback_key
from churnloom.functions.text import zip5
from churnloom.operators.joins import Dimension, broadcast_if_small, flag_unmatched
from churnloom.operators.reshape import explode_by_window
from churnloom.sources.warehouse import Warehouse

# A member has one business id but may have several surrogate keys in the warehouse.
MEMBER_KEY_GRAIN = ["window_stop", "member_key"]
MEMBER_ID_GRAIN = ["window_stop", "member_id"]


def select_cohort(
    warehouse: Warehouse, windows: Sequence[ObservationWindow]
) -> DataFrame:
    """Select distinct eligible rows per snapshot month, with address and vulnerability ranks.

    Each member month references one address version and is dropped if that version is not valid on
    the window's last day. An unknown county uses the ranks of the ZIP code's modal county, but its
    name is left unchanged.
    """
    member_months = explode_by_window(
        warehouse.table("member_month_fact"),
        windows,
        lambda window: col(MONTH) == window.snapshot_month,
    )
    modal_counties = (
        geography.rank_counties_by_zip(warehouse, windows)
        .filter("county_rank = 1")
        .selectExpr(
            "window_stop", "zip_code AS member_physical_zip_code", "county_key AS modal"
        )
    )
    county_key = fallback_key("physical_county_key", "modal", geography.UNKNOWN_COUNTY)
    with_county = (
        get_eligible_rows(warehouse, member_months, _address_dimension(warehouse))
        .filter(valid_on(col("window_stop"), "version_from", "version_thru"))
        .join(
            broadcast_if_small(modal_counties),
            ["window_stop", "member_physical_zip_code"],
            "left",
        )
        .withColumn("county_key", county_key)
    )
    with_ranks = geography.with_vulnerability(warehouse, with_county)
    return with_ranks.selectExpr(
        "window_stop",
        "member_id",
        "member_month_key",
        "member_key",
        "member_month_year_month AS most_recent_member_year_month",
        "product_type_code",
        "product_type_name",
        "product_name",
        "from_date",
        "thru_date",
        "age_years AS age",
        "cms_age_range_code",
        "upper(cms_age_range_desc) AS cms_age_range_desc",
        "gender_code",
        "member_physical_longitude",
        "member_physical_latitude",
        "member_physical_zip_code",
        "county_name",
        "state_code",
        *geography.VULNERABILITY_RANKS,
        "member_esrd_flag",
        "medical_coverage_flag AS part_c_flag",
        "pharmacy_coverage_flag AS part_d_flag",
    ).distinct()


def count_cohort_rows_by_key(cohort: DataFrame) -> DataFrame:
    """Count the rows per window and member key as `cohort_rows`.

    Contacts and claim amounts are counted once per cohort row. Multiplying by this count avoids
    the join fan-out of matching every case and claim line to each of those rows.
    """
    return cohort.groupBy(*MEMBER_KEY_GRAIN, "member_id").agg(
        count("*").alias("cohort_rows")
    )


def get_retained_coverage_spans(
    warehouse: Warehouse, cohort: DataFrame, windows: Sequence[ObservationWindow]
) -> DataFrame:
    """Return the coverage spans under which cohort members are eligible a year after the snapshot."""
    return (
        _get_label_month_rows(warehouse, windows)
        .selectExpr(
            *MEMBER_ID_GRAIN,
            "member_key",
            "from_date AS ny_from_date",
            "thru_date AS ny_thru_date",
        )
        .distinct()
        .join(cohort.select(*MEMBER_KEY_GRAIN), MEMBER_KEY_GRAIN, "left_semi")
        .select(*MEMBER_ID_GRAIN, "member_key", "ny_from_date", "ny_thru_date")
    )


def label_members(
    warehouse: Warehouse, cohort: DataFrame, windows: Sequence[ObservationWindow]
) -> DataFrame:
    """Label each member id as churned (1) unless any of its cohort keys is eligible a year later.

    Only the snapshot and label months are compared. If the label month is not loaded yet, every
    member is labelled 1.
    """
    key_labels = flag_unmatched(
        count_cohort_rows_by_key(cohort),
        _get_label_month_rows(warehouse, windows),
        MEMBER_KEY_GRAIN,
        LABEL,
    )
    return key_labels.groupBy(*MEMBER_ID_GRAIN).agg(
        F.min(LABEL).alias(LABEL), F.sum("cohort_rows").alias("cohort_rows")
    )


def _get_label_month_rows(
    warehouse: Warehouse, windows: Sequence[ObservationWindow]
) -> DataFrame:
    member_months = explode_by_window(
        warehouse.table("member_month_fact"),
        windows,
        lambda window: col(MONTH) == window.label_month,
    )
    return get_eligible_rows(warehouse, member_months)


def _address_dimension(warehouse: Warehouse) -> Dimension:
    member_history = warehouse.table("member_history_dim")
    addresses = member_history.withColumn(
        "zip_code", zip5("physical_zip_code")
    ).selectExpr(
        "member_history_key",
        "from_date AS version_from",
        "thru_date AS version_thru",
        "zip_code AS member_physical_zip_code",
        "physical_county_key",
        "physical_county_name AS county_name",
        "physical_postal_state_code AS state_code",
        "physical_longitude AS member_physical_longitude",
        "physical_latitude AS member_physical_latitude",
        "esrd_flag AS member_esrd_flag",
    )
    return Dimension(addresses, "member_history_key")
