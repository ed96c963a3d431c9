"""The labelled point-in-time feature table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from churnloom.config import LABEL, ObservationWindow
from churnloom.encoding.spec import MEMBER_SPEC
from churnloom.features import claims, conditions, providers
from churnloom.features.cohort import (
    MEMBER_ID_GRAIN,
    MEMBER_KEY_GRAIN,
    label_members,
    select_cohort,
)
from churnloom.features.contacts import count_cohort_contacts
from churnloom.features.geography import VULNERABILITY_RANKS
from churnloom.operators.joins import Dimension, join_blocks, join_star
from churnloom.operators.reshape import normalize_types
from churnloom.sources.scratch import stage_as_table
from churnloom.sources.warehouse import Warehouse

MEMBER_FEATURES = (
    "product_type_code",
    "product_name",
    "age",
    "gender_code",
    "member_physical_zip_code",
    "county_name",
    "state_code",
    *VULNERABILITY_RANKS,
    "member_esrd_flag",
    "part_c_flag",
    "part_d_flag",
)
CONDITION_FEATURES = (
    "cc_disease_cnt",
    "cchg_cat_rollup_code",
    "cchg_cat",
    "cancer_severity_code",
    "copd_severity_code",
    "diabetes_severity_code",
    "hypertension_severity_code",
    "high_opioid_usage_flag",
    "polypharmacy_status_flag",
    "frequent_er_flag",
    "frequent_imaging_flag",
    "frequent_inpatient_admission_flag",
    "comorbidity_flag",
)
PROVIDER_FEATURES = (
    "provider_organization_name",
    "practitioner_full_name",
    "practitioner_provider_type_code",
    "practitioner_primary_region",
)
USAGE_FEATURES = (
    "contact_count",
    "denied_count",
    "denied_amt",
    "paid_count",
    "member_amt",
    "allowed_amt",
)
FEATURE_COLUMNS = (
    "member_id",
    *MEMBER_FEATURES,
    *CONDITION_FEATURES,
    *PROVIDER_FEATURES,
    *USAGE_FEATURES,
    "distance_in_km",
    LABEL,
)

_MEMBER_COORDINATES = ("member_physical_longitude", "member_physical_latitude")
_PRACTITIONER_COORDINATES = (
    "practitioner_physical_longitude",
    "practitioner_physical_latitude",
)


def build_features(
    warehouse: Warehouse, windows: Sequence[ObservationWindow]
) -> DataFrame:
    """Build distinct feature rows for each window's cohort, with `window_stop` followed by `FEATURE_COLUMNS`.

    A member with multiple products, ranks, conditions or practitioners gets one row per
    combination. Each feature block is deduplicated or aggregated per member before it is
    joined, so duplicate source rows do not cause fan-out.
    """
    cohort = stage_as_table(select_cohort(warehouse, windows))
    outcomes = claims.settled_outcomes(warehouse.rules)

    members = cohort.select(
        *MEMBER_KEY_GRAIN, "member_id", *MEMBER_FEATURES, *_MEMBER_COORDINATES
    ).distinct()
    member_key_blocks = [
        conditions.get_distinct_profiles(
            warehouse, cohort, MEMBER_KEY_GRAIN, CONDITION_FEATURES
        ),
        providers.get_distinct_attributions(
            warehouse,
            cohort,
            MEMBER_KEY_GRAIN,
            PROVIDER_FEATURES + _PRACTITIONER_COORDINATES,
        ),
        count_cohort_contacts(warehouse, cohort, windows),
    ]
    member_id_block = (
        label_members(warehouse, cohort, windows)
        .join(
            claims.compute_lookback_totals(warehouse, windows, outcomes),
            MEMBER_ID_GRAIN,
            "left",
        )
        .withColumns(claims.scale_amounts_by_cohort_rows(outcomes))
    )
    member_id_dim = Dimension(member_id_block, "member_id", within=["window_stop"])
    features = (
        join_blocks(
            join_star(members, [member_id_dim], spread_by=["member_key"]),
            member_key_blocks,
            MEMBER_KEY_GRAIN,
        )
        .fillna({"contact_count": 0})
        .withColumn("distance_in_km", providers.distance_to_practitioner())
        .selectExpr("window_stop", *FEATURE_COLUMNS)
    )
    return normalize_types(features, MEMBER_SPEC.nominal).distinct()
