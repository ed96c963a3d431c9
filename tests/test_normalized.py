"""Test that a normalized warehouse with lookup and bridge tables reads like a denormalized one."""

import re
from datetime import datetime

import pytest

from churnloom import cli
from churnloom.config import FIRST_WINDOW
from churnloom.features import conditions
from churnloom.features.contacts import count_monthly_contacts
from churnloom.plans.feature_store import FeatureStore
from churnloom.plans.plain_sql import FEATURE_TABLE_FROM_NORMALIZED
from churnloom.sources.normalized import from_normalized, normalized_from_parquet
from churnloom.sources.scratch import create_local_dataframe
from tests.comparison import assert_matches_sql, assert_same_rows

NOON = datetime(2020, 3, 3, 12)

TABLES = {
    "member_crm_case_fact": (
        """member_crm_case_key long, member_key long, member_crm_case_detail_key long,
        create_date_time timestamp_ntz""",
        [(1, 10, 5, NOON), (2, 10, 99, NOON), (3, 11, 5, NOON)],
    ),
    "member_crm_case_detail_dim": ("member_crm_case_detail_key long", [[5]]),
    "member_crm_case_history_bridge": (
        "member_crm_case_key long",
        [[1], [1], [1], [2]],
    ),
    "cchg_identification_bridge": (
        "member_month_key long, cchg_identification_key long",
        [(1, 7), (1, 8), (2, 99)],
    ),
    "cchg_identification_fact": (
        """cchg_identification_key long, cchg_detail_key long, primary_cchg_category_key long,
        cchg_category_cnt int""",
        [(7, 1, 1, 3), (8, 99, 2, 4)],
    ),
    "cchg_detail_dim": ("cchg_detail_key long, comorbidity_flag string", [(1, "Y")]),
    "cchg_category_dim": (
        "cchg_category_key long, cchg_grouping_code int, cchg_category_code int",
        [(1, 1, 100), (2, 2, 104)],
    ),
    "provider_history_dim": (
        "provider_history_key long, primary_specialty_key long, physical_zip_code string",
        [(1, 4, "01234"), (2, 99, "01234-5678")],
    ),
    "specialty_dim": (
        "specialty_key long, specialty_desc string",
        [(4, "Family medicine")],
    ),
    "care_delivery_zip_to_region": (
        "zip_code_name string, primary_region string",
        [("01234", "North")],
    ),
}


@pytest.fixture(scope="module")
def warehouse(spark):
    return from_normalized(
        spark,
        lambda name: create_local_dataframe(spark, TABLES[name][1], TABLES[name][0]),
    )


def test_contact_counts_require_matching_case_history_and_detail(warehouse):
    assert count_monthly_contacts(warehouse).select(
        "member_key", "contact_count"
    ).collect() == [(10, 3)]


def test_conditions_are_joined_through_bridge_table(warehouse):
    findings_df = conditions.get_condition_findings(warehouse)
    rows = findings_df.select(
        "member_month_key", "cc_disease_cnt", "cchg_cat", "comorbidity_flag"
    ).collect()
    assert_same_rows(rows, [(1, 0, 999, "Y"), (1, 4, 104, None), (2, None, None, None)])


def test_unknown_specialty_is_null_and_region_requires_exact_zip_match(warehouse):
    providers_df = warehouse.table("provider_history_dim")
    rows = providers_df.select(
        "provider_history_key", "primary_specialty_key", "primary_region"
    ).collect()
    assert_same_rows(rows, [(1, 4, "North"), (2, None, None)])


def test_bridge_is_prefiltered_and_skewed_keys_are_salted(spark, rough, as_if_large):
    large_warehouse = normalized_from_parquet(spark, rough)
    cohort_df = large_warehouse.source("member_month_fact").filter(
        "member_month_date = '2020-08-01'"
    )
    plan = (
        conditions.get_condition_findings(large_warehouse, cohort_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    join_keys_outermost_first = re.findall(r"Join \[(\w+)#[^\]]*\]", plan)
    assert join_keys_outermost_first == [
        "primary_cchg_category_key",
        "cchg_detail_key",
        "cchg_identification_key",
        "_word",
    ]
    assert not re.search(
        r"hashpartitioning\((primary_cchg_category|cchg_detail)_key#\w+, \d", plan
    )


def test_cli_builds_features_from_normalized_tables(spark, rough, folder):
    window_args = ["--window", str(FIRST_WINDOW.start), str(FIRST_WINDOW.stop)]
    cli.main(
        [
            "features",
            "--warehouse",
            rough,
            "--normalized",
            *window_args,
            "--output",
            folder.path,
        ]
    )
    stored_df = FeatureStore(normalized_from_parquet(spark, rough), folder).read(
        [FIRST_WINDOW]
    )
    assert_matches_sql(
        stored_df.drop("window_stop"), FEATURE_TABLE_FROM_NORMALIZED, rough
    )
