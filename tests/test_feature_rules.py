"""Test each feature rule with a synthetic member and hand-computed expected values."""

from collections import defaultdict
from datetime import date, datetime

import pytest

from churnloom.config import FIRST_WINDOW, PlanRules
from churnloom.features import audits, claims, enrolment, geography
from churnloom.features.table import build_features
from churnloom.sources.warehouse import Warehouse
from tests.builders import WarehouseBuilder

ONE_YEAR_LATER = date(2021, 8, 1)


def add_enrolment_cases(plan):
    plan.member("plain")
    plan.member("aged 18", age_years=18)
    plan.member("aged 19", age_years=19)
    plan.member("died later", died=date(2023, 1, 1))
    plan.member("void", span={"void_flag": "Y"})
    plan.member("deleted unknown", span={"deleted_flag": None})
    plan.member("shouting status", member_month_status_desc="ACTIVE")
    plan.member("secondary span", span={"primacy_order": 2})
    plan.member("other product", product_type_code=1)
    moved_member = plan.member(
        "outdated address", address={"thru_date": date(2020, 8, 30)}
    )
    plan.address(
        moved_member["member_key"], "outdated address", from_date=date(2020, 8, 31)
    )


def add_label_cases(plan):
    plan.month(plan.member("new product"), ONE_YEAR_LATER, product_type_code=9)
    plan.month(plan.member("no later address"), ONE_YEAR_LATER, member_history_key=None)
    plan.month(plan.member("lost primacy"), ONE_YEAR_LATER, primacy_order=2)
    plan.month(plan.member("a month late"), date(2021, 9, 1))
    plan.member("rejoined under new key")
    plan.member("rejoined under new key", on=ONE_YEAR_LATER)


def add_county_cases(plan):
    for key in (1, 2, 3):
        plan.county(key, rank=key / 10)
    shared_zip = {"physical_zip_code": "00077-1234"}
    plan.member("voter for 2", address={**shared_zip, "physical_county_key": 2})
    two_address_member = plan.member(
        "voter for 3", address={**shared_zip, "physical_county_key": 3}
    )
    plan.address(
        two_address_member["member_key"],
        "voter for 3",
        **shared_zip,
        physical_county_key=3,
    )
    late_update = {"physical_county_key": 3, "update_date": datetime(2020, 8, 31)}
    plan.member("late voter for 3", address={**shared_zip, **late_update})
    unknown_county = {"physical_county_key": 0, "physical_county_name": "Unknown"}
    plan.month(
        plan.member("unknown county", address={**shared_zip, **unknown_county}),
        date(2020, 9, 1),
    )


def add_usage_cases(plan):
    caller = plan.member("caller")
    plan.case(caller, datetime(2020, 8, 31, 23, 59, 59), ["opened", None, "opened"])
    plan.case(caller, datetime(2020, 9, 1), ["opened"])
    plan.case(caller, datetime(2019, 12, 31, 23, 59), ["opened"])
    plan.case(caller, datetime(2020, 5, 1), None)

    boundary_member = plan.member("lookback edges")
    boundary_dates = [
        date(2018, 11, 30),
        date(2018, 12, 1),
        date(2020, 5, 31),
        date(2020, 6, 1),
    ]
    for power, day in enumerate(boundary_dates):
        plan.claim(boundary_member, f"edge {power}", 10**power, day)

    two_span_member = plan.member("two spans")
    plan.month(two_span_member)
    plan.case(two_span_member, datetime(2020, 2, 2), ["opened"])
    plan.claim(two_span_member, "split", 10)
    plan.claim(two_span_member, "split", 20, date(2020, 3, 1))
    plan.claim(two_span_member, "split", 5, status=4)
    plan.claim(plan.member("unnumbered claim"), None, 7)


def add_care_cases(plan):
    condition_fields = {"cchg_category_cnt": 3, "cchg_category_code": 104}
    for name, group in (("healthy", 1), ("ungrouped", None)):
        month_key = plan.member(name)["member_month_key"]
        plan.add(
            "member_condition_fact",
            member_month_key=month_key,
            cchg_grouping_code=group,
            **condition_fields,
        )
    two_practitioner_member = plan.member("two practitioners")
    plan.assignment(two_practitioner_member, "Groß ")
    plan.assignment(two_practitioner_member, "Nowhere", latitude=None)


@pytest.fixture(scope="module")
def warehouse(spark):
    plan = WarehouseBuilder()
    for add_cases in (
        add_enrolment_cases,
        add_label_cases,
        add_county_cases,
        add_usage_cases,
        add_care_cases,
    ):
        add_cases(plan)
    return plan.open(spark)


@pytest.fixture(scope="module")
def two_years(warehouse):
    return build_features(warehouse, FIRST_WINDOW.yearly(2)).collect()


@pytest.fixture(scope="module")
def features(two_years):
    """Return a function that looks up the given columns for a member in the first window."""
    by_member = defaultdict(list)
    for row in two_years:
        if row.window_stop == FIRST_WINDOW.stop:
            by_member[row.member_id].append(row)
    return lambda member, *columns: sorted(
        tuple(row[column] for column in columns) for row in by_member[member]
    )


@pytest.mark.parametrize(
    "member",
    [
        "aged 18",
        "died later",
        "void",
        "deleted unknown",
        "shouting status",
        "secondary span",
        "other product",
        "outdated address",
    ],
)
def test_cohort_excludes_ineligible_members(features, member):
    assert features(member, "age") == []


@pytest.mark.parametrize(
    ("member", "label"),
    [
        ("aged 19", 1),
        ("new product", 0),
        ("no later address", 0),
        ("lost primacy", 1),
        ("a month late", 1),
        ("rejoined under new key", 1),
    ],
)
def test_label_compares_only_snapshot_and_label_months(features, member, label):
    assert features(member, "quit_plan") == [(label,)]


def test_all_members_are_labelled_churned_until_label_month_is_loaded(two_years):
    second_year_labels = {
        row.member_id: row.quit_plan
        for row in two_years
        if row.window_stop.year == 2021
    }
    assert second_year_labels == {"new product": 1, "rejoined under new key": 1}


def test_unknown_county_imputes_ranks_from_lowest_tied_county_key(features):
    assert features("unknown county", "rpl_themes", "county_name") == [(0.2, "Unknown")]


def test_modal_county_counts_only_addresses_updated_before_month_end(warehouse):
    rows = geography.build_monthly_vulnerability(warehouse).filter("from_zip").collect()
    assert sorted((row.member_month_date.month, row.county_key) for row in rows) == [
        (8, 2),
        (9, 3),
    ]


def test_only_contacts_default_to_zero(features):
    columns = (
        "contact_count",
        "denied_count",
        "denied_amt",
        "paid_count",
        "distance_in_km",
        "cchg_cat",
    )
    assert features("plain", *columns) == [(0, None, None, None, None, None)]


def test_contacts_count_case_history_rows_through_window_end(features):
    assert features("caller", "contact_count") == [(3,)]


def test_claim_lookback_bounds_are_inclusive(features):
    assert features("lookback edges", "denied_count", "denied_amt", "paid_count") == [
        (2, 110.0, None)
    ]


def test_two_cohort_rows_double_amounts_and_contacts_but_not_claim_counts(features):
    columns = (
        "contact_count",
        "denied_count",
        "denied_amt",
        "paid_count",
        "allowed_amt",
        "member_amt",
    )
    assert features("two spans", *columns) == [(2, 1, 60.0, 1, 10.0, None)]


def test_line_with_null_claim_number_adds_to_amount_but_not_count(features):
    assert features("unnumbered claim", "denied_count", "denied_amt") == [(0, 7.0)]


def test_conditions_are_recoded_only_for_healthy_members(features):
    assert features("healthy", "cc_disease_cnt", "cchg_cat") == [(0, "999")]
    assert features("ungrouped", "cc_disease_cnt", "cchg_cat") == [(3, "104")]


def test_produces_one_row_per_practitioner(features):
    actual = features("two practitioners", "practitioner_full_name", "distance_in_km")
    assert actual == [("GROSS ", pytest.approx(111.195066)), ("NOWHERE", None)]


def test_claim_in_two_months_counts_once_per_rolling_lookback(warehouse):
    totals_df = claims.compute_rolling_totals(
        warehouse, claims.Snapshots(date(2020, 1, 1), date(2023, 1, 1))
    )
    rows = (
        totals_df.filter("member_id = 'two spans'").orderBy("snapshot_month").collect()
    )
    assert (rows[0].snapshot_month, rows[-1].snapshot_month) == (
        date(2020, 4, 1),
        date(2021, 11, 1),
    )
    assert [row.denied_count for row in rows] == [1] * 20
    assert [row.denied_amt for row in rows] == [10.0] * 2 + [30.0] * 16 + [20.0] * 2


def test_enrolment_rules_are_configurable(spark, warehouse):
    employer_plans = Warehouse(spark, warehouse.table, PlanRules(product_types=(1,)))
    assert [
        row.member_id for row in enrolment.get_eligible_months(employer_plans).collect()
    ] == ["other product"]


def test_empty_warehouse_has_no_features_or_orphaned_keys(spark):
    empty_warehouse = WarehouseBuilder().open(spark)
    assert build_features(empty_warehouse, [FIRST_WINDOW]).count() == 0
    assert [row[2:] for row in audits.broken_links(empty_warehouse).collect()] == [
        (0, 0, 0, 0)
    ] * 12
