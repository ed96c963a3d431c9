"""Test physical plan properties that query results on small datasets would not reveal."""

import re

import pytest

from churnloom.config import FIRST_WINDOW
from churnloom.features import queries
from churnloom.features.table import build_features
from churnloom.operators import partitions
from churnloom.sources.warehouse import Warehouse, read_table
from churnloom.streaming.arrivals import LandingZone
from churnloom.streaming.live_tables import claim_changes
from churnloom.streaming.plain_sql import STREAM_CLAIM_TOTALS
from tests.comparison import assert_matches_sql


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def find_file_scans(df, table):
    return [
        line
        for line in get_physical_plan(df).splitlines()
        if "FileScan" in line and f"{table}.parquet" in line
    ]


@pytest.fixture(autouse=True)
def whole_plan_text(configure):
    configure({"spark.sql.maxMetadataStringLength": 10_000})


def test_windows_share_one_filtered_scan_per_fact_table(spark, rough):
    features_df = build_features(
        Warehouse.from_parquet(spark, rough), FIRST_WINDOW.yearly(4)
    )
    date_columns = {
        "claim_line_fact": "service_thru_date",
        "member_crm_case_fact": "create_date_time",
        "member_pcp_month_fact": "month_date_key",
        "member_month_fact": "member_month_date",
    }
    for table, column in date_columns.items():
        (scan,) = find_file_scans(features_df, table)
        assert re.search(
            rf"PushedFilters: .*(EqualTo|GreaterThanOrEqual)\({column}", scan
        )
    (conditions_scan,) = find_file_scans(features_df, "member_condition_fact")
    assert "_desc" not in conditions_scan


def test_month_partitions_are_pruned(spark, samples, tmp_path):
    warehouse = Warehouse.from_parquet(spark, str(samples / "sf0.001"))
    member_months_df = warehouse.table("member_month_fact")
    member_months_df.write.partitionBy("member_month_date").parquet(
        str(tmp_path / "member_month_fact.parquet")
    )
    partitioned_df = read_table(spark, str(tmp_path), "member_month_fact")
    features_df = build_features(
        warehouse.with_table("member_month_fact", partitioned_df), [FIRST_WINDOW]
    )
    (scan,) = find_file_scans(features_df, "member_month_fact")
    assert re.search(r"PartitionFilters: \[[^\]]*= 2021-08-01", scan)


@pytest.mark.parametrize(
    "query",
    [
        queries.member_cohort,
        queries.member_month_vulnerability,
        queries.practitioner_distance,
        queries.rolling_claim_lookback,
        queries.monthly_churn_rate,
    ],
)
def test_date_range_queries_avoid_nested_loops_and_single_partition(
    spark, rough, as_if_large, query
):
    assert not re.search(
        "NestedLoop|Cartesian|SinglePartition|Broadcast",
        get_physical_plan(query(spark, rough)),
    )


def test_rolling_claims_are_aggregated_in_tasks_of_bounded_size(
    spark, rough, monkeypatch
):
    row_count = read_table(spark, rough, "claim_line_fact").count()
    monkeypatch.setattr(partitions, "AGGREGATED_ROWS_PER_TASK", 1)
    plan = get_physical_plan(queries.rolling_claim_lookback(spark, rough))
    assert (
        len(
            re.findall(
                rf"hashpartitioning\(member_id.*, {row_count}\), REPARTITION_BY_NUM",
                plan,
            )
        )
        == 3
    )
    assert "Aggregate" not in plan.rpartition("REPARTITION_BY_NUM")[2]


def test_monthly_labels_are_aggregated_in_tasks_of_bounded_size(
    spark, rough, monkeypatch
):
    row_count = read_table(spark, rough, "member_month_fact").count()
    monkeypatch.setattr(partitions, "AGGREGATED_ROWS_PER_TASK", 1)
    plan = get_physical_plan(queries.monthly_churn_rate(spark, rough))
    assert re.findall(r"Exchange hashpartitioning\(.*member_id.*, (\d+)\)", plan) == [
        str(row_count)
    ]


def test_streamed_claims_are_scanned_once_and_not_shuffled_by_unsalted_hot_key(
    spark, rough, as_if_large
):
    claim_lines_df = LandingZone(f"{rough}/claim_line_fact.parque[t]").stream(
        spark, "claim_line_fact"
    )
    totals_df = claim_changes(
        Warehouse.from_parquet(spark, rough).with_table(
            "claim_line_fact", claim_lines_df
        )
    )
    writer = (
        totals_df.writeStream.format("memory")
        .queryName("claim_totals")
        .outputMode("update")
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()

    plan = query._jsq.streamingQuery().lastExecution().executedPlan().toString()
    assert (
        len(re.findall(r"FileScan parquet \[claim_number", plan))
        == plan.count("SortMergeJoin")
        == 1
    )
    assert not re.search(r"hashpartitioning\(member_history_key#\w+, \d", plan)
    assert_matches_sql(spark.table("claim_totals"), STREAM_CLAIM_TOTALS, rough)
