"""Member-level tables are not broadcast just because their files compress well."""

import pytest
from pyspark.sql.functions import col, lit

from churnloom.config import FIRST_WINDOW
from churnloom.features.contacts import count_cohort_contacts
from churnloom.operators.joins import Dimension, is_small, join_star, prefilter_by_keys
from churnloom.sources.scratch import stage_as_table
from churnloom.sources.warehouse import Warehouse
from tests.comparison import assert_same_rows

MEMBER_COUNT = 250_000


@pytest.fixture(scope="module")
def members(spark):
    df = stage_as_table(
        spark.range(MEMBER_COUNT).selectExpr("id AS member_key", "id % 5 AS plan")
    )
    assert is_small(df)
    return df


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_high_row_count_dimension_is_shuffled_with_hot_key_salted(spark, members):
    fact_df = spark.range(1_000_000).selectExpr(
        "id", f"if(id < {MEMBER_COUNT}, id, 7) AS member_key"
    )
    plan_dim = Dimension(spark.range(5).selectExpr("id AS plan"), "plan")
    joined_df = join_star(
        fact_df, [Dimension(members, "member_key"), plan_dim], spread_by=["id"]
    )
    physical_plan = get_physical_plan(joined_df)
    assert (
        "BroadcastHashJoin [member_key" not in physical_plan
        and "_salt" in physical_plan
    )
    assert "BroadcastHashJoin [plan" in physical_plan
    expected = [(0, 50_000), (1, 50_000), (2, 800_000), (3, 50_000), (4, 50_000)]
    assert_same_rows(joined_df.groupBy("plan").count().collect(), expected)


def test_high_row_count_fact_is_not_broadcast_when_dimension_is_large(spark, members):
    keys_df = spark.range(0, 4_000_000, 2).selectExpr("id AS member_key")
    joined_df = join_star(
        members, [Dimension(keys_df, "member_key")], spread_by=["plan"]
    )
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert joined_df.count() == MEMBER_COUNT // 2


def test_prefilter_avoids_semi_join_for_many_keys_despite_small_files(spark, members):
    filtered_df = prefilter_by_keys(
        spark.range(2 * MEMBER_COUNT).toDF("member_key"), members, "member_key"
    )
    assert "LeftSemi" not in get_physical_plan(filtered_df)
    assert filtered_df.filter(col("member_key") < MEMBER_COUNT).count() == MEMBER_COUNT
    assert filtered_df.count() < 1.1 * MEMBER_COUNT


def test_high_row_count_cohort_is_not_broadcast_in_contacts_join(
    spark, samples, members
):
    key_columns = {
        "window_stop": lit(FIRST_WINDOW.stop),
        "member_id": col("member_key").cast("string"),
    }
    warehouse = Warehouse.from_parquet(spark, str(samples / "sf0.001"))
    assert "Broadcast" not in get_physical_plan(
        count_cohort_contacts(
            warehouse, members.withColumns(key_columns), [FIRST_WINDOW]
        )
    )
