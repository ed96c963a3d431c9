"""Chronic condition and high-utilisation features for the snapshot month.

Findings have no date column to filter on, so they are prefiltered by the cohort's member month keys
before any join. This reads the cohort more than once, so materialise it first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from churnloom.operators.joins import prefilter_by_keys
from churnloom.sources.warehouse import Warehouse

_COLUMN_RENAMES = {
    "cchg_category_cnt": "cc_disease_cnt",
    "cchg_grouping_code": "cchg_cat_rollup_code",
    "cchg_grouping_desc": "cchg_cat_rollup_desc",
    "cchg_category_code": "cchg_cat",
    "cchg_category_desc": "cchg_desc",
}


def get_condition_findings(
    warehouse: Warehouse, cohort: DataFrame | None = None
) -> DataFrame:
    """Return findings by member month, giving healthy members 0 diseases and a dedicated category.

    If `cohort` is given, an approximate prefilter drops most findings for other member months.
    """

    def prefilter(df: DataFrame) -> DataFrame:
        return (
            df if cohort is None else prefilter_by_keys(df, cohort, "member_month_key")
        )

    rules = warehouse.rules
    is_healthy = col("cchg_cat_rollup_code") == rules.healthy_group
    recoded = {
        "cc_disease_cnt": when(is_healthy, 0)
        .otherwise(col("cc_disease_cnt"))
        .cast("bigint"),
        "cchg_cat": when(is_healthy, rules.healthy_category).otherwise(col("cchg_cat")),
    }
    return (
        warehouse.table("member_condition_fact", prefilter)
        .withColumnsRenamed(_COLUMN_RENAMES)
        .withColumns(recoded)
    )


def build_condition_profile(warehouse: Warehouse, cohort: DataFrame) -> DataFrame:
    """Left join each cohort row to all findings for its member month."""
    findings = get_condition_findings(warehouse, cohort)
    member_months = cohort.select("window_stop", "member_key", "member_month_key")
    return member_months.join(findings, "member_month_key", "left").select(
        "window_stop", "member_key", *findings.columns
    )


def get_distinct_profiles(
    warehouse: Warehouse,
    cohort: DataFrame,
    key_columns: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Return the distinct combinations of profile `columns` per member, keyed by `key_columns`."""
    member_months = cohort.select(*key_columns, "member_month_key").distinct()
    findings = get_condition_findings(warehouse, cohort).select(
        "member_month_key", *columns
    )
    return (
        member_months.join(findings.distinct(), "member_month_key", "left")
        .drop("member_month_key")
        .distinct()
    )
