"""Support contact counts per member. Each step in a CRM case's history counts as one contact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, size, to_date

from churnloom.config import ObservationWindow
from churnloom.features.cohort import MEMBER_KEY_GRAIN, count_cohort_rows_by_key
from churnloom.functions.dates import month_start, in_date_range
from churnloom.operators.joins import shuffle_if_many_rows
from churnloom.operators.reshape import explode_by_window
from churnloom.sources.warehouse import Warehouse


def count_cohort_contacts(
    warehouse: Warehouse, cohort: DataFrame, windows: Sequence[ObservationWindow]
) -> DataFrame:
    """Count contacts per window and cohort member key, multiplied by the key's cohort row count."""
    cases = explode_by_window(
        _read_cases(warehouse),
        windows,
        lambda window: in_date_range("create_date_time", window.start, window.stop),
    )
    return (
        cases.groupBy(*MEMBER_KEY_GRAIN)
        .agg(F.sum("contacts").alias("contacts"))
        .join(shuffle_if_many_rows(count_cohort_rows_by_key(cohort)), MEMBER_KEY_GRAIN)
        .select(
            *MEMBER_KEY_GRAIN,
            (col("contacts") * col("cohort_rows")).alias("contact_count"),
        )
    )


def count_monthly_contacts(warehouse: Warehouse) -> DataFrame:
    """Count cases and contacts per member key and calendar month, regardless of enrolment."""
    return (
        _read_cases(warehouse)
        .groupBy("member_key", month_start("create_date_time").alias("contact_month"))
        .agg(
            count("*").alias("case_count"),
            F.sum("contacts").alias("contact_count"),
            F.max(to_date("create_date_time")).alias("last_case_date"),
        )
    )


def _read_cases(warehouse: Warehouse) -> DataFrame:
    cases = warehouse.table("member_crm_case_fact")
    if "history_length" not in cases.columns:
        cases = cases.withColumn("history_length", size("history_steps"))
    return (
        cases.filter(
            "member_key IS NOT NULL AND member_crm_case_detail_key IS NOT NULL"
        )
        .filter("create_date_time IS NOT NULL")
        .select(
            "member_key", "create_date_time", col("history_length").alias("contacts")
        )
        .filter("contacts > 0")
    )
