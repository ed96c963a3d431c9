"""Imputation of unknown member counties, and county Social Vulnerability Index (SVI) ranks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_distinct,
    date_add,
    desc,
    hll_sketch_estimate,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    to_date,
)

from churnloom.config import ObservationWindow
from churnloom.features.enrolment import MONTH
from churnloom.functions.dates import month_start, valid_on
from churnloom.functions.numbers import fallback_key
from churnloom.functions.sketches import distinct_sketch
from churnloom.functions.text import ZIP_LENGTH, text_length, zip5
from churnloom.operators.joins import Dimension, broadcast_if_small, join_star
from churnloom.operators.reshape import explode_by_window
from churnloom.sources.warehouse import Warehouse

UNKNOWN_COUNTY = 0
VULNERABILITY_RANKS = (
    "rpl_theme1",
    "rpl_theme2",
    "rpl_theme3",
    "rpl_theme4",
    "rpl_themes",
)


def get_zip_county_records(warehouse: Warehouse) -> DataFrame:
    """Return current and historical address versions with a full ZIP code and a known county."""
    counties = broadcast_if_small(warehouse.table("county_svi").select("county_key"))
    return (
        warehouse.table("member_history_dim")
        .filter(text_length("physical_zip_code") >= ZIP_LENGTH)
        .filter(col("physical_county_key") != UNKNOWN_COUNTY)
        .select(
            zip5("physical_zip_code").alias("zip_code"),
            col("physical_county_key").alias("county_key"),
            "member_key",
            "update_date",
        )
        .join(counties, "county_key", "left_semi")
    )


def rank_counties_by_zip(
    warehouse: Warehouse, windows: Sequence[ObservationWindow]
) -> DataFrame:
    """Rank each ZIP code's counties by distinct members recorded before each window's end."""
    records = explode_by_window(
        get_zip_county_records(warehouse),
        windows,
        lambda window: _recorded_before(window.stop),
    )
    return (
        records.groupBy("window_stop", "zip_code", "county_key")
        .agg(count_distinct("member_key").alias("member_count"))
        .withColumn(
            "county_rank", _county_rank("member_count", "window_stop", "zip_code")
        )
    )


def estimate_county_members(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Estimate members per ZIP code and county with HLL sketches to avoid shuffling member keys."""
    return (
        get_zip_county_records(warehouse)
        .filter(_recorded_before(cutoff))
        .groupBy("zip_code", "county_key")
        .agg(
            count("*").alias("version_count"),
            hll_sketch_estimate(distinct_sketch("member_key")).alias("member_estimate"),
        )
        .withColumn("is_modal", _county_rank("member_estimate", "zip_code") == 1)
    )


def build_modal_county_periods(warehouse: Warehouse) -> DataFrame:
    """Build each ZIP code's modal county history, valid from `since` to `until` (exclusive).

    A record counts from the first month whose last day is after its update date. Cumulative member
    counts never decrease, so a running maximum gives the modal county without recounting each month.
    """
    effective_month = month_start(date_add(to_date("update_date"), 1))
    new_members = (
        get_zip_county_records(warehouse)
        .filter(col("update_date").isNotNull())
        .groupBy("zip_code", "county_key", "member_key")
        .agg(F.min(effective_month).alias("since"))
        .groupBy("zip_code", "county_key", "since")
        .count()
        .repartition("zip_code")
    )
    county_window = Window.partitionBy("zip_code", "county_key").orderBy("since")
    zip_window = Window.partitionBy("zip_code").orderBy("since")
    # Bitwise NOT reverses the key order, so ties resolve to the lowest county key.
    sort_key = struct("tally", bitwise_not("county_key"))
    return (
        new_members.withColumn("tally", F.sum("count").over(county_window))
        .select(
            "zip_code",
            "since",
            max_by("county_key", sort_key).over(zip_window).alias("modal"),
        )
        .distinct()
        .withColumn("previous", lag("modal").over(zip_window))
        .filter(~col("modal").eqNullSafe(col("previous")))
        .select(
            "zip_code", "modal", "since", lead("since").over(zip_window).alias("until")
        )
    )


def with_vulnerability(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Add SVI ranks for each row's `county_key` and month. Overlapping periods each produce a row."""
    svi_ranks = warehouse.table("county_svi").selectExpr(
        "county_key AS ranked_county",
        "from_date AS ranked_from",
        "thru_date AS ranked_thru",
        *VULNERABILITY_RANKS,
    )
    join_conditions = [
        col("county_key") == col("ranked_county"),
        valid_on(col(MONTH), "ranked_from", "ranked_thru"),
    ]
    with_ranks = df.join(broadcast_if_small(svi_ranks), join_conditions, "left")
    return with_ranks.drop("ranked_county", "ranked_from", "ranked_thru")


def build_monthly_vulnerability(warehouse: Warehouse) -> DataFrame:
    """Return each member month's county and SVI ranks, using only data recorded as of that month."""
    county_is_unknown = fallback_key(
        "physical_county_key", lit(None), UNKNOWN_COUNTY
    ).isNull()
    addresses = warehouse.table("member_history_dim").select(
        "member_history_key",
        "physical_county_key",
        zip5("physical_zip_code").alias("own_zip"),
        county_is_unknown.alias("from_zip"),
    )
    member_months = join_star(
        warehouse.table("member_month_fact"),
        [Dimension(addresses, "member_history_key")],
        spread_by=["member_month_key"],
    )
    join_conditions = [
        col("from_zip"),
        col("own_zip") == col("zip_code"),
        col(MONTH) >= col("since"),
        col("until").isNull() | (col(MONTH) < col("until")),
    ]
    modal_periods = broadcast_if_small(build_modal_county_periods(warehouse))
    with_county = member_months.join(modal_periods, join_conditions, "left").select(
        "member_month_key",
        MONTH,
        fallback_key("physical_county_key", "modal", UNKNOWN_COUNTY).alias(
            "county_key"
        ),
        "from_zip",
    )
    return with_vulnerability(warehouse, with_county).distinct()


def _recorded_before(cutoff: date) -> Column:
    return col("update_date") < lit(cutoff).cast("timestamp_ntz")


def _county_rank(count_col: str, *partition_cols: str) -> Column:
    return row_number().over(
        Window.partitionBy(*partition_cols).orderBy(desc(count_col), "county_key")
    )
