"""Primary care provider attribution and member-to-practitioner distances."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, upper

from churnloom.functions.dates import valid_on, year_month
from churnloom.functions.geo import distance_km
from churnloom.operators.joins import Dimension, broadcast_if_small, join_star
from churnloom.sources.warehouse import Warehouse

PRACTITIONER = "practitioner_provider_history_key"
PRACTICE = "practice_provider_history_key"
YEAR_MONTH = "most_recent_member_year_month"

ATTRIBUTION_COLUMNS = (
    YEAR_MONTH,
    "provider_organization_name",
    "organization_flag",
    "month_date",
    "practitioner_full_name",
    "practitioner_physical_longitude",
    "practitioner_physical_latitude",
    "practitioner_provider_type_code",
    "practitioner_provider_type_desc",
    "practitioner_primary_region",
    "practice_full_name",
    "practitioner_primary_specialty_desc",
)


def attribute_providers(warehouse: Warehouse, cohort: DataFrame) -> DataFrame:
    """Join each cohort row to the snapshot month's provider assignments within its coverage span."""
    spans = cohort.select(
        "window_stop", "member_key", YEAR_MONTH, "from_date", "thru_date"
    )
    enriched = _join_provider_details(
        warehouse, _filter_within_span(_read_assignments(warehouse, cohort), spans)
    )
    return enriched.select("window_stop", "member_key", *ATTRIBUTION_COLUMNS)


def get_distinct_attributions(
    warehouse: Warehouse,
    cohort: DataFrame,
    key_columns: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Return the distinct values of the attribution `columns` for each member.

    Both sides are deduplicated before the join to avoid fan-out.
    """
    spans = cohort.select(
        "window_stop", "member_id", "member_key", YEAR_MONTH, "from_date", "thru_date"
    )
    matched = _filter_within_span(
        _read_assignments(warehouse, cohort).distinct(), spans.distinct()
    )
    return (
        _join_provider_details(warehouse, matched)
        .select(*key_columns, *columns)
        .distinct()
    )


def distance_to_practitioner() -> Column:
    """Return the distance in kilometres between the member and the practitioner."""
    return distance_km(
        "practitioner_physical_longitude",
        "practitioner_physical_latitude",
        "member_physical_longitude",
        "member_physical_latitude",
    )


def compute_monthly_distances(warehouse: Warehouse) -> DataFrame:
    """Compute the distance to the practitioner from each member address valid on the assignment date.

    Each address is first exploded to the member's assignment dates that it covers (an array bounded
    by the calendar). This allows an equi-join on member and date with no post-join range filter.
    """
    assignments = warehouse.table("member_pcp_month_fact").select(
        "member_key", "month_date", PRACTITIONER
    )
    assignment_dates = assignments.groupBy("member_key").agg(
        collect_set("month_date").alias("days")
    )
    addresses = join_star(
        warehouse.table("member_history_dim"),
        [Dimension(assignment_dates, "member_key")],
        spread_by=["member_history_key"],
    ).select(
        "member_key",
        explode(F.filter("days", lambda day: valid_on(day))).alias("month_date"),
        "member_history_key",
        col("physical_longitude").alias("member_physical_longitude"),
        col("physical_latitude").alias("member_physical_latitude"),
    )
    return (
        assignments.distinct()
        .join(addresses, ["member_key", "month_date"])
        .join(broadcast_if_small(_read_practitioners(warehouse)), PRACTITIONER)
        .select(
            "member_key",
            "month_date",
            PRACTITIONER,
            "member_history_key",
            distance_to_practitioner().alias("distance_in_km"),
        )
    )


def _read_assignments(warehouse: Warehouse, cohort: DataFrame) -> DataFrame:
    """Read assignments that have an organisation, pushing the cohort's month ranges down to the scan."""
    month_ranges = (
        cohort.groupBy("window_stop")
        .agg(F.min(YEAR_MONTH), F.max(YEAR_MONTH))
        .collect()
    )
    month_filters = [
        f"month_date_key BETWEEN {first * 100} AND {last * 100 + 99}"
        for _, first, last in month_ranges
    ]
    malformed_key_filter = "month_date_key NOT BETWEEN 10000000 AND 99999999"
    return (
        warehouse.table("member_pcp_month_fact")
        .filter(" OR ".join([*month_filters, malformed_key_filter]))
        .filter("provider_organization_key IS NOT NULL")
        .withColumn(YEAR_MONTH, year_month("month_date_key"))
        .drop("month_date_key", "provider_organization_key")
    )


def _filter_within_span(assignments: DataFrame, spans: DataFrame) -> DataFrame:
    span_dim = Dimension(spans, "member_key", within=[YEAR_MONTH])
    joined = join_star(
        assignments, [span_dim], spread_by=[PRACTITIONER, PRACTICE, "month_date"]
    )
    return joined.filter(valid_on(col("month_date")))


def _join_provider_details(warehouse: Warehouse, assignments: DataFrame) -> DataFrame:
    """Inner join practitioner and practice details, excluding practitioners with no specialty key."""
    practices = warehouse.table("provider_history_dim").selectExpr(
        f"provider_history_key AS {PRACTICE}",
        "upper(provider_full_name) AS practice_full_name",
    )
    practitioners = _read_practitioners(warehouse).filter(
        col("primary_specialty_key").isNotNull()
    )
    return (
        assignments.join(broadcast_if_small(practitioners), PRACTITIONER)
        .join(broadcast_if_small(practices), PRACTICE)
        .withColumn("provider_organization_name", upper("provider_organization_name"))
    )


def _read_practitioners(warehouse: Warehouse) -> DataFrame:
    return warehouse.table("provider_history_dim").selectExpr(
        f"provider_history_key AS {PRACTITIONER}",
        "upper(provider_full_name) AS practitioner_full_name",
        "provider_type_code AS practitioner_provider_type_code",
        "provider_type_desc AS practitioner_provider_type_desc",
        "primary_specialty_key",
        "specialty_desc AS practitioner_primary_specialty_desc",
        "primary_region AS practitioner_primary_region",
        "physical_longitude AS practitioner_physical_longitude",
        "physical_latitude AS practitioner_physical_latitude",
    )
