"""Monthly enrolment eligibility and year-over-year churn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    last_day,
    lit,
    struct,
    when,
)

from churnloom.config import LABEL, PlanRules
from churnloom.functions.dates import valid_on
from churnloom.operators.joins import Dimension, flag_unmatched, join_star
from churnloom.operators.partitions import aggregation_partitions
from churnloom.sources.warehouse import Warehouse

MONTH = "member_month_date"

# A member month's exclusion reason is the first of these checks that it fails.
FUNNEL_ORDER = (
    "no_member",
    "no_version",
    "no_span",
    "void",
    "deleted",
    "inactive",
    "stale_version",
    "dead",
    "secondary",
    "product",
    "age",
)


def eligibility_predicates(rules: PlanRules) -> dict[str, Column]:
    """Return the eligibility predicates, keyed by exclusion reason.

    They apply to member months joined to their member and coverage span. A death at any time
    excludes all of a member's months, so it is never mislabelled as churn.
    """
    return {
        "void": col("void_flag") == "N",
        "deleted": col("deleted_flag") == "N",
        "inactive": col("member_month_status_desc") == rules.active_status,
        "dead": col("date_of_death").isNull(),
        "secondary": (col("primacy_order") == 1) & (col("span_primacy_order") == 1),
        "product": col("product_type_code").isin(*rules.product_types),
        "age": col("age_years") > rules.older_than,
    }


def get_eligible_rows(
    warehouse: Warehouse, member_months: DataFrame, *extra_dimensions: Dimension
) -> DataFrame:
    """Return eligible member months joined to the member, coverage span and extra dimensions."""
    dimensions = [
        _member_dimension(warehouse),
        _coverage_span_dimension(warehouse),
        *extra_dimensions,
    ]
    df = join_star(member_months, dimensions, spread_by=["member_month_key"])
    for predicate in eligibility_predicates(warehouse.rules).values():
        df = df.filter(predicate)
    return df


def get_eligible_months(warehouse: Warehouse) -> DataFrame:
    """Return all eligible member months, deduplicated."""
    eligible = get_eligible_rows(warehouse, warehouse.table("member_month_fact"))
    return eligible.select(
        "member_month_key",
        "member_key",
        "member_id",
        MONTH,
        "product_type_code",
        col("age_years").alias("age"),
        "from_date",
        "thru_date",
    ).distinct()


def build_cohort_funnel(warehouse: Warehouse) -> DataFrame:
    """Count the member months excluded by each cohort rule, and those kept, per month."""
    dimensions = {
        "no_member": _member_dimension(warehouse),
        "no_version": _version_period_dimension(warehouse),
        "no_span": _coverage_span_dimension(warehouse),
    }
    joined = join_star(
        warehouse.table("member_month_fact"),
        [
            Dimension(dim.rows.withColumn(f"passes_{name}", lit(True)), dim.key, "left")
            for name, dim in dimensions.items()
        ],
        spread_by=["member_month_key"],
    )
    predicates = {
        **{name: col(f"passes_{name}") for name in dimensions},
        **eligibility_predicates(warehouse.rules),
        "stale_version": _has_current_version(),
    }
    exclusion_reasons = (
        when(~predicates[name].eqNullSafe(True), name) for name in FUNNEL_ORDER
    )
    return (
        joined.groupBy(
            MONTH, coalesce(*exclusion_reasons, lit("kept")).alias("outcome")
        )
        .agg(count_distinct("member_month_key").alias("row_count"))
        .withColumn(
            "share",
            col("row_count") / F.sum("row_count").over(Window.partitionBy(MONTH)),
        )
    )


def build_monthly_key_labels(
    warehouse: Warehouse, member_months: DataFrame
) -> DataFrame:
    """Build a twelve-month churn label for each member key in each monthly cohort.

    Each eligible row contributes to two snapshots: it can add its key to the current month's cohort,
    and it marks the key as retained for the snapshot a year earlier. A single aggregation then
    replaces a self-join, which also allows `member_months` to be an out-of-order stream.
    """
    snapshot_entries = array(
        struct(
            col(MONTH).alias("snapshot_month"),
            _has_current_version().alias("in_cohort"),
            lit(1).alias(LABEL),
        ),
        struct(
            add_months(MONTH, -12).alias("snapshot_month"),
            lit(False).alias("in_cohort"),
            lit(0).alias(LABEL),
        ),
    )
    eligible = get_eligible_rows(
        warehouse, member_months, _version_period_dimension(warehouse)
    )
    exploded = eligible.select("member_id", "member_key", inline(snapshot_entries))
    if not member_months.isStreaming:
        # Groups have about two rows, so partial aggregation before the shuffle only wastes task memory.
        exploded = exploded.repartition(
            aggregation_partitions(member_months), "snapshot_month", "member_id"
        )
    return (
        exploded.groupBy("snapshot_month", "member_id", "member_key")
        .agg(bool_or("in_cohort").alias("in_cohort"), F.min(LABEL).alias(LABEL))
        .filter("in_cohort")
        .drop("in_cohort")
    )


def aggregate_member_labels(key_labels: DataFrame) -> DataFrame:
    """Return one label per snapshot and member id. A member is retained if any cohort key is."""
    return key_labels.groupBy("snapshot_month", "member_id").agg(
        F.min(LABEL).alias(LABEL)
    )


def monthly_churn(warehouse: Warehouse) -> DataFrame:
    """Compute the twelve-month churn rate for every snapshot month.

    All members appear churned until the label month is loaded, so check `label_month_loaded`.
    """
    member_months = warehouse.table("member_month_fact")
    totals = (
        aggregate_member_labels(build_monthly_key_labels(warehouse, member_months))
        .groupBy(col("snapshot_month").alias(MONTH))
        .agg(count("*").alias("members"), F.sum(LABEL).alias("leavers"))
    )
    labelled_months = member_months.select(add_months(MONTH, -12).alias(MONTH))
    return flag_unmatched(totals, labelled_months, [MONTH], "unlabelled").select(
        MONTH,
        "members",
        "leavers",
        (col("leavers") / col("members")).alias("churn_rate"),
        (col("unlabelled") == 0).alias("label_month_loaded"),
    )


def _member_dimension(warehouse: Warehouse) -> Dimension:
    return Dimension(warehouse.table("member_dim"), "member_key")


def _coverage_span_dimension(warehouse: Warehouse) -> Dimension:
    spans = warehouse.table("eligibility_fact")
    return Dimension(
        spans.withColumnRenamed("primacy_order", "span_primacy_order"),
        "eligibility_key",
    )


def _version_period_dimension(warehouse: Warehouse) -> Dimension:
    periods = warehouse.table("member_history_dim").selectExpr(
        "member_history_key", "from_date AS version_from", "thru_date AS version_thru"
    )
    return Dimension(periods, "member_history_key", "left")


def _has_current_version() -> Column:
    return valid_on(last_day(MONTH), "version_from", "version_thru")
