"""Pre-build data quality checks for referential integrity and join fan-out."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, expr, greatest, inline

from churnloom.features import conditions, providers
from churnloom.features.cohort import MEMBER_ID_GRAIN
from churnloom.operators.joins import join_blocks
from churnloom.sources.warehouse import Warehouse

_MEMBER_REF = ("member_dim", "member_key")
_ADDRESS_REF = ("member_history_dim", "member_history_key")
_PROVIDER_REF = ("provider_history_dim", "provider_history_key")

# Source table -> foreign key column -> (referenced table, referenced column).
FOREIGN_KEYS = {
    "member_history_dim": {
        "member_key": _MEMBER_REF,
        "member_id": ("member_dim", "member_id"),
        "physical_county_key": ("county_svi", "county_key"),
    },
    "member_month_fact": {
        "member_key": _MEMBER_REF,
        "member_history_key": _ADDRESS_REF,
        "eligibility_key": ("eligibility_fact", "eligibility_key"),
    },
    "member_condition_fact": {
        "member_month_key": ("member_month_fact", "member_month_key")
    },
    "member_pcp_month_fact": {
        "member_key": _MEMBER_REF,
        "practitioner_provider_history_key": _PROVIDER_REF,
        "practice_provider_history_key": _PROVIDER_REF,
    },
    "member_crm_case_fact": {"member_key": _MEMBER_REF},
    "claim_line_fact": {"member_history_key": _ADDRESS_REF},
}


def broken_links(warehouse: Warehouse) -> DataFrame:
    """Count the rows with a null or unmatched key for each foreign key relationship."""
    sources_by_target = defaultdict(list)
    for table, columns in FOREIGN_KEYS.items():
        for column, target in columns.items():
            sources_by_target[target].append((table, column))
    return reduce(
        DataFrame.union,
        (_audit_foreign_keys(warehouse, *refs) for refs in sources_by_target.items()),
    )


def multiplied_members(warehouse: Warehouse, cohort: DataFrame) -> DataFrame:
    """Return members with more than one key, month row, cohort row, condition profile or provider."""
    cohort_counts = cohort.groupBy(*MEMBER_ID_GRAIN).agg(
        count_distinct("member_key").alias("member_keys"),
        count_distinct("member_month_key").alias("month_rows"),
        count("*").alias("cohort_rows"),
    )
    profile_columns = (
        conditions.get_condition_findings(warehouse).drop("member_month_key").columns
    )
    provider_columns = [
        name for name in providers.ATTRIBUTION_COLUMNS if name != "month_date"
    ]
    variants = {
        "condition_variants": conditions.get_distinct_profiles(
            warehouse, cohort, MEMBER_ID_GRAIN, profile_columns
        ),
        "provider_variants": providers.get_distinct_attributions(
            warehouse, cohort, MEMBER_ID_GRAIN, provider_columns
        ),
    }
    variant_counts = (
        df.groupBy(*MEMBER_ID_GRAIN).agg(count("*").alias(name))
        for name, df in variants.items()
    )
    member_counts = join_blocks(cohort_counts, variant_counts, MEMBER_ID_GRAIN).fillna(
        0, list(variants)
    )
    return member_counts.filter(greatest("cohort_rows", *variants) > 1)


def _audit_foreign_keys(
    warehouse: Warehouse, target: tuple[str, str], sources: Sequence[tuple[str, str]]
) -> DataFrame:
    """Count null and unmatched foreign keys in each source that references `target`.

    Uses a union and aggregation instead of a join, so each hot key is reduced to a single row.
    """
    column_refs = [target, *sources]
    key_dfs = (
        warehouse.table(table).selectExpr(f"{column} AS key", f"{i} AS origin")
        for i, (table, column) in enumerate(column_refs)
    )
    count_exprs = (
        expr(f"count_if(origin = {i}) AS uses{i}") for i in range(len(column_refs))
    )
    key_counts = reduce(DataFrame.union, key_dfs).groupBy("key").agg(*count_exprs)

    is_unmatched = "key IS NOT NULL AND uses0 = 0"
    structs_sql = ", ".join(f"""struct(
            '{table}' AS source_table,
            '{column}' AS source_column,
            sum(uses{i}) AS row_count,
            sum(if(key IS NULL, uses{i}, 0)) AS null_rows,
            sum(if({is_unmatched}, uses{i}, 0)) AS unmatched_rows,
            count_if({is_unmatched} AND uses{i} > 0) AS unmatched_keys
        )""" for i, (table, column) in enumerate(sources, start=1))
    return (
        key_counts.agg(expr(f"array({structs_sql}) AS lines"))
        .select(inline("lines"))
        .fillna(0)
    )
