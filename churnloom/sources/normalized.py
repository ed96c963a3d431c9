"""Read a normalized warehouse with separate lookup and bridge tables.

The jobs expect ten wide tables. This module denormalizes the 23 source tables into those ten using lazy
joins, so column pruning and predicate pushdown still apply. Duplicate lookup keys produce one row per
match, and unmatched keys produce nulls.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from churnloom.config import PlanRules
from churnloom.operators.joins import Dimension, join_lookup
from churnloom.sources.folders import Folder
from churnloom.sources.schemas import NORMALIZED_SCHEMAS, STACKED_TABLE_BY_NAME
from churnloom.sources.warehouse import Warehouse


class Lookup(NamedTuple):
    """A lookup table and its join key. `their_key` is the key's name in the lookup table, if different."""

    table: str
    key: str
    their_key: str | None = None


class WideTableSpec(NamedTuple):
    """A wide table definition: its base table, a column that distributes rows evenly, and its lookups."""

    base: str
    spread_by: str = ""
    lookups: tuple[Lookup, ...] = ()


WIDE_TABLE_SPECS = {
    "member_month_fact": WideTableSpec(
        "member_month_keyed",
        "member_month_key",
        (
            Lookup("product_dim", "product_key"),
            Lookup("age_gender_dim", "age_gender_key"),
        ),
    ),
    "eligibility_fact": WideTableSpec(
        "eligibility_keyed",
        "eligibility_key",
        (Lookup("eligibility_detail_dim", "eligibility_detail_key"),),
    ),
    "county_svi": WideTableSpec(
        "county_dim",
        "county_key",
        (Lookup("vw_datascience_svi", "fips_county_code", "fips"),),
    ),
    "member_condition_fact": WideTableSpec(
        "cchg_identification_bridge",
        "member_month_key",
        (
            Lookup("cchg_identification_fact", "cchg_identification_key"),
            Lookup("cchg_detail_dim", "cchg_detail_key"),
            Lookup(
                "cchg_category_dim", "primary_cchg_category_key", "cchg_category_key"
            ),
        ),
    ),
    "member_pcp_month_fact": WideTableSpec(
        "member_pcp_month_fact",
        "member_key",
        (Lookup("provider_organization_dim", "provider_organization_key"),),
    ),
    "provider_history_dim": WideTableSpec(
        "provider_history_dim",
        "provider_history_key",
        (
            Lookup("specialty_dim", "primary_specialty_key", "specialty_key"),
            Lookup("care_delivery_zip_to_region", "physical_zip_code", "zip_code_name"),
        ),
    ),
    "member_crm_case_fact": WideTableSpec(
        "member_crm_case_fact",
        "member_crm_case_key",
        (Lookup("member_crm_case_detail_dim", "member_crm_case_detail_key"),),
    ),
    "claim_line_fact": WideTableSpec(
        "claim_line_keyed",
        "claim_number",
        (Lookup("claim_detail_dim", "claim_detail_key"),),
    ),
}

# Downstream jobs assume that a non-null value in these foreign keys has a matching lookup row.
_NULL_IF_UNMATCHED = (
    "provider_organization_key",
    "primary_specialty_key",
    "member_crm_case_detail_key",
)


def from_normalized(
    spark: SparkSession,
    read_table: Callable[[str], DataFrame],
    rules: PlanRules = PlanRules(),
) -> Warehouse:
    """Build a warehouse from normalized tables, loaded by name with `read_table`."""

    def denormalize(name: str, df: DataFrame) -> DataFrame:
        spec = WIDE_TABLE_SPECS.get(name, WideTableSpec(name))
        for table, key, lookup_key in spec.lookups:
            lookup_df = (
                read_table(table)
                .withColumnRenamed(lookup_key or key, key)
                .withColumn("_matched", col(key))
            )
            df = join_lookup(df, Dimension(lookup_df, key, "left"), [spec.spread_by])
            if key in _NULL_IF_UNMATCHED:
                df = df.withColumn(key, col("_matched"))
            df = df.drop("_matched")
        if name == "member_crm_case_fact":
            steps = read_table("member_crm_case_history_bridge").groupBy(
                "member_crm_case_key"
            )
            df = df.join(
                steps.agg(count("*").alias("history_length")),
                "member_crm_case_key",
                "left",
            )
        if name == "member_condition_fact":
            df = df.drop(*(lookup.key for lookup in spec.lookups))
        return df

    return Warehouse(
        spark,
        lambda name: read_table(WIDE_TABLE_SPECS.get(name, WideTableSpec(name)).base),
        rules,
        denormalize,
    )


def normalized_from_parquet(
    spark: SparkSession, location: str, rules: PlanRules = PlanRules()
) -> Warehouse:
    """Build a warehouse from normalized Parquet tables, using a shared file for those without their own."""

    @cache
    def read_table(name: str) -> DataFrame:
        table_folder = Folder(spark, location) / f"{name}.parquet"
        schema = NORMALIZED_SCHEMAS[name]
        if name not in STACKED_TABLE_BY_NAME or table_folder.exists():
            return spark.read.schema(schema).parquet(table_folder.path)
        reader = spark.read.schema(f"table_name string, {schema}")
        stacked_df = reader.parquet(f"{location}/{STACKED_TABLE_BY_NAME[name]}.parquet")
        return stacked_df.filter(col("table_name") == name).drop("table_name")

    return from_normalized(spark, read_table, rules)


def normalized_from_catalog(
    spark: SparkSession, namespace: str, rules: PlanRules = PlanRules()
) -> Warehouse:
    """Build a warehouse from a catalog namespace's normalized tables or views, enforcing declared schemas."""

    def read_table(name: str) -> DataFrame:
        return spark.table(f"{namespace}.{name}").to(
            StructType.fromDDL(NORMALIZED_SCHEMAS[name])
        )

    return from_normalized(spark, read_table, rules)
