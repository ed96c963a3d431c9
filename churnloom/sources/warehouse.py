"""Read the health plan's warehouse tables from Parquet or a catalog."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from churnloom.config import PlanRules
from churnloom.sources.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read `<location>/<name>.parquet` (a file or directory) with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{location}/{name}.parquet")


@dataclass(frozen=True)
class Warehouse:
    """Provides input tables by name, along with the plan rules for interpreting their codes.

    `source` loads a base table, and `widen` denormalizes it by joining columns stored in other tables.
    """

    spark: SparkSession
    source: Callable[[str], DataFrame]
    rules: PlanRules = PlanRules()
    widen: Callable[[str, DataFrame], DataFrame] = lambda name, df: df

    @classmethod
    def from_parquet(
        cls, spark: SparkSession, location: str, rules: PlanRules = PlanRules()
    ) -> Warehouse:
        """Create a warehouse from the Parquet tables in a directory."""
        return cls(spark, lambda name: read_table(spark, location, name), rules)

    @classmethod
    def from_catalog(
        cls, spark: SparkSession, namespace: str, rules: PlanRules = PlanRules()
    ) -> Warehouse:
        """Create a warehouse from a catalog namespace's tables or views, cast to their declared schemas."""

        def read_catalog_table(name: str) -> DataFrame:
            return spark.table(f"{namespace}.{name}").to(
                StructType.fromDDL(TABLE_SCHEMAS[name])
            )

        return cls(spark, read_catalog_table, rules)

    def table(
        self, name: str, pre_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return a denormalized table. `pre_filter` can filter on the table's own key before any joins."""
        return self.widen(name, pre_filter(self.source(name)))

    def with_table(self, name: str, replacement_df: DataFrame) -> Warehouse:
        """Return a copy of the warehouse with one table replaced, e.g. by a stream or a single load."""
        return replace(
            self,
            source=lambda table_name: (
                replacement_df if table_name == name else self.source(table_name)
            ),
            widen=lambda table_name, df: (
                df if table_name == name else self.widen(table_name, df)
            ),
        )
