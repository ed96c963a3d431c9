"""Test data builders. All members, addresses, claims and text are synthetic."""

from __future__ import annotations

import math
import random
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from churnloom.encoding.spec import FeatureSpec
from churnloom.sources.schemas import TABLE_SCHEMAS
from churnloom.sources.scratch import create_local_dataframe
from churnloom.sources.warehouse import Warehouse

OPEN_END_DATE = date(2199, 12, 31)

NON_NULLABLE_COLUMNS = {
    "member_dim": {"member_key", "member_id"},
    "member_history_dim": {"member_history_key", "member_key", "member_id"},
    "eligibility_fact": {"eligibility_key"},
    "member_month_fact": {
        "member_month_key",
        "member_key",
        "member_month_date",
        "member_month_year_month",
    },
    "member_condition_fact": {"member_month_key"},
    "member_pcp_month_fact": {"member_key"},
    "provider_history_dim": {"provider_history_key"},
    "county_svi": {"county_key"},
    "member_crm_case_fact": {"member_crm_case_key"},
    "claim_line_fact": {"load_date"},
    "stored_features": {
        "features_id",
        "window_stop",
        "member_id",
        "contact_count",
        "quit_plan",
    },
    "stored_scores": {
        "features_id",
        "model_type",
        "model_id",
        "run_date",
        "run_id",
        "result_set",
        "member_id",
    },
    "member_month_keyed": {
        "member_month_key",
        "member_key",
        "member_month_date",
        "member_month_year_month",
    },
    "claim_line_keyed": {"load_date"},
    "warehouse_links": {"table_name"},
    "warehouse_lookups": {"table_name"},
}
TABLES_ALLOWING_DUPLICATES = {
    "member_month_fact",
    "member_condition_fact",
    "member_pcp_month_fact",
    "county_svi",
    "claim_line_fact",
    "member_month_keyed",
    "claim_line_keyed",
    "warehouse_links",
    "warehouse_lookups",
}

# Synthetic values chosen to exercise edge cases.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "missing_value",
    'a,"b"\\',
    "two\nlines",
    "x\ry\r\n",
    "é\u00a0\U0001f600",
    "\uffee",
    "#",
]
EDGE_CASE_NUMBERS = [math.nan, math.inf, -math.inf, 0.0, -2.5]


def write_dirty_copy(source: Path, target: Path, dirty_fraction: float = 0.02) -> None:
    """Copy the tables, replacing a fraction of each nullable column with nulls or edge-case values."""
    rng = random.Random(0)
    for name, non_nullable_columns in NON_NULLABLE_COLUMNS.items():
        table = pq.read_table(source / f"{name}.parquet")
        if name in ("member_month_fact", "member_month_keyed"):
            # Rows sharing a key must stay identical, so deduplicate now and add duplicates after corruption.
            table = table.take(
                np.unique(table["member_month_key"], return_index=True)[1]
            )
        for column_index, field in enumerate(table.schema):
            if field.name not in non_nullable_columns:
                edge_cases = {
                    pa.string(): EDGE_CASE_STRINGS,
                    pa.float64(): EDGE_CASE_NUMBERS,
                }.get(field.type, []) + [None]
                values = table[column_index].to_pylist()
                dirty_values = [
                    rng.choice(edge_cases) if rng.random() < dirty_fraction else value
                    for value in values
                ]
                table = table.set_column(
                    column_index, field, pa.array(dirty_values, field.type)
                )
        row_indices = list(range(table.num_rows))
        if name in TABLES_ALLOWING_DUPLICATES:
            row_indices += rng.choices(row_indices, k=len(row_indices) // 20)
        rng.shuffle(row_indices)
        pq.write_table(
            table.take(row_indices), target / f"{name}.parquet", write_statistics=False
        )


def make_input_table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create an input table with its declared schema, filling omitted columns with null."""
    columns = StructType.fromDDL(TABLE_SCHEMAS[name]).names
    assert all(set(row) <= set(columns) for row in rows)
    return create_local_dataframe(
        spark,
        [[row.get(column) for column in columns] for row in rows],
        TABLE_SCHEMAS[name],
    )


class WarehouseBuilder:
    """Builds a warehouse member by member. By default a member is enrolled in August 2020 only."""

    def __init__(self) -> None:
        self.tables: dict[str, list[dict]] = {name: [] for name in TABLE_SCHEMAS}
        self._keys = count(1)

    def add(self, table: str, **row: object) -> None:
        self.tables[table].append(row)

    def member(
        self,
        member_id: str,
        died: date | None = None,
        address: dict | None = None,
        **month_kwargs: object,
    ) -> dict:
        key = next(self._keys)
        self.add("member_dim", member_key=key, member_id=member_id, date_of_death=died)
        member = {
            "member_key": key,
            "member_history_key": self.address(key, member_id, **(address or {})),
        }
        return {**member, "member_month_key": self.month(member, **month_kwargs)}

    def address(self, member_key: int, member_id: str, **overrides: object) -> int:
        defaults = {
            "member_history_key": next(self._keys),
            "from_date": date(2015, 1, 1),
            "thru_date": OPEN_END_DATE,
            "update_date": datetime(2015, 1, 1),
            "physical_zip_code": "01234",
            "physical_county_key": 1,
            "physical_longitude": 0.0,
            "physical_latitude": 0.0,
        }
        self.add(
            "member_history_dim",
            member_key=member_key,
            member_id=member_id,
            **defaults | overrides,
        )
        return defaults["member_history_key"]

    def month(
        self,
        member: dict,
        on: date = date(2020, 8, 1),
        span: dict | None = None,
        **overrides: object,
    ) -> int:
        key = next(self._keys)
        coverage = {
            "from_date": date(2015, 1, 1),
            "thru_date": OPEN_END_DATE,
            "primacy_order": 1,
        }
        flags = {"void_flag": "N", "deleted_flag": "N"}
        self.add(
            "eligibility_fact", eligibility_key=key, **coverage | flags | (span or {})
        )
        defaults = {
            "member_key": member["member_key"],
            "member_history_key": member["member_history_key"],
            "member_month_date": on,
            "member_month_year_month": on.year * 100 + on.month,
            "member_month_status_desc": "Active",
            "primacy_order": 1,
            "product_type_code": 7,
            "age_years": 70,
        }
        self.add(
            "member_month_fact",
            member_month_key=key,
            eligibility_key=key,
            **defaults | overrides,
        )
        return key

    def county(self, key: int, rank: float) -> None:
        validity_period = {"from_date": date(2000, 1, 1), "thru_date": OPEN_END_DATE}
        self.add("county_svi", county_key=key, rpl_themes=rank, **validity_period)

    def claim(
        self,
        member: dict,
        claim_number: str | None,
        amount: int,
        on: date = date(2020, 1, 1),
        status: int = 2,
    ) -> None:
        self.add(
            "claim_line_fact",
            claim_number=claim_number,
            member_history_key=member["member_history_key"],
            claim_status_code=status,
            claim_type_code=1,
            service_thru_date=on,
            billed_amt=Decimal(amount),
            net_allowed_amt=Decimal(amount),
            load_date=on,
        )

    def case(
        self, member: dict, created_at: datetime, history_steps: list | None
    ) -> None:
        self.add(
            "member_crm_case_fact",
            member_crm_case_key=next(self._keys),
            member_key=member["member_key"],
            member_crm_case_detail_key=1,
            create_date_time=created_at,
            history_steps=history_steps,
        )

    def assignment(
        self, member: dict, practitioner: str, latitude: float | None = 1.0
    ) -> None:
        key = next(self._keys)
        self.add(
            "provider_history_dim",
            provider_history_key=key,
            provider_full_name=practitioner,
            primary_specialty_key=1,
            physical_longitude=0.0,
            physical_latitude=latitude,
        )
        self.add(
            "member_pcp_month_fact",
            member_key=member["member_key"],
            month_date=date(2020, 8, 1),
            month_date_key=20200801,
            practitioner_provider_history_key=key,
            practice_provider_history_key=key,
            provider_organization_key=1,
        )

    def open(self, spark: SparkSession) -> Warehouse:
        return Warehouse(
            spark, lambda name: make_input_table(spark, name, self.tables[name])
        )


SYNTHETIC_SPEC = FeatureSpec.of(
    detail=["member_id"],
    interval=["distance", "noise"],
    count=["calls"],
    nominal=["plan", "constant"],
    list=["topics"],
)
SYNTHETIC_SCHEMA = """
    features_id string, member_id string, distance double, noise double, calls bigint,
    plan string, constant string, topics string, quit_plan int
"""


def generate_synthetic_rows(num_rows: int, seed: int) -> list[tuple]:
    """Generate rows whose churn label depends on squared `distance`, `calls`, one plan and one topic."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(num_rows):
        distance, noise = np.round(rng.normal(size=2), 2).tolist()
        calls = int(rng.poisson(1.5))
        complaints = int(rng.poisson(0.5))
        plan = ["gold", "silver", "", None][rng.integers(4)]
        log_odds = (
            1.5 * distance**2
            + 0.5 * calls
            + 1.2 * (plan == "gold")
            + 0.8 * complaints
            - 4.5
        )
        churned = int(rng.random() < 1 / (1 + math.exp(-log_odds)))
        noise = [None, math.nan, math.inf][i % 3] if i % 20 == 0 else noise
        topics = "\t".join(["complaint"] * complaints + ["card"] * (i % 2)) or None
        ids = (f"{seed}-{i}", f"M{i}")
        rows.append((*ids, distance, noise, calls or None, plan, "x", topics, churned))
    return rows


def pairwise_auc(labels: list[int], scores: list[float]) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    is_positive = np.array(labels) == 1
    scores = np.array(scores)
    return float(
        (np.sign(scores[is_positive][:, None] - scores[~is_positive]).mean() + 1) / 2
    )
