"""Incremental table updates that avoid a full rebuild. Both jobs are idempotent."""

from __future__ import annotations

import logging
from itertools import groupby
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    md5,
    struct,
    to_json,
    unhex,
    xxhash64,
)
from pyspark.sql.types import StructType

from churnloom.config import KEY
from churnloom.features import claims
from churnloom.operators.ordering import keep_first_per_key
from churnloom.operators.reshape import normalize_types
from churnloom.sources.folders import Folder
from churnloom.sources.schemas import TABLE_SCHEMAS
from churnloom.sources.scratch import stage
from churnloom.sources.stored_table import VersionedTable
from churnloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Each load affects only a few stored months, so several loads accumulate before the totals are compacted.
CLAIM_LOADS_PER_COMPACTION = 5


def update_claim_totals(warehouse: Warehouse, folder: Folder) -> DataFrame:
    """Merge unapplied claim lines into the monthly totals, in one batch per calendar year of `load_date`.

    The warehouse may hold the full history or only a new delivery, and a day's load may arrive in parts.
    Late-arriving lines and reversals are attributed to their service month. Duplicate lines are counted
    up to their maximum count in any single delivery, so replays are idempotent.

    A checksum per load date detects changes. A ledger of applied line digests is committed with the
    totals and is read only when a previously applied date has changed.
    """
    table = VersionedTable(
        folder, claims.merge_monthly_totals, CLAIM_LOADS_PER_COMPACTION
    )
    progress = table.progress or {"checksums": {}, "ledgers": {}}
    load_date = col("load_date")
    schema_cols = StructType.fromDDL(TABLE_SCHEMAS["claim_line_fact"]).names
    claim_lines = warehouse.table("claim_line_fact").select(*schema_cols)
    claim_lines = claim_lines.withColumn("digest", unhex(md5(to_json(struct("*")))))

    def merge_batch(batch: DataFrame) -> None:
        table.merge(
            claims.compute_monthly_totals(
                warehouse.with_table("claim_line_fact", batch)
            ),
            progress,
        )

    checksum_expr = concat_ws(
        " ", count("*"), F.sum(xxhash64("digest").cast("decimal(38)"))
    )
    daily_checksums = sorted(
        claim_lines.groupBy(load_date).agg(checksum_expr).collect()
    )
    changed_loads = [
        (day, checksum)
        for day, checksum in daily_checksums
        if progress["checksums"].get(str(day)) != checksum
    ]
    for year, year_loads in groupby(changed_loads, lambda pair: str(pair[0].year)):
        checksums = {str(day): checksum for day, checksum in year_loads}
        log.info(
            "Applying the claim lines of %d load dates in %s", len(checksums), year
        )
        date_filter = (
            f"load_date IN ({', '.join(f'DATE {day!r}' for day in checksums)})"
        )
        batch, ledger_names = claim_lines.filter(date_filter), progress["ledgers"].get(
            year, []
        )
        if checksums.keys() & progress["checksums"].keys():
            ledger_df = folder.spark.read.parquet(
                *((folder / name).path for name in ledger_names)
            )
            batch = stage(_exclude_applied_lines(batch, ledger_df.filter(date_filter)))

        ledger_name = f"ledger-{year}-{uuid4().hex}"
        batch.select(load_date, "digest").write.parquet((folder / ledger_name).path)
        progress = {
            "checksums": progress["checksums"] | checksums,
            "ledgers": progress["ledgers"] | {year: [*ledger_names, ledger_name]},
        }
        merge_batch(batch)
    if not table.exists():
        merge_batch(claim_lines)
    return table.read()


def upsert_training_rows(features: DataFrame, folder: Folder) -> DataFrame:
    """Upsert each unprocessed window, keeping the latest row per member."""

    def keep_latest_per_member(df: DataFrame) -> DataFrame:
        return keep_first_per_key(df, ["member_id"], [desc("window_stop"), desc(KEY)])

    table = VersionedTable(folder, keep_latest_per_member)
    merged_windows = table.progress or []
    features = normalize_types(features, nominal=())
    for (window_stop,) in sorted(features.select("window_stop").distinct().collect()):
        if window_stop.isoformat() not in merged_windows:
            log.info("Merging the window that ends on %s", window_stop)
            merged_windows = [*merged_windows, window_stop.isoformat()]
            table.merge(
                features.filter(col("window_stop") == window_stop), merged_windows
            )
    if not table.exists():
        table.merge(features, merged_windows)
    return table.read()


def _exclude_applied_lines(claim_lines: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Remove one copy of a claim line per matching digest in the ledger (EXCEPT ALL semantics)."""
    applied_counts = ledger_df.groupBy("digest").agg(count("*").alias("applied"))
    line_counts = (
        claim_lines.groupBy(*claim_lines.columns)
        .count()
        .join(applied_counts, "digest", "left")
    )
    copies = array_repeat(
        lit(1), (col("count") - coalesce("applied", lit(0))).cast("int")
    )
    return line_counts.withColumn("copy", explode(copies)).select(*claim_lines.columns)
