"""Idempotent streaming sinks that neither lose nor duplicate rows on restart."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit
from pyspark.sql.streaming import StreamingQuery

from churnloom.operators.ordering import SortOrder, keep_first_per_key
from churnloom.sources.folders import Folder
from churnloom.sources.stored_table import VersionedTable

# Number of batches between full table compactions. Other batches write only their changed keys.
BATCHES_PER_REWRITE = 16

_BATCH = "_batch"


def latest_batch_first() -> SortOrder:
    """Return a sort order that ranks rows from the latest batch first."""
    return [desc(_BATCH)]


@dataclass(frozen=True)
class UpsertSink:
    """A sink that keeps one row per key: the first in `prefer` order across all batches.

    Upserts are idempotent, so replaying a batch leaves the table unchanged.
    """

    folder: Folder
    key: Sequence[str]
    prefer: Callable[[], SortOrder] = latest_batch_first

    def start(self, changes_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Upsert at interval `every` (e.g. '5 minutes'). If unset, process available data and stop."""
        table = self._table()

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            table.merge(
                batch_df.withColumn(_BATCH, lit(batch_id).cast("bigint")),
                progress=batch_id,
            )

        return _start(changes_df, "update", upsert_batch, self.folder, every)

    def read(self) -> DataFrame:
        """Read the table as of the last completed batch."""
        return self._table().read().drop(_BATCH)

    def _table(self) -> VersionedTable:
        return VersionedTable(
            self.folder / "table",
            lambda rows: keep_first_per_key(rows, self.key, self.prefer()),
            BATCHES_PER_REWRITE,
        )


@dataclass(frozen=True)
class AppendSink:
    """A sink that appends each batch to a table exactly once."""

    folder: Folder

    def start(
        self,
        rows: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        every: str | None = None,
    ) -> StreamingQuery:
        """Append transformed batches at interval `every`. If unset, process available data and stop."""
        table = self._table()

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            if table.progress != batch_id:
                table.append(transform(batch_df), progress=batch_id)

        return _start(rows, "append", append_batch, self.folder, every)

    def read(self) -> DataFrame:
        """Read the rows from all completed batches."""
        return self._table().read()

    def _table(self) -> VersionedTable:
        return VersionedTable(self.folder / "table", max_parts=BATCHES_PER_REWRITE)


def _start(
    rows: DataFrame,
    mode: str,
    write_batch: Callable[[DataFrame, int], None],
    folder: Folder,
    every: str | None,
) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        rows.writeStream.outputMode(mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", (folder / "progress").path)
        .trigger(**trigger)
        .start()
    )
