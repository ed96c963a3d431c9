"""A Parquet table with atomic commits, so a job can stop at any point and resume."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from churnloom.sources.folders import Folder


class VersionedTable:
    """A versioned, single-writer Parquet table.

    Each write goes to a new directory, called a part. A numbered manifest then lists the table's parts
    along with the writer's `progress`, so data and progress are committed atomically and the table
    stays readable during writes.

    `combine` merges rows from several parts into the table's rows, for example by summing per key.
    Up to `max_parts` parts are merged on read before compaction, so the cost of a small write
    depends on the size of the change rather than the size of the table.
    """

    def __init__(
        self,
        folder: Folder,
        combine: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        max_parts: int = 1,
    ) -> None:
        self.folder = folder
        self._combine = combine
        self._max_parts = max_parts
        self._commits = folder / "_commits"
        self._known: dict[str, Any] | None = None
        self._own_parts: set[str] = set()

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._head()["parts"])

    @property
    def progress(self) -> Any:
        """The progress marker recorded with the latest commit."""
        return self._head()["progress"]

    def read(self) -> DataFrame:
        """Read the table as of the latest commit."""
        head = self._head()
        if not head["parts"]:
            raise FileNotFoundError(f"No table is stored in {self.folder.path}")
        rows = self._scan(head)
        return self._combine(rows) if len(head["parts"]) > 1 else rows

    def replace(self, rows: DataFrame, progress: Any = None) -> None:
        """Overwrite the table with `rows`."""
        self._commit(self._head(), [], rows, progress)

    def merge(self, changes: DataFrame, progress: Any = None) -> None:
        """Merge `changes` into the table, compacting it if it already has `max_parts` parts."""
        head = self._head()
        if len(head["parts"]) < self._max_parts:
            self._commit(head, head["parts"], self._combine(changes), progress)
        else:
            self._commit(
                head, [], self._combine(self._scan(head).unionByName(changes)), progress
            )

    def append(self, rows: DataFrame, progress: Any = None) -> None:
        """Add rows to an append-only table without applying `combine`.

        Compaction is tiered, following the carries of the version number in base `max_parts`. The part
        count and the number of rewrites per row therefore grow logarithmically with the number of writes.
        """
        head = self._head()
        counter, num_to_compact = head["number"] + 1, 0
        while counter % self._max_parts == 0 and num_to_compact < len(head["parts"]):
            counter = counter // self._max_parts
            num_to_compact = num_to_compact + max(self._max_parts - 1, 1)
        retained_parts = head["parts"][: max(len(head["parts"]) - num_to_compact, 0)]
        if parts_to_compact := head["parts"][len(retained_parts) :]:
            rows = self._scan({**head, "parts": parts_to_compact}).unionByName(rows)
        self._commit(head, retained_parts, rows, progress)

    def _head(self) -> dict[str, Any]:
        if self._known is None:
            manifest_names = self._commits.names("*.json")
            empty_manifest = {"number": 0, "parts": [], "progress": None}
            self._known = (
                self._commits.read_note(manifest_names[-1])
                if manifest_names
                else empty_manifest
            )
        while next_manifest := self._commits.read_note(
            _manifest_file_name(self._known["number"] + 1)
        ):
            self._known = next_manifest
        return self._known

    def _scan(self, manifest: dict[str, Any]) -> DataFrame:
        reader = self.folder.spark.read.schema(StructType.fromJson(manifest["schema"]))
        return reader.parquet(
            *((self.folder / part).path for part in manifest["parts"])
        )

    def _commit(
        self,
        head: dict[str, Any],
        retained_parts: list[str],
        rows: DataFrame,
        progress: Any,
    ) -> None:
        version = head["number"] + 1
        part = f"part-{version:08d}-{uuid4().hex}"
        rows.write.parquet((self.folder / part).path)
        self._own_parts.add(part)
        manifest = {
            "number": version,
            "parts": [*retained_parts, part],
            "progress": progress,
        }
        self._commits.write_note(
            _manifest_file_name(version),
            {**manifest, "schema": rows.schema.jsonValue()},
        )

        # Keep the previous version for in-flight readers. Parts written by other runs are never deleted.
        for stale_part in self._own_parts - {part, *head["parts"]}:
            (self.folder / stale_part).delete()
            self._own_parts.remove(stale_part)


def _manifest_file_name(version: int) -> str:
    return f"{version:08d}.json"
