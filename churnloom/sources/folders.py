"""Directory operations and small JSON metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession

# Characters Spark escapes in partition directory names, and its placeholder for an empty value.
_UNSAFE_IN_PARTITION = re.compile(r"""[\x01-\x1f"#%'*/:=?\[\\\]^{\x7f]""")
_EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Folder:
    """A location such as `hdfs://...`, `s3a://...` or a local path. It need not exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def partition(self, **values: object) -> Folder:
        """Return the Hive-style `column=value` partition directory for the given values."""
        folder = self
        for column, value in values.items():
            escaped = _UNSAFE_IN_PARTITION.sub(
                lambda match: f"%{ord(match[0]):02X}", str(value)
            )
            folder /= f"{column}={escaped or _EMPTY_PARTITION}"
        return folder

    def full_path(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        file_system, path = self._resolve()
        return file_system.exists(path)

    def matches_anything(self) -> bool:
        """Return whether this path, treated as a glob pattern, has any matches."""
        file_system, path = self._resolve()
        return bool(file_system.globStatus(path))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        file_system, path = (self / pattern)._resolve()
        return sorted(
            entry.getPath().getName() for entry in file_system.globStatus(path) or []
        )

    def matching(self) -> list[Folder]:
        """Expand this path as a glob pattern and return the matches."""
        file_system, path = self._resolve()
        entries = file_system.globStatus(path) or []
        return [Folder(self.spark, entry.getPath().toString()) for entry in entries]

    def partition_values(self) -> dict[str, str]:
        """Parse partition values from the `column=value` segments of this path."""
        pairs = (
            segment.split("=", 1) for segment in self.path.split("/") if "=" in segment
        )
        return {
            column: "" if value == _EMPTY_PARTITION else unquote(value)
            for column, value in pairs
        }

    def modified_at(self) -> int:
        """Return the last modification time in epoch milliseconds."""
        file_system, path = self._resolve()
        return file_system.getFileStatus(path).getModificationTime()

    def delete(self) -> None:
        """Delete this directory recursively. Use only on directories the caller has just created."""
        file_system, path = self._resolve()
        file_system.delete(path, True)

    def delete_at_exit(self) -> None:
        """Delete this directory when the application exits. Use only on directories it created."""
        file_system, path = self._resolve()
        file_system.deleteOnExit(path)

    def write_note(self, name: str, content: Any) -> None:
        """Write a small JSON file atomically, so it can serve as a commit marker."""
        file_system, target_path = (self / name)._resolve()
        if file_system.exists(target_path):
            raise FileExistsError(f"{self.path}/{name} has already been written")
        _, temp_path = (self / f"_draft-{uuid4().hex}")._resolve()
        stream = file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=2).encode())
        finally:
            stream.close()
        if not file_system.rename(temp_path, target_path):
            raise OSError(f"Could not write {self.path}/{name}")

    def read_note(self, name: str) -> Any | None:
        """Read a JSON file written by `write_note`, or return None if it does not exist."""
        file_system, path = (self / name)._resolve()
        if not file_system.exists(path):
            return None
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def _resolve(self) -> tuple[Any, Any]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
