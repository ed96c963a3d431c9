"""Direct binary file I/O from Spark tasks, on any filesystem that PyArrow supports.

Each task attempt writes to unique file names and returns them as rows. Spark commits the output of only
one attempt, so a manifest built from those rows never lists a partial file left by a lost executor.
"""

from __future__ import annotations

import os
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext

from churnloom.session import register_module_by_value

register_module_by_value(__name__)


def task_attempt_file_name() -> str:
    """Return a file name that is unique to this task attempt and sorts by partition id."""
    return f"part-{TaskContext.get().partitionId():07d}-{uuid4().hex}"


def create_file(location: str) -> pa.NativeFile:
    """Open a new file for writing, creating its parent directory if needed."""
    file_system, path = _resolve(location)
    file_system.create_dir(path.rpartition("/")[0])
    return file_system.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random access, using a memory map for local files and range reads otherwise."""
    file_system, path = _resolve(location)
    if isinstance(file_system, LocalFileSystem):
        return pa.memory_map(path)
    return file_system.open_input_file(path)


def _resolve(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style location, which is not percent-encoded, to a filesystem and path."""
    scheme, separator, rest = location.partition(":/")
    if not separator:
        return LocalFileSystem(), os.path.abspath(location)
    if scheme == "file":
        return LocalFileSystem(), "/" + rest.lstrip("/")
    host, _, path = rest[1:].partition("/") if rest.startswith("/") else ("", "", rest)
    file_system, root = FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{host}/"
    )
    return file_system, f"{root.rstrip('/')}/{path}"
