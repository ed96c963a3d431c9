"""Read and write portable CSV. Values round-trip unchanged, except that empty strings become null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from churnloom.sources.folders import Folder

# Multiline CSV is not splittable (one task reads each file), so cap the file size.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    rows: DataFrame, folder: Folder, partition_by: Sequence[str] = ()
) -> None:
    """Write CSV files to a new directory, or append if partitioned. Existing data is never overwritten."""
    writer = rows.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE)
    if partition_by:
        writer = writer.partitionBy(*partition_by).mode("append")
    writer.csv(folder.path)


def read_csv(
    folder: Folder, schema: StructType | str, root: Folder | None = None
) -> DataFrame:
    """Read CSV files, failing if a header does not match the schema.

    If `root` is given, it is the base path for partition discovery, which supplies the remaining columns.
    """
    reader = folder.spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False
    )
    if root is not None:
        reader = reader.option("basePath", root.path)
    return reader.csv(folder.path, schema, mode="FAILFAST")
