"""Materialize intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Sequence
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from churnloom.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_shared_folder_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> Folder:
    """This application's own folder under `spark.checkpoint.dir`.

    A temporary folder stands in only when the setting is absent and Spark runs on one machine.
    """
    context = spark.sparkContext
    with _shared_folder_lock:
        if context.getCheckpointDir() is None:
            configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
            if not configured_dir and not context.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder all executors can reach"
                )
            context.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="churnloom-")
            )
    return Folder(spark, context.getCheckpointDir())


def scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique directory path for output that need not outlive the application."""
    return shared_folder(spark) / f"{prefix}-{uuid4().hex}"


def stage(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame for reuse by downstream steps, truncating its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stage_as_table(df: DataFrame) -> DataFrame:
    """Like `stage`, but write Parquet so downstream steps get column pruning and size statistics."""
    folder = scratch_folder(df.sparkSession, "stage")
    df.write.parquet(folder.path)
    folder.delete_at_exit()
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
