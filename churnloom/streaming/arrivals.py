"""Read a table's Parquet files as a streaming source."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from churnloom.sources.schemas import TABLE_SCHEMAS
from churnloom.sources.scratch import scratch_folder
from churnloom.sources.warehouse import read_table

FILES_PER_BATCH = 1000
REPLAY_BATCHES = 3


@dataclass(frozen=True)
class LandingZone:
    """A directory that receives new Parquet files for one table."""

    path: str
    files_per_batch: int = FILES_PER_BATCH

    def stream(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read incoming files as a streaming DataFrame with the table's declared schema."""
        reader = spark.readStream.schema(TABLE_SCHEMAS[table_name])
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self.path
        )

    @classmethod
    def replay(
        cls,
        spark: SparkSession,
        location: str,
        table_name: str,
        min_batches: int = REPLAY_BATCHES,
    ) -> LandingZone:
        """Create a landing zone that replays a table's full history in at least `min_batches` batches.

        A table with enough files is read in place. Otherwise it is repartitioned into a temporary
        copy, in which case the stream can only be resumed within the current application.
        """
        df = read_table(spark, location, table_name)
        num_files = len(df.inputFiles())
        if num_files >= min_batches:
            return cls(
                f"{location}/{table_name}.parquet",
                min(num_files // min_batches, FILES_PER_BATCH),
            )
        files_per_batch = max(1, math.ceil(df.rdd.getNumPartitions() / min_batches))
        folder = scratch_folder(spark, "replay")
        df.repartition(min_batches * files_per_batch).write.parquet(folder.path)
        folder.delete_at_exit()
        return cls(folder.path, files_per_batch)
