"""Shuffle partition sizing for high-cardinality aggregations."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

AGGREGATED_ROWS_PER_TASK = 250_000


def aggregation_partitions(table: DataFrame) -> int:
    """Return a partition count that keeps each task's hash table bounded as the input grows.

    Spark sizes tasks by compressed bytes, which are a poor estimate of the number of groups per task.
    """
    cores = table.sparkSession.sparkContext.defaultParallelism
    return max(2, cores, math.ceil(table.count() / AGGREGATED_ROWS_PER_TASK))
