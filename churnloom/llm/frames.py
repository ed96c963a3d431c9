"""DataFrame transformations shared by the corpus operators. They use only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    explode,
    floor,
    getbit,
    lit,
    log2,
    pmod,
    sequence,
    xxhash64,
)

from churnloom.session import register_module_by_value
from churnloom.sources.scratch import scratch_folder

register_module_by_value(__name__)

# One salt per bit of a 64-bit mask.
NUM_SALTS = 64

_STEPS_PER_DOUBLING = 64
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def with_struct_fields(
    rows: DataFrame, struct_col: Column, field_names: Sequence[str]
) -> DataFrame:
    """Compute a struct once per row and add its fields, replacing columns of the same names."""
    temp_col = f"_{uuid4().hex}"
    fields = {name: col(temp_col)[name] for name in field_names}
    return rows.withColumn(temp_col, struct_col).withColumns(fields).drop(temp_col)


def aggregate_with_salts(
    rows: DataFrame, key: str, spread_by: str, **aggregations: Column
) -> DataFrame:
    """Aggregate by key and record a bitmask of the salts each key uses, for `salted_join`."""
    salt_bit = call_function("shiftleft", lit(1).cast("bigint"), _salt(spread_by))
    agg_exprs = (expr.alias(name) for name, expr in aggregations.items())
    return rows.groupBy(key).agg(bit_or(salt_bit).alias(f"_{key}_salts"), *agg_exprs)


def salted_join(
    rows: DataFrame, aggregated_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Inner-join rows to their per-key aggregates, salting the join key to avoid skew.

    Every key is salted, so hot keys need not be detected first. Each aggregate row is replicated only
    for the salts its key uses. Adaptive query execution can split the salted partitions further.
    """
    mask_col = f"_{key}_salts"
    salts = explode(sequence(lit(0), lit(NUM_SALTS - 1)))
    replicated_df = (
        aggregated_df.withColumn("_salt", salts)
        .filter(getbit(mask_col, "_salt") == 1)
        .drop(mask_col)
    )
    return (
        rows.withColumn("_salt", _salt(spread_by))
        .join(replicated_df, [key, "_salt"])
        .drop("_salt")
    )


def with_group_aggregates(
    rows: DataFrame, key: str, spread_by: str, **aggregations: Column
) -> DataFrame:
    """Add per-key aggregates to each row, like a window function but safe for groups of any size."""
    return salted_join(
        rows, aggregate_with_salts(rows, key, spread_by, **aggregations), key, spread_by
    )


def sample_rows(
    rows: DataFrame, max_rows: int, seed: int, rarity: Column | float = 1.0
) -> DataFrame:
    """Sample at most `max_rows` distinct rows for model fitting, adding the sampling hash as `lot`.

    A row's sampling probability is inversely proportional to its `rarity`. The cutoff comes from a
    fine-grained log-scale histogram of the weighted hashes, which avoids a single-task top-k merge.
    """
    bucket_expr = floor(
        _STEPS_PER_DOUBLING * log2((F.abs(col("lot").cast("double")) + 1) * rarity)
    )
    hashed_df = rows.withColumn("lot", xxhash64(lit(seed), *rows.columns)).withColumn(
        "_step", bucket_expr
    )
    histogram = sorted(
        hashed_df.select("_step", "lot").distinct().groupBy("_step").count().collect()
    )
    cumulative_counts = zip(
        accumulate(count for _, count in histogram), (bucket for bucket, _ in histogram)
    )
    cutoff = max(
        (bucket for total, bucket in cumulative_counts if total <= max_rows),
        default=None,
    )
    return hashed_df.filter(col("_step") <= lit(cutoff)).drop("_step").distinct()


class Workspace:
    """Context manager that keeps a multi-step job's intermediate tables in shared storage until it ends.

    A step's shuffle files are no longer needed once its table is written, so Spark is configured to
    clean them up immediately instead of at its next garbage collection.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark = spark
        self._folder = scratch_folder(spark, purpose)

    def __enter__(self) -> Workspace:
        self._was_freeing = self._spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
        return self

    def __exit__(self, *_: object) -> None:
        self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, self._was_freeing)
        self._folder.delete()

    def settle(self, rows: DataFrame) -> DataFrame:
        """Materialise the rows as Parquet and read them back to truncate their lineage."""
        path = (self._folder / uuid4().hex).path
        rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)


def _salt(spread_by: str) -> Column:
    return pmod(F.hash(spread_by), NUM_SALTS)
