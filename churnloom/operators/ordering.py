"""Exact ranks and running totals that scale to groups of any size.

A window partitioned by the group key sends the whole group to one task. To avoid this, rows are
range-partitioned into roughly equal partitions, regardless of group size or value distribution.
Each partition is processed independently and then offset by the totals of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lead,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from churnloom.operators.joins import broadcast_if_small
from churnloom.sources.scratch import stage

SortOrder = Sequence[Column | str]

_RANGE = "_range"
_SLICE = "_slice"
_POSITION = "_position"


def keep_first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Deduplicate by key, keeping the first row according to `order_by`.

    Spark also applies the limit before the shuffle, so a hot key shuffles only one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return (
        df.withColumn(_POSITION, row_number).filter(col(_POSITION) == 1).drop(_POSITION)
    )


def with_rank(
    df: DataFrame, order_by: SortOrder, rank_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group. `order_by` must end with a unique tiebreaker."""
    sliced_df = _assign_sorted_slices(df, order_by, by)
    slice_stats = sliced_df.groupBy(_SLICE).agg(
        count("*").alias("size"), F.min(_POSITION).alias("first")
    )
    preceding_count = F.sum("size").over(_slice_window(by)) - col("size")
    offsets = slice_stats.select(
        _SLICE, (preceding_count + 1 - col("first")).alias("_offset")
    )
    return sliced_df.join(broadcast_if_small(offsets), _SLICE).select(
        *df.columns, (col(_POSITION) + col("_offset")).alias(rank_col)
    )


def with_running_totals(
    df: DataFrame,
    order_by: SortOrder,
    value_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add running totals of non-null value columns. `order_by` must have no ties within a group.

    For each column `x`, adds `running_x` (the sum through the current row), `total_x` (the group
    total) and `next_x` (the next row's value, or null for the last row in the group).
    """
    sliced_df = _assign_sorted_slices(df, order_by, by)
    slice_stats = sliced_df.groupBy(_SLICE).agg(
        *(F.sum(value_col).alias(value_col) for value_col in value_cols),
        *(
            min_by(value_col, _POSITION).alias(f"first_{value_col}")
            for value_col in value_cols
        ),
    )
    across_slices = _slice_window(by)
    group_window = across_slices.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    within_slice = Window.partitionBy(_SLICE).orderBy(_POSITION)
    running_window = within_slice.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    offset_exprs = []
    local_exprs = []
    output_exprs = []
    for value_col in value_cols:
        running_col = f"running_{value_col}"
        total_col = f"total_{value_col}"
        next_col = f"next_{value_col}"
        offset_exprs += [
            (F.sum(value_col).over(across_slices) - col(value_col)).alias(
                f"_{running_col}"
            ),
            F.sum(value_col).over(group_window).alias(total_col),
            lead(f"first_{value_col}").over(across_slices).alias(f"_{next_col}"),
        ]
        local_exprs += [
            F.sum(value_col).over(running_window).alias(running_col),
            lead(value_col).over(within_slice).alias(next_col),
        ]
        output_exprs += [
            (col(running_col) + col(f"_{running_col}")).alias(running_col),
            total_col,
            coalesce(next_col, f"_{next_col}").alias(next_col),
        ]
    # Without a hint, Spark gets size statistics for the data before the offsets and may broadcast the data.
    return (
        sliced_df.select("*", *local_exprs)
        .join(broadcast_if_small(slice_stats.select(_SLICE, *offset_exprs)), _SLICE)
        .select(*df.columns, *output_exprs)
    )


def _assign_sorted_slices(
    df: DataFrame, order_by: SortOrder, by: Sequence[str]
) -> DataFrame:
    """Add each row's slice key and sort position. A slice is one group's rows in one range partition.

    Spark samples the range boundaries, so the result is staged to keep them stable when it is reused.
    """
    sorted_df = (
        df.repartitionByRange(*by, *order_by)
        .sortWithinPartitions(*by, *order_by)
        .withColumns(
            {_RANGE: spark_partition_id(), _POSITION: monotonically_increasing_id()}
        )
    )
    return stage(sorted_df).withColumn(_SLICE, struct(_RANGE, *by))


def _slice_window(by: Sequence[str]) -> WindowSpec:
    """Return a window over each group's slices. A group has at most one slice per shuffle partition."""
    return Window.partitionBy(*(f"{_SLICE}.{name}" for name in by)).orderBy(
        f"{_SLICE}.{_RANGE}"
    )
