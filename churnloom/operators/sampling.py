"""Seeded stratified splits, folds and class weights for binary labels.

Rows are assigned by a hash of the seed and row key, so results do not depend on input order or
partitioning. Exact split sizes need no global sort: counting rows by hash prefix identifies the
few buckets that contain a split boundary, and only those buckets are ranked.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    row_number,
    shiftright,
    when,
    xxhash64,
)

from churnloom.config import DEFAULT_SEED, KEY, LABEL

TEST_SHARE = 0.2
FOLDS = 3
POSITIVE_WEIGHT = 9.0

_BUCKET_BITS = 12


def stratified_split(
    df: DataFrame, test_fraction: float = TEST_SHARE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add `result_set`, assigning exactly ceil(n * test_fraction) rows to 'test', stratified by label."""
    if not 0 <= test_fraction <= 1:
        raise ValueError(f"The test share must lie from 0 to 1, not {test_fraction}")

    def compute_test_sizes(negatives: int, positives: int) -> list[list[int]]:
        total = negatives + positives
        test_size = math.ceil(total * Fraction(str(test_fraction)))
        test_positives = round(Fraction(test_size * positives, total or 1))
        return [[test_size - test_positives], [test_positives]]

    split_index = _assign_stratified_parts(
        df, _seeded_key_hash("split", seed), compute_test_sizes
    )
    return df.withColumn(
        "result_set", when(split_index == 0, "test").otherwise("train")
    )


def stratified_folds(
    df: DataFrame, num_folds: int = FOLDS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a 0-based `fold` column. Fold sizes differ by at most 1, both per label and overall."""
    if num_folds < 2:
        raise ValueError("At least two folds are needed")

    def compute_fold_sizes(negatives: int, positives: int) -> list[list[int]]:
        # Assign leftover negatives to the first folds and leftover positives to the last to balance sizes.
        return [
            [
                (negatives + num_folds - 1 - fold) // num_folds
                for fold in range(num_folds - 1)
            ],
            [(positives + fold) // num_folds for fold in range(num_folds - 1)],
        ]

    return df.withColumn(
        "fold",
        _assign_stratified_parts(
            df, _seeded_key_hash("fold", seed), compute_fold_sizes
        ),
    )


def label_counts(df: DataFrame) -> tuple[int, int]:
    """Return the row counts for labels 0 and 1."""
    return tuple(df.agg(*(count_if(col(LABEL) == label) for label in (0, 1))).first())


def balanced_weights(negatives: int, positives: int) -> tuple[float, float]:
    """Return weights for labels 0 and 1 that give each class half of the total weight."""
    half = (negatives + positives) / 2
    return half / max(negatives, 1), half / max(positives, 1)


def weight_by_label(negative_weight: float, positive_weight: float) -> Column:
    """Return an expression that maps each row's label to its class weight."""
    return when(col(LABEL) == 1, float(positive_weight)).otherwise(
        float(negative_weight)
    )


def with_class_weights(
    df: DataFrame, positive_weight: float = POSITIVE_WEIGHT
) -> DataFrame:
    """Add fixed and balanced weight columns to compensate for class imbalance, as churn is rare."""
    return df.withColumns(
        {
            "positive_weight": weight_by_label(1, positive_weight),
            "balanced_weight": weight_by_label(*balanced_weights(*label_counts(df))),
        }
    )


def _seeded_key_hash(salt: str, seed: int) -> Column:
    return xxhash64(lit(f"{salt}:{seed}"), KEY)


def _assign_stratified_parts(
    df: DataFrame,
    key_hash: Column,
    compute_split_sizes: Callable[[int, int], Sequence[Sequence[int]]],
) -> Column:
    """Return each row's 0-based split index, assigned in hash order within each label.

    `compute_split_sizes` maps the two label counts to per-label sizes for all splits except the last.
    """
    bucket = shiftright(key_hash, 64 - _BUCKET_BITS)
    bucket_ids, offsets = _count_buckets(df, bucket)

    split_index, boundaries = lit(0), []
    for label, sizes in enumerate(compute_split_sizes(offsets[0][-1], offsets[1][-1])):
        for cumulative_size in accumulate(sizes):
            if cumulative_size == 0:
                split_index += (col(LABEL) == label).cast("int")
            else:
                index = bisect_left(offsets[label], cumulative_size) - 1
                boundaries.append(
                    (
                        label,
                        bucket_ids[label][index],
                        cumulative_size - offsets[label][index],
                    )
                )

    for label, boundary_hash, boundary_key in _get_boundary_rows(
        df, key_hash, bucket, boundaries
    ):
        is_after_boundary = (key_hash > boundary_hash) | (
            (key_hash == boundary_hash) & (col(KEY) > lit(boundary_key))
        )
        split_index += ((col(LABEL) == label) & is_after_boundary).cast("int")
    return split_index


def _count_buckets(
    df: DataFrame, bucket: Column
) -> tuple[list[list[int]], list[list[int]]]:
    """Return sorted bucket IDs and their starting row offsets per label. The final offset is the total."""
    label_expr = when(col(LABEL).isin(0, 1), col(LABEL)).otherwise(-1)
    bucket_ids, offsets = [[], []], [[0], [0]]
    for label, bucket_id, row_count in sorted(
        df.groupBy(label_expr, bucket).count().collect()
    ):
        if label < 0:
            raise ValueError(f"{LABEL} must be 0 or 1 in every row")
        bucket_ids[label].append(bucket_id)
        offsets[label].append(offsets[label][-1] + row_count)
    return bucket_ids, offsets


def _get_boundary_rows(
    df: DataFrame,
    key_hash: Column,
    bucket: Column,
    boundaries: Sequence[tuple[int, int, int]],
) -> list[tuple[int, int, str]]:
    """Return the (label, hash, key) of the row at each (label, bucket, rank within bucket) boundary."""
    bucket_window = Window.partitionBy(LABEL, "bucket").orderBy("lot", KEY)
    candidates = (
        df.select(LABEL, KEY, key_hash.alias("lot"), bucket.alias("bucket"))
        .filter(col("bucket").isin([bucket_id for _, bucket_id, _ in boundaries]))
        .withColumn("place", row_number().over(bucket_window))
        .filter(col("place").isin([rank for _, _, rank in boundaries]))
    )
    rows_by_position = {
        (row[LABEL], row.bucket, row.place): (row[LABEL], row.lot, row[KEY])
        for row in candidates.collect()
    }
    return [rows_by_position[boundary] for boundary in boundaries]
