"""Filters that select the stored scores eligible for evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from churnloom.config import LABEL, SCORE


def filter_valid_scores(df: DataFrame) -> DataFrame:
    """Keep rows with a score in [0, 1]. This excludes NaN, which Spark treats as greater than 1."""
    return df.filter(col(SCORE).between(0.0, 1.0))


def labelled(df: DataFrame) -> DataFrame:
    """Keep rows with a valid score and a label of 0 or 1."""
    return filter_valid_scores(df).filter(col(LABEL).isin(0, 1))


def filter_result_sets(df: DataFrame, *result_sets: str) -> DataFrame:
    """Keep rows in the given result sets: 'train' and 'test' for training runs, 'future' for scoring runs."""
    return df.filter(col("result_set").isin(*result_sets))
