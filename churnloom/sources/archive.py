"""Labelled features archived from earlier runs, split by date for out-of-time evaluation."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from churnloom.sources.warehouse import read_table


@dataclass(frozen=True)
class FeatureArchive:
    """Archived features. Windows ending before `cutoff` are training data; the rest are only scored."""

    rows: DataFrame
    cutoff: date = date(2018, 1, 1)

    @classmethod
    def read(cls, spark: SparkSession, location: str) -> FeatureArchive:
        """Read the archive stored alongside the warehouse tables."""
        return cls(read_table(spark, location, "stored_features"))

    @property
    def is_training(self) -> Column:
        """Whether a row belongs to the training set."""
        return col("window_stop") < self.cutoff

    @property
    def training(self) -> DataFrame:
        """The training set."""
        return self.rows.filter(self.is_training)

    @property
    def later(self) -> DataFrame:
        """The out-of-time holdout set."""
        return self.rows.filter(~self.is_training)

    @property
    def tagged(self) -> DataFrame:
        """All rows, with a `result_set` of 'train' or 'later'."""
        return self.rows.withColumn(
            "result_set", when(self.is_training, "train").otherwise("later")
        )
