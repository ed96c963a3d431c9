"""Class-balanced random forests, trained with MLlib.

The trees are fitted as regression trees on the 0/1 label. Variance then ranks splits exactly as Gini
impurity does, and each leaf keeps its own churn rate, whereas MLlib's classifier merges
sibling leaves that predict the same class.
"""

from __future__ import annotations

import threading
from collections.abc import Iterator, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from churnloom.config import LABEL
from churnloom.encoding.vectors import SparseVectorBatch
from churnloom.models.classifiers import FittedModels, TreeEnsemble
from churnloom.models.matrix import TrainingMatrix
from churnloom.operators.sampling import balanced_weights, weight_by_label
from churnloom.session import run_concurrently
from churnloom.sources.scratch import scratch_folder, stage

# Weights rounded to multiples of this sum exactly, regardless of task completion order.
_WEIGHT_STEP = 2.0**-16

# MLlib caches a dense copy of the training data per forest. Forests whose copy exceeds this size train
# sequentially: concurrent fits would evict each other's cached data and reread it from disk at every level.
SIDE_BY_SIDE_BYTES = 1 << 30

_large_forest_lock = threading.Lock()


@dataclass(frozen=True)
class ForestConfig:
    """Random forest hyperparameters. Each split considers sqrt(n) of the n feature slots."""

    trees: int = 100
    max_depth: int = 10
    min_leaf_rows: int = 3


def fit_forests(
    matrix: TrainingMatrix, settings: Sequence[ForestConfig]
) -> FittedModels:
    """Fit all configs by training one forest per minimum leaf size.

    Trees are independent and built top-down, so a smaller or shallower forest is just the first trees
    of a larger one, truncated to the required depth.
    """
    class_weights = balanced_weights(matrix.negatives, matrix.positives)
    weight_col = weight_by_label(
        *(round(weight / _WEIGHT_STEP) * _WEIGHT_STEP for weight in class_weights)
    )
    train_df = stage(to_mllib_rows(matrix).withColumn("weight", weight_col))

    by_leaf_size: dict[int, list[ForestConfig]] = {}
    for config in settings:
        by_leaf_size.setdefault(config.min_leaf_rows, []).append(config)
    groups = list(by_leaf_size.values())

    def fit_group(group: Sequence[ForestConfig]) -> TreeEnsemble:
        # Each row stores one integer per feature slot, plus a bootstrap count and a node ID per tree.
        cached_bytes = (
            4
            * matrix.size
            * (matrix.encoder.width + 2 * max(cfg.trees for cfg in group))
        )
        with _large_forest_lock if cached_bytes > SIDE_BY_SIDE_BYTES else nullcontext():
            return _grow(train_df, group, matrix.seed)

    forests = run_concurrently(
        train_df.sparkSession, [partial(fit_group, group) for group in groups]
    )
    ordered_configs = [config for group in groups for config in group]
    return FittedModels(forests, [ordered_configs.index(config) for config in settings])


def to_mllib_rows(matrix: TrainingMatrix) -> DataFrame:
    """Return a DataFrame with the label and a sparse `features` vector, usable by any MLlib estimator."""
    num_features = matrix.encoder.width

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, slots, values = SparseVectorBatch.from_arrow(
                batch["numbers"], batch["term_slots"]
            ).entries()
            offsets = np.searchsorted(rows, np.arange(batch.num_rows + 1))
            vector_fields = {
                "type": np.zeros(batch.num_rows, np.int8),
                "size": np.full(batch.num_rows, num_features, np.int32),
                "indices": pa.ListArray.from_arrays(offsets, slots.astype(np.int32)),
                "values": pa.ListArray.from_arrays(offsets, values),
            }
            features = pa.record_batch(vector_fields).to_struct_array()
            yield pa.record_batch(
                {LABEL: batch[LABEL].cast(pa.int32()), "features": features}
            )

    schema = StructType().add(LABEL, "integer").add("features", VectorUDT())
    return matrix.rows.mapInArrow(convert_batches, schema)


def _grow(rows: DataFrame, settings: Sequence[ForestConfig], seed: int) -> TreeEnsemble:
    forest = RandomForestRegressor(
        labelCol=LABEL,
        weightCol="weight",
        numTrees=max(config.trees for config in settings),
        maxDepth=max(config.max_depth for config in settings),
        minInstancesPerNode=settings[0].min_leaf_rows,
        featureSubsetStrategy="sqrt",
        cacheNodeIds=True,
        seed=seed,
    ).fit(rows)
    outputs = np.array([(config.trees, config.max_depth) for config in settings])
    return _to_tree_ensemble(rows.sparkSession, forest, outputs)


def _to_tree_ensemble(
    spark: SparkSession, forest: RandomForestRegressionModel, outputs: np.ndarray
) -> TreeEnsemble:
    """Convert an MLlib forest via its saved format, in which node IDs start at 0 for each tree."""
    folder = scratch_folder(spark, "forest")
    forest.save(folder.path)
    table = (
        spark.read.parquet((folder / "data").path)
        .select("treeID", "nodeData.*")
        .selectExpr(
            "treeID AS tree",
            "id",
            "split.featureIndex AS slot",
            "coalesce(get(split.leftCategoriesOrThreshold, 0), 0) AS threshold",
            "greatest(leftChild, id) - id AS to_left",
            "greatest(rightChild, id) - id AS to_right",
            "prediction AS value",
            "if(leftChild < 0, 0, gain * impurityStats[0]) AS gain",
        )
        .toArrow()
        .sort_by([("tree", "ascending"), ("id", "ascending")])
    )
    folder.delete()
    nodes = {name: table[name].to_numpy() for name in table.column_names}
    child_offsets = np.stack([nodes["to_left"], nodes["to_right"]], axis=1)
    return TreeEnsemble(
        roots=np.flatnonzero(nodes["id"] == 0),
        slot=nodes["slot"],
        threshold=nodes["threshold"],
        children=np.arange(table.num_rows)[:, None] + child_offsets,
        value=nodes["value"],
        gain=nodes["gain"],
        outputs=outputs,
    )
