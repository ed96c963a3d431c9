"""Fitted classifiers and batch inference on encoded rows.

A classifier can have several outputs that share computation, such as the first 100 and the first 200
trees of one ensemble. This lets a hyperparameter search score all its configs in one pass.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from churnloom.encoding.vectors import SparseVectorBatch
from churnloom.session import register_module_by_value
from churnloom.sources.folders import Folder
from churnloom.sources.scratch import create_local_dataframe

register_module_by_value(__name__)

# Scoring batch size, chosen to keep the dense working arrays small.
SCORING_BATCH_ROWS = 512

_NODES_PER_BATCH = 16_000
_PARAMETER_SCHEMA = "name string, dtype string, shape array<int>, values array<double>"


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert margins (log odds) to probabilities."""
    return 1 / (1 + np.exp(-np.maximum(margins, -700)))


@dataclass(frozen=True)
class TreeEnsemble:
    """Decision trees stored as parallel node arrays. A leaf has slot -1 and is its own child.

    Each row of `outputs` is a (tree count, max depth) pair. A boosted ensemble adds its trees'
    values to `base` to get log odds; a random forest has no base and averages them.
    """

    roots: np.ndarray
    slot: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    gain: np.ndarray
    outputs: np.ndarray
    base: float | None = None

    @property
    def output_count(self) -> int:
        """The number of scores per row."""
        return len(self.outputs)

    def scores(self, vectors: SparseVectorBatch) -> np.ndarray:
        """Return churn probabilities, with one row per vector and one column per output."""
        dense = vectors.columns(self._used_slots[0])
        batch_size = max(1, _NODES_PER_BATCH // len(self.roots))
        sums = np.vstack(
            [
                self._sums(dense[i : i + batch_size])
                for i in range(0, len(dense), batch_size)
            ]
        )
        return (
            np.clip(sums / self.outputs[:, 0], 0, 1)
            if self.base is None
            else sigmoid(self.base + sums)
        )

    def predicts_leaving(self, vectors: SparseVectorBatch) -> np.ndarray:
        """Return binary churn predictions for the first output."""
        return self.scores(vectors)[:, 0] > 0.5

    def _sums(self, dense: np.ndarray) -> np.ndarray:
        """Traverse all trees level by level, summing node values at each output's depth."""
        node_columns = self._used_slots[1]
        children = self._flat_children
        values = dense.ravel()
        row_offsets = np.arange(0, dense.size, dense.shape[1])[:, None]
        nodes = self.roots
        sums = np.empty((len(dense), len(self.outputs)))
        for depth in range(1, self.outputs[:, 1].max() + 1):
            goes_right = (
                values[row_offsets + node_columns[nodes]] > self.threshold[nodes]
            )
            nodes = children[2 * nodes + goes_right]
            for output in np.flatnonzero(self.outputs[:, 1] == depth):
                sums[:, output] = self.value[nodes[:, : self.outputs[output, 0]]].sum(
                    axis=1
                )
        return sums

    @cached_property
    def _flat_children(self) -> np.ndarray:
        """Flattened child indices, cast to NumPy's native index type to avoid a conversion per lookup."""
        return self.children.astype(np.intp).ravel()

    @cached_property
    def _used_slots(self) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(np.maximum(self.slot, 0), return_inverse=True)


@dataclass(frozen=True)
class KernelMachine:
    """A weighted sum of RBF kernels centred on landmark rows, which are stored densely over `slots`."""

    slots: np.ndarray
    landmarks: np.ndarray
    gamma: float
    weights: np.ndarray
    bias: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    @property
    def output_count(self) -> int:
        """The number of scores per row."""
        return len(self.bias)

    def margins(self, vectors: SparseVectorBatch) -> np.ndarray:
        """Return signed distances from the decision boundary, with one column per output.

        Results are rounded because a matrix product's low-order bits can depend on a row's batch position.
        """
        distances = squared_distances(vectors, self.slots, self.landmarks)
        return np.round(np.exp(-self.gamma * distances) @ self.weights + self.bias, 8)

    def scores(self, vectors: SparseVectorBatch) -> np.ndarray:
        """Return churn probabilities, with one row per vector and one column per output."""
        return sigmoid(self.slope * self.margins(vectors) + self.intercept)

    def predicts_leaving(self, vectors: SparseVectorBatch) -> np.ndarray:
        """Return binary churn predictions for the first output, thresholding the margin, not the score."""
        return self.margins(vectors)[:, 0] > 0


Classifier = TreeEnsemble | KernelMachine


@dataclass(frozen=True)
class FittedModels:
    """Classifiers for several configs. Config `i` maps to index `outputs[i]` of their concatenated outputs."""

    classifiers: Sequence[Classifier]
    outputs: Sequence[int]


def squared_distances(
    vectors: SparseVectorBatch, slots: np.ndarray, landmarks: np.ndarray
) -> np.ndarray:
    """Return pairwise squared distances from vectors to landmarks. Landmarks are 0 outside `slots`."""
    squared_norms = vectors.squared_lengths()[:, None] + (landmarks**2).sum(axis=1)
    return np.maximum(squared_norms - 2 * vectors.columns(slots) @ landmarks.T, 0)


def predictions_column(
    spark: SparkSession, classifiers: Sequence[Classifier], method_name: str = "scores"
) -> Column:
    """Build an array column of all classifier outputs, computed from `numbers` and `term_slots`."""
    classes = [type(classifier) for classifier in classifiers]
    broadcast_params = spark.sparkContext.broadcast(
        list(map(_get_parameters, classifiers))
    )

    def predict(numeric_values: pa.Array, term_slots: pa.Array) -> pa.Array:
        methods = [
            getattr(cls(**params), method_name)
            for cls, params in zip(classes, broadcast_params.value)
        ]
        outputs = predict_batch(methods, numeric_values, term_slots)
        return pa.ListArray.from_arrays(
            np.arange(len(outputs) + 1) * outputs.shape[1], outputs.ravel()
        )

    return arrow_udf(predict, "array<double>")("numbers", "term_slots")


def predict_batch(
    methods: Sequence[Callable[[SparseVectorBatch], np.ndarray]],
    numeric_values: pa.Array,
    term_slots: pa.Array,
) -> np.ndarray:
    """Apply each prediction method to a batch of encoded rows and concatenate the results column-wise."""
    results = []
    for start in range(0, len(numeric_values), SCORING_BATCH_ROWS):
        chunk = slice(start, start + SCORING_BATCH_ROWS)
        vectors = SparseVectorBatch.from_arrow(numeric_values[chunk], term_slots[chunk])
        results.append(np.hstack([predict(vectors) for predict in methods]))
    return np.vstack(results)


def save_classifier(classifier: Classifier, folder: Folder) -> None:
    """Save the parameters as a Parquet table of arrays, so that loading never executes serialised code."""
    arrays = {
        name: np.asarray(value) for name, value in _get_parameters(classifier).items()
    }
    rows = [
        (name, a.dtype.name, a.shape, a.ravel().astype(float))
        for name, a in arrays.items()
    ]
    create_local_dataframe(folder.spark, rows, _PARAMETER_SCHEMA).coalesce(
        1
    ).write.parquet(folder.path)


def load_classifier(classifier_cls: type[Classifier], folder: Folder) -> Classifier:
    """Load a classifier written by `save_classifier`."""
    rows = folder.spark.read.schema(_PARAMETER_SCHEMA).parquet(folder.path).collect()
    return classifier_cls(
        **{
            row.name: np.array(row.values, row.dtype).reshape(row.shape)[()]
            for row in rows
        }
    )


def _get_parameters(classifier: Classifier) -> dict[str, object]:
    params = {
        field.name: getattr(classifier, field.name) for field in fields(classifier)
    }
    return {name: value for name, value in params.items() if value is not None}
