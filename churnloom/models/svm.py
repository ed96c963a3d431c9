"""A class-balanced support vector classifier with an RBF kernel.

An exact solver needs the full kernel matrix. The Nystroem approximation used here compares each row
with only a fixed number of landmark rows (Williams and Seeger, 2001). The hinge loss over all rows is
then minimized by iterative quadratic majorization (Groenen et al., 2008). Each pass is shared by all
configs in a hyperparameter search, whereas MLlib's LinearSVC would need hundreds of passes per config.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql.functions import col, lit, pmod

from churnloom.encoding.vectors import SparseVectorBatch
from churnloom.models.calibration import fit_sigmoids
from churnloom.models.classifiers import (
    FittedModels,
    KernelMachine,
    predictions_column,
    squared_distances,
)
from churnloom.models.matrix import Block, RowBlocks, TrainingMatrix
from churnloom.models.newton import NewtonStep, minimize
from churnloom.operators.sampling import balanced_weights
from churnloom.session import register_module_by_value

register_module_by_value(__name__)

CALIBRATION_FOLDS = 5

# Smoothing width for the hinge loss, which keeps the quadratic upper bound finite.
_CORNER = 0.02

# Over-relaxation factor. Any value below 2 decreases the loss, and larger values converge faster.
_OVERSHOOT = 1.8

_TOLERANCE = 1e-4

# Working arrays hold one value per row and landmark. Small blocks keep them in the CPU cache.
_BLOCK_ROWS = 1024

# Terms present in less than this fraction of landmarks use an inverted index instead of a dense column.
_RARE_SHARE = 1 / 32

# Keeps the Hessian invertible for a fold with no rows, where the intercept is unconstrained.
_LEAST_CURVATURE = 1e-12

# Scores must increase with the margin even when held-out margins do not predict the label.
_LEAST_SLOPE = 1e-3


@dataclass(frozen=True, order=True)
class KernelConfig:
    """Hyperparameters for the kernel `exp(-gamma * squared distance)` and the margin violation penalty C.

    More `landmarks` approximate the kernel better, but the cost of a pass grows quadratically. A narrow
    kernel needs many more than a wide one; use `kernel_coverage` to check the approximation quality.
    """

    gamma: float = 0.01
    penalty: float = 1.0
    landmarks: int = 256

    def __post_init__(self) -> None:
        if min(self.gamma, self.penalty, self.landmarks) <= 0:
            raise ValueError(
                "Gamma, the penalty and the number of landmarks must be above 0"
            )


class _SvmProblem(NamedTuple):
    gamma: float
    penalty: float
    held_out_fold: int | None = None


class _LandmarkIndex(NamedTuple):
    """Landmarks stored as a dense matrix for the `common` slots, plus sparse entries sorted by slot."""

    lengths: np.ndarray
    common: np.ndarray
    dense: np.ndarray
    slots: np.ndarray
    owners: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls, slots: np.ndarray, landmarks: np.ndarray, numbers: int
    ) -> _LandmarkIndex:
        """Index a dense landmark matrix with columns `slots`. Slots below `numbers` are numeric features."""
        is_rare = (slots >= numbers) & (
            np.count_nonzero(landmarks, axis=0) < _RARE_SHARE * len(landmarks)
        )
        col_indices, landmark_indices = np.nonzero((landmarks * is_rare).T)
        sparse_entries = (
            slots[col_indices],
            landmark_indices,
            landmarks[landmark_indices, col_indices],
        )
        return cls(
            (landmarks**2).sum(axis=1),
            slots[~is_rare],
            landmarks[:, ~is_rare].T,
            *sparse_entries,
        )

    def squared_distances(self, vectors: SparseVectorBatch) -> np.ndarray:
        """Compute the squared Euclidean distance from every vector to every landmark."""
        distances = vectors.columns(self.common) @ self.dense
        starts, ends = (
            self.slots.searchsorted(vectors.slots, side) for side in ("left", "right")
        )
        vector_entries = np.repeat(np.arange(len(starts)), ends - starts)
        landmark_entries = (
            np.arange(len(vector_entries))
            + (ends - np.cumsum(ends - starts))[vector_entries]
        )
        sparse_products = vectors.counts[vector_entries] * self.values[landmark_entries]
        np.add.at(
            distances,
            (vectors.rows[vector_entries], self.owners[landmark_entries]),
            sparse_products,
        )
        distances *= -2
        distances += vectors.squared_lengths()[:, None] + self.lengths
        return np.maximum(distances, 0, out=distances)


def fit_kernel_machines(
    matrix: TrainingMatrix, settings: Sequence[KernelConfig]
) -> FittedModels:
    """Fit all configs, skipping calibration because it does not affect how rows are ranked."""
    unique_settings = sorted(
        set(settings), key=lambda setting: (setting.landmarks, setting)
    )
    models = []
    for num_landmarks, group in groupby(
        unique_settings, lambda setting: setting.landmarks
    ):
        models += _solve(
            matrix,
            [_SvmProblem(setting.gamma, setting.penalty) for setting in group],
            num_landmarks,
        )
    return FittedModels(
        models, [unique_settings.index(setting) for setting in settings]
    )


def fit_calibrated_machine(
    matrix: TrainingMatrix, setting: KernelConfig
) -> KernelMachine:
    """Fit one config and calibrate it with a sigmoid on out-of-fold margins (Platt scaling)."""
    problems = [
        _SvmProblem(setting.gamma, setting.penalty, fold)
        for fold in (None, *range(CALIBRATION_FOLDS))
    ]
    (model,) = _solve(matrix, problems, setting.landmarks)
    margins = predictions_column(matrix.rows.sparkSession, [model], "margins")
    fold_id = pmod("lot", lit(CALIBRATION_FOLDS)).cast("int")
    out_of_fold_df = matrix.rows.withColumn("margin", margins[fold_id + 1])
    (sigmoid,) = fit_sigmoids(out_of_fold_df, col("margin"), lit("kernel")).values()
    slope = max(sigmoid.slope, _LEAST_SLOPE)
    return replace(
        model,
        weights=model.weights[:, :1],
        bias=model.bias[:1],
        slope=slope,
        intercept=sigmoid.level - slope * sigmoid.centre,
    )


def kernel_coverage(model: KernelMachine, vectors: SparseVectorBatch) -> np.ndarray:
    """Return each vector's self-similarity under the Nystroem approximation. The exact kernel gives 1."""
    landmarks = model.landmarks
    sq_norms = (landmarks**2).sum(axis=1)
    basis = _whitening_matrix(
        np.exp(
            -model.gamma
            * np.maximum(sq_norms[:, None] + sq_norms - 2 * landmarks @ landmarks.T, 0)
        )
    )
    features = (
        np.exp(-model.gamma * squared_distances(vectors, model.slots, landmarks))
        @ basis
    )
    return (features**2).sum(axis=1)


def _solve(
    matrix: TrainingMatrix, problems: Sequence[_SvmProblem], count: int
) -> list[KernelMachine]:
    """Fit one model per gamma, with one output per problem. `problems` must be sorted by gamma."""
    slots, landmarks, landmark_distances = _select_landmarks(matrix, count)
    bases = {
        problem.gamma: _whitening_matrix(np.exp(-problem.gamma * landmark_distances))
        for problem in problems
    }
    class_weights = np.array(balanced_weights(matrix.negatives, matrix.positives))
    landmark_index = tuple(
        _LandmarkIndex.of(slots, landmarks, len(matrix.encoder.numeric))
    )
    kernel_broadcast = matrix.rows.sparkSession.sparkContext.broadcast(
        (landmark_index, bases)
    )

    def prepare_block(
        vectors: SparseVectorBatch, labels: np.ndarray, row_hashes: np.ndarray
    ) -> Block:
        return {
            "vectors": tuple(vectors),
            "signs": 2.0 * labels - 1,
            "weights": class_weights[labels],
            "folds": row_hashes % CALIBRATION_FOLDS,
        }

    def evaluate_objectives(
        points: Mapping[_SvmProblem, np.ndarray],
    ) -> dict[_SvmProblem, NewtonStep]:
        active_problems = list(points)

        def compute_block_sums(
            _: int, block: Block
        ) -> Iterator[tuple[int, np.ndarray]]:
            return enumerate(
                _sum_hinge_loss_terms(block, *kernel_broadcast.value, points)
            )

        def finalize(problem_id: int, sums: np.ndarray) -> tuple:
            return _compute_newton_step(
                sums,
                points[active_problems[problem_id]],
                active_problems[problem_id].penalty,
            )

        results = blocks.reduce(compute_block_sums, sum, finalize, len(active_problems))
        return {
            problem: NewtonStep(*results[problem_id])
            for problem_id, problem in enumerate(active_problems)
        }

    with RowBlocks([(matrix, prepare_block)], _BLOCK_ROWS) as blocks:
        solutions = minimize(
            evaluate_objectives,
            dict.fromkeys(problems, np.zeros(len(landmarks) + 1)),
            _TOLERANCE,
        )
    kernel_broadcast.unpersist()

    models = []
    for gamma, group in groupby(problems, lambda problem: problem.gamma):
        coefficients = np.column_stack([solutions[problem] for problem in group])
        models.append(
            KernelMachine(
                slots,
                landmarks,
                gamma,
                bases[gamma] @ coefficients[:-1],
                coefficients[-1],
            )
        )
    return models


def _select_landmarks(
    matrix: TrainingMatrix, count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the slots, values and pairwise squared distances of the `count` rows with the lowest hashes."""
    vectors = SparseVectorBatch.from_table(
        matrix.rows.orderBy("lot").limit(count).toArrow()
    )
    slots = np.unique(vectors.entries()[1])
    landmarks = vectors.columns(slots)
    return slots, landmarks, squared_distances(vectors, slots, landmarks)


def _whitening_matrix(kernel_matrix: np.ndarray) -> np.ndarray:
    """Compute the projection from kernel values to features whose inner products approximate the kernel."""
    eigenvalues, eigenvectors = np.linalg.eigh(kernel_matrix)
    return eigenvectors / np.sqrt(
        np.where(eigenvalues > 1e-10 * eigenvalues[-1], eigenvalues, np.inf)
    )


def _sum_hinge_loss_terms(
    block: Block,
    landmark_index: tuple,
    bases: Mapping[float, np.ndarray],
    points: Mapping[_SvmProblem, np.ndarray],
) -> np.ndarray:
    """Return one row per problem: the block's loss, gradient and upper triangle of the majorizer's Hessian."""
    distances = _LandmarkIndex(*landmark_index).squared_distances(
        SparseVectorBatch(*block["vectors"])
    )
    upper_indices = np.triu_indices(distances.shape[1] + 1)
    signs = block["signs"]
    sums = []
    for gamma, problems in groupby(points, lambda problem: problem.gamma):
        features = np.column_stack(
            [np.exp(-gamma * distances) @ bases[gamma], np.ones(len(signs))]
        )
        for problem in problems:
            sample_weights = block["weights"] * (
                block["folds"] != problem.held_out_fold
            )
            slack = 1 - signs * (features @ points[problem])
            smoothed_abs = np.hypot(slack, _CORNER)
            loss = sample_weights @ (slack + smoothed_abs) / 2
            gradient = (
                -(sample_weights * signs * (1 + slack / smoothed_abs) / 2) @ features
            )
            scaled_features = (
                features * np.sqrt(sample_weights / (2 * smoothed_abs))[:, None]
            )
            sums.append(
                np.concatenate(
                    [
                        [loss],
                        gradient,
                        (scaled_features.T @ scaled_features)[upper_indices],
                    ]
                )
            )
    return np.array(sums)


def _compute_newton_step(
    sums: np.ndarray, point: np.ndarray, penalty: float
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the objective `|weights|^2 / 2 + penalty * hinge loss`, its gradient and the step to subtract.

    The intercept is the last coefficient and is not regularized.
    """
    dim = len(point)
    upper = np.zeros((dim, dim))
    upper[np.triu_indices(dim)] = sums[1 + dim :]
    weights = np.append(point[:-1], 0)
    ridge = np.diag(np.append(np.ones(dim - 1), _LEAST_CURVATURE))
    gradient = weights + penalty * sums[1 : 1 + dim]
    hessian = (ridge + penalty * (upper + np.triu(upper, 1).T)) / _OVERSHOOT
    return (
        weights @ weights / 2 + penalty * sums[0],
        gradient,
        np.linalg.solve(hessian, gradient),
    )
