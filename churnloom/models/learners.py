"""The four model types, each with its default hyperparameters and search grid."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from churnloom.models.boosting import fit_boosting, fit_boosting_together
from churnloom.models.classifiers import (
    Classifier,
    FittedModels,
    KernelMachine,
    TreeEnsemble,
)
from churnloom.models.forest import ForestConfig, fit_forests
from churnloom.models.growing import BoostingConfig
from churnloom.models.matrix import TrainingMatrix
from churnloom.models.svm import (
    KernelConfig,
    fit_calibrated_machine,
    fit_kernel_machines,
)
from churnloom.operators.sampling import POSITIVE_WEIGHT
from churnloom.session import run_concurrently

ModelConfig = BoostingConfig | ForestConfig | KernelConfig
ParamGrid = Mapping[str, Sequence[float]]


@dataclass(frozen=True)
class Learner:
    """The hyperparameters and training functions for one model type.

    The optional `fit_final` does extra work for the final model that a hyperparameter search can skip.
    The optional `fit_together` trains on several matrices in shared passes over the data.
    """

    default: ModelConfig
    grid: ParamGrid
    classifier: type[Classifier]
    fit_many: Callable[[TrainingMatrix, Sequence[Any]], FittedModels]
    fit_final: Callable[[TrainingMatrix, Any], Classifier] | None = None
    fit_together: (
        Callable[[Sequence[TrainingMatrix], Sequence[Any]], list[FittedModels]] | None
    ) = None
    standardize: bool = False

    def fit_each(
        self, matrices: Sequence[TrainingMatrix], configs: Sequence[ModelConfig]
    ) -> list[FittedModels]:
        """Fit every config on each training matrix."""
        if self.fit_together:
            return self.fit_together(matrices, configs)
        fit_jobs = [partial(self.fit_many, matrix, configs) for matrix in matrices]
        return run_concurrently(matrices[0].rows.sparkSession, fit_jobs)

    def fit(self, matrix: TrainingMatrix, config: ModelConfig) -> Classifier:
        """Fit the final classifier that will be saved and used for scoring."""
        if self.fit_final:
            return self.fit_final(matrix, config)
        return self.fit_many(matrix, [config]).classifiers[0]


LEARNERS = {
    "boosted_trees": Learner(
        default=BoostingConfig(
            trees=800,
            max_depth=2,
            learning_rate=0.02,
            row_share=0.5,
            slot_share=0.4,
            positive_weight=POSITIVE_WEIGHT,
            min_child_weight=7.0,
            min_gain=2.0,
            l2=0.01,
        ),
        grid={},
        classifier=TreeEnsemble,
        fit_many=fit_boosting,
        fit_together=fit_boosting_together,
    ),
    "random_forest": Learner(
        default=ForestConfig(trees=100, max_depth=10, min_leaf_rows=3),
        grid={"trees": (100, 250), "max_depth": (2, 5, 10), "min_leaf_rows": (1, 2, 3)},
        classifier=TreeEnsemble,
        fit_many=fit_forests,
    ),
    "kernel_svm": Learner(
        default=KernelConfig(gamma=0.01, penalty=1.0),
        grid={
            "gamma": (1.0, 0.1, 0.01, 0.001, 0.0001),
            "penalty": (0.1, 1.0, 10.0, 100.0, 1000.0),
        },
        classifier=KernelMachine,
        fit_many=fit_kernel_machines,
        fit_final=fit_calibrated_machine,
        standardize=True,
    ),
    "leaf_capped_trees": Learner(
        default=BoostingConfig(
            trees=100, max_depth=4, learning_rate=0.1, max_leaves=10
        ),
        grid={
            "trees": (10, 50, 100, 150, 200, 300),
            "max_leaves": (10, 50, 75, 100),
            "max_depth": (1, 2, 3, 4, 5, 6, 7, 8),
            "learning_rate": (0.001, 0.01, 0.02, 0.05, 0.1, 0.2),
        },
        classifier=TreeEnsemble,
        fit_many=fit_boosting,
        fit_together=fit_boosting_together,
    ),
}

DEFAULT_MODEL_TYPE = "boosted_trees"


def get_learner(model_type: str) -> Learner:
    """Return the learner registered for `model_type`."""
    if model_type not in LEARNERS:
        raise ValueError(
            f"Unknown model type {model_type!r}; choose from {', '.join(LEARNERS)}"
        )
    return LEARNERS[model_type]
