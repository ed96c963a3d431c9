"""Tree construction for gradient boosting: apply the selected splits between passes over the data."""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from copy import copy
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from churnloom.models.classifiers import TreeEnsemble
from churnloom.models.histograms import MAX_DEPTH, CandidateSplits
from churnloom.models.matrix import TrainingMatrix

MAX_BINS = 255


@dataclass(frozen=True)
class BoostingConfig:
    """Gradient boosting hyperparameters. Numeric features split only between their `bins` quantile bins.

    The default `min_child_weight` only guards against division by zero in leaf values.
    """

    trees: int
    max_depth: int
    learning_rate: float
    max_leaves: int | None = None
    row_share: float = 1.0
    slot_share: float = 1.0
    positive_weight: float = 1.0
    min_child_weight: float = 1e-3
    min_gain: float = 0.0
    l2: float = 0.0
    bins: int = 32

    def __post_init__(self) -> None:
        if self.trees < 1 or not 1 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(f"At least one tree is needed, of depth 1 to {MAX_DEPTH}")
        if not (0 < self.row_share <= 1 and 0 < self.slot_share <= 1):
            raise ValueError(
                "The shares of rows and slots must be above 0 and at most 1"
            )
        if self.min_child_weight <= 0 or self.min_gain < 0:
            raise ValueError(
                "The minimum child weight must be above 0, and the minimum gain not below"
            )
        if not 2 <= self.bins <= MAX_BINS:
            raise ValueError(f"There must be 2 to {MAX_BINS} bins")

    @property
    def leaf_cap(self) -> int:
        """The maximum number of leaves per tree."""
        return min(self.max_leaves or math.inf, 2**self.max_depth)

    @property
    def fewest_leaf_rows(self) -> int:
        """The minimum rows needed for `min_child_weight`, as a row's hessian is at most 1/4 of its weight."""
        return math.ceil(4 * self.min_child_weight / max(self.positive_weight, 1))


class GrowthResult(NamedTuple):
    """An ensemble after one pass, its new (node, cut) splits, and the node values if the tree is complete."""

    ensemble: GrowingEnsemble
    splits: list[tuple[int, int]]
    values: dict[int, float]


class GrowingEnsemble:
    """Training state shared by configs that differ only in tree count or leaf limit.

    Trees are built one at a time, one level per pass. `open` lists the nodes to split after the next pass.
    """

    def __init__(
        self, configs: Sequence[BoostingConfig], matrix: TrainingMatrix
    ) -> None:
        self.settings, self.rules = configs, configs[0]
        weighted_positives = self.rules.positive_weight * matrix.positives
        self.base = math.log((weighted_positives or 0.5) / (matrix.negatives or 0.5))
        self._size = max(config.trees for config in configs)
        self._least_cap = min(config.leaf_cap for config in configs)
        self._draws = (
            np.random.default_rng(matrix.seed).integers(
                2**64, size=self._size, dtype=np.uint64
            )
            | 1
        )
        self._trees: tuple[np.ndarray, ...] = ()
        self.root_guess: int | None = None
        self._start_tree()

    @property
    def is_complete(self) -> bool:
        """Whether all trees have been grown."""
        return len(self._trees) >= self._size

    @property
    def is_at_root(self) -> bool:
        """Whether the current tree has no splits yet."""
        return self.open == [1]

    def draw(self, offset: int = 0) -> np.uint64:
        """Return the row and feature sampling seed for the current tree, or the one `offset` trees later."""
        return self._draws.take(len(self._trees) + offset, mode="clip")

    def deepen(self, best_splits: Iterable[Sequence[float]]) -> list[GrowthResult]:
        """Split the open nodes, forking separate ensembles for configs whose leaf limit is exceeded."""
        for (
            node,
            cut,
            gain,
            hessian,
            gradient,
            right_hessian,
            right_gradient,
        ) in best_splits:
            self._sums[node] = hessian, gradient
            if gain > 0:
                self._splits[node] = cut, gain
                self._sums[2 * node] = (
                    hessian - right_hessian,
                    gradient - right_gradient,
                )
                self._sums[2 * node + 1] = right_hessian, right_gradient
        num_leaves = len(self._splits) + 1
        if num_leaves <= self._least_cap:
            return [self._close_level()]

        configs_by_limit = defaultdict(list)
        for config in self.settings:
            configs_by_limit[min(config.leaf_cap, num_leaves)].append(config)
        return [
            self._capped(configs, limit)._close_level()
            for limit, configs in configs_by_limit.items()
        ]

    def finish(self, cuts: CandidateSplits) -> TreeEnsemble:
        """Build the final `TreeEnsemble`, with one output per config."""
        trees = self._trees[: self._size]
        cut, left_offset, value, gain = np.concatenate(trees).T
        cut, left = cut.astype(int), np.arange(
            len(cut), dtype=np.int32
        ) + left_offset.astype(np.int32)
        return TreeEnsemble(
            roots=np.cumsum([0, *map(len, trees[:-1])]),
            slot=np.append(cuts.slot, -1).astype(np.int32)[cut],
            threshold=np.append(cuts.threshold, 0)[cut],
            children=np.column_stack([left, left + (cut >= 0)]),
            value=value.copy(),
            gain=gain.copy(),
            outputs=np.array(
                [(config.trees, config.max_depth) for config in self.settings]
            ),
            base=self.base,
        )

    def _start_tree(self) -> None:
        self.open, self._splits, self._sums = [1], {}, {1: (0.0, 0.0)}

    def _capped(
        self, configs: Sequence[BoostingConfig], max_leaves: int
    ) -> GrowingEnsemble:
        """Return a copy for `configs` with the current tree pruned to `max_leaves`, keeping splits best-first."""
        pruned = copy(self)
        pruned.settings, pruned._splits, pruned._sums = configs, {}, dict(self._sums)
        pruned._size = max(config.trees for config in configs)
        pruned._least_cap = min(config.leaf_cap for config in configs)
        frontier = [(0.0, 1)]
        while len(pruned._splits) + 1 < max_leaves:
            _, node = heapq.heappop(frontier)
            pruned._splits[node] = self._splits[node]
            for child in self._splits.keys() & {2 * node, 2 * node + 1}:
                heapq.heappush(frontier, (-self._splits[child][1], child))
        return pruned

    def _close_level(self) -> GrowthResult:
        new_splits = [
            (node, self._splits[node][0]) for node in self.open if node in self._splits
        ]
        children = (2 * node + side for node, _ in new_splits for side in (0, 1))
        node_limit = 2**self.rules.max_depth
        min_hessian = 2 * self.rules.min_child_weight
        self.open = [
            child
            for child in children
            if child < node_limit and self._sums[child][0] >= min_hessian
        ]
        return GrowthResult(self, new_splits, {} if self.open else self._end_tree())

    def _end_tree(self) -> dict[int, float]:
        """Store the tree and return its node values. Pruned nodes inherit their ancestor leaf's value."""
        config, values, node_indices = self.rules, {}, {}
        for node, (hessian, gradient) in sorted(self._sums.items()):
            if node == 1 or node // 2 in self._splits:
                newton_step = -gradient / max(
                    hessian + config.l2, config.min_child_weight
                )
                values[node] = config.learning_rate * newton_step
                node_indices[node] = len(node_indices)
            else:
                values[node] = values[node // 2]
        rows = []
        for node, index in node_indices.items():
            cut, gain = self._splits.get(node, (-1, 0.0))
            rows.append(
                (cut, node_indices.get(2 * node, index) - index, values[node], gain)
            )
        self._trees += (np.array(rows),)
        self._start_tree()
        return values
