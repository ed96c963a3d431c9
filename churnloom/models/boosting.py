"""Gradient-boosted trees with log loss, trained from histograms that Spark aggregates over all rows.

Splits and leaf values use the second-order approximation (Chen and Guestrin, 2016), and trees are built
sequentially. MLlib's boosting has no minimum child weight, L2 penalty or leaf limit, densifies every row to
the vocabulary size, and needs a job for each level of each tree of each model. Here one pass over the sparse
rows grows the current tree for every configuration on every fold.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
from pyspark.sql.functions import array_distinct, col, explode, lit

from churnloom.models.classifiers import FittedModels
from churnloom.models.growing import BoostingConfig, GrowingEnsemble, GrowthResult
from churnloom.models.histograms import (
    CELL_BYTES,
    CandidateSplits,
    HistogramBuilder,
    EnsembleParams,
    EnsembleUpdate,
    merge_histograms,
)
from churnloom.models.matrix import (
    Block,
    RowBlocks,
    TrainingMatrix,
    limit_partitions_to_task_slots,
)
from churnloom.operators.quantiles import equal_frequency_splits
from churnloom.session import run_concurrently, register_module_by_value, share

register_module_by_value(__name__)

log = logging.getLogger(__name__)

# Maximum histogram bytes collected per pass. Above this, executors select the splits and return only those.
GATHERED_BYTES = 64 << 20

# Maximum histogram bytes collected across all passes of a fit, regardless of row, tree and task counts.
GATHERED_BYTES_PER_FIT = 192 << 20

# Above this size, histograms are aggregated per ensemble to parallelize split selection across executors.
_BYTES_WORTH_DIVIDING = 8 << 20

# Speculative splits save per-pass overhead. Above this many rows per task they gain little and are disabled.
GUESSING_ROWS = 2_000_000

# Every pass replays the updates made since the blocks were last materialized. This caps the rows replayed,
# except that each row may always be replayed a few times, which is cheaper than rewriting it.
_REPEATED_ROWS = 1 << 20
_REPEATS_PER_ROW = 12
_STEPS_PER_UPDATE = (4, 32)


def fit_boosting(
    matrix: TrainingMatrix, settings: Sequence[BoostingConfig]
) -> FittedModels:
    """Fit all configurations, sharing trees between them as far as tree counts and leaf limits allow."""
    return fit_boosting_together([matrix], settings)[0]


def fit_boosting_together(
    matrices: Sequence[TrainingMatrix], settings: Sequence[BoostingConfig]
) -> list[FittedModels]:
    """Fit all configurations on each matrix, such as cross-validation folds, in shared passes."""
    groups_by_bins = defaultdict(lambda: defaultdict(list))
    for config in dict.fromkeys(settings):
        groups_by_bins[config.bins][replace(config, trees=1, max_leaves=None)].append(
            config
        )

    fitted = [([], []) for _ in matrices]
    for groups in groups_by_bins.values():
        state_factories = [
            partial(_BoostingState, matrix, list(groups.values()))
            for matrix in matrices
        ]
        states = run_concurrently(matrices[0].rows.sparkSession, state_factories)
        _grow(states)
        for (classifiers, output_configs), state in zip(fitted, states):
            classifiers += [ensemble.finish(state.cuts) for ensemble in state.grown]
            output_configs += [
                config for ensemble in state.grown for config in ensemble.settings
            ]
    return [
        FittedModels(classifiers, [*map(configs.index, settings)])
        for classifiers, configs in fitted
    ]


def compute_candidate_splits(
    matrix: TrainingMatrix, min_rows: int, bins: int = BoostingConfig.bins
) -> CandidateSplits:
    """Compute exact quantile splits for numeric features and token counts, and presence splits for terms.

    A term in fewer than `min_rows` rows cannot meet the minimum leaf size, so dropping it affects no split.
    """
    encoder, df = matrix.encoder, matrix.rows
    values = df.selectExpr("posexplode(numbers) AS (slot, threshold)")
    if list_features := encoder.spec.names("list"):
        tokens = df.select("lot", explode("term_slots").alias("slot"))
        grouped_tokens = tokens.filter(
            col("slot") >= encoder.slots[list_features[0]].start
        ).groupBy("lot", "slot")
        values = values.union(grouped_tokens.count().drop("lot"))
    term_splits = (
        df.select(explode(array_distinct("term_slots")).alias("slot"))
        .groupBy("slot")
        .count()
        .filter(col("count") >= min_rows)
        .select("slot", lit(0.0))
    )
    splits = equal_frequency_splits(values, "threshold", bins, by=["slot"]).union(
        term_splits
    )
    table = splits.toArrow().sort_by(
        [("slot", "ascending"), ("threshold", "ascending")]
    )
    return CandidateSplits(table["slot"].to_numpy(), table["threshold"].to_numpy())


class _BoostingState:
    """Training state for one matrix: its ensembles and the updates not yet applied to its stored blocks.

    When overhead dominates a pass, two speculative copies are evaluated alongside each tree still at its
    root. One applies a predicted root split: if the exact histograms confirm it, the tree gains a second
    level in the same pass. The other uses the next tree's random sample to predict that tree's root split.
    """

    def __init__(
        self, matrix: TrainingMatrix, groups: Sequence[Sequence[BoostingConfig]]
    ) -> None:
        self.matrix = matrix
        min_rows = min(group[0].fewest_leaf_rows for group in groups)
        self.cuts = compute_candidate_splits(matrix, min_rows, groups[0][0].bins)
        self.growing = [GrowingEnsemble(group, matrix) for group in groups]
        self.grown = []
        self.steps = []
        self._guesses = len(groups) == 1

    def orders(self, allow_speculation: bool) -> tuple:
        """Return the next pass's plan as plain values: pending updates, ensemble parameters and open nodes."""
        updates = list(self.steps)
        count = len(self.growing)
        requests = [
            (ensemble.rules, ensemble.draw(), ensemble.open)
            for ensemble in self.growing
        ]
        if allow_speculation and self._guesses and count:
            predicted = [
                ensemble.root_guess if ensemble.is_at_root else None
                for ensemble in self.growing
            ]
            splits = [
                (count + i, 1, split_id)
                for i, split_id in enumerate(predicted)
                if split_id is not None
            ]
            updates.append(_step([*range(count)] * 3, splits, [], []))
            for ensemble, split_id in zip(self.growing, predicted):
                requests.append(
                    (
                        ensemble.rules,
                        ensemble.draw(),
                        [] if split_id is None else [2, 3],
                    )
                )
            requests += [
                (ensemble.rules, ensemble.draw(1), [1] if ensemble.is_at_root else [])
                for ensemble in self.growing
            ]
        param_values = [
            [getattr(params, name) for params, _, _ in requests]
            for name in EnsembleParams._fields[:-1]
        ]
        seeds = np.array([seed for _, seed, _ in requests], np.uint64)
        return (
            updates,
            (*np.array(param_values, float), seeds),
            [nodes for _, _, nodes in requests],
        )

    def deepen(self, best_splits: Sequence[tuple]) -> None:
        """Grow the ensembles using the best splits from one pass."""
        splits_by_ensemble = defaultdict(list)
        root_splits = {}
        count = len(self.growing)
        for i, node, split_id, gain, *sums in best_splits:
            splits_by_ensemble[i].append((node, split_id, gain, *sums))
            if node == 1 and gain > 0:
                root_splits[i] = split_id
        confirmed = {
            i
            for i, ensemble in enumerate(self.growing)
            if ensemble.root_guess == root_splits.get(i, -1)
        }
        for i, ensemble in enumerate(self.growing):
            if ensemble.is_at_root:
                ensemble.root_guess = root_splits.get(2 * count + i)

        source_indices = self._take_step(
            {i: splits_by_ensemble[i] for i in range(count)}
        )
        second_level_splits = {
            new_index: [
                split
                for split in splits_by_ensemble[count + i]
                if split[0] in ensemble.open
            ]
            for new_index, (i, ensemble) in enumerate(zip(source_indices, self.growing))
            if i in confirmed and not ensemble.is_at_root
        }
        if second_level_splits:
            self._take_step(second_level_splits)

    def _take_step(self, best_splits: Mapping[int, Sequence[tuple]]) -> list[int]:
        """Grow the ensembles in `best_splits` and return the previous index of each active ensemble."""
        previous, self.growing = self.growing, []
        source_indices = []
        splits = []
        leaves = []
        values = []
        for i, ensemble in enumerate(previous):
            for result in (
                ensemble.deepen(best_splits[i])
                if i in best_splits
                else [GrowthResult(ensemble, [], {})]
            ):
                if result.ensemble.is_complete:
                    self.grown.append(result.ensemble)
                    continue
                splits += [
                    (len(source_indices), node, split_id)
                    for node, split_id in result.splits
                ]
                leaves += [(len(source_indices), node) for node in result.values]
                values += result.values.values()
                source_indices.append(i)
                self.growing.append(result.ensemble)
        if source_indices:
            self.steps.append(_step(source_indices, splits, leaves, values))
        return source_indices


def _step(
    source: list[int], splits: list[tuple], leaves: list[tuple], values: list[float]
) -> tuple:
    tables = np.array(splits, int).reshape(-1, 3), np.array(leaves, int).reshape(-1, 2)
    return tuple(EnsembleUpdate(np.array(source, int), *tables, np.array(values)))


class _BoostingWorker:
    """Executor-side training logic. Broadcast once, so that each pass only sends the per-matrix plans."""

    def __init__(self, builders: Sequence[HistogramBuilder]) -> None:
        self.workers = builders

    def measure(
        self,
        matrix_index: int,
        block: Block,
        plans: Sequence[tuple],
        per_ensemble: bool,
    ) -> Iterator[tuple]:
        """Yield a block's histograms, keyed by matrix and, if `per_ensemble` is set, by ensemble."""
        builder, (updates, params, open_nodes) = (
            self.workers[matrix_index],
            plans[matrix_index],
        )
        if open_nodes:
            histograms = builder.measure(
                builder.advance(block, updates), EnsembleParams(*params), open_nodes
            )
            for i, histogram in enumerate(
                histograms if per_ensemble else [np.concatenate(list(histograms))]
            ):
                yield (matrix_index, i), histogram

    def add(self, histograms: Sequence[np.ndarray]) -> np.ndarray:
        return merge_histograms(histograms)

    def choose(
        self, key: tuple[int, int], histogram: np.ndarray, plans: Sequence[tuple]
    ) -> list[tuple]:
        return self.workers[key[0]].best_splits(
            histogram, EnsembleParams(*plans[key[0]][1])
        )


def _make_histogram_builder(state: _BoostingState) -> HistogramBuilder:
    encoder = state.matrix.encoder
    ends = {
        slots.stop
        for name, slots in encoder.slots.items()
        if name not in encoder.spec.names("list")
    }
    return HistogramBuilder(state.cuts, encoder.width, sorted(ends))


def _grow(states: Sequence[_BoostingState]) -> None:
    worker = _BoostingWorker([_make_histogram_builder(state) for state in states])
    get_worker = share(states[0].matrix.rows.sparkSession, worker)
    sources = [
        (
            matrix,
            partial(
                builder.bin_rows,
                bases=np.array([ensemble.base for ensemble in state.growing]),
            ),
        )
        for matrix, state, builder in zip(
            limit_partitions_to_task_slots([s.matrix for s in states]),
            states,
            worker.workers,
        )
    ]

    def materialize_updates() -> None:
        pending = [list(state.steps) for state in states]
        blocks.update(
            lambda index, block: get_worker()
            .workers[index]
            .advance(block, pending[index])
        )
        for state in states:
            state.steps.clear()

    def find_splits() -> dict[tuple[int, int], list[tuple]]:
        nonlocal can_collect
        plans = [state.orders(rows_per_task <= GUESSING_ROWS) for state in states]
        cell_counts = [
            sum(map(len, nodes)) * (builder.total + 1)
            for builder, (*_, nodes) in zip(worker.workers, plans)
        ]
        max_bytes = CELL_BYTES * int(np.dot(cell_counts, blocks.tasks))
        per_ensemble = max_bytes > _BYTES_WORTH_DIVIDING

        def build_histograms(matrix_index: int, block: Block) -> Iterator[tuple]:
            return get_worker().measure(matrix_index, block, plans, per_ensemble)

        def sum_histograms(histograms: Sequence[np.ndarray]) -> np.ndarray:
            return get_worker().add(histograms)

        def select_splits(key: tuple[int, int], histogram: np.ndarray) -> list[tuple]:
            return get_worker().choose(key, histogram, plans)

        if can_collect and max_bytes <= GATHERED_BYTES:
            if blocks.gathered_bytes + max_bytes <= GATHERED_BYTES_PER_FIT:
                return blocks.gather(build_histograms, sum_histograms, select_splits)
            can_collect = False
        num_keys = (
            sum(len(nodes) for *_, nodes in plans) if per_ensemble else len(states)
        )
        return blocks.reduce(build_histograms, sum_histograms, select_splits, num_keys)

    num_passes, can_collect = 0, True
    with RowBlocks(sources) as blocks:
        rows_per_task = max(
            state.matrix.size / num_tasks
            for state, num_tasks in zip(states, blocks.tasks)
        )
        max_replays = max(_REPEATED_ROWS / rows_per_task, _REPEATS_PER_ROW)
        while num_ensembles := max(len(state.growing) for state in states):
            num_passes += 1
            max_pending_updates = np.clip(
                max_replays / num_ensembles, *_STEPS_PER_UPDATE
            )
            if max(len(state.steps) for state in states) >= max_pending_updates:
                materialize_updates()
            best_splits = find_splits()
            for i, state in enumerate(states):
                state.deepen(
                    [
                        split
                        for key, splits in best_splits.items()
                        if key[0] == i
                        for split in splits
                    ]
                )
    log.info(
        "Boosted %d ensembles in %d passes",
        sum(len(state.grown) for state in states),
        num_passes,
    )
