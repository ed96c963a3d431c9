"""Executor-side gradient boosting: build gradient histograms by node and cut, and find the best splits.

Gradients are quantised to integers, so their sums do not depend on how the rows are partitioned. Histograms
are sparse, so their size scales with the values present in the data, not the number of feature slots.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from churnloom.encoding.vectors import SparseVectorBatch
from churnloom.models.bundles import FeatureBundles, sum_by_cell
from churnloom.models.classifiers import sigmoid
from churnloom.models.matrix import Block
from churnloom.session import register_module_by_value

register_module_by_value(__name__)

# The quantised value of the largest possible gradient. A hessian is at most a quarter of this, so a
# block's hessian sum fits in the low bits of a 64-bit integer, and its gradient sum in the high bits.
GRADIENT_UNITS = 1 << 16
_HESSIAN_BITS = 31

# Trees use binary heap indexing: the root is node 1, and node `i` has children `2i` and `2i + 1`.
MAX_DEPTH = 12
TREE_HEAP_SIZE = 2 << MAX_DEPTH

# Histogram rows are (cell, hessian, gradient). The cell is a composite key of ensemble, node and cut.
CELL_BYTES = 24

# Cost model for routing rows: a per-row split lookup costs `_TESTS_PER_LOOKUP` predicate evaluations,
# and each predicate has a fixed overhead equal to evaluating it on `_ROWS_PER_TEST` rows.
_TESTS_PER_LOOKUP = 24
_ROWS_PER_TEST = 20_000

_MAX_CACHED_SAMPLES = 64


class CandidateSplits(NamedTuple):
    """All candidate splits, sorted by slot and threshold. A value above the threshold goes right."""

    slot: np.ndarray
    threshold: np.ndarray


class EnsembleParams(NamedTuple):
    """Training parameters needed by tasks, with one array entry per ensemble."""

    positive_weight: np.ndarray
    row_share: np.ndarray
    slot_share: np.ndarray
    min_child_weight: np.ndarray
    min_gain: np.ndarray
    l2: np.ndarray
    draw: np.ndarray

    @property
    def unit(self) -> np.ndarray:
        """The quantisation scale: the gradient represented by the integer 1."""
        return np.maximum(self.positive_weight, 1) / GRADIENT_UNITS


class EnsembleUpdate(NamedTuple):
    """The changes from one pass. Ensemble `i` inherits the state of previous ensemble `source[i]`.

    `splits` holds (ensemble, node, cut) rows. `leaves` holds (ensemble, node) rows for completed trees,
    and `values` holds the corresponding margin increments.
    """

    source: np.ndarray
    splits: np.ndarray
    leaves: np.ndarray
    values: np.ndarray


class HistogramBuilder:
    """Builds histograms from a training matrix's blocks. Node totals use the sentinel cut index `total`.

    `feature_ends` gives the end slot of each feature that has at most one value per row. The remaining
    slots hold token counts, and a row can have any number of tokens.
    """

    def __init__(
        self, cuts: CandidateSplits, width: int, feature_ends: Sequence[int] = ()
    ) -> None:
        self.cuts = cuts
        self.width = width
        self.total = len(cuts.slot)
        self._slots, self._no_cut = np.append(cuts.slot, width), self.total + 1
        self._columns = np.searchsorted(feature_ends, self._slots, side="right")
        self._higher_cuts = (
            self._slots.searchsorted(self._slots, side="right")
            - np.arange(self._no_cut)
            - 1
        )
        # A trailing dummy feature with no cuts puts all rows in one cell, which gives the sums for `total`.
        last_column = self._columns[-1]
        cut_counts = np.bincount(
            self._columns[self._columns < last_column], minlength=last_column + 1
        )
        self._bundles = FeatureBundles(cut_counts, self._higher_cuts)
        self._cell_cuts = np.append(
            self._bundles.cuts_of_cells(self._no_cut)[:-1], self.total
        )
        self._offers: dict[tuple, np.ndarray] = {}

    def bin_rows(
        self,
        vectors: SparseVectorBatch,
        labels: np.ndarray,
        sample_keys: np.ndarray,
        bases: np.ndarray,
    ) -> Block:
        """Bin each row by the highest cut it exceeds in each slot, and initialise every ensemble's margins.

        `codes` holds the bundled single-valued features. Tokens are stored sparsely with their row indices.
        """
        rows, slots, values = vectors.entries()
        # NumPy orders complex numbers by real and then imaginary part, here by slot and then value.
        cuts = (
            np.searchsorted(
                self.cuts.slot + 1j * self.cuts.threshold, slots + 1j * values
            )
            - 1
        )
        in_slot = self._slots[cuts] == slots
        columns = self._columns[cuts]
        last_column = self._columns[-1]
        is_bundled = in_slot & (columns < last_column)
        is_token = in_slot & (columns == last_column)
        return {
            "labels": labels.astype(np.int8),
            "lots": sample_keys.view(np.uint64),
            "codes": self._bundles.pack(
                vectors.size, rows[is_bundled], columns[is_bundled], cuts[is_bundled]
            ),
            "token_rows": rows[is_token].astype(np.min_scalar_type(vectors.size)),
            "token_cuts": cuts[is_token].astype(np.min_scalar_type(self.total)),
            "margins": np.repeat(bases[:, None], vectors.size, axis=1),
            "nodes": np.ones((len(bases), vectors.size), np.int16),
        }

    def advance(self, block: Block, updates: Sequence[EnsembleUpdate]) -> Block:
        """Return the updated block. Splits route rows down; completed trees update margins and reset nodes."""
        margins = block["margins"].copy()
        nodes = block["nodes"].copy()
        for source, splits, leaves, values in updates:
            if not np.array_equal(source, np.arange(len(nodes))):
                margins, nodes = margins[source], nodes[source]
            if len(splits):
                self._move_down(block, nodes, splits)
            if len(leaves):
                completed, inverse = np.unique(leaves[:, 0], return_inverse=True)
                increments = np.zeros(
                    (len(completed), max(nodes.max(), leaves[:, 1].max()) + 1)
                )
                increments[inverse, leaves[:, 1]] = values
                for ensemble, leaf_values in zip(completed, increments):
                    margins[ensemble] += leaf_values.take(nodes[ensemble])
                nodes[completed] = 1
        return {**block, "margins": margins, "nodes": nodes}

    def measure(
        self, block: Block, params: EnsembleParams, open_nodes: Sequence[Sequence[int]]
    ) -> Iterator[np.ndarray]:
        """Yield a histogram over the sampled rows and feature slots for each ensemble with open nodes."""
        for ensemble, (node_ids, scale) in enumerate(zip(open_nodes, params.unit)):
            if not node_ids:
                continue
            node_to_index = np.full(TREE_HEAP_SIZE, -1, np.int16)
            node_to_index[node_ids] = np.arange(len(node_ids))
            node_indices = node_to_index.take(block["nodes"][ensemble])
            row_mask = node_indices >= 0
            if params.row_share[ensemble] < 1:
                row_mask &= subsample_rows(
                    block["lots"], params.draw[ensemble], params.row_share[ensemble]
                )
            rows = np.flatnonzero(row_mask)

            labels = block["labels"].take(rows)
            probs = sigmoid(block["margins"][ensemble].take(rows))
            scaled_weights = (
                np.array([1, params.positive_weight[ensemble]]) / scale
            ).take(labels)
            # Pack the gradient and hessian into one 64-bit integer so that one scatter-add sums both.
            packed = (
                np.rint(scaled_weights * (probs - labels)).astype(np.int64)
                << _HESSIAN_BITS
            )
            packed += np.rint(scaled_weights * probs * (1 - probs)).astype(np.int64)

            codes = (
                block["codes"]
                if len(rows) == len(node_indices)
                else block["codes"].take(rows, axis=1)
            )
            node, cell, sums = self._bundles.sums(
                codes, node_indices.take(rows), packed, len(node_ids)
            )
            cut = self._cell_cuts.take(cell)
            if len(tokens := np.flatnonzero(row_mask.take(block["token_rows"]))):
                token_rows = block["token_rows"][tokens]
                cuts = block["token_cuts"][None, tokens]
                shape = len(node_ids), self.total
                token_hist = sum_by_cell(
                    node_indices[token_rows],
                    cuts,
                    packed[np.searchsorted(rows, token_rows)],
                    shape,
                )
                node, cut, sums = map(
                    np.concatenate, zip((node, cut, sums), token_hist)
                )

            if (fraction := params.slot_share[ensemble]) < 1:
                cut_masks = [
                    self._offered(params.draw[ensemble], node_id, fraction)
                    for node_id in node_ids
                ]
                cell_mask = np.array(cut_masks)[node, cut]
            else:
                cell_mask = cut != self._no_cut
            cells = (
                (ensemble * TREE_HEAP_SIZE + np.array(node_ids)) * (self.total + 1)
            ).take(node) + cut
            cells, sums = cells[cell_mask], sums[cell_mask]
            yield np.column_stack(
                [cells, sums & (1 << _HESSIAN_BITS) - 1, sums >> _HESSIAN_BITS]
            )

    def best_splits(self, histogram: np.ndarray, params: EnsembleParams) -> list[tuple]:
        """Return the best split for each node present in a histogram aggregated over all rows.

        Each tuple holds the ensemble, the node, the best cut, its gain (0 if no split is valid), and the
        hessian and gradient sums of the node and of its right child.
        """
        if not len(histogram):
            return []
        node_key, cut = np.divmod(histogram[:, 0], self.total + 1)
        slot = self._slots.take(cut)
        is_node_start = np.diff(node_key, prepend=-1) != 0
        is_slot_start = is_node_start | (np.diff(slot, prepend=-1) != 0)
        node_starts = np.flatnonzero(is_node_start)
        node_indices = np.cumsum(is_node_start) - 1
        ensemble, node = np.divmod(node_key[node_starts], TREE_HEAP_SIZE)
        scale, l2, min_weight = (
            param[ensemble]
            for param in (params.unit, params.l2, params.min_child_weight)
        )

        # A row is binned only at the highest cut it exceeds, but also counts towards that slot's lower cuts.
        sums = histogram[:, 1:].T
        cumsum = sums.cumsum(axis=1)
        slot_ends = _run_end_indices(is_slot_start)[np.cumsum(is_slot_start) - 1]
        parent, right = (
            sums[:, _run_end_indices(is_node_start)],
            cumsum.take(slot_ends, axis=1) - cumsum + sums,
        )
        left = parent.take(node_indices, axis=1) - right
        min_hessian = (min_weight / scale)[node_indices]
        penalty = (l2 / scale)[node_indices]

        is_valid = np.minimum(left[0], right[0]) >= min_hessian
        split_scores = sum(
            np.square(side[1], dtype=float)
            / (np.maximum(side[0], min_hessian) + penalty)
            for side in (left, right)
        )
        split_scores *= is_valid
        max_scores = np.maximum.reduceat(split_scores, node_starts)
        max_indices = np.flatnonzero(split_scores == max_scores[node_indices])
        best = max_indices[np.searchsorted(max_indices, node_starts)]

        parent, right = parent * scale, right[:, best] * scale
        gain = max_scores * scale - parent[1] ** 2 / (
            np.maximum(parent[0], min_weight) + l2
        )
        gain *= gain > params.min_gain[ensemble]
        return list(
            zip(
                *(
                    values.tolist()
                    for values in (ensemble, node, cut[best], gain, *parent, *right)
                )
            )
        )

    def _move_down(self, block: Block, nodes: np.ndarray, splits: np.ndarray) -> None:
        """Route rows to child nodes in place. A row goes right if binned at or above the cut in its slot."""
        codes = block["codes"]
        scan_cost = len(splits) * (nodes.shape[1] + _ROWS_PER_TEST)
        if (
            scan_cost <= _TESTS_PER_LOOKUP * nodes.size
            and splits[:, 2].max() < self._bundles.cuts
        ):
            for ensemble, node, cut in splits.tolist():
                row_nodes = nodes[ensemble]
                row_nodes += (row_nodes == node) * (
                    self._bundles.passes(codes, cut) + np.int16(node)
                )
            return

        cut_lookup = np.full(
            (len(nodes), max(nodes.max(), splits[:, 1].max()) + 1), self.total
        )
        cut_lookup[splits[:, 0], splits[:, 1]] = splits[:, 2]
        cuts = cut_lookup.take(
            nodes + np.arange(0, cut_lookup.size, cut_lookup.shape[1])[:, None]
        )
        goes_right = self._bundles.passes(codes, cuts)
        if len(token_rows := block["token_rows"]):
            offsets = block["token_cuts"] - cuts[:, token_rows]
            ensembles, tokens = np.nonzero(
                (offsets >= 0) & (offsets <= self._higher_cuts[cuts[:, token_rows]])
            )
            goes_right[ensembles, token_rows[tokens]] = True
        nodes += nodes * (cuts != self.total) + goes_right

    def _offered(self, seed: np.uint64, node: int, fraction: float) -> np.ndarray:
        """Return a cached mask of the cuts in a node's sampled feature slots, always including `total`."""
        if (seed, node, fraction) not in self._offers:
            if len(self._offers) >= _MAX_CACHED_SAMPLES:
                self._offers.clear()
            slot_mask = (
                np.random.default_rng([seed, node]).permutation(self.width)
                < fraction * self.width
            )
            self._offers[seed, node, fraction] = np.append(
                slot_mask[self.cuts.slot], [True, False]
            )
        return self._offers[seed, node, fraction]


def merge_histograms(histograms: Sequence[np.ndarray]) -> np.ndarray:
    """Sum histograms by cell, returning the nonzero cells in sorted order."""
    rows = np.concatenate(histograms)
    rows = rows.take(np.argsort(rows[:, 0], kind="stable"), axis=0)
    run_ends = np.flatnonzero(np.diff(rows[:, 0], append=-1))
    hessian, gradient = (
        np.diff(rows[:, column].cumsum()[run_ends], prepend=0) for column in (1, 2)
    )
    return np.column_stack([rows[run_ends, 0], hessian, gradient]).compress(
        hessian | gradient, axis=0
    )


def subsample_rows(
    sample_keys: np.ndarray, seed: np.ndarray, fraction: float
) -> np.ndarray:
    """Return a mask of the rows sampled for a tree. Multiplying by its random odd `seed` rehashes the keys."""
    return sample_keys * seed < np.uint64(fraction * 2**64)


def _run_end_indices(is_run_start: np.ndarray) -> np.ndarray:
    """Return the last index of each run, given a mask of run starts."""
    return np.flatnonzero(np.append(is_run_start[1:], True))
