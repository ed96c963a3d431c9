"""Feature bundling: bit-pack several features so that one scatter-add accumulates a row's gradient for all.

A feature's bin code is 0 if the value exceeds none of its cut points, and otherwise the 1-based index of
the highest one it exceeds. Each code occupies its own bit field in a bundle, so packing is lossless.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

from churnloom.session import register_module_by_value

register_module_by_value(__name__)

# More bits mean fewer bundles, but slower histogram unbundling. A wider feature gets its own bundle.
BUNDLE_BITS = 10

# Aggregating one row by bundle saves about as much time as it takes to unbundle this many cells.
_CELLS_PER_ROW = 64

# Aggregation batch size, chosen to keep the working arrays in the CPU cache.
_ROWS_PER_SUM = 1024

# The mask, minimum code and code span of an always-false predicate.
_NEVER = ((0,), (1,), (0,))


class FeatureBundles:
    """Bit layout for features with the given `cut_counts`. Cuts are indexed consecutively across features.

    Bin codes are indexed the same way, and those indices are the histogram cells. A row binned at any of
    the `higher_cuts` cuts that follow a given cut also exceeds that cut.
    """

    def __init__(self, cut_counts: np.ndarray, higher_cuts: np.ndarray) -> None:
        bits = np.array([count.bit_length() for count in cut_counts.tolist()])
        self._bundle = np.zeros_like(bits)
        shifts = np.zeros_like(bits)
        used_bits = [0]
        for feature in np.argsort(-bits, kind="stable")[: np.count_nonzero(bits)]:
            if used_bits[-1]:
                used_bits.append(0)
            bundle = next(
                i
                for i, used in enumerate(used_bits)
                if not used or used + bits[feature] <= BUNDLE_BITS
            )
            self._bundle[feature], shifts[feature] = bundle, used_bits[bundle]
            used_bits[bundle] += int(bits[feature])

        self._counts = cut_counts
        self._dtype = np.min_scalar_type(2 ** max(used_bits) - 1)
        self._shift, self._mask = shifts.astype(self._dtype), (
            2**bits - 1 << shifts
        ).astype(self._dtype)
        self._sizes = np.bincount(self._bundle, cut_counts << shifts).astype(int) + 1
        self._first_cut = np.cumsum(cut_counts) - cut_counts
        self._first_cell = self._first_cut + np.arange(len(cut_counts))
        self.cuts = int(cut_counts.sum())
        self.cells = int(cut_counts.sum()) + len(cut_counts)

        features = np.repeat(np.arange(len(cut_counts)), cut_counts)
        min_codes = np.arange(self.cuts) - self._first_cut[features] + 1
        spans = higher_cuts[: self.cuts]
        predicates = np.array(
            [
                self._mask[features],
                min_codes << shifts[features],
                spans << shifts[features],
            ]
        )
        self._tests = np.append(self._bundle[features], 0), *np.hstack(
            [predicates, _NEVER]
        ).astype(self._dtype)

    def cuts_of_cells(self, no_cut: int) -> np.ndarray:
        """Return each cell's cut index, or `no_cut` for cells with bin code 0."""
        return np.insert(np.arange(self.cuts), self._first_cut, no_cut)

    def pack(
        self, num_rows: int, rows: np.ndarray, features: np.ndarray, cuts: np.ndarray
    ) -> np.ndarray:
        """Pack the highest cut each row exceeds per feature into an array of shape (bundles, rows)."""
        codes = np.zeros((len(self._sizes), num_rows), self._dtype)
        shifted = (cuts - self._first_cut[features] + 1).astype(
            self._dtype
        ) << self._shift[features]
        np.add.at(codes.ravel(), self._bundle[features] * num_rows + rows, shifted)
        return codes

    def passes(self, codes: np.ndarray, cuts: int | np.ndarray) -> np.ndarray:
        """Return a mask of rows that exceed a shared or per-row cut. Cuts beyond these features give False."""
        bundle, mask, min_code, span = (
            array.take(cuts, mode="clip") for array in self._tests
        )
        num_rows = codes.shape[1]
        bundle_codes = (
            codes.take(bundle * num_rows + np.arange(num_rows))
            if bundle.ndim
            else codes[bundle]
        )
        # Codes are unsigned, so a code below the minimum wraps around and fails the range check.
        return (bundle_codes & mask) - min_code <= span

    def sums(
        self, codes: np.ndarray, nodes: np.ndarray, values: np.ndarray, num_nodes: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Add each row's value to its cell for every feature, and return (nodes, cells, sums)."""
        if num_nodes * self._sizes[self._bundle].sum() > _CELLS_PER_ROW * len(values):
            bin_codes = (codes[self._bundle] & self._mask[:, None]) >> self._shift[
                :, None
            ]
            cells = (
                bin_codes
                + self._first_cell.astype(np.min_scalar_type(self.cells))[:, None]
            )
            return sum_by_cell(nodes, cells, values, (num_nodes, self.cells))

        hist = np.zeros((num_nodes, self._sizes.sum()), np.int64)
        node_offsets = nodes * np.intp(hist.shape[1])
        indices = np.empty(len(values), np.intp)
        for bin_codes, bundle_offset in zip(
            codes, np.cumsum(self._sizes) - self._sizes
        ):
            indices[:] = bin_codes
            if num_nodes > 1:
                indices += node_offsets
            np.add.at(hist.ravel()[bundle_offset:], indices, values)
        by_cell, starts = self._division
        return _nonzero_cells(
            np.add.reduceat(hist.take(by_cell, axis=1), starts, axis=1).ravel(),
            self.cells,
        )

    @cached_property
    def _division(self) -> tuple[np.ndarray, np.ndarray]:
        """The unbundling lookup: bundle histogram indices grouped by cell, and each group's start offset."""
        bundle_offsets = np.cumsum(self._sizes) - self._sizes
        indices = []
        cells = []
        for feature, bundle in enumerate(self._bundle):
            codes = (
                np.arange(self._sizes[bundle]) & self._mask[feature]
            ) >> self._shift[feature]
            valid_indices = np.flatnonzero(codes <= self._counts[feature])
            indices.append(bundle_offsets[bundle] + valid_indices)
            cells.append(self._first_cell[feature] + codes[valid_indices])
        indices = np.concatenate(indices)
        cells = np.concatenate(cells)
        order = np.argsort(cells, kind="stable")
        return indices[order], np.searchsorted(cells[order], np.arange(self.cells))


def sum_by_cell(
    nodes: np.ndarray, cells: np.ndarray, values: np.ndarray, shape: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Add each row's value to every cell in its column of `cells`, and return (nodes, cells, sums).

    Uses a dense array if `shape` is small enough, and sort-based aggregation otherwise.
    """
    node_offsets = nodes * np.intp(shape[1])
    dense_size = shape[0] * shape[1]
    if dense_size > 16 * cells.size:
        keys, indices = np.unique((node_offsets + cells).ravel(), return_inverse=True)
        sums = np.zeros(len(keys), np.int64)
        np.add.at(sums, indices, np.tile(values, len(cells)))
        return _nonzero_cells(sums, shape[1], keys)

    sums = np.zeros(dense_size, np.int64)
    for start in range(0, len(values), _ROWS_PER_SUM):
        batch = slice(start, start + _ROWS_PER_SUM)
        indices = cells[:, batch].astype(np.intp)
        indices += node_offsets[batch]
        np.add.at(
            sums,
            indices.ravel(),
            values[None, batch].repeat(len(cells), axis=0).ravel(),
        )
    return _nonzero_cells(sums, shape[1])


def _nonzero_cells(
    sums: np.ndarray, num_cells: int, keys: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    nonzero = np.flatnonzero(sums != 0)
    flat_indices = nonzero if keys is None else keys.take(nonzero)
    nodes = flat_indices // num_cells
    return nodes, flat_indices - nodes * num_cells, sums.take(nonzero)
