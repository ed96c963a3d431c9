"""Compare histograms and splits on bundled features with an unbundled, per-feature reference."""

import numpy as np
import pytest

from churnloom.encoding.vectors import SparseVectorBatch
from churnloom.models.histograms import (
    GRADIENT_UNITS,
    TREE_HEAP_SIZE,
    CandidateSplits,
    HistogramBuilder,
    EnsembleParams,
    EnsembleUpdate,
    merge_histograms,
)
from churnloom.models.matrix import BLOCK_ROWS

NUMBERS, THRESHOLDS = 2, np.arange(20.0)
CATEGORY_CARDINALITIES = (1, 2, 3, 3, 4, 5, 7, 40, 1500)
SLOT_END_OFFSETS = np.cumsum([1] * NUMBERS + list(CATEGORY_CARDINALITIES))
TOKEN_SLOTS = range(SLOT_END_OFFSETS[-1], SLOT_END_OFFSETS[-1] + 3)
CUTS = CandidateSplits(
    np.r_[
        np.arange(NUMBERS).repeat(len(THRESHOLDS)),
        NUMBERS : SLOT_END_OFFSETS[-1],
        np.repeat(TOKEN_SLOTS, 2),
    ],
    np.r_[
        np.tile(THRESHOLDS, NUMBERS),
        np.zeros(sum(CATEGORY_CARDINALITIES)),
        np.tile([0, 1], len(TOKEN_SLOTS)),
    ],
)
HISTOGRAMMER = HistogramBuilder(CUTS, TOKEN_SLOTS.stop, SLOT_END_OFFSETS)
RULES = EnsembleParams(
    *np.array([[1], [1], [1], [1e-3], [0], [0]]), np.ones(1, np.uint64)
)


def generate_random_vectors(size):
    rng = np.random.default_rng(size)
    category_slots = rng.integers(
        SLOT_END_OFFSETS[NUMBERS - 1 : -1],
        SLOT_END_OFFSETS[NUMBERS:],
        (size, len(CATEGORY_CARDINALITIES)),
    )
    slots = np.hstack([category_slots, np.tile(TOKEN_SLOTS, (size, 1))])
    present = rng.random(slots.shape) < 0.8
    counts = np.where(slots < TOKEN_SLOTS.start, 1.0, rng.integers(1, 3, slots.shape))
    numeric_values = rng.integers(-1, 22, (size, NUMBERS)).astype(float)
    return SparseVectorBatch(
        numeric_values, np.nonzero(present)[0], slots[present], counts[present]
    )


def make_binned_block(vectors, labels, base_margin=0.0):
    return HISTOGRAMMER.bin_rows(
        vectors, labels, np.arange(vectors.size), np.array([base_margin])
    )


def compute_cut_mask(vectors):
    return vectors.columns(np.arange(TOKEN_SLOTS.stop))[:, CUTS.slot] > CUTS.threshold


@pytest.mark.parametrize(("size", "nodes"), [(5, 4), (200, 4), (3000, 1), (3000, 4)])
def test_rows_accumulate_at_highest_exceeded_threshold_per_slot(size, nodes):
    vectors = generate_random_vectors(size)
    labels = np.arange(size) % 3 == 0
    block = make_binned_block(vectors, labels)
    target_nodes = list(range(nodes, 2 * nodes))
    block["nodes"][0] = nodes + np.arange(size) % (nodes + 1)

    bin_mask = compute_cut_mask(vectors)
    bin_mask[:, :-1] &= ~(bin_mask[:, 1:] & (np.diff(CUTS.slot) == 0))
    row_indices, split_indices = np.nonzero(
        np.column_stack([bin_mask, np.ones(size, bool)])
    )
    node_ids = block["nodes"][0, row_indices].astype(int)
    gradients = np.where(labels[row_indices], -1, 1) * GRADIENT_UNITS // 2
    expected = np.column_stack(
        [
            node_ids * (HISTOGRAMMER.total + 1) + split_indices,
            abs(gradients) // 2,
            gradients,
        ]
    )
    actual = merge_histograms(list(HISTOGRAMMER.measure(block, RULES, [target_nodes])))
    assert np.array_equal(actual, merge_histograms([expected[node_ids < 2 * nodes]]))


@pytest.mark.parametrize("size", [50, 4000])
@pytest.mark.parametrize(
    "cuts",
    [
        (7, 39),
        (40, 47),
        (70, 900),
        (0, HISTOGRAMMER.total - 2),
        (9, HISTOGRAMMER.total - 3),
    ],
)
def test_rows_above_split_threshold_move_to_right_child(size, cuts):
    vectors = generate_random_vectors(size)
    first_node = TREE_HEAP_SIZE // 4
    block = make_binned_block(vectors, np.zeros(size))
    block["nodes"][0] = node_ids = first_node + np.arange(size) % 3
    splits = np.array(
        [(0, first_node + offset, split_idx) for offset, split_idx in enumerate(cuts)]
    )
    updated = HISTOGRAMMER.advance(
        block,
        [EnsembleUpdate(np.array([0]), splits, np.empty((0, 2), int), np.empty(0))],
    )

    goes_right = compute_cut_mask(vectors)[
        np.arange(size), np.take(cuts, node_ids - first_node, mode="clip")
    ]
    assert np.array_equal(
        updated["nodes"][0],
        np.where(node_ids < first_node + 2, 2 * node_ids + goes_right, node_ids),
    )
    assert np.array_equal(block["nodes"][0], node_ids)


@pytest.mark.parametrize(
    ("label", "margin", "sums"),
    [(0, 50, (0, 1)), (1, -50, (0, -1)), (1, 0, (0.25, -0.5))],
)
def test_full_block_sums_do_not_overflow(label, margin, sums):
    block = make_binned_block(
        generate_random_vectors(BLOCK_ROWS), np.full(BLOCK_ROWS, label), float(margin)
    )
    total = merge_histograms(list(HISTOGRAMMER.measure(block, RULES, [[1]])))[-1]
    assert total[1:].tolist() == [value * GRADIENT_UNITS * BLOCK_ROWS for value in sums]


def test_binary_features_use_less_than_one_byte_per_value():
    num_features, size = 100, 1000
    builder = HistogramBuilder(
        CandidateSplits(np.arange(num_features), np.zeros(num_features)),
        num_features,
        range(1, num_features + 1),
    )
    vectors = SparseVectorBatch(
        np.ones((size, num_features)), np.empty(0, int), np.empty(0, int), np.empty(0)
    )
    block = builder.bin_rows(vectors, np.zeros(size), np.arange(size), np.zeros(1))
    assert sum(array.nbytes for array in block.values()) < num_features * size
