"""Forward-backward for a linear-chain conditional random field (Lafferty et al., 2001)."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from churnloom.llm.batches import lengths_to_offsets, concat_ranges
from churnloom.session import register_module_by_value

register_module_by_value(__name__)


class Posterior(NamedTuple):
    """Per-word label marginals and expected label transition counts."""

    marginals: np.ndarray
    transitions: np.ndarray


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> Posterior:
    """Run exact inference on a batch of sequences, given log-space scores.

    Sequence `i` is `emissions[offsets[i]:offsets[i + 1]]`. Rows are packed in time-major order,
    longest sequence first, so one matrix multiplication advances all active sequences.
    """
    lengths = np.diff(offsets)
    active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    seq_starts = offsets[np.argsort(-lengths, kind="stable")]
    seq_indices = concat_ranges(np.zeros_like(active), active)
    positions = np.repeat(np.arange(len(active)), active)
    packed_order = seq_starts[seq_indices] + positions
    steps = [slice(*bounds) for bounds in pairwise(lengths_to_offsets(active).tolist())]
    step_pairs = [
        (slice(prev.start, prev.start + curr.stop - curr.start), curr)
        for prev, curr in pairwise(steps)
    ]

    transition_potentials = np.exp(transitions - transitions.max())
    ones = np.ones((len(transitions), 1))
    potentials = np.exp(emissions - emissions.max(axis=1, keepdims=True), dtype=float)[
        packed_order
    ]
    forward = potentials.copy()
    scales = potentials @ ones
    forward /= scales
    for prev_active, curr in step_pairs:
        unscaled = forward[prev_active] @ transition_potentials * potentials[curr]
        scales[curr] = scale = unscaled @ ones
        forward[curr] = unscaled / scale

    potentials /= scales
    backward = np.ones_like(forward)
    pair_weights = np.zeros_like(transition_potentials)
    for prev_active, curr in reversed(step_pairs):
        weighted_backward = potentials[curr] * backward[curr]
        backward[prev_active] = weighted_backward @ transition_potentials.T
        pair_weights += forward[prev_active].T @ weighted_backward

    marginals = np.empty_like(forward)
    marginals[packed_order] = forward * backward
    return Posterior(marginals, pair_weights * transition_potentials)
