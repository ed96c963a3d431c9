"""Locality-sensitive hashing for edit distance (Chakraborty, Goldenberg and Koucký, 2016).

The CGK embedding is a random walk over a window of symbols. Each step emits the current symbol, and a random
bit derived from the step and symbol decides whether to advance. Walks over similar windows diverge at an edit
and tend to realign, so a small edit distance gives a small Hamming distance between embeddings. Each LSH key
samples a few emitted symbols, and windows that share any key are candidates (Zhang and Zhang, 2017).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from churnloom.llm.words import mix64
from churnloom.session import register_module_by_value

register_module_by_value(__name__)

KEYS_PER_WALK = 4
SYMBOLS_PER_KEY = 3

# Below this window size, half a walk has too few distinct symbols to distinguish items.
_LEAST_HALVED_WINDOW = 14

_TRIALS = 2000
_WALKS_PER_TRIAL = 8
_MAX_WALKS = 2048


@dataclass(frozen=True)
class Sketcher:
    """LSH key generator for one window size, defined by its random walks and the steps each key samples."""

    window: int
    coins: np.ndarray
    samples: np.ndarray

    @classmethod
    def for_recall(cls, window: int, edits: int, recall: float, seed: int) -> Sketcher:
        """Build a sketcher with enough walks to reach `recall` for windows at edit distance `edits`.

        The theoretical bounds are too loose, so the walk count is calibrated by simulation, on both scattered
        edits and a contiguous deletion, after which walks take longest to realign. Exact matches are
        always found, and windows with fewer edits are found with probability above `recall`.
        """
        rng = np.random.default_rng([seed, window])
        num_steps = SYMBOLS_PER_KEY * -(-2 * window // SYMBOLS_PER_KEY)
        coins = rng.integers(
            2**64, size=(_MAX_WALKS, num_steps), dtype=np.uint64
        ) | np.uint64(1)
        # Sample one step per segment of the walk so that a key rarely repeats a word.
        segment_size = num_steps // SYMBOLS_PER_KEY
        samples = rng.integers(
            segment_size, size=(_MAX_WALKS, KEYS_PER_WALK, SYMBOLS_PER_KEY)
        )
        samples += segment_size * np.arange(SYMBOLS_PER_KEY)
        if window >= _LEAST_HALVED_WINDOW:
            # Give each half of the walk its own key, which tolerates a run of edits in the other half.
            samples[:, :2] = (samples[:, :2] + [[0], [num_steps]]) // 2

        originals = rng.integers(2**64, size=(2, _TRIALS, window), dtype=np.uint64)
        edited = np.stack(
            [
                _apply_random_edits(originals[0], edits, rng),
                _delete_run(originals[1], edits, rng),
            ]
        )
        missed = np.arange(0, originals.size, window)
        # Leave a safety margin of two standard errors.
        allowed_misses = _TRIALS * (1 - recall) - 2 * np.sqrt(
            _TRIALS * recall * (1 - recall)
        )
        for num_walks in range(_WALKS_PER_TRIAL, _MAX_WALKS + 1, _WALKS_PER_TRIAL):
            sketcher = cls(
                window,
                *(
                    values[num_walks - _WALKS_PER_TRIAL : num_walks]
                    for values in (coins, samples)
                ),
            )
            collisions = sketcher.keys(originals.ravel(), missed) == sketcher.keys(
                edited.ravel(), missed
            )
            missed = missed[~collisions.any(axis=0)]
            if np.bincount(missed // originals[0].size).max(initial=0) <= max(
                allowed_misses, 0
            ):
                return cls(window, coins[:num_walks].copy(), samples[:num_walks].copy())
        raise ValueError(
            f"A recall of {recall} is out of reach for {edits} edits in {window} words"
        )

    @property
    def key_count(self) -> int:
        """The number of keys per window."""
        return len(self.coins) * KEYS_PER_WALK

    def keys(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute one column of LSH keys per window start. Windows are zero-padded past their end."""
        width = self.window + 1
        walk_ids = np.arange(len(self.coins))[:, None]
        windows = symbols.take(starts[:, None] + np.arange(width), mode="clip")
        # A zero sentinel always hashes to bit 0, so a walk stops advancing at the end of the window.
        windows[:, -1] = 0

        positions = np.tile(np.arange(len(starts)) * width, (len(walk_ids), 1))
        embeddings = np.empty((self.coins.shape[1], *positions.shape), np.uint64)
        for step, coins in enumerate(self.coins.T):
            windows.take(positions, out=embeddings[step], mode="clip")
            positions += (embeddings[step] * coins[:, None] >> np.uint64(63)).view(
                np.int64
            )

        keys = (
            np.arange(self.key_count, dtype=np.uint64) + (self.window << 32)
        ).reshape(len(walk_ids), -1, 1)
        for sampled_steps in np.moveaxis(self.samples, 2, 0):
            keys = mix64(keys) + embeddings[sampled_steps, walk_ids]
        return keys.reshape(self.key_count, len(starts))


def _apply_random_edits(
    windows: np.ndarray, edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply random insertions, deletions and substitutions to each row, padding or truncating to its width."""
    num_rows, width = windows.shape
    random_symbols = rng.integers(2**64, size=(num_rows, 2 * width), dtype=np.uint64)
    is_edited = rng.random(windows.shape).argsort(axis=1) < edits
    edit_types = rng.integers(3, size=windows.shape)
    inserts, deletes, substitutes = (
        is_edited & (edit_types == edit_type) for edit_type in range(3)
    )

    # Reserve an insertion slot before each symbol. The padding after the window is also random.
    slots = np.stack(
        [
            random_symbols[:, :width],
            np.where(substitutes, random_symbols[:, :width], windows),
        ],
        axis=2,
    )
    is_present = np.stack([inserts, ~deletes], axis=2).reshape(num_rows, -1)
    order = np.argsort(
        np.hstack([~is_present, np.zeros(windows.shape, bool)]), axis=1, kind="stable"
    )
    symbols = np.hstack([slots.reshape(num_rows, -1), random_symbols[:, width:]])
    return np.take_along_axis(symbols, order[:, :width], axis=1)


def _delete_run(
    windows: np.ndarray, edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Delete `edits` consecutive symbols from each row and pad it back to its width.

    A search tries every window of a text, so return the one that keeps the longer remaining segment aligned.
    """
    num_rows, width = windows.shape
    left_padding, right_padding = rng.integers(
        2**64, size=(2, num_rows, edits), dtype=np.uint64
    )
    run_start = rng.integers(width - edits + 1, size=(num_rows, 1))
    positions = np.arange(width) - edits * (2 * run_start < width - edits)
    positions += edits * (positions >= run_start)
    return np.take_along_axis(
        np.hstack([left_padding, windows, right_padding]), edits + positions, axis=1
    )
