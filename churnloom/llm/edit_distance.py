"""Fuzzy substring matching using exact edit distance."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Sequence
from typing import NamedTuple

from churnloom.session import register_module_by_value

register_module_by_value(__name__)


class Passage(NamedTuple):
    """A matched span `[start, end)` and its Levenshtein distance from the pattern, `edits`."""

    start: int
    end: int
    edits: int


def find_closest_passage(
    pattern: Sequence[Hashable], text: Sequence[Hashable], max_edits: int
) -> Passage | None:
    """Return the closest passage within `max_edits`, or None. Break ties by earliest end, then shortest length."""
    distances_by_end = _compute_myers_distances(pattern, text, starts_anywhere=True)
    edits = min(distances_by_end)
    if edits > max_edits:
        return None
    end = distances_by_end.index(edits)
    distances_by_length = _compute_myers_distances(
        pattern[::-1], text[:end][::-1], starts_anywhere=False
    )
    return Passage(end - distances_by_length.index(edits), end, edits)


def _compute_myers_distances(
    pattern: Sequence[Hashable], text: Sequence[Hashable], starts_anywhere: bool
) -> list[int]:
    """Compute the last row of the edit distance matrix using the bit-vector algorithm of Myers (1999)."""
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distances = [len(pattern)]
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) & full_mask
        horiz_neg = vert_pos & diag_zero
        distances.append(
            distances[-1] + (horiz_pos >> last_bit) - (horiz_neg >> last_bit)
        )
        horiz_pos = horiz_pos << 1 | (not starts_anywhere)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
    return distances
