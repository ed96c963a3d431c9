"""Detect benchmark contamination in a corpus by fuzzy matching.

Edit distance is word-level and ignores case, punctuation and whitespace. Every item-sized window of every
text is a potential match. `cgk` hashes windows and items so that similar ones collide, and each collision
is verified by exact edit distance, so every reported match is within the threshold.

The benchmark is indexed in blocks of bounded size, each of which is broadcast and matched against all texts.
The corpus is never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, octet_length, sort_array

from churnloom.config import DEFAULT_SEED
from churnloom.llm.batches import lengths_to_offsets, concat_ranges, with_text_columns
from churnloom.llm.cgk import Sketcher
from churnloom.llm.edit_distance import find_closest_passage
from churnloom.llm.frames import text_or_empty
from churnloom.llm.words import (
    HashFilter,
    WordBatch,
    ngram_hashes,
    mix64,
    classify_alphanumeric,
)
from churnloom.operators.ordering import with_running_totals
from churnloom.session import register_module_by_value, share
from churnloom.sources.scratch import stage, stage_as_table

register_module_by_value(__name__)

# Longer items are indexed in equal chunks, at least one of which has no more than the average number of edits.
MAX_WINDOW = 64

_MATCHES = "array<struct<item_id: bigint, start: int, end: int, edits: int>>"
_NGRAM_SIZES = (2, 3)
_BATCH_BYTES = 1 << 19
_CELLS_PER_SKETCH = 1 << 19

# Padding for windows that start before a batch's first text. Zero padding would terminate their walks.
_PREFIX_PADDING = mix64(np.arange(1, MAX_WINDOW // 2, dtype=np.uint64))


@dataclass(frozen=True)
class ContaminationSetting:
    """Search settings. A passage matches if its edit distance is at most `edit_percent` of the item's word count.

    Items shorter than `min_item_words` are skipped because they occur by chance. Exact matches are always
    found, and matches at the edit limit (scattered or contiguous) are found with probability `recall`. Each
    benchmark block holds at most `block_bytes` of text, plus its last item.
    """

    edit_percent: int = 20
    min_item_words: int = 5
    recall: float = 0.95
    block_bytes: int = 2 << 20
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if not (0 <= self.edit_percent <= 30 and 0 < self.recall < 1):
            raise ValueError(
                "Up to 30 percent of edits can be searched for, at a recall between 0 and 1"
            )
        if min(self.min_item_words, self.block_bytes) < 1:
            raise ValueError("The least item size and the block size must be positive")


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    setting: ContaminationSetting = ContaminationSetting(),
) -> DataFrame:
    """Add `matches` and `contaminated` columns, replacing any existing columns with those names.

    Each match has an `item_id`, `start` and `end` offsets in code points, and an `edits` count. Among nearby
    matches of one item, only the best is reported. Texts and items of any length are searched in full; null
    and empty ones match nothing. Duplicate documents are preserved, benchmark items are deduplicated, and
    `item_id` may be null. With an empty benchmark, no document is flagged.
    """
    spark = documents.sparkSession
    items = benchmark.select(
        col("item_id").cast("bigint"), text_or_empty().alias("text")
    ).distinct()
    items = items.withColumn("bytes", octet_length("text") + 1)
    items_with_totals = with_running_totals(items, ["item_id", "text"], ["bytes"])
    block_col = expr(f"(running_bytes - bytes) DIV {setting.block_bytes}").alias(
        "block"
    )
    blocks = stage_as_table(items_with_totals.select("item_id", "text", block_col))

    df = documents.withColumn("matches", array().cast(_MATCHES))
    for iteration, (block_id,) in enumerate(
        sorted(blocks.select("block").distinct().collect())
    ):
        index = BenchmarkIndex(
            blocks.filter(col("block") == block_id).toArrow(), setting
        )
        # Staging between blocks keeps executors from holding more than one index at a time.
        df = _append_matches(stage(df) if iteration else df, share(spark, index))
    return df.withColumns(
        {"matches": sort_array("matches"), "contaminated": F.size("matches") > 0}
    )


class BenchmarkIndex:
    """LSH index over one block of benchmark items, mapping each key to an item and chunk offset."""

    def __init__(self, items: pa.Table, setting: ContaminationSetting) -> None:
        words = WordBatch(items["text"].combine_chunks(), classify_alphanumeric)
        self._item_ids = items["item_id"].to_pylist()
        self._symbols = words.hashes
        self._bounds = words.bounds
        self._max_edits = words.counts * setting.edit_percent // 100
        self._known_grams = {
            size: HashFilter(ngram_hashes(words.hashes, size)) for size in _NGRAM_SIZES
        }

        chunk_counts = -(-words.counts // MAX_WINDOW) * (
            words.counts >= setting.min_item_words
        )
        self._piece_items = item_idx = np.repeat(
            np.arange(len(chunk_counts)), chunk_counts
        )
        chunk_sizes = words.counts[item_idx] // chunk_counts[item_idx]
        self._piece_offsets = (
            concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * chunk_sizes
        )
        chunk_edits = self._max_edits[item_idx] // chunk_counts[item_idx]
        windows = _window_sizes(chunk_sizes)

        self._searches = []
        keys = [np.empty(0, np.uint64)]
        key_chunks = [np.empty(0, np.int32)]
        for window in np.unique(windows).tolist():
            chunk_indices = np.flatnonzero(windows == window)
            edits = int(chunk_edits[chunk_indices].max())
            sketcher = Sketcher.for_recall(window, edits, setting.recall, setting.seed)
            self._searches.append((sketcher, edits))
            for batch in _split_into_batches(chunk_indices, sketcher):
                starts = words.bounds[item_idx[batch]] + self._piece_offsets[batch]
                keys.append(sketcher.keys(words.hashes, starts).ravel())
                key_chunks.append(np.tile(batch.astype(np.int32), sketcher.key_count))
        order = np.argsort(keys := np.concatenate(keys))
        self._keys = keys[order]
        self._key_pieces = np.concatenate(key_chunks)[order]
        self._known_keys = HashFilter(keys)

    def matches(self, texts: pa.Array) -> list[list[tuple[int | None, int, int, int]]]:
        """Return each text's matches as (item id, start, end, edits) tuples."""
        words = WordBatch(texts, classify_alphanumeric)
        results = [[] for _ in range(len(texts))]
        for (text_idx, item_idx), candidate_starts in self._candidates(words).items():
            pattern = self._symbols[
                self._bounds[item_idx] : self._bounds[item_idx + 1]
            ].tolist()
            max_edits = int(self._max_edits[item_idx])
            offset = words.text_bounds[text_idx]
            for lo, hi in _merge_candidate_regions(
                sorted(candidate_starts), len(pattern), max_edits
            ):
                lo = max(lo, words.bounds[text_idx])
                hi = min(hi, words.bounds[text_idx + 1])
                if passage := find_closest_passage(
                    pattern, words.hashes[lo:hi].tolist(), max_edits
                ):
                    start = words.starts[lo + passage.start]
                    end = words.ends[lo + passage.end - 1]
                    results[text_idx].append(
                        (
                            self._item_ids[item_idx],
                            start - offset,
                            end - offset,
                            passage.edits,
                        )
                    )
        return results

    def _candidates(self, words: WordBatch) -> dict[tuple[int, int], set[int]]:
        """Return candidate start positions, in words, for each (text, item) pair that shares an LSH key.

        If an item's leading words were deleted, its start can precede the text. Windows may therefore extend
        past either end of a text, and are assigned to the text containing their middle word.
        """
        if not len(words.hashes):
            return {}
        symbols = np.concatenate([_PREFIX_PADDING, words.hashes])
        hit_prefix_sums = {
            size: lengths_to_offsets(ngram_filter.may_hold(ngram_hashes(symbols, size)))
            for size, ngram_filter in self._known_grams.items()
        }
        candidates = defaultdict(set)
        for sketcher, edits in self._searches:
            for starts in _split_into_batches(
                _find_candidate_starts(hit_prefix_sums, sketcher.window, edits),
                sketcher,
            ):
                keys = sketcher.keys(symbols, starts)
                filter_hits = np.nonzero(self._known_keys.may_hold(keys))
                lo, hi = (
                    np.searchsorted(self._keys, keys[filter_hits], side)
                    for side in ("left", "right")
                )
                pairs = np.repeat(starts[filter_hits[1]], hi - lo) * len(
                    self._piece_items
                )
                pairs += self._key_pieces[concat_ranges(lo, hi - lo)]
                start, chunk_indices = np.divmod(
                    np.unique(pairs), len(self._piece_items)
                )
                start -= len(_PREFIX_PADDING)
                text_indices = words.owners.take(
                    start + sketcher.window // 2, mode="clip"
                )
                columns = (
                    text_indices,
                    self._piece_items[chunk_indices],
                    start - self._piece_offsets[chunk_indices],
                )
                for text_idx, item_idx, candidate_start in np.column_stack(
                    columns
                ).tolist():
                    candidates[text_idx, item_idx].add(candidate_start)
        return candidates


def _append_matches(
    df: DataFrame, get_index: Callable[[], BenchmarkIndex]
) -> DataFrame:
    def match_batch(texts: pa.Array, existing_matches: pa.Array) -> dict[str, list]:
        existing_tuples = (
            [tuple(match.values()) for match in matches]
            for matches in existing_matches.to_pylist()
        )
        return {
            "matches": [
                old + new
                for old, new in zip(existing_tuples, get_index().matches(texts))
            ]
        }

    return with_text_columns(
        df, match_batch, f"matches {_MATCHES}", "matches", batch_bytes=_BATCH_BYTES
    )


def _window_sizes(chunk_sizes: np.ndarray) -> np.ndarray:
    """Round down to three significant bits, so that a few window sizes cover at least 80% of every chunk."""
    dropped_bits = np.maximum(np.frexp(chunk_sizes)[1] - 3, 0)
    return chunk_sizes >> dropped_bits << dropped_bits


def _find_candidate_starts(
    hit_prefix_sums: dict[int, np.ndarray], window: int, edits: int
) -> np.ndarray:
    """Return window starts that pass the n-gram count filter, given prefix sums of benchmark n-gram hits.

    An edit changes at most `size` of a chunk's n-grams, so a window that starts a match contains all the
    remaining ones within its next `window + edits` words. The filter therefore has no false negatives.
    """
    is_candidate = True
    for size, prefix_sum in hit_prefix_sums.items():
        span = max(window + edits - size + 1, 0)
        hit_counts = (
            np.concatenate([prefix_sum[span:], np.full(span, prefix_sum[-1])])[
                : len(prefix_sum)
            ]
            - prefix_sum
        )
        is_candidate &= hit_counts[:-1] >= window - size + 1 - size * edits
    return np.flatnonzero(is_candidate)


def _split_into_batches(values: np.ndarray, sketcher: Sketcher) -> Iterator[np.ndarray]:
    batch_size = max(1, _CELLS_PER_SKETCH // sketcher.coins.size)
    return (
        values[start : start + batch_size]
        for start in range(0, len(values), batch_size)
    )


def _merge_candidate_regions(
    candidate_starts: list[int], pattern_length: int, max_edits: int
) -> list[list[int]]:
    """Return the word ranges to search around the candidate starts, merging any that overlap.

    Ranges are padded because edits can shift a match, and a partially aligned window can still collide.
    """
    regions = []
    margin = max_edits + min(pattern_length, MAX_WINDOW)
    for candidate_start in candidate_starts:
        start = candidate_start - margin
        stop = candidate_start + pattern_length + margin
        if regions and start <= regions[-1][1]:
            regions[-1][1] = stop
        else:
            regions.append([start, stop])
    return regions
