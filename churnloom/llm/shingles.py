"""Build word shingle sets and compute exact intersection sizes between two bounded groups of sets.

Each shingle is stored as a 64-bit hash, and each set as a sorted array of hashes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from churnloom.llm.batches import lengths_to_offsets, concat_ranges, with_text_columns
from churnloom.llm.words import WordBatch, classify_non_whitespace, ngram_hashes, mix64
from churnloom.session import register_module_by_value

register_module_by_value(__name__)

# Shingles in more sets than this are counted by matrix multiplication, the rest via an inverted index.
_SHORT_POSTING_LIST_LENGTH = 8
_DENSE_COLUMNS = 1024
_POSTING_LIST_LOOKUPS = 1 << 17


def with_shingles(
    documents: DataFrame, shingle_size: int, sample_fraction: float = 1.0
) -> DataFrame:
    """Add each text's `n_shingles`, a 128-bit `fingerprint` of its shingle set, and its `shingles`.

    If `sample_fraction` is below 1, `shingles` keeps only the hashes in that fraction of the hash range.
    """
    max_hash = min(int(sample_fraction * 2**64), 2**64 - 1) - 2**63

    def compute_shingle_columns(texts: pa.Array) -> dict[str, object]:
        sets = build_shingle_sets(texts, shingle_size)
        sampled = [shingles[shingles <= max_hash] for shingles in sets]
        return {
            "n_shingles": [len(shingles) for shingles in sets],
            "fingerprint": [
                hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets
            ],
            "shingles": pa.ListArray.from_arrays(
                lengths_to_offsets([*map(len, sampled)]), np.concatenate(sampled)
            ),
        }

    schema = "n_shingles bigint, fingerprint binary, shingles array<bigint>"
    return with_text_columns(documents, compute_shingle_columns, schema)


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct word n-gram hashes, lowercasing ASCII letters only.

    A non-blank text with fewer than `shingle_size` words produces a single shingle.
    """
    words = WordBatch(
        texts,
        classify_non_whitespace,
        lambda char: char.lower() if char.isascii() else char,
    )
    # Zero-pad between texts so that a short text's shingle cannot include words from the next text.
    padded_hashes = np.zeros(len(words.starts) + shingle_size * len(texts), np.uint64)
    padded_hashes[np.arange(len(words.starts)) + shingle_size * words.owners] = (
        words.hashes
    )
    shingles = mix64(ngram_hashes(padded_hashes, shingle_size)).view(np.int64)

    starts = words.bounds[:-1] + shingle_size * np.arange(len(texts))
    counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    sorted_shingles = (
        np.sort(shingles[start:end]) for start, end in zip(starts, starts + counts)
    )
    return [
        np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
        for hashes in sorted_shingles
    ]


def intersection_sizes(
    sets: pa.ListArray, left_indices: np.ndarray, right_indices: np.ndarray
) -> np.ndarray:
    """Return the matrix of intersection sizes between the sets at `left_indices` and `right_indices`."""
    left = sets.take(left_indices)
    right = sets.take(right_indices)
    shingle_ids, unique_shingles = pd.factorize(
        np.concatenate([left.values, right.values])
    )
    left_shingles, right_shingles = np.split(shingle_ids, [len(left.values)])
    left_set_ids, right_set_ids = (
        side.value_parent_indices().to_numpy() for side in (left, right)
    )
    posting_lengths = np.bincount(right_shingles, minlength=len(unique_shingles))
    overlaps = np.zeros(len(left_indices) * len(right_indices), np.int64)

    postings = right_set_ids[np.argsort(right_shingles)]
    posting_offsets = lengths_to_offsets(posting_lengths)
    rare_indices = np.flatnonzero(
        posting_lengths[left_shingles] <= _SHORT_POSTING_LIST_LENGTH
    )
    for chunk in np.split(
        rare_indices,
        range(_POSTING_LIST_LOOKUPS, len(rare_indices), _POSTING_LIST_LOOKUPS),
    ):
        lengths = posting_lengths[left_shingles[chunk]]
        matched_set_ids = postings[
            concat_ranges(posting_offsets[left_shingles[chunk]], lengths)
        ]
        flat_indices = (
            np.repeat(left_set_ids[chunk] * len(right_indices), lengths)
            + matched_set_ids
        )
        overlaps += np.bincount(flat_indices, minlength=len(overlaps))

    is_common = posting_lengths > _SHORT_POSTING_LIST_LENGTH
    shingle_to_col = np.where(is_common, np.cumsum(is_common) - 1, -1)

    def build_indicator_matrix(
        n_sets: int, set_ids: np.ndarray, shingles: np.ndarray, start_col: int
    ) -> np.ndarray:
        col_indices = shingle_to_col[shingles] - start_col
        in_block = (col_indices >= 0) & (col_indices < _DENSE_COLUMNS)
        matrix = np.zeros(
            (n_sets, min(_DENSE_COLUMNS, is_common.sum() - start_col)), np.float32
        )
        matrix[set_ids[in_block], col_indices[in_block]] = 1
        return matrix

    for start_col in range(0, is_common.sum(), _DENSE_COLUMNS):
        right_matrix = build_indicator_matrix(
            len(right_indices), right_set_ids, right_shingles, start_col
        ).T
        overlaps += (
            (
                build_indicator_matrix(
                    len(left_indices), left_set_ids, left_shingles, start_col
                )
                @ right_matrix
            )
            .astype(np.int64)
            .ravel()
        )
    return overlaps.reshape(len(left_indices), len(right_indices))


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node id in each node's component, given undirected edges over 0-based ids."""
    roots = np.arange(n_nodes)
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
