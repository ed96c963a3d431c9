"""Learn lexicons of words and stems that indicate toxic text, in any language the labels cover."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest

from churnloom.llm.batches import slices_by_size
from churnloom.llm.words import (
    PART,
    HashFilter,
    WordBatch,
    lower_case,
    classify_alphanumeric,
)
from churnloom.session import register_module_by_value

register_module_by_value(__name__)

# Characters substituted for letters to evade filters.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}

STEM_SIZES = (4, 6)

# A term is included if at least this fraction of the texts containing it is toxic, after smoothing.
MIN_STRENGTH = 0.4

# Smoothing pseudo-count added to each term's number of clean texts.
_CLEAN_PRIOR = 3
_COUNTING_BATCH_BYTES = 1 << 20


def tokenize_deobfuscated(texts: pa.Array) -> WordBatch:
    """Split texts into lowercase words, replacing leetspeak characters with the letters they represent."""
    return WordBatch(
        texts,
        lambda character: (
            PART if character in LEETSPEAK_MAP else classify_alphanumeric(character)
        ),
        lambda character: LEETSPEAK_MAP.get(character) or lower_case(character),
    )


class Lexicon:
    """Hashed words and stems, each with a strength from 0 to 1."""

    def __init__(self, terms: np.ndarray, strengths: np.ndarray) -> None:
        order = np.argsort(terms)
        self._terms = terms[order]
        self._strengths = strengths[order]
        self._filter = HashFilter(terms)

    @classmethod
    def of(cls, words: Sequence[str]) -> Lexicon:
        """Build a lexicon of whole words, each with strength 1."""
        terms = tokenize_deobfuscated(pa.array([" ".join(words)])).hashes
        return cls(terms, np.ones(len(terms)))

    def strengths(self, terms: np.ndarray) -> np.ndarray:
        """Return the maximum term strength for each column of `hash_terms`, or 0 if no term matches."""
        scores = np.zeros(terms.shape)
        is_candidate = self._filter.may_hold(terms)
        indices = np.searchsorted(self._terms[:-1], terms[is_candidate])
        scores[is_candidate] = self._strengths[indices] * (
            self._terms[indices] == terms[is_candidate]
        )
        return scores.max(axis=0)


def hash_terms(words: WordBatch) -> np.ndarray:
    """Return a matrix with one column per word, holding the hashes of the word and its stems."""
    return np.stack([words.hashes, *map(words.stem_hashes, STEM_SIZES)])


def learn_lexicons(
    examples: DataFrame, num_folds: int, max_terms: int
) -> list[Lexicon]:
    """Learn one lexicon per held-out fold, then one from all rows, given `text`, `label` and `fold`.

    Each is limited to the top `max_terms` terms by number of toxic texts containing them.
    """
    counts = examples.select(
        "text", (2 * col("fold") + col("label")).alias("cell")
    ).mapInArrow(_count_terms, "term bigint, cell bigint, texts bigint")
    cell_cols = [f"cell_{cell}" for cell in range(2 * num_folds)]
    term_counts = counts.groupBy("term").agg(
        *(
            F.sum(expr(f"IF(cell = {cell}, texts, 0)")).alias(name)
            for cell, name in enumerate(cell_cols)
        )
    )
    num_clean, num_toxic = (sum(map(col, cell_cols[label::2])) for label in (0, 1))
    # Upper bound on a term's strength, regardless of which fold is held out.
    max_strength = num_toxic / (
        num_toxic + num_clean - greatest(*cell_cols[::2]) + _CLEAN_PRIOR
    )
    table = (
        term_counts.where(max_strength >= MIN_STRENGTH)
        .orderBy(num_toxic.desc(), "term")
        .limit(max_terms)
        .toArrow()
    )

    terms = table["term"].to_numpy().view(np.uint64)
    fold_counts = np.array([table[name].to_numpy() for name in cell_cols]).reshape(
        num_folds, 2, len(terms)
    )
    lexicons = []
    for held_out in [*fold_counts, 0]:
        clean_counts, toxic_counts = fold_counts.sum(axis=0) - held_out
        strengths = toxic_counts / (toxic_counts + clean_counts + _CLEAN_PRIOR)
        lexicons.append(
            Lexicon(
                terms[strengths >= MIN_STRENGTH], strengths[strengths >= MIN_STRENGTH]
            )
        )
    return lexicons


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each chunk of rows, yield each term's document frequency per (fold, label) cell."""
    for batch in batches:
        for chunk in slices_by_size(batch["text"], _COUNTING_BATCH_BYTES):
            words = tokenize_deobfuscated(batch["text"][chunk])
            cells = batch["cell"][chunk].to_numpy()
            hashes = hash_terms(words)
            num_cells = cells.max() + 1
            codes, terms = pd.factorize(hashes.ravel())
            term_doc_keys = pd.unique(
                (codes.reshape(hashes.shape) * len(cells) + words.owners).ravel()
            )
            term_ids, doc_indices = np.divmod(term_doc_keys, len(cells))
            term_cell_keys, doc_counts = np.unique(
                term_ids * num_cells + cells[doc_indices], return_counts=True
            )
            term_ids, cell_ids = np.divmod(term_cell_keys, num_cells)
            yield pa.record_batch(
                {
                    "term": terms[term_ids].view(np.int64),
                    "cell": cell_ids,
                    "texts": doc_counts,
                }
            )
