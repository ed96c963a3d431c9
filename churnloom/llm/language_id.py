"""Word-level language identification with a linear-chain CRF, aggregated to a prediction per text.

A word's features are its affixes, its character n-grams, the word itself and the languages whose lexicons
contain it. Learned transitions use context to disambiguate words shared by several languages. Labels are
document-level only, so code-switched training text is synthesised by concatenating document segments.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    greatest,
    length,
    lit,
    pmod,
    substring,
)

from churnloom.config import DEFAULT_SEED
from churnloom.llm.batches import lengths_to_offsets, concat_ranges, with_text_columns
from churnloom.llm.crf import forward_backward
from churnloom.llm.frames import sample_rows
from churnloom.llm.words import WordBatch, ngram_hashes, mix64, classify_letter
from churnloom.session import register_module_by_value, share

register_module_by_value(__name__)

UNDETERMINED = "und"

# These limits bound the size of the broadcast model.
FEATURE_BITS = 17
MAX_LANGUAGES = 256

NGRAM_SIZES = (1, 2, 3)
AFFIX_SIZE = 4

_OUTPUT_SCHEMA = "lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>"

# Inference memory scales with words times languages, so more languages require smaller batches.
_BATCH_BYTES_TIMES_LANGUAGES = 8 << 20
_WORDS_PER_CHAIN, _CHAINS_PER_STEP = 48, 64


@dataclass(frozen=True)
class LanguageSetting:
    """Training configuration.

    The sample has one passage of `passage_chars` from each of at most `max_training_rows` documents,
    balanced across languages as far as the data allows. Concatenated segments average `stretch_words`
    words, and each language's lexicon contains its `lexicon_words` most frequent words.
    """

    max_training_rows: int = 4000
    passage_chars: int = 600
    stretch_words: int = 24
    lexicon_words: int = 300
    steps: int = 150
    learning_rate: float = 0.1
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class LanguageModel:
    """CRF with weights per language and feature hash, transition scores, and sorted lexicon word hashes."""

    languages: Sequence[str]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon_words: np.ndarray
    lexicon_features: np.ndarray

    @classmethod
    def fit(
        cls, documents: DataFrame, config: LanguageSetting = LanguageSetting()
    ) -> LanguageModel:
        """Train on a bounded sample of the rows with a non-null `lang` and at least one letter in `text`."""
        sample = _sample_passages(documents, config)
        languages, labels = np.unique(
            np.array(sample["lang"].to_pylist(), object), return_inverse=True
        )
        words = WordBatch(sample["text"].combine_chunks(), classify_letter)
        model = cls(
            languages.tolist(),
            np.zeros((len(languages), 1 << FEATURE_BITS), np.float32),
            np.zeros((len(languages), len(languages))),
            *_build_lexicon_features(
                words.hashes, labels[words.owners], config.lexicon_words
            ),
        )
        if model.languages:
            model._train(words, labels[words.owners], config)
        return model

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add `lang_pred`, `score` and `spans` for each full text, replacing columns of the same names.

        The prediction is the language with the largest expected fraction of words, with ties broken
        alphabetically, and the score is that fraction. Spans are single-language runs, in code point
        offsets. Null texts and texts without letters get `und`, score 0 and no spans, as does every text
        if the training set was empty. All rows are returned, and only the `text` column is read.
        """
        get_model = share(documents.sparkSession, self)
        batch_bytes = _BATCH_BYTES_TIMES_LANGUAGES // max(len(self.languages), 4)
        return with_text_columns(
            documents,
            lambda texts: get_model().label(texts),
            _OUTPUT_SCHEMA,
            batch_bytes=batch_bytes,
        )

    def label(self, texts: pa.Array) -> dict[str, Sequence]:
        """Compute the output columns of `identify` for one batch of texts."""
        words = WordBatch(texts, classify_letter)
        num_texts = len(texts)
        if not self.languages or not len(words.starts):
            return {
                "lang_pred": [UNDETERMINED] * num_texts,
                "score": [0.0] * num_texts,
                "spans": [[]] * num_texts,
            }
        vocab_ids, features = self._features(words, np.arange(len(words.starts)))
        marginals, _ = forward_backward(
            self._emissions(*features)[vocab_ids], self.transitions, words.bounds
        )

        has_letter = words.count_characters(words.classify(str.isalpha)) > 0
        fractions = np.array(
            [words.sum_per_text(probs) for probs in marginals.T]
        ) / np.maximum(words.counts, 1)
        lang_codes = pa.array([*self.languages, UNDETERMINED])
        return {
            "lang_pred": lang_codes.take(
                np.where(has_letter, fractions.argmax(axis=0), len(self.languages))
            ),
            # Round because floating-point error in a matrix product can depend on the rest of the batch.
            "score": np.round(fractions.max(axis=0), 9) * has_letter,
            "spans": _build_language_spans(
                words, marginals.argmax(axis=1), lang_codes, has_letter
            ),
        }

    def _features(
        self, words: WordBatch, indices: np.ndarray
    ) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
        """Return each selected word's vocabulary id, and the features as (vocabulary id, hash bucket) arrays."""
        vocab_ids, hashes = pd.factorize(words.hashes[indices])
        representatives = np.empty(len(hashes), np.intp)
        representatives[vocab_ids] = indices
        lengths = words.lengths[representatives]
        all_ids = np.arange(len(hashes))

        # Pad each word with boundary markers so that its edge n-grams capture short affixes.
        offsets = lengths_to_offsets(lengths + 2)
        padded = np.ones(offsets[-1], np.uint64)
        letters = words.spelling[
            concat_ranges(words.spelling_starts[representatives], lengths)
        ]
        padded[concat_ranges(offsets[:-1] + 1, lengths)] = letters
        padded, word_ids = mix64(padded), np.repeat(all_ids, lengths + 2)
        remaining = offsets[word_ids + 1] - np.arange(len(padded))
        feature_groups = [
            (word_ids[remaining >= n], ngram_hashes(padded, n)[remaining >= n])
            for n in NGRAM_SIZES
        ]

        affixes = ngram_hashes(padded, AFFIX_SIZE + 1)
        long_word_ids = all_ids[lengths >= AFFIX_SIZE]
        lexicon_indices = np.searchsorted(self.lexicon_words[:-1], hashes)
        matched_ids = all_ids[self.lexicon_words[lexicon_indices] == hashes]
        feature_groups += [
            (long_word_ids, affixes[offsets[long_word_ids]]),
            (long_word_ids, affixes[offsets[long_word_ids + 1] - AFFIX_SIZE - 1]),
            (all_ids, hashes),
            (matched_ids, self.lexicon_features[lexicon_indices[matched_ids]]),
        ]
        word_ids, features = map(np.concatenate, zip(*feature_groups))
        return vocab_ids, (
            word_ids,
            (features >> np.uint64(64 - FEATURE_BITS)).view(np.int64),
        )

    def _emissions(self, word_ids: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                np.bincount(word_ids, lang_weights.take(buckets))
                for lang_weights in self.weights
            ]
        )

    def _train(
        self, words: WordBatch, labels: np.ndarray, config: LanguageSetting
    ) -> None:
        """Maximise the conditional likelihood of synthetic code-switched chains using AdaGrad."""
        rng = np.random.default_rng(config.seed)
        num_languages = len(self.languages)
        offsets = np.arange(_CHAINS_PER_STEP + 1) * _WORDS_PER_CHAIN
        parameters = (self.weights, self.transitions)
        accumulators = [np.ones_like(param) for param in parameters]
        for _ in range(config.steps):
            indices = _sample_segment_indices(
                len(labels), offsets[-1], config.stretch_words, rng
            )
            vocab_ids, (word_ids, buckets) = self._features(words, indices)
            expected = forward_backward(
                self._emissions(word_ids, buckets)[vocab_ids], self.transitions, offsets
            )

            targets = np.eye(num_languages)[labels[indices]]
            chains = targets.reshape(_CHAINS_PER_STEP, _WORDS_PER_CHAIN, num_languages)
            residuals = (
                np.bincount(vocab_ids, errors)
                for errors in (targets - expected.marginals).T
            )
            gradients = (
                np.float32(
                    [
                        np.bincount(buckets, residual[word_ids], 1 << FEATURE_BITS)
                        for residual in residuals
                    ]
                ),
                np.tensordot(chains[:, :-1], chains[:, 1:], ((0, 1), (0, 1)))
                - expected.transitions,
            )
            for param, accumulator, gradient in zip(
                parameters, accumulators, gradients
            ):
                accumulator += gradient**2
                param += config.learning_rate * gradient / np.sqrt(accumulator)


def _sample_passages(documents: DataFrame, config: LanguageSetting) -> pa.Table:
    """Sample rows of `lang` and `text`, weighted by inverse language frequency to balance the classes."""
    labelled_df = documents.select(col("lang").cast("string"), "text").where(
        col("lang").isNotNull()
    )
    lang_counts = labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"`lang` has more than {MAX_LANGUAGES} values")
    count_by_lang = create_map(
        *(lit(value) for row in lang_counts for value in row)
    ).cast("map<string, double>")
    num_starts = greatest(length("text") - config.passage_chars + 1, lit(1))
    passage = substring(
        "text", pmod(F.hash("text"), num_starts) + 1, config.passage_chars
    )
    valid_df = labelled_df.withColumn("text", passage).where(
        col("text").rlike(r"\p{L}")
    )
    sample = sample_rows(
        valid_df,
        config.max_training_rows,
        config.seed,
        rarity=count_by_lang[col("lang")],
    )
    return sample.toArrow().sort_by("lot")


def _build_lexicon_features(
    hashes: np.ndarray, labels: np.ndarray, max_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted word hashes of all lexicons, each with a feature encoding its set of languages."""
    features = {}
    for label in np.unique(labels):
        for word in pd.Series(hashes[labels == label]).value_counts().index[:max_words]:
            features[word] = features.get(word, 0) + mix64(
                np.array([MAX_LANGUAGES << 32 | label], np.uint64)
            )
    sorted_words = sorted(features)
    return np.array(sorted_words, np.uint64), np.array(
        [features[word][0] for word in sorted_words], np.uint64
    )


def _sample_segment_indices(
    num_words: int, sample_size: int, mean_length: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample `sample_size` word indices as contiguous segments with random starts and lengths."""
    segment_ids = np.cumsum(rng.random(sample_size) < 1 / mean_length)
    return (
        rng.integers(num_words, size=segment_ids[-1] + 1)[segment_ids]
        + np.arange(sample_size)
    ) % num_words


def _build_language_spans(
    words: WordBatch, labels: np.ndarray, lang_codes: pa.Array, mask: np.ndarray
) -> pa.ListArray:
    """Return the spans of consecutive words with the same label for each text selected by `mask`."""
    first_words = np.flatnonzero(
        (np.diff(labels, prepend=-1) != 0) | (np.diff(words.owners, prepend=-1) != 0)
    )
    last_words = np.append(first_words[1:], len(labels)) - 1
    first_words, last_words = (
        indices[mask[words.owners[indices]]] for indices in (first_words, last_words)
    )
    offsets = words.text_bounds[words.owners[first_words]]
    spans = pa.StructArray.from_arrays(
        [
            words.starts[first_words] - offsets,
            words.ends[last_words] - offsets,
            lang_codes.take(labels[first_words]),
        ],
        ["start", "end", "lang"],
    )
    return pa.ListArray.from_arrays(np.searchsorted(first_words, words.bounds), spans)
