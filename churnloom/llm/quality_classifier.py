"""A text quality classifier trained with weak supervision (Ratner et al., 2016).

Overlapping heuristics label the whole corpus, and a label model estimates their accuracies. Its
posterior probabilities are the soft labels for a logistic regression on hashed features, which is much
cheaper to evaluate than the heuristics and generalizes to texts on which they abstain.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from churnloom.config import DEFAULT_SEED
from churnloom.llm.batches import BATCH_BYTES, slices_by_size, with_text_columns
from churnloom.llm.frames import sample_rows, text_or_empty
from churnloom.llm.label_model import LabelModel
from churnloom.llm.quality_rules import QUALITY_RULES, QualityRule, build_vote_columns
from churnloom.llm.text_signals import with_text_signals
from churnloom.llm.words import WordBatch, classify_non_whitespace, ngram_hashes, mix64
from churnloom.session import register_module_by_value, share
from churnloom.sources.scratch import stage

register_module_by_value(__name__)

FEATURE_BITS = 14

# Every task shuffles a dense gradient on each iteration, so keep the training sample in few partitions.
_ROWS_PER_TRAINING_TASK = 4000


@dataclass(frozen=True)
class QualityClassifier:
    """A logistic regression on hashed features, with the label model that produced its training labels."""

    weights: np.ndarray
    intercept: float
    label_model: LabelModel

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        rules: Sequence[QualityRule] = QUALITY_RULES,
        max_training_rows: int = 20_000,
        l2: float = 1e-4,
        seed: int = DEFAULT_SEED,
    ) -> QualityClassifier:
        """Fit the label model on all rows and the classifier on at most `max_training_rows` distinct texts.

        If the input is empty, the resulting model scores every non-blank text 0.5.
        """
        votes = build_vote_columns(rules)
        label_model = LabelModel.fit(with_text_signals(documents.select("text")), votes)
        sample = sample_rows(
            documents.select(text_or_empty().alias("text")), max_training_rows, seed
        )
        sample = sample.repartition(
            math.ceil(max_training_rows / _ROWS_PER_TRAINING_TASK)
        )
        labeled_df = with_text_signals(sample).select(
            "text", label_model.posterior(votes).alias("posterior")
        )
        examples = stage(_to_feature_vectors(labeled_df))
        if examples.isEmpty():
            return cls(np.zeros(1 << FEATURE_BITS), 0.0, label_model)

        # Expand each soft label into a positive and a negative example, weighted by their probabilities.
        train_df = examples.selectExpr(
            "features", "stack(2, 1, posterior, 0, 1 - posterior) AS (label, weight)"
        )
        estimator = LogisticRegression(
            weightCol="weight", regParam=l2, standardization=False, tol=1e-4
        )
        model = estimator.fit(train_df)
        return cls(model.coefficients.toArray(), model.intercept, label_model)

    def score(self, documents: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Add `quality_score` in [0, 1] and a `kept` flag for scores of at least `min_score`.

        Texts are never truncated, and null or blank texts score 0. No rows are dropped, identical texts
        get the same score, and existing columns with the output names are overwritten.
        """
        get_weights = share(documents.sparkSession, self.weights)
        intercept = self.intercept

        def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
            words = WordBatch(texts, classify_non_whitespace)
            text_indices, buckets, values = compute_hashed_features(words)
            margins = intercept + np.bincount(
                text_indices, get_weights()[buckets] * values, len(texts)
            )
            return {
                "quality_score": np.where(
                    words.counts > 0, (1 + np.tanh(margins / 2)) / 2, 0.0
                )
            }

        scored_df = with_text_columns(documents, score_batch, "quality_score double")
        return scored_df.withColumn("kept", col("quality_score") >= min_score)


def compute_hashed_features(
    words: WordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features as COO arrays (text index, hash bucket, value), sorted by text and bucket.

    Each word contributes four features: its hash, its shape, the capped count of the trigram it starts,
    and its text's log2 word count. Each value is sqrt(feature count / word count).
    """
    char_classes = words.classify(_char_class, np.uint32)
    first_class = char_classes[words.starts].astype(np.uint64)
    last_class = char_classes[words.ends - 1]
    shapes = mix64(
        mix64(mix64(first_class) + char_classes[(words.starts + words.ends) // 2])
        + last_class
    )

    trigrams = ngram_hashes(words.hashes + mix64(words.owners.view(np.uint64)), 3)
    _, trigram_ids, trigram_counts = np.unique(
        trigrams, return_inverse=True, return_counts=True
    )
    capped_counts = np.minimum(trigram_counts[trigram_ids], 3)
    length_bins = (
        -1 - np.log2(np.maximum(words.counts, 1)).astype(np.int64)[words.owners]
    )

    hashes = np.stack(
        [
            words.hashes,
            shapes,
            *mix64(np.stack([capped_counts, length_bins]).view(np.uint64)),
        ]
    )
    buckets = (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64)
    flat_indices, counts = np.unique(
        (words.owners << FEATURE_BITS) + buckets, return_counts=True
    )
    text_indices, buckets = np.divmod(flat_indices, 1 << FEATURE_BITS)
    return text_indices, buckets, np.sqrt(counts / words.counts[text_indices])


def _char_class(character: str) -> int:
    if character.isalpha():
        return ord("A" if character.isupper() else "a")
    return ord("0" if character.isdigit() else character)


def _to_feature_vectors(labeled_df: DataFrame) -> DataFrame:
    """Convert `text` to a sparse MLlib `features` vector, passing `posterior` through."""
    fields = list(to_arrow_type(VectorUDT.sqlType()))

    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[span]
            for batch in batches
            for span in slices_by_size(batch["text"], BATCH_BYTES)
        ):
            text_indices, buckets, values = compute_hashed_features(
                WordBatch(chunk["text"], classify_non_whitespace)
            )
            offsets = np.searchsorted(text_indices, np.arange(len(chunk) + 1))
            is_dense = np.zeros(len(chunk), np.int8)
            sizes = np.full(len(chunk), 1 << FEATURE_BITS, np.int32)
            children = [
                is_dense,
                sizes,
                *(pa.ListArray.from_arrays(offsets, arr) for arr in (buckets, values)),
            ]
            arrays = [
                pa.array(child, field.type) for child, field in zip(children, fields)
            ]
            vectors = pa.StructArray.from_arrays(arrays, fields=fields)
            yield pa.record_batch(
                {"features": vectors, "posterior": chunk["posterior"]}
            )

    return labeled_df.mapInArrow(
        vectorize_batches,
        StructType().add("features", VectorUDT()).add("posterior", "double"),
    )
