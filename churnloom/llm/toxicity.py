"""Toxicity scoring with gradient-boosted trees over a small set of dense features.

The trees are trained on lexicon densities, which must be distributed as they will be on unseen text. To
avoid target leakage, each training row is featurized with an out-of-fold lexicon. One fold is held out
from tree training and used to calibrate the raw scores into probabilities with isotonic regression.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, struct

from churnloom.config import DEFAULT_SEED
from churnloom.llm.batches import lengths_to_offsets, with_text_columns
from churnloom.llm.frames import sample_rows, text_or_empty
from churnloom.llm.lexicon import (
    LEETSPEAK_MAP,
    MIN_STRENGTH,
    Lexicon,
    learn_lexicons,
    hash_terms,
    tokenize_deobfuscated,
)
from churnloom.llm.words import WordBatch
from churnloom.session import register_module_by_value, share
from churnloom.sources.scratch import stage

register_module_by_value(__name__)

# Common English insults, used as a seed lexicon for corpora with few labels.
INSULTS = (
    "bastard",
    "disgusting",
    "dumb",
    "fool",
    "idiot",
    "idiots",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "stupid",
    "ugly",
    "worthless",
)

# Second-person pronouns and possessives in English, German, French and Spanish.
SECOND_PERSON = (
    "you",
    "your",
    "yours",
    "yourself",
    "u",
    "ur",
    "du",
    "dich",
    "dir",
    "dein",
    "deine",
    "euch",
    "tu",
    "toi",
    "vous",
    "votre",
    "tú",
    "usted",
    "ustedes",
    "vosotros",
)

STRENGTH_TIERS = (MIN_STRENGTH, 0.6, 0.8, 0.9)
PROXIMITY_WINDOW_WORDS = 3

_FOLDS = 5
_ROWS_PER_TASK = 4000


@dataclass(frozen=True)
class ToxicityConfig:
    """Training parameters. At most `max_training_rows` distinct labelled texts are sampled by hash."""

    max_training_rows: int = 40_000
    max_lexicon_terms: int = 20_000
    trees: int = 20
    max_depth: int = 3
    learning_rate: float = 0.2
    seed: int = DEFAULT_SEED


class ToxicityFeaturizer:
    """Computes the dense features, using the learned lexicon selected for each text."""

    def __init__(self, lexicons: Sequence[Lexicon]) -> None:
        self._learned = lexicons
        self._insults = Lexicon.of(INSULTS)
        self._second_person = Lexicon.of(SECOND_PERSON)

    def of(self, texts: pa.Array, lexicon_indices: np.ndarray) -> dict[str, np.ndarray]:
        """Return each feature's values, one per text. All features are 0 for a text with no words."""
        words = tokenize_deobfuscated(texts)
        term_hashes = hash_terms(words)
        strengths = np.zeros(len(words.starts))
        for index, lexicon in enumerate(self._learned):
            uses_lexicon = lexicon_indices[words.owners] == index
            strengths[uses_lexicon] = lexicon.strengths(term_hashes[:, uses_lexicon])
        is_insult = self._insults.strengths(term_hashes[:1]) > 0
        is_second_person = self._second_person.strengths(term_hashes[:1]) > 0
        strengths[is_insult] = 1

        hits = {tier: words.sum_per_text(strengths >= tier) for tier in STRENGTH_TIERS}
        is_letter = words.classify(str.isalpha)
        counts = {
            **{f"lexicon_density_{tier}": count for tier, count in hits.items()},
            "lexicon_mass": words.sum_per_text(strengths**2),
            "insult_density": words.sum_per_text(is_insult),
            "second_person_density": words.sum_per_text(is_second_person),
            "aimed_density": words.sum_per_text(
                (strengths > 0) & _is_near(is_second_person, words)
            ),
            "exclamation_rate": words.count_characters(
                words.classify(lambda char: char in "!?")
            ),
            "punctuation_rate": words.count_characters(words.classify(_is_punctuation)),
            "obfuscation_rate": words.count_characters(
                _is_obfuscation(words, is_letter)
            ),
        }
        capitals, letters = map(
            words.count_characters, (words.classify(str.isupper), is_letter)
        )
        return {
            **{
                name: count / np.where(words.counts, words.counts, np.inf)
                for name, count in counts.items()
            },
            "lexicon_hits": hits[MIN_STRENGTH],
            "capital_rate": capitals / np.maximum(letters, 1),
        }

    def add_to(self, df: DataFrame, lexicon_index: Column) -> DataFrame:
        """Add the MLlib vector column `features`."""
        get_featurizer = share(df.sparkSession, self)

        def compute_features(texts: pa.Array, indices: pa.Array) -> dict[str, pa.Array]:
            feature_matrix = np.column_stack(
                list(get_featurizer().of(texts, indices.to_numpy()).values())
            )
            return {"features": list(feature_matrix)}

        features_df = with_text_columns(
            df, compute_features, "features array<double>", lexicon_index
        )
        return features_df.withColumn("features", array_to_vector(col("features")))


@dataclass(frozen=True)
class ToxicityModel:
    """A learned lexicon, a gradient-boosted classifier and its probability calibration model."""

    lexicon: Lexicon
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        config: ToxicityConfig = ToxicityConfig(),
    ) -> ToxicityModel:
        """Train on the documents whose `doc_id` has a `toxic` label of 0 or 1.

        Null ids and labels are ignored. An id with conflicting labels is treated as toxic.
        If the training folds contain no toxic example, the model scores every text as 0.
        """
        examples_df = _sample_training_examples(documents, labels, config)
        *out_of_fold_lexicons, lexicon = learn_lexicons(
            examples_df, _FOLDS, config.max_lexicon_terms
        )
        features_df = ToxicityFeaturizer(out_of_fold_lexicons).add_to(
            examples_df, col("fold")
        )
        features_df = stage(features_df.select("features", "label", "fold"))
        train_df = features_df.filter("fold > 0")
        holdout_df = features_df.filter("fold = 0")
        if train_df.filter("label = 1").isEmpty():
            return cls(lexicon, None, None)

        gbt_model = GBTClassifier(
            maxIter=config.trees,
            maxDepth=config.max_depth,
            stepSize=config.learning_rate,
            maxBins=256,
            seed=config.seed,
        ).fit(train_df)
        # Anchor the calibration at (0, 0) and (1, 1) in case the holdout set is small or has no variation.
        anchors_df = documents.sparkSession.range(2).selectExpr(
            "double(id) AS raw_score", "int(id) AS label"
        )
        scores_df = (
            _with_raw_score(holdout_df, gbt_model)
            .select("raw_score", "label")
            .union(anchors_df)
        )
        calibration = IsotonicRegression(
            featuresCol="raw_score", predictionCol="score"
        ).fit(scores_df)
        return cls(lexicon, gbt_model, calibration)

    def score(self, documents: DataFrame) -> DataFrame:
        """Add or replace the `score` column, the probability that the text as a whole is toxic.

        The score depends only on `text`. Null or empty text is scored with all features set to 0.
        All rows are preserved, and identical texts get identical scores.
        """
        if self.trees is None:
            return documents.withColumn("score", lit(0.0))
        # Pack the input columns into a struct to avoid collisions with the columns MLlib adds.
        packed_df = documents.drop("score").select(struct("*").alias("row"), "text")
        features_df = ToxicityFeaturizer([self.lexicon]).add_to(packed_df, lit(0))
        return self.calibration.transform(
            _with_raw_score(features_df, self.trees)
        ).select("row.*", "score")


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, config: ToxicityConfig
) -> DataFrame:
    """Sample `text`, `label` and `fold` rows. Labels are capped at the row limit before the broadcast."""
    valid_labels = labels.filter(col("toxic").isin(0, 1) & col("doc_id").isNotNull())
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("label")
    )
    sampled_labels = broadcast(
        sample_rows(valid_labels, config.max_training_rows, config.seed)
    )
    labelled_df = documents.select("doc_id", text_or_empty().alias("text")).join(
        sampled_labels, "doc_id"
    )
    sample_df = sample_rows(
        labelled_df.select("text", "label"), config.max_training_rows, config.seed
    )
    num_partitions = math.ceil(config.max_training_rows / _ROWS_PER_TASK)
    partitioned_df = sample_df.repartitionById(
        num_partitions, F.hash("lot")
    ).sortWithinPartitions("lot")
    return stage(
        partitioned_df.select("text", "label", pmod("lot", _FOLDS).alias("fold"))
    )


def _with_raw_score(features_df: DataFrame, model: GBTClassificationModel) -> DataFrame:
    return model.transform(features_df).withColumn(
        "raw_score", vector_to_array(col("probability"))[1]
    )


def _is_near(mask: np.ndarray, words: WordBatch) -> np.ndarray:
    """Flag words within `PROXIMITY_WINDOW_WORDS` of a word selected by `mask` in the same text."""
    positions = np.arange(len(mask))
    prefix_sums = lengths_to_offsets(mask)
    window_start = np.maximum(
        positions - PROXIMITY_WINDOW_WORDS, words.bounds[words.owners]
    )
    window_end = np.minimum(
        positions + PROXIMITY_WINDOW_WORDS + 1, words.bounds[words.owners + 1]
    )
    return prefix_sums[window_end] > prefix_sums[window_start]


def _is_punctuation(character: str) -> bool:
    return not (character.isalnum() or character.isspace())


def _is_obfuscation(words: WordBatch, is_letter: np.ndarray) -> np.ndarray:
    """Flag leetspeak characters or `*` between two letters, and the middle of three identical letters."""
    codes = words.codes
    is_substitute = words.classify(lambda character: character in {*LEETSPEAK_MAP, "*"})
    is_repeated = (codes[1:-1] == codes[:-2]) & (codes[1:-1] == codes[2:])
    return np.append(
        False, is_letter[:-2] & is_letter[2:] & (is_substitute[1:-1] | is_repeated)
    )
