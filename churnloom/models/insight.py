"""Feature importances for fitted models, and evaluation metrics by ensemble size."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    greatest,
    lit,
    log,
    map_from_arrays,
    row_number,
    sequence,
    stddev_pop,
    xxhash64,
)

from churnloom.config import DEFAULT_SEED, KEY, LABEL, SCORE
from churnloom.encoding.vectors import SparseVectorBatch
from churnloom.evaluation.curves import ThresholdSweep
from churnloom.functions.numbers import safe_divide
from churnloom.models.churn_model import ChurnModel
from churnloom.models.classifiers import (
    SCORING_BATCH_ROWS,
    TreeEnsemble,
    predictions_column,
)
from churnloom.models.matrix import choose_partition_count
from churnloom.operators.ordering import with_rank
from churnloom.sources.scratch import create_local_dataframe, stage

TOP_FEATURES = 25
NUM_PERMUTATIONS = 5

# Keeps the log loss finite where a score has been rounded to exactly 0 or 1.
_MIN_PROBABILITY = 1e-15


def compute_gain_importances(model: ChurnModel, top_n: int = TOP_FEATURES) -> DataFrame:
    """Return the `top_n` feature slots, ranked by their share of a tree model's total split gain."""
    ensemble = _get_tree_ensemble(model)
    is_split = ensemble.slot >= 0
    slots, slot_indices = np.unique(ensemble.slot[is_split], return_inverse=True)
    importances = np.bincount(slot_indices, ensemble.gain[is_split]) / (
        ensemble.gain[is_split].sum() or 1
    )

    names_df = model.encoder.slot_names()
    gains_df = create_local_dataframe(
        names_df.sparkSession,
        list(zip(slots, importances)),
        "slot int, importance double",
    )
    sort_cols = [desc("importance"), "slot"]
    top_df = (
        names_df.join(gains_df, "slot", "left")
        .fillna({"importance": 0})
        .orderBy(*sort_cols)
        .limit(top_n)
    )
    rank = row_number().over(Window.orderBy(*sort_cols)).alias("importance_rank")
    return top_df.select(rank, "slot", "feature", "slot_name", "importance")


def compute_permutation_importances(
    model: ChurnModel,
    df: DataFrame,
    num_permutations: int = NUM_PERMUTATIONS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the drop in accuracy when each input feature is permuted across all rows.

    Each permutation pairs every row with a donor row, and the pairing is reused for all features: the
    row is scored once per feature, with only that feature replaced by the donor's value.
    """
    classifier = model.classifier
    feature_slots = model.encoder.slots

    def count_correct_predictions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_counts = np.zeros(num_permutations)
        correct_counts = np.zeros((1 + len(feature_slots), num_permutations))
        for batch in batches:
            for start in range(0, batch.num_rows, SCORING_BATCH_ROWS):
                chunk = batch.slice(start, SCORING_BATCH_ROWS)
                permutation_ids = chunk["shuffle"].to_numpy() - 1
                labels = chunk[LABEL].to_numpy()
                vectors = SparseVectorBatch.from_arrow(
                    chunk["numbers"], chunk["term_slots"]
                )
                donor_vectors = SparseVectorBatch.from_arrow(
                    chunk["donor_numbers"], chunk["donor_slots"]
                )
                row_counts += np.bincount(permutation_ids, minlength=num_permutations)
                for i, slots in enumerate([range(0), *feature_slots.values()]):
                    is_correct = (
                        classifier.predicts_leaving(
                            vectors.with_slots_of(donor_vectors, slots)
                        )
                        == labels
                    )
                    correct_counts[i] += np.bincount(
                        permutation_ids, is_correct, num_permutations
                    )
        for feature, correct in zip(feature_slots, correct_counts[1:]):
            counts = {
                "shuffle": np.arange(num_permutations),
                "rows": row_counts,
                "before": correct_counts[0],
                "after": correct,
            }
            yield pa.record_batch({"feature": [feature] * num_permutations, **counts})

    encoded_df = stage(
        model.encoder.transform(df).select(KEY, LABEL, "numbers", "term_slots")
    )
    num_partitions = choose_partition_count(
        encoded_df.count() * num_permutations * len(feature_slots)
    )
    per_permutation_df = (
        pair_with_permuted_rows(encoded_df, num_permutations, seed)
        .repartition(num_partitions, "place")
        .mapInArrow(
            count_correct_predictions,
            "feature string, shuffle long, rows double, before double, after double",
        )
        .groupBy("feature", "shuffle")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("before").alias("before"),
            F.sum("after").alias("after"),
        )
    )
    error_increase = col("before") - col("after")
    # An unpartitioned window is safe here: there is only one row per input feature.
    rank_window = Window.orderBy(F.abs("importance").desc(), "feature")
    return (
        per_permutation_df.groupBy("feature")
        .agg(
            safe_divide(F.sum("before"), F.sum("rows")).alias("baseline_accuracy"),
            safe_divide(F.sum(error_increase), F.sum("rows"), if_empty=0.0).alias(
                "importance"
            ),
            safe_divide(stddev_pop(error_increase), F.max("rows"), if_empty=0.0).alias(
                "importance_std"
            ),
        )
        .withColumn("importance_rank", row_number().over(rank_window))
    )


def pair_with_permuted_rows(
    encoded_df: DataFrame, num_permutations: int, seed: int
) -> DataFrame:
    """Pair each row with one donor row per permutation, sampling donors without replacement.

    Rows are ranked in several random orders, and the first ordering is joined to the others on rank.
    Spark estimates an array's size as one element, so without the merge hint it would broadcast all the
    encoded rows.
    """
    replicated_df = encoded_df.withColumn(
        "shuffle", explode(sequence(lit(0), lit(num_permutations)))
    )
    hashed_df = replicated_df.withColumn("lot", xxhash64(lit(seed), "shuffle", KEY))
    ranked_df = with_rank(hashed_df, ["lot", KEY], "place", by=["shuffle"])
    donors_df = ranked_df.filter("shuffle > 0").selectExpr(
        "shuffle", "place", "numbers AS donor_numbers", "term_slots AS donor_slots"
    )
    baseline_df = ranked_df.filter("shuffle = 0").select(
        "place", LABEL, "numbers", "term_slots"
    )
    return baseline_df.hint("merge").join(donors_df, "place")


def evaluate_by_tree_count(
    model: ChurnModel, df: DataFrame, tree_counts: Sequence[int]
) -> DataFrame:
    """Compute ROC AUC and weighted log loss per `result_set`, truncating the ensemble to each tree count."""
    outputs = np.array(
        [(num_trees, model.setting.max_depth) for num_trees in tree_counts]
    )
    scores = predictions_column(
        df.sparkSession, [replace(_get_tree_ensemble(model), outputs=outputs)]
    )
    scores_by_tree_count = map_from_arrays(lit(list(tree_counts)), "scores")
    scored_df = (
        model.encoder.transform(df)
        .withColumn("scores", scores)
        .select(
            "result_set", LABEL, explode(scores_by_tree_count).alias("trees", SCORE)
        )
    )
    sweep = ThresholdSweep.of(scored_df, ["trees", "result_set"])

    weighted_positives = col("positives") * model.setting.positive_weight
    negatives = col("negatives")
    positive_loss = -log(greatest(col(SCORE), lit(_MIN_PROBABILITY)))
    negative_loss = -log(greatest(1 - col(SCORE), lit(_MIN_PROBABILITY)))
    log_loss = F.sum(
        weighted_positives * positive_loss + negatives * negative_loss
    ) / F.sum(weighted_positives + negatives)
    return sweep.summary(log_loss.alias("log_loss")).select(
        *sweep.by, "row_count", "roc_auc", "log_loss"
    )


def _get_tree_ensemble(model: ChurnModel) -> TreeEnsemble:
    if not isinstance(model.classifier, TreeEnsemble):
        raise ValueError(f"A {model.model_type} model has no trees")
    return model.classifier
