"""Compare performance across stored models and across each model's later scoring runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc_nulls_last, row_number

from churnloom.config import LABEL, SCORE
from churnloom.evaluation.curves import ThresholdSweep
from churnloom.evaluation.thresholds import with_classification_metrics
from churnloom.evaluation.usable import filter_result_sets, labelled
from churnloom.operators.joins import broadcast_if_small


def rank_models(scores: DataFrame) -> DataFrame:
    """Rank models by descending test ROC AUC and report the gap between train and test AUC."""
    model_keys = ["model_type", "model_id"]
    sweep = ThresholdSweep.of(
        filter_result_sets(scores, "train", "test"), [*model_keys, "result_set"]
    )
    model_metrics = (
        sweep.figures("row_count", "roc_auc")
        .groupBy(*model_keys)
        .pivot("result_set", ["train", "test"])
        .agg(F.sum("row_count").alias("rows"), F.max("roc_auc").alias("roc_auc"))
        .fillna(0, ["train_rows", "test_rows"])
    )
    # An unpartitioned window is safe: there is one row per model, however many rows were scored.
    rank_window = Window.orderBy(
        desc_nulls_last("test_roc_auc"), "model_id", "model_type"
    )
    return model_metrics.select(
        *model_keys,
        "train_rows",
        "test_rows",
        "train_roc_auc",
        "test_roc_auc",
        (col("train_roc_auc") - col("test_roc_auc")).alias("overfit_gap"),
        row_number().over(rank_window).alias("model_rank"),
    )


def transfer_thresholds(scores: DataFrame) -> DataFrame:
    """Select each model's best-F1 threshold on its test set and evaluate it on each of its scoring runs."""
    test_summary = ThresholdSweep.of(
        filter_result_sets(scores, "test"), ["model_id"]
    ).summary()
    thresholds = test_summary.selectExpr(
        "model_id", "best_threshold AS threshold", "best_f1 AS test_f1"
    )
    is_flagged = col(SCORE) > col("threshold")
    is_positive = col(LABEL) == 1
    group_cols = ["model_id", "run_id", "threshold", "test_f1"]
    confusion_counts = (
        labelled(filter_result_sets(scores, "future"))
        .join(broadcast_if_small(thresholds), "model_id")
        .groupBy(*group_cols)
        .agg(
            count_if(is_flagged & is_positive).alias("tp"),
            count_if(is_flagged & ~is_positive).alias("fp"),
            count_if(~is_flagged & is_positive).alias("fn"),
        )
    )
    return with_classification_metrics(confusion_counts).select(
        *group_cols, "flagged", "precision", "recall", "f1"
    )
