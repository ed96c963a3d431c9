"""Predefined reports on stored scores. Each takes a SparkSession and the directory containing the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnloom.config import OPERATING_THRESHOLD
from churnloom.evaluation import comparison, distribution, outreach, thresholds
from churnloom.evaluation.curves import ThresholdSweep, estimate_roc_auc
from churnloom.evaluation.usable import filter_result_sets
from churnloom.sources.scratch import scratch_folder
from churnloom.sources.warehouse import read_table

RESULT_SET_KEYS = ("run_id", "result_set")


def class_balance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the row counts and churn percentage of each train, test and future set."""
    return distribution.class_balance(_read_scores(spark, sf_dir), RESULT_SET_KEYS)


def score_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact minimum, quartiles and maximum of each result set's scores."""
    return distribution.compute_quantiles(_read_scores(spark, sf_dir), RESULT_SET_KEYS)


def approx_score_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each result set's score quartiles in bounded memory."""
    return distribution.estimate_quantiles(_read_scores(spark, sf_dir), RESULT_SET_KEYS)


def score_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a 50-bin score density histogram for each result set, overall and by label."""
    return distribution.compute_histogram(_read_scores(spark, sf_dir), RESULT_SET_KEYS)


def roc_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ROC curve points for each result set."""
    return _build_threshold_sweep(spark, sf_dir).roc_curve()


def roc_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact ROC AUC for each result set."""
    return _build_threshold_sweep(spark, sf_dir).figures(
        "positives", "negatives", "roc_auc"
    )


def approx_roc_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each result set's ROC AUC from quantile sketches of its scores."""
    return estimate_roc_auc(_read_scores(spark, sf_dir), RESULT_SET_KEYS)


def pr_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the precision-recall curve points for each result set."""
    return _build_threshold_sweep(spark, sf_dir).pr_curve()


def pr_areas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the trapezoidal precision-recall AUC and average precision for each result set."""
    return _build_threshold_sweep(spark, sf_dir).figures(
        "positives", "pr_auc", "average_precision"
    )


def threshold_curves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return precision and recall at every candidate threshold, for choosing an operating point."""
    return _build_threshold_sweep(spark, sf_dir).threshold_curves()


def best_f1_threshold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the threshold that maximizes F1 for each result set, with its confusion counts."""
    return _build_threshold_sweep(spark, sf_dir).figures(
        "best_threshold", "best_f1", *thresholds.CONFUSION_COLUMNS
    )


def confusion_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each result set's confusion matrix at nine thresholds."""
    return thresholds.confusion_grid(_read_scores(spark, sf_dir), RESULT_SET_KEYS)


def precision_recall_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each result set's precision and recall at nine thresholds."""
    return thresholds.precision_recall_grid(
        _read_scores(spark, sf_dir), RESULT_SET_KEYS
    )


def operating_point_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each result set's confusion counts, precision, recall and F1 at the outreach threshold."""
    confusion_counts = thresholds.confusion_grid(
        _read_scores(spark, sf_dir), RESULT_SET_KEYS, [OPERATING_THRESHOLD]
    )
    return thresholds.with_classification_metrics(confusion_counts)


def threshold_transfer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the threshold selected on each model's test set against its later scoring runs."""
    return comparison.transfer_thresholds(_read_scores(spark, sf_dir))


def model_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the stored models by test ROC AUC and report each model's overfitting gap."""
    return comparison.rank_models(_read_scores(spark, sf_dir))


def flagged_by_county(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count at-risk members by scoring run and county."""
    return outreach.aggregate_risk_by_county(
        filter_result_sets(_read_scores(spark, sf_dir), "future")
    )


def ranked_outreach_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each scoring run's members ranked by descending risk, and export them as CSV per run."""
    outreach_lists = outreach.build_outreach_list(
        filter_result_sets(_read_scores(spark, sf_dir), "future")
    )
    outreach.export_lists(outreach_lists, scratch_folder(spark, "outreach"))
    return outreach_lists


def _read_scores(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "stored_scores")


def _build_threshold_sweep(spark: SparkSession, location: str) -> ThresholdSweep:
    return ThresholdSweep.of(_read_scores(spark, location), RESULT_SET_KEYS)
