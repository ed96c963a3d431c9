"""Predefined modelling jobs. Each takes a SparkSession and the directory containing the input tables.

Models are trained on the feature archive's earlier windows and evaluated on its later ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from churnloom.config import KEY, LABEL, SCORE
from churnloom.models import insight
from churnloom.models.calibration import calibrate_scores
from churnloom.models.churn_model import ChurnModel
from churnloom.models.learners import LEARNERS
from churnloom.operators import sampling
from churnloom.sources.archive import FeatureArchive
from churnloom.sources.scratch import scratch_folder
from churnloom.sources.warehouse import read_table


def stratified_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split all archived rows 80/20 with exact sizes, stratified by churn label."""
    return sampling.stratified_split(
        FeatureArchive.read(spark, sf_dir).rows.select(KEY, LABEL)
    )


def stratified_folds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign the training rows to three equal-sized folds, stratified by churn label."""
    return sampling.stratified_folds(
        FeatureArchive.read(spark, sf_dir).training.select(KEY, LABEL)
    )


def class_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each training row's fixed and balanced class weights, which offset class imbalance."""
    training_df = FeatureArchive.read(spark, sf_dir).training
    return sampling.with_class_weights(training_df.select(KEY, LABEL))


def fit_boosted_trees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the default model (800 shallow trees, positive class weight of 9) and score all rows."""
    return _fit_and_score(spark, sf_dir, "boosted_trees")


def fit_random_forest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a class-balanced random forest and score all rows."""
    return _fit_and_score(spark, sf_dir, "random_forest")


def fit_kernel_svm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit an SVM with an RBF kernel and return calibrated scores for all rows."""
    return _fit_and_score(spark, sf_dir, "kernel_svm")


def fit_leaf_capped_trees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit unweighted boosted trees with at most ten leaves each and score all rows."""
    return _fit_and_score(spark, sf_dir, "leaf_capped_trees")


def boosting_rounds_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute training and out-of-time metrics every 100 trees, to check whether all trees are needed."""
    archive = FeatureArchive.read(spark, sf_dir)
    model = ChurnModel.fit(archive.training, "boosted_trees")
    return insight.evaluate_by_tree_count(
        model, archive.tagged, range(100, model.setting.trees + 1, 100)
    )


def sigmoid_calibration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert each stored model's future scores to probabilities calibrated on its test set."""
    return calibrate_scores(read_table(spark, sf_dir, "stored_scores"))


def tree_importances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the default model's top 25 encoded features by gain importance."""
    training_df = FeatureArchive.read(spark, sf_dir).training
    return insight.compute_gain_importances(
        ChurnModel.fit(training_df, "boosted_trees")
    )


def forest_importances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the random forest's top 25 encoded features, for comparison with the default model."""
    training_df = FeatureArchive.read(spark, sf_dir).training
    return insight.compute_gain_importances(
        ChurnModel.fit(training_df, "random_forest")
    )


def permutation_importances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the kernel SVM's drop in out-of-time accuracy when each input feature is permuted."""
    archive = FeatureArchive.read(spark, sf_dir)
    return insight.compute_permutation_importances(
        ChurnModel.fit(archive.training, "kernel_svm"), archive.later
    )


def _fit_and_score(spark: SparkSession, sf_dir: str, model_type: str) -> DataFrame:
    archive = FeatureArchive.read(spark, sf_dir)
    model = ChurnModel.fit(archive.training, model_type)
    return model.score(archive.tagged).select(KEY, "result_set", LABEL, SCORE)
