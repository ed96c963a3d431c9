"""Predefined queries on the feature archive. Each takes a Spark session and the table directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnloom.config import KEY
from churnloom.encoding import profile
from churnloom.encoding.encoder import FeatureEncoder
from churnloom.encoding.numeric import apply_numeric, fit_numeric
from churnloom.encoding.spec import MEMBER_SPEC, TOPICS_SPEC
from churnloom.encoding.vocabulary import Vocabulary
from churnloom.operators.reshape import normalize_types
from churnloom.sources.archive import FeatureArchive
from churnloom.sources.scratch import scratch_folder


def normalize_feature_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cast nominal features to strings and normalize missing values to null, as the models expect."""
    return normalize_types(FeatureArchive.read(spark, sf_dir).rows, MEMBER_SPEC.nominal)


def impute_numeric_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute missing values with the training median for continuous features and 0 for counts."""
    archive = FeatureArchive.read(spark, sf_dir)
    rules = fit_numeric(archive.training, MEMBER_SPEC, standardize=False)
    return apply_numeric(archive.rows, rules, keep=[KEY])


def standardize_numeric_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute and z-score numeric features using training statistics, as the kernel model requires."""
    archive = FeatureArchive.read(spark, sf_dir)
    rules = fit_numeric(archive.training, MEMBER_SPEC, standardize=True)
    return apply_numeric(archive.rows, rules, keep=[KEY])


def one_hot_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One-hot encode nominal features. Categories unseen in training get a null index."""
    archive = FeatureArchive.read(spark, sf_dir)
    return Vocabulary.fit(archive.training, MEMBER_SPEC).one_hot(
        archive.rows, MEMBER_SPEC
    )


def count_list_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each row's support topic tokens, ignoring those outside the training vocabulary."""
    archive = FeatureArchive.read(spark, sf_dir)
    vocabulary = Vocabulary.fit(archive.training, TOPICS_SPEC)
    return vocabulary.token_counts(archive.rows, "contact_topics")


def encoded_feature_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the name of each slot in the encoded vector, for interpreting feature importances."""
    train_df = FeatureArchive.read(spark, sf_dir).training
    return FeatureEncoder.fit(train_df, MEMBER_SPEC + TOPICS_SPEC).slot_names()


def encode_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit, save and reload the encoder, then return each row's non-zero vector entries."""
    archive = FeatureArchive.read(spark, sf_dir)
    folder = scratch_folder(spark, "encoder")
    FeatureEncoder.fit(archive.training, MEMBER_SPEC + TOPICS_SPEC).save(folder)
    return FeatureEncoder.load(folder).entries(archive.rows)


def feature_coverage_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count missing values and values unseen in training for each input feature."""
    archive = FeatureArchive.read(spark, sf_dir)
    return profile.compute_feature_coverage(
        archive.rows, MEMBER_SPEC, archive.is_training
    )


def approx_feature_medians(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median used to impute each continuous feature, in bounded memory."""
    return profile.estimate_medians(
        FeatureArchive.read(spark, sf_dir).training, MEMBER_SPEC
    )


def churn_by_segment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute churn per window by product, county, practitioner and every other nominal feature."""
    return profile.compute_segment_churn(
        FeatureArchive.read(spark, sf_dir).rows, MEMBER_SPEC
    )
