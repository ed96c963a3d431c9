"""Test all four model types on synthetic data with a known signal, evaluated on held-out rows."""

import math
import pickle
import time
from dataclasses import replace

import numpy as np
import pytest
from pyspark import RDD
from pyspark.sql.functions import col, lit, rand

from churnloom.encoding.encoder import FeatureEncoder
from churnloom.encoding.vectors import SparseVectorBatch
from churnloom.models import forest, insight, newton, svm
from churnloom.models.calibration import calibrate_scores
from churnloom.models.churn_model import ChurnModel
from churnloom.models.classifiers import sigmoid, squared_distances
from churnloom.models.learners import LEARNERS
from churnloom.models.matrix import TrainingMatrix
from churnloom.models.svm import (
    KernelConfig,
    fit_calibrated_machine,
    fit_kernel_machines,
    kernel_coverage,
)
from churnloom.session import run_concurrently
from churnloom.sources.scratch import create_local_dataframe
from tests.builders import (
    SYNTHETIC_SCHEMA,
    SYNTHETIC_SPEC,
    pairwise_auc,
    generate_synthetic_rows,
    make_input_table,
)

SETTINGS = {
    "boosted_trees": replace(LEARNERS["boosted_trees"].default, trees=100),
    "random_forest": replace(LEARNERS["random_forest"].default, trees=20, max_depth=6),
    "kernel_svm": KernelConfig(gamma=0.1, penalty=1.0),
    "leaf_capped_trees": replace(LEARNERS["leaf_capped_trees"].default, trees=20),
}


def fit_all(spark, df):
    def make_fit_task(kind):
        return lambda: ChurnModel.fit(df, kind, SETTINGS[kind], SYNTHETIC_SPEC)

    return dict(zip(SETTINGS, run_concurrently(spark, map(make_fit_task, SETTINGS))))


def predict_scores(model, df):
    return dict(model.score(df).select("features_id", "score").collect())


@pytest.fixture(scope="module")
def training(spark):
    return create_local_dataframe(
        spark, generate_synthetic_rows(2000, seed=1), SYNTHETIC_SCHEMA
    )


@pytest.fixture(scope="module")
def later(spark):
    edge_case = (
        "strange",
        "M0",
        math.nan,
        None,
        None,
        "never seen",
        None,
        "never seen",
        0,
    )
    return create_local_dataframe(
        spark, [*generate_synthetic_rows(800, seed=2), edge_case], SYNTHETIC_SCHEMA
    )


@pytest.fixture(scope="module")
def models(spark, training):
    return fit_all(spark, training)


@pytest.mark.parametrize("kind", SETTINGS)
def test_learns_nonlinear_signal(models, later, kind):
    labels, scores = zip(
        *models[kind].score(later).select("quit_plan", "score").collect()
    )
    assert all(0 <= score <= 1 for score in scores)
    assert pairwise_auc(labels, scores) > 0.83


@pytest.mark.parametrize("kind", SETTINGS)
def test_loaded_model_reproduces_scores_regardless_of_input_layout(
    models, later, folder, kind
):
    models[kind].save(folder)
    loaded = ChurnModel.load(folder)
    assert (loaded.model_type, loaded.setting, loaded.spec) == (
        kind,
        SETTINGS[kind],
        SYNTHETIC_SPEC,
    )

    subset_df = (
        later.filter("calls IS NULL")
        .drop("quit_plan")
        .withColumn("member_id", lit("someone"))
    )
    actual = predict_scores(
        loaded, subset_df.select(*reversed(subset_df.columns)).repartition(3)
    )
    assert (
        "strange" in actual
        and actual.items() <= predict_scores(models[kind], later).items()
    )
    with pytest.raises(ValueError, match="lack declared columns: calls"):
        loaded.score(later.drop("calls"))


def test_fit_is_independent_of_row_order(spark, models, training, later):
    for kind, refitted in fit_all(
        spark, training.orderBy(rand(1)).repartition(5)
    ).items():
        assert predict_scores(refitted, later) == pytest.approx(
            predict_scores(models[kind], later), abs=1e-7
        )


def test_fits_single_class_data_with_all_null_features(spark, later):
    null_rows = [
        (f"row {n}", "M", None, None, None, None, None, None, 0) for n in range(3)
    ]
    for model in fit_all(
        spark, create_local_dataframe(spark, null_rows, SYNTHETIC_SCHEMA)
    ).values():
        assert all(0 <= score < 0.5 for score in predict_scores(model, later).values())


def test_kernel_scores_are_calibrated(models, later):
    bin_means_df = (
        models["kernel_svm"]
        .score(later)
        .groupBy(col("score") > 0.3)
        .avg("score", "quit_plan")
    )
    for _, predicted, observed in bin_means_df.collect():
        assert predicted == pytest.approx(observed, abs=0.07)


@pytest.fixture(scope="module")
def scaled(spark):
    df = create_local_dataframe(
        spark, generate_synthetic_rows(600, seed=4), SYNTHETIC_SCHEMA
    )
    return TrainingMatrix.build(
        df, FeatureEncoder.fit(df, SYNTHETIC_SPEC, standardize=True), seed=1
    )


def reference_svm_margins(kernel, signs, penalties):
    """Compute reference SVM margins by sequential minimal optimisation (SMO).

    The dual's equality constraint leaves the intercept unregularised.
    """
    lower = np.minimum(signs * penalties, 0)
    upper = np.maximum(signs * penalties, 0)
    duals = np.zeros(len(signs))
    while True:
        gradient = signs - kernel @ duals
        i = np.where(duals < upper, gradient, -np.inf).argmax()
        j = np.where(duals > lower, gradient, np.inf).argmin()
        if gradient[i] - gradient[j] < 1e-3:
            return kernel @ duals + (gradient[i] + gradient[j]) / 2
        step = (gradient[i] - gradient[j]) / max(2 - 2 * kernel[i, j], 1e-9)
        step = min(step, upper[i] - duals[i], duals[j] - lower[j])
        duals[[i, j]] += step, -step


@pytest.mark.parametrize(
    "setting", [KernelConfig(0.1, 1.0), KernelConfig(0.01, 1.0, landmarks=100)]
)
def test_kernel_margins_approximate_exact_svm(scaled, setting):
    (classifier,) = fit_kernel_machines(scaled, [setting]).classifiers
    table = scaled.rows.toArrow()
    vectors = SparseVectorBatch.from_table(table)
    points = vectors.columns(np.arange(scaled.encoder.width))
    labels = table["quit_plan"].to_numpy()
    kernel = np.exp(-setting.gamma * ((points[:, None] - points) ** 2).sum(axis=2))
    expected = reference_svm_margins(
        kernel, 2 * labels - 1, 300 / np.bincount(labels)[labels]
    )
    assert np.abs(classifier.margins(vectors)[:, 0] - expected).mean() < 0.05


def test_more_landmarks_improve_narrow_kernel_coverage(scaled):
    fitted = fit_kernel_machines(
        scaled, [KernelConfig(1.0, 0.1, count) for count in (600, 20)]
    )
    partial_coverage, full_coverage = (
        kernel_coverage(clf, SparseVectorBatch.from_table(scaled.rows.toArrow()))
        for clf in fitted.classifiers
    )
    assert fitted.outputs == [1, 0]
    assert np.median(partial_coverage) < 0.5 and full_coverage == pytest.approx(
        1, abs=1e-6
    )


def test_calibration_uses_all_held_out_margins_regardless_of_size(scaled, monkeypatch):
    original_fit_sigmoids = svm.fit_sigmoids
    row_counts = []

    def spy_fit_sigmoids(df, *args):
        row_counts.append(df.count())
        return original_fit_sigmoids(df, *args)

    monkeypatch.setattr(svm, "fit_sigmoids", spy_fit_sigmoids)
    fake_large_matrix = replace(
        scaled, negatives=scaled.negatives * 10**6, positives=scaled.positives * 10**6
    )
    fit_calibrated_machine(fake_large_matrix, KernelConfig(landmarks=20))
    assert row_counts == [600]


def test_large_forests_are_trained_sequentially(scaled, monkeypatch):
    events = []

    def fake_grow(*_):
        events.append("start")
        time.sleep(0.3)
        events.append("end")

    monkeypatch.setattr(forest, "_grow", fake_grow)
    fake_large_matrix = replace(
        scaled, negatives=scaled.negatives * 10**6, positives=scaled.positives * 10**6
    )
    configs = [forest.ForestConfig(min_leaf_rows=leaf_size) for leaf_size in (1, 2)]
    LEARNERS["random_forest"].fit_each([fake_large_matrix, fake_large_matrix], configs)
    assert events == ["start", "end"] * 4


def test_kernel_fit_collects_newton_steps_without_hessians(scaled, monkeypatch):
    original_collect, result_sizes = RDD.collect, []

    def spy_collect(rdd):
        result_sizes.append(len(pickle.dumps(result := original_collect(rdd))))
        return result

    monkeypatch.setattr(RDD, "collect", spy_collect)
    configs = [KernelConfig(0.1, 0.1), KernelConfig(0.01, 0.1)]
    fit_kernel_machines(scaled, configs)
    assert max(result_sizes) < len(configs) * 3 * 8 * KernelConfig.landmarks


def test_rare_terms_stay_sparse_and_contribute_to_distances():
    rng = np.random.default_rng(5)
    row_ids = np.arange(900).repeat(3)
    terms = rng.integers((2, 5, 200), (5, 200, 5000), (900, 3)).ravel()
    vectors = SparseVectorBatch(
        rng.normal(size=(900, 2)),
        row_ids,
        terms,
        rng.integers(1, 4, len(row_ids)) * 1.0,
    )
    vectors.numbers[1:, 1] = 0
    slots = np.union1d([0, 1], terms[row_ids < 256])
    landmarks = vectors.columns(slots)[:256]
    index = svm._LandmarkIndex.of(slots, landmarks, numbers=2)
    assert index.common.tolist() == [0, 1, 2, 3, 4]
    expected = squared_distances(vectors, slots, landmarks)
    assert np.abs(index.squared_distances(vectors) - expected).max() < 1e-12


def test_fit_raises_on_non_convergence(scaled, monkeypatch):
    monkeypatch.setattr(newton, "MAX_PASSES", 2)
    with pytest.raises(newton.ConvergenceError):
        fit_kernel_machines(scaled, [KernelConfig(0.1, 100.0)])


@pytest.mark.parametrize("kind", ["boosted_trees", "random_forest"])
def test_gain_importances_rank_signal_feature_first(models, kind):
    rows = sorted(insight.compute_gain_importances(models[kind]).collect())
    assert rows[0].slot_name == "distance"
    assert [row.importance_rank for row in rows] == list(
        range(1, models[kind].encoder.width + 1)
    )
    assert sum(row.importance for row in rows) == pytest.approx(1)
    assert {row.slot_name: row.importance for row in rows}["constant_x"] == 0


def test_permutation_importances_match_permuting_raw_column(spark, models, later):
    model = models["kernel_svm"]
    actual = {
        row.feature: row
        for row in insight.compute_permutation_importances(
            model, later, 2, seed=9
        ).collect()
    }
    assert set(actual) == set(SYNTHETIC_SPEC.inputs)
    assert actual["distance"].importance_rank == 1
    assert (actual["constant"].importance, actual["constant"].importance_std) == (0, 0)

    def compute_accuracy(rows):
        table = model.encoder.transform(
            create_local_dataframe(spark, rows, SYNTHETIC_SCHEMA)
        ).toArrow()
        vectors = SparseVectorBatch.from_table(table)
        return (
            (model.classifier.margins(vectors)[:, 0] > 0)
            == table["quit_plan"].to_numpy()
        ).mean()

    rows_by_id = {row.features_id: row.asDict() for row in later.collect()}
    keys_df = later.selectExpr(
        "features_id", "quit_plan", "features_id AS numbers", "0 AS term_slots"
    )
    pairs = insight.pair_with_permuted_rows(keys_df, 2, seed=9).collect()
    accuracy_drops = []
    baseline = compute_accuracy([row.values() for row in rows_by_id.values()])
    for repeat in (1, 2):
        permutation = {
            pair.numbers: pair.donor_numbers for pair in pairs if pair.shuffle == repeat
        }
        assert sorted(permutation) == sorted(permutation.values()) == sorted(rows_by_id)
        permuted = [
            {**row, "plan": rows_by_id[permutation[key]]["plan"]}.values()
            for key, row in rows_by_id.items()
        ]
        accuracy_drops.append(baseline - compute_accuracy(permuted))
    assert actual["plan"][1:4] == pytest.approx(
        (baseline, np.mean(accuracy_drops), np.std(accuracy_drops))
    )


def test_permuted_rows_are_joined_without_broadcast(models, later, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1g"})
    encoded_df = models["kernel_svm"].encoder.transform(later)
    plan = (
        insight.pair_with_permuted_rows(encoded_df, 2, seed=9)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "SortMergeJoin [place" in plan and "BroadcastHashJoin [place" not in plan


def test_metrics_at_full_tree_count_match_model(models, later):
    model = models["boosted_trees"]
    curve_df = insight.evaluate_by_tree_count(
        model, later.withColumn("result_set", lit("later")), [10, 100]
    )
    partial_metrics, full_metrics = sorted(curve_df.collect())
    labels, scores = map(
        np.array, zip(*model.score(later).select("quit_plan", "score").collect())
    )
    loss = np.average(
        -np.log(np.where(labels, scores, 1 - scores)), weights=np.where(labels, 9, 1)
    )
    assert full_metrics[2:] == pytest.approx((801, pairwise_auc(labels, scores), loss))
    assert full_metrics.log_loss < partial_metrics.log_loss


def test_calibration_converges_for_each_model(spark):
    rng = np.random.default_rng(3)
    base_scores = rng.random(300)
    noisy_labels = (rng.random(300) < sigmoid(4 * base_scores - 3)).astype(int)
    cases = {
        "ordinary": (base_scores, noisy_labels),
        "crowded": (0.5 + base_scores * 1e-7, noisy_labels),
        "separable": (base_scores, (base_scores > 0.7).astype(int)),
        "constant": (np.full(300, 0.1), noisy_labels),
        "all leavers": (base_scores, np.ones(300, int)),
    }
    rows = [
        {
            "features_id": "0",
            "model_id": "untested",
            "result_set": "future",
            "score": 0.5,
        }
    ]
    for model_id, (scores, labels) in cases.items():
        for i, (score, label) in enumerate(zip(scores.tolist(), labels.tolist())):
            base_row = {"features_id": f"{i:03}", "model_id": model_id, "score": score}
            rows += [
                {**base_row, "result_set": "test", "quit_plan": label},
                {**base_row, "result_set": "future"},
            ]
    actual = (
        calibrate_scores(make_input_table(spark, "stored_scores", rows))
        .orderBy("features_id")
        .collect()
    )

    assert {row.model_id for row in actual} == set(cases)
    for model_id, (scores, labels) in cases.items():
        targets = np.where(
            labels,
            (labels.sum() + 1) / (labels.sum() + 2),
            1 / ((1 - labels).sum() + 2),
        )
        errors = (
            np.array(
                [row.calibrated_score for row in actual if row.model_id == model_id]
            )
            - targets
        )
        slope_gradient = 0 if model_id == "constant" else (errors * base_scores).mean()
        assert (errors.mean(), slope_gradient) == pytest.approx((0, 0), abs=1e-8)
