"""Test metrics against a small hand-computed example, and estimates against exact results."""

import csv
import math
from pathlib import Path

import numpy as np
import pytest

from churnloom.evaluation import distribution, outreach, thresholds
from churnloom.evaluation.curves import ThresholdSweep, estimate_roc_auc
from churnloom.sources.scratch import create_local_dataframe
from tests.builders import pairwise_auc, make_input_table

SCORES = [0.9, 0.9, 0.8, 0.7, 0.6, 0.5, 0.5, 0.3, 0.2, 0.1]
LABELS = [1, 0, 1, 1, 0, 1, 0, 0, 0, 0]
INVALID_SCORE_ROWS = [(math.nan, 1), (None, 0), (1.5, 1), (-0.1, 0)]


@pytest.fixture(scope="module")
def ten_rows(spark):
    return create_local_dataframe(
        spark,
        [*zip(SCORES, LABELS), *INVALID_SCORE_ROWS],
        "score double, quit_plan int",
    )


def make_score_sets_df(spark, score_sets):
    rows = [
        (name, float(score), int(label))
        for name, pairs in score_sets.items()
        for score, label in pairs
    ]
    return create_local_dataframe(
        spark, rows, "name string, score double, quit_plan int"
    )


def test_auc_metrics_and_best_threshold(ten_rows):
    summary = ThresholdSweep.of(ten_rows).summary().first()
    assert (summary.roc_auc, summary.pr_auc) == pytest.approx(
        (0.791667, 0.656845), abs=1e-6
    )
    assert summary.average_precision == pytest.approx(0.622024, abs=1e-6)
    assert (summary.best_threshold, summary.best_f1) == (0.7, 0.75)
    assert (summary.tp, summary.fp, summary.fn, summary.tn) == (2, 1, 2, 5)


def test_roc_curve_drops_intermediate_points_between_equal_steps(ten_rows, as_if_large):
    points = sorted(
        (row.tp, row.fp) for row in ThresholdSweep.of(ten_rows).roc_curve().collect()
    )
    assert points == [(0, 0), (1, 1), (3, 1), (3, 2), (4, 3), (4, 6)]


def test_pr_curve_spans_zero_to_all_predicted_positive(ten_rows):
    points = sorted(ThresholdSweep.of(ten_rows).pr_curve().collect())
    assert (points[0], points[-1], len(points)) == (
        (0, 0.9, 1.0, 0.0),
        (10, 0.0, 0.4, 1.0),
        9,
    )


def test_score_equal_to_threshold_is_predicted_negative(ten_rows):
    grid = sorted(
        thresholds.with_classification_metrics(
            thresholds.confusion_grid(ten_rows)
        ).collect()
    )
    assert [row.tp for row in grid] == [4, 4, 4, 4, 3, 3, 2, 1, 0]
    assert [row.fp for row in grid] == [5, 4, 3, 3, 2, 1, 1, 1, 0]
    assert {row.tp + row.fp + row.fn + row.tn for row in grid} == {10}
    assert (grid[-1].precision, grid[-1].recall, grid[-1].f1) == (0, 0, 0)


def test_quantiles_and_histogram(ten_rows):
    assert distribution.compute_quantiles(ten_rows).first() == pytest.approx(
        (10, 0.1, 0.35, 0.55, 0.775, 0.9)
    )
    totals = (
        distribution.compute_histogram(ten_rows)
        .groupBy("label_group")
        .sum("density", "row_count")
        .collect()
    )
    assert {
        group: (round(density_sum, 9), row_count)
        for group, density_sum, row_count in totals
    } == {
        "all": (50, 10),
        "0": (50, 6),
        "1": (50, 4),
    }


def test_degenerate_score_sets(spark):
    score_sets = {
        "leavers": [(0.2, 1), (0.8, 1)],
        "stayers": [(0.2, 0), (0.8, 0)],
        "tied": [(0.5, 1), (0.5, 0), (0.5, 0)],
        "stayer on top": [(0.9, 0), (0.6, 1), (0.1, 0)],
    }
    sweep = ThresholdSweep.of(make_score_sets_df(spark, score_sets), ["name"])
    metrics_df = sweep.figures("roc_auc", "pr_auc", "best_threshold", "best_f1")
    assert {row.name: row[1:] for row in metrics_df.collect()} == {
        "leavers": (None, 1.0, 0.2, 1.0),
        "stayers": (None, None, 0.2, 0.0),
        "tied": (0.5, pytest.approx(2 / 3), 0.5, 0.5),
        "stayer on top": (0.5, 0.25, 0.6, 2 / 3),
    }


def test_exact_and_estimated_auc_match_pairwise_auc(spark, as_if_large):
    rng = np.random.default_rng(5)
    labels = rng.random(12_000) < 0.05
    base_scores = 1 / (1 + np.exp(-rng.normal(labels.astype(float))))
    scores = {
        "spread": base_scores,
        "crowded": 0.5 + base_scores * 1e-9,
        "tied": np.round(base_scores * 3) / 3,
    }
    df = make_score_sets_df(
        spark, {name: zip(values, labels) for name, values in scores.items()}
    ).repartition(7)
    expected = {name: pairwise_auc(labels, values) for name, values in scores.items()}

    assert dict(
        ThresholdSweep.of(df, ["name"]).figures("roc_auc").collect()
    ) == pytest.approx(expected, abs=1e-12)
    estimates = estimate_roc_auc(df, ["name"]).collect()
    assert {row.name: row.roc_auc_estimate for row in estimates} == pytest.approx(
        expected, abs=0.001
    )
    assert {(row.positives, row.negatives) for row in estimates} == {
        (labels.sum(), (~labels).sum())
    }


def test_estimated_auc_on_small_and_single_class_sets(spark):
    df = make_score_sets_df(spark, {"ten": zip(SCORES, LABELS), "leavers": [(0.3, 1)]})
    actual = {row.name: row[1:] for row in estimate_roc_auc(df, ["name"]).collect()}
    assert actual == {
        "ten": (4, 6, pytest.approx(0.791667, abs=0.001)),
        "leavers": (1, 0, None),
    }


def test_exports_preserve_rank_order_across_files(spark, folder, as_if_large):
    scores = [
        {
            "features_id": f"{n:03}",
            "run_id": "ab"[n % 2],
            "member_id": f"M{n % 7}",
            "score": n % 10 / 10,
        }
        for n in range(400)
    ]
    outreach.export_lists(
        outreach.build_outreach_list(make_input_table(spark, "stored_scores", scores)),
        folder,
    )
    for run_id in "ab":
        files = sorted(Path(folder.partition(run_id=run_id).path).glob("*.csv"))
        rows = [
            row
            for file in files
            for row in csv.DictReader(file.read_text().splitlines())
        ]
        assert len(files) > 1
        assert [int(row["score_rank"]) for row in rows] == list(range(1, 201))
        assert rows == sorted(
            rows, key=lambda row: (-float(row["score"]), row["member_id"])
        )
