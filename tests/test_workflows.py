"""Test the training, scoring and evaluation workflows end to end against their output files."""

import math
from datetime import date
from pathlib import Path
from unittest import mock

import pandas as pd
import pytest

from churnloom import cli
from churnloom.config import SCORING_WINDOW
from churnloom.encoding.spec import MEMBER_SPEC
from churnloom.features.plain_sql import yearly_features_sql
from churnloom.models.churn_model import ChurnModel
from churnloom.plans import backtest as stages
from churnloom.plans.feature_store import FeatureStore
from churnloom.plans.plain_sql import TRAINING_ROWS_UPSERT
from churnloom.plans.training import TrainingPlan, prepare_training_set
from churnloom.sources.folders import Folder
from churnloom.sources.stored_table import VersionedTable
from churnloom.sources.warehouse import Warehouse, read_table
from churnloom.streaming.arrivals import LandingZone
from churnloom.streaming.live_tables import LIVE_TABLES
from churnloom.streaming.plain_sql import STREAM_CONTACT_COUNTS
from churnloom.streaming.sinks import AppendSink
from tests.builders import pairwise_auc
from tests.comparison import assert_matches_sql, run_sql

TRAINING_PLAN = TrainingPlan(grid={"trees": (20, 60)})
RUN_DATE = date(2023, 11, 22)


def read(folder, table, partition="."):
    files = sorted((folder / f"table={table}" / partition).glob("*.csv"))
    frames = [pd.read_csv(file, float_precision="round_trip") for file in files]
    return pd.concat(frame for frame in frames if len(frame))


def read_labelled_scores(folder, partition="."):
    return read(folder, "labels", partition).merge(
        read(folder, "scores", partition), on="features_id", validate="1:1"
    )


@pytest.fixture(scope="module")
def features(spark, rough, tmp_path_factory):
    folder = Folder(spark, str(tmp_path_factory.mktemp("features")))
    return FeatureStore(Warehouse.from_parquet(spark, rough), folder)


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    return tmp_path_factory.mktemp("backtest")


@pytest.fixture(scope="module")
def result(spark, features, root):
    """Return metrics by result set for a backtest that fails at scoring and resumes without retraining."""

    def run_backtest():
        return stages.backtest(
            features, Folder(spark, str(root)), TRAINING_PLAN, SCORING_WINDOW, RUN_DATE
        )

    with mock.patch.object(
        stages, "score_cohort", side_effect=TimeoutError
    ), pytest.raises(TimeoutError):
        run_backtest()
    with mock.patch.object(
        stages, "train", side_effect=AssertionError("trained twice")
    ):
        return {row.result_set: row for row in run_backtest().collect()}


@pytest.fixture(scope="module")
def model_folder(result, root) -> Path:
    (folder,) = root.glob("model_type=boosted_trees/model_id=*")
    return folder


@pytest.fixture(scope="module")
def run_folder(model_folder) -> Path:
    (folder,) = model_folder.glob(f"run_date={RUN_DATE}/run_id=*")
    return folder


def test_backtest_metrics_match_persisted_outputs(result, model_folder, run_folder):
    training_folder = model_folder / "training"
    result_sets = {
        name: read_labelled_scores(training_folder, f"result_set={name}")
        for name in ("train", "test")
    }
    result_sets["future"] = read_labelled_scores(run_folder)
    assert set(result) == set(result_sets)

    def f1(threshold):
        predicted_churners = result_sets["test"][result_sets["test"].score >= threshold]
        return (
            2
            * predicted_churners.quit_plan.sum()
            / (len(predicted_churners) + result_sets["test"].quit_plan.sum())
        )

    best_threshold = max(sorted(result_sets["test"].score), key=f1)
    assert (
        read(training_folder, "best_f1_threshold").best_threshold.item()
        == best_threshold
    )
    for name, rows in result_sets.items():
        predicted = rows.score > best_threshold
        actual = rows.quit_plan == 1
        confusion_masks = [
            (predicted & actual),
            (predicted & ~actual),
            (~predicted & actual),
            (~predicted & ~actual),
        ]
        auc = pytest.approx(pairwise_auc(rows.quit_plan, rows.score))
        assert result[name][1:] == (
            len(rows),
            actual.sum(),
            auc,
            best_threshold,
            *(mask.sum() for mask in confusion_masks),
        )


def test_training_set_contains_latest_row_per_member(
    spark, rough, features, model_folder, folder
):
    latest_by_member = {}
    for year in (2020, 2021):
        rows = run_sql(yearly_features_sql(year), rough)[1]
        latest_by_member |= {
            row[0]: [(year, *r[:-2], r[-1]) for r in rows if r[0] == row[0]]
            for row in rows
        }

    training_set = prepare_training_set(features, folder, TRAINING_PLAN)
    rows = training_set.collect()
    assert sorted(row.member_id for row in rows) == sorted(latest_by_member)
    assert all(
        (row.window_stop.year, *row[3:-2], row.quit_plan)
        in latest_by_member[row.member_id]
        for row in rows
    )
    assert sum(row.result_set == "test" for row in rows) == math.ceil(len(rows) / 5)

    model = ChurnModel.load(Folder(spark, str(model_folder / "model")))
    scores = model.score(training_set.where("result_set = 'test'")).select(
        "features_id", "score"
    )
    stored_scores = read(model_folder / "training", "scores", "result_set=test")
    assert dict(scores.collect()) == dict(
        zip(stored_scores.features_id, stored_scores.score)
    )


def test_training_writes_feature_and_evaluation_tables(model_folder):
    training_folder = model_folder / "training"
    assert list(read(training_folder, "features", "result_set=train")) == [
        "features_id",
        *MEMBER_SPEC.names(),
    ]
    assert "state_code" in read(training_folder, "unused_features", "result_set=test")
    expected_row_counts = {
        "class_balance": 2,
        "search": 2,
        "search_folds": 6,
        "score_quantiles": 2,
        "score_histogram": 300,
        "curve_areas": 2,
        "confusion_grid": 9,
        "precision_recall_grid": 9,
        "feature_importances": 25,
    }
    assert {
        table: len(read(training_folder, table)) for table in expected_row_counts
    } == expected_row_counts
    for curve in ("roc_curve", "pr_curve", "threshold_curves"):
        assert set(read(training_folder, curve).result_set) == {"train", "test"}


def test_scoring_preserves_all_feature_rows_and_sorts_export_by_score(
    rough, run_folder
):
    combined = read(run_folder, "combined")
    export = read(run_folder, "member_list")
    assert sorted(combined.member_id) == sorted(
        row[0] for row in run_sql(yearly_features_sql(2022), rough)[1]
    )
    assert combined.features_id.is_unique
    assert list(export) == ["member_id", "age", "county_name", "state_code", "score"]
    assert list(export.score) == sorted(combined.score, reverse=True)
    assert read(run_folder, "score_quantiles").score_max.item() == combined.score.max()


def test_backtest_writes_holdout_report_for_scoring_run(result, run_folder):
    (report_folder,) = run_folder.glob("report=*")
    assert read(report_folder, "summary").roc_auc.item() == pytest.approx(
        result["future"].roc_auc
    )
    assert (
        len(read(report_folder, "confusion_grid"))
        == len(read(report_folder, "precision_recall_grid"))
        == 9
    )
    assert read(report_folder, "roc_curve").tpr.max() == 1


def test_backtest_rejects_resume_with_different_arguments(
    spark, features, root, result
):
    with pytest.raises(ValueError, match="other arguments"):
        stages.backtest(
            features,
            Folder(spark, str(root)),
            TrainingPlan(seed=1),
            SCORING_WINDOW,
            RUN_DATE,
        )


def test_cli_scores_with_latest_model_and_runs_holdout_evaluation(
    rough, features, root, run_folder, capsys
):
    paths_before = sorted(run_folder.rglob("*"))
    input_args = [
        "--warehouse",
        rough,
        "--features",
        features.folder.path,
        "--models",
        str(root),
    ]
    cli.main(
        [
            "score",
            *input_args,
            "--window",
            "2022-01-01",
            "2022-08-31",
            "--run-date",
            "2024-01-01",
        ]
    )
    run_id = capsys.readouterr().out.strip()

    cli.main(["holdout", "--models", str(root), "--run-id", run_id])
    stdout = capsys.readouterr().out
    assert run_id in stdout and run_folder.name.removeprefix("run_id=") not in stdout
    assert sorted(run_folder.rglob("*")) == paths_before
    with pytest.raises(FileNotFoundError):
        cli.main(["holdout", "--models", str(root), "--run-id", "unknown"])


def test_cli_trains_kernel_svm_with_custom_feature_spec(
    rough, features, tmp_path, capsys
):
    spec_path = tmp_path / "spec.csv"
    spec_path.write_text(
        "name,type\nmember_id,\nage,interval\ncontact_count,count\nstate_code,nominal\n"
    )
    input_args = [
        "--warehouse",
        rough,
        "--features",
        features.folder.path,
        "--models",
        str(tmp_path),
    ]
    model_args = [
        "--model-type",
        "kernel_svm",
        "--max-settings",
        "2",
        "--spec",
        str(spec_path),
    ]
    tuning_args = [
        "--grid",
        '{"gamma": [0.1, 0.2, 0.3], "landmarks": [30]}',
        "--folds",
        "2",
        "--test-share",
        "0.5",
    ]
    cli.main(
        [
            "train",
            *input_args,
            "--window",
            "2020-01-01",
            "2020-08-31",
            *model_args,
            *tuning_args,
        ]
    )

    training_folder = (
        tmp_path
        / "model_type=kernel_svm"
        / f"model_id={capsys.readouterr().out.strip()}"
        / "training"
    )
    assert (
        list(read(training_folder, "search").landmarks) == [30, 30]
        and len(read(training_folder, "search_folds")) == 4
    )
    test_count, train_count = (
        len(read(training_folder, "labels", f"result_set={name}"))
        for name in ("test", "train")
    )
    assert test_count - train_count in (0, 1)
    assert set(read(training_folder, "feature_importances").feature) == {
        "age",
        "contact_count",
        "state_code",
    }


def test_cli_materializes_contact_counts_and_training_rows(spark, rough, folder):
    landing_zone_args = [
        "--arrivals",
        LandingZone.replay(spark, rough, "member_crm_case_fact").path,
    ]
    cli.main(
        [
            "stream",
            "contact_counts",
            "--warehouse",
            rough,
            *landing_zone_args,
            "--output",
            folder.path,
        ]
    )
    assert_matches_sql(
        LIVE_TABLES["contact_counts"].read(folder), STREAM_CONTACT_COUNTS, rough
    )

    cli.main(
        ["training-rows", "--warehouse", rough, "--output", (folder / "rows").path]
    )
    assert_matches_sql(
        VersionedTable(folder / "rows").read(), TRAINING_ROWS_UPSERT, rough
    )
