"""Test model selection on synthetic data with a known signal."""

import json
from pathlib import Path

import pytest

from churnloom import cli
from churnloom.plans.training import TrainingPlan


def test_cli_select_respects_search_options(rough, tmp_path, capsys):
    grids = {"random_forest": {"trees": [2, 3, 4], "max_depth": [2]}}
    search_args = [
        "--grids",
        json.dumps(grids),
        "--max-settings",
        "2",
        "--folds",
        "2",
        "--seed",
        "7",
    ]
    cli.main(
        [
            "select",
            "--warehouse",
            rough,
            "--models",
            str(tmp_path),
            "--model-types",
            *grids,
            *search_args,
        ]
    )

    model_type, model_id = capsys.readouterr().out.split()
    training_dir = Path(
        tmp_path, f"model_type={model_type}", f"model_id={model_id}", "training"
    )
    metadata = json.loads((training_dir / "_finished.json").read_text())
    assert (metadata["grid"], metadata["folds"], metadata["seed"]) == (
        grids["random_forest"],
        2,
        7,
    )
    fold_result_files = (training_dir / "table=search_folds_random_forest").glob(
        "*.csv"
    )
    assert (
        sum(len(file.read_text().splitlines()[1:]) for file in fold_result_files) == 4
    )


@pytest.mark.parametrize(
    "change",
    [
        {"folds": 1},
        {"test_share": 0},
        {"refit_metric": "f1"},
        {"grid": {"colour": [1]}},
    ],
)
def test_training_plan_rejects_invalid_options(change):
    with pytest.raises(ValueError):
        TrainingPlan(**change)
