"""Test the built-in model reports on the largest sample archive, evaluated on out-of-time rows."""

from functools import cache
from unittest import mock

import pytest

from churnloom.models import queries
from churnloom.models.churn_model import ChurnModel
from churnloom.sources.archive import FeatureArchive
from tests.builders import pairwise_auc

MIN_ROC_AUC = {
    queries.fit_boosted_trees: 0.72,
    queries.fit_leaf_capped_trees: 0.70,
    queries.fit_kernel_svm: 0.68,
    queries.fit_random_forest: 0.66,
}


@pytest.fixture(scope="module")
def archive(spark, samples):
    return FeatureArchive.read(spark, str(samples / "sf0.1"))


@pytest.fixture(scope="module")
def run(spark, samples, archive):
    """Yield a report runner that caches one fitted model per model type."""
    original_fit = ChurnModel.fit
    get_model = cache(lambda model_type: original_fit(archive.training, model_type))

    def cached_fit(training, model_type):
        assert training.sameSemantics(archive.training)
        return get_model(model_type)

    with mock.patch.object(ChurnModel, "fit", cached_fit):
        yield lambda query: query(spark, str(samples / "sf0.1"))


def roc_auc(rows, result_set):
    return pairwise_auc(
        *zip(
            *(
                (row.quit_plan, row.score)
                for row in rows
                if row.result_set == result_set
            )
        )
    )


@pytest.mark.parametrize("query", MIN_ROC_AUC)
def test_scores_all_rows_and_meets_min_out_of_time_auc(run, archive, query):
    result_df = run(query)
    assert result_df.dtypes == [
        ("features_id", "string"),
        ("result_set", "string"),
        ("quit_plan", "int"),
        ("score", "double"),
    ]
    rows = result_df.collect()
    assert sorted(row[:3] for row in rows) == sorted(
        archive.tagged.select(*result_df.columns[:3]).collect()
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert roc_auc(rows, "later") >= MIN_ROC_AUC[query]


def test_final_boosting_round_matches_default_model(run):
    curve = {
        (row.trees, row.result_set): row
        for row in run(queries.boosting_rounds_curve).collect()
    }
    assert set(curve) == {
        (trees, split) for trees in range(100, 801, 100) for split in ("train", "later")
    }
    assert curve[800, "train"].log_loss < curve[100, "train"].log_loss
    rows = run(queries.fit_boosted_trees).collect()
    for split in ("train", "later"):
        assert curve[800, split].roc_auc == pytest.approx(roc_auc(rows, split))


def test_contacts_distance_and_age_have_positive_importance(run):
    tree_rows = run(queries.tree_importances).collect()
    assert sorted(row.importance_rank for row in tree_rows) == list(range(1, 26))
    assert {"contact_count", "distance_in_km", "age"} <= {
        row.feature for row in tree_rows if row.importance > 0
    }

    importances = {
        row.feature: row.importance
        for row in run(queries.permutation_importances).collect()
    }
    assert (
        len(importances) == 38
        and min(importances["contact_count"], importances["distance_in_km"]) > 0
    )
