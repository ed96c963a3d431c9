"""Check that sketch-based reports match exact results within their stated error bounds."""

import numpy as np
import pandas as pd
import pytest

from churnloom.encoding.queries import approx_feature_medians
from churnloom.evaluation.queries import approx_score_quantiles
from churnloom.features import plain_sql
from churnloom.features.queries import (
    approx_lookback_volumes,
    approx_zip_county_members,
)
from tests.comparison import run_sql


@pytest.fixture(scope="module")
def location(samples):
    """Return the path to the largest sample, since sketches are exact on small inputs."""
    return str(samples / "sf0.1")


def assert_rank_is_close(values, estimate, quantile):
    assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


def test_lookback_volumes(spark, location):
    exact = {
        row[:2]: row[2:]
        for row in run_sql(plain_sql.EXACT_LOOKBACK_VOLUMES, location)[1]
    }
    estimates = {
        row[:2]: row[2:] for row in approx_lookback_volumes(spark, location).collect()
    }
    assert estimates.keys() == exact.keys()
    for key, (line_count, *distinct_counts) in exact.items():
        assert estimates[key][0] == line_count
        assert estimates[key][1:] == pytest.approx(distinct_counts, rel=0.05, abs=2)


def test_zip_county_members(spark, location):
    exact = {
        row[:2]: row[2] for row in run_sql(plain_sql.ZIP_MODAL_COUNTY, location)[1]
    }
    rows = approx_zip_county_members(spark, location).collect()
    assert {row[:2]: row.member_estimate for row in rows} == pytest.approx(
        exact, rel=0.05, abs=2
    )
    assert all(row.version_count >= exact[row[:2]] for row in rows)
    sorted_rows = sorted(rows, key=lambda row: (row.member_estimate, -row.county_key))
    modal_by_zip = {row.zip_code: row for row in sorted_rows}
    assert {row for row in rows if row.is_modal} == set(modal_by_zip.values())


def test_score_quartiles(spark, location):
    scores = pd.read_parquet(f"{location}/stored_scores.parquet").query(
        "0 <= score <= 1"
    )
    score_groups = scores.groupby(["run_id", "result_set"]).score
    rows = approx_score_quantiles(spark, location).collect()
    assert len(rows) == score_groups.ngroups
    for row in rows:
        values = score_groups.get_group((row.run_id, row.result_set))
        assert (row.row_count, row.score_min, row.score_max) == (
            len(values),
            values.min(),
            values.max(),
        )
        for estimate, quantile in (
            (row.score_q1, 0.25),
            (row.score_median, 0.5),
            (row.score_q3, 0.75),
        ):
            assert_rank_is_close(values, estimate, quantile)


def test_feature_medians(spark, location):
    stored_features = pd.read_parquet(f"{location}/stored_features.parquet")
    training = stored_features[
        pd.to_datetime(stored_features.window_stop).dt.year < 2018
    ]
    rows = approx_feature_medians(spark, location).collect()
    assert len(rows) == 10
    for row in rows:
        finite_values = training[row.feature][np.isfinite(training[row.feature])]
        assert (row.present, row.missing) == (
            len(finite_values),
            len(training) - len(finite_values),
        )
        assert_rank_is_close(finite_values, row.median_estimate, 0.5)
