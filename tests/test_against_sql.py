"""Compare every query that has an exact, deterministic result with its reference SQL."""

from importlib import import_module

import pytest

from tests.comparison import assert_matches_sql

PACKAGES = ("features", "encoding", "evaluation", "models", "plans", "streaming")

# Together, these queries cover every operator that switches plans for large inputs.
SIZE_DEPENDENT = (
    "feature_table",
    "cohort_funnel",
    "member_month_vulnerability",
    "practitioner_distance",
    "roc_curve",
    "score_quantiles",
    "ranked_outreach_list",
    "encoded_feature_names",
    "churn_by_segment",
)


def collect_queries_with_reference_sql() -> dict:
    queries_by_name = {}
    for package in PACKAGES:
        statements = vars(import_module(f"churnloom.{package}.plain_sql"))
        for name, query in vars(import_module(f"churnloom.{package}.queries")).items():
            if callable(query) and name.upper() in statements:
                queries_by_name[name] = (query, statements[name.upper()])
    return queries_by_name


QUERIES = collect_queries_with_reference_sql()


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, rough, name):
    query, sql = QUERIES[name]
    assert_matches_sql(query(spark, rough), sql, rough)


@pytest.mark.parametrize("name", SIZE_DEPENDENT)
def test_large_input_plan_matches_reference_sql(spark, rough, as_if_large, name):
    query, sql = QUERIES[name]
    assert_matches_sql(query(spark, rough), sql, rough)
