"""Test the generic operators against brute-force results on inputs with hot keys, ties and nulls."""

import math
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, expr, lit, rand, spark_partition_id

from churnloom.operators import joins, sampling
from churnloom.operators.joins import (
    Dimension,
    broadcast_if_small,
    flag_unmatched,
    join_star,
    prefilter_by_keys,
)
from churnloom.operators.ordering import (
    keep_first_per_key,
    with_running_totals,
    with_rank,
)
from churnloom.operators.quantiles import equal_frequency_splits, exact_quantiles
from churnloom.sources.scratch import create_local_dataframe
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def grouped():
    """Return (group, id, value) rows skewed towards one group and one value."""
    rng = random.Random(1)
    groups = rng.choices(["hot", "cold", None], weights=[8, 1, 1], k=600) + ["single"]
    return [
        (group, n, rng.choice([0.5, rng.randrange(-50, 50) / 7]))
        for n, group in enumerate(groups)
    ]


def make_grouped_df(spark, rows):
    return create_local_dataframe(spark, rows, "group string, id long, value double")


def group_rows(rows):
    return {
        group: [row for row in rows if row[0] == group]
        for group in {row[0] for row in rows}
    }


def make_labelled_df(spark, negatives, positives):
    rows = [(f"row-{n}", int(n < positives)) for n in range(negatives + positives)]
    return create_local_dataframe(spark, rows, "features_id string, quit_plan int")


def largest_partition_share(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_ranks(spark, grouped, as_if_large):
    ranked_df = with_rank(
        make_grouped_df(spark, grouped), [desc("value"), "id"], "rank", by=["group"]
    )
    expected = [
        (*row, rank)
        for rows in group_rows(grouped).values()
        for rank, row in enumerate(
            sorted(rows, key=lambda row: (-row[2], row[1])), start=1
        )
    ]
    assert_same_rows(ranked_df.collect(), expected)


def test_running_totals(spark, grouped, as_if_large):
    totals_df = with_running_totals(
        make_grouped_df(spark, grouped), ["id"], ["value"], by=["group"]
    )
    expected = []
    for rows in group_rows(grouped).values():
        values = [row[2] for row in rows]
        for row, running_total, next_value in zip(
            rows, accumulate(values), [*values[1:], None]
        ):
            expected.append((*row, running_total, sum(values), next_value))
    assert_same_rows(totals_df.collect(), expected)


def test_ranking_distributes_single_constant_group_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = spark.range(8000).withColumns({"group": lit("all"), "value": lit(0.5)})
    assert (
        largest_partition_share(with_rank(df, ["value", "id"], "rank", by=["group"]))
        < 0.25
    )


def test_keep_first_per_key_preserves_whole_rows(spark, grouped):
    deduplicated_df = keep_first_per_key(
        make_grouped_df(spark, grouped), ["group"], ["value", desc("id")]
    )
    expected = [
        min(rows, key=lambda row: (row[2], -row[1]))
        for rows in group_rows(grouped).values()
    ]
    assert_same_rows(deduplicated_df.collect(), expected)


def test_exact_quantiles(spark, grouped, as_if_large):
    quantiles = {"low": 0, "tenth": 0.1, "middle": 0.5, "upper": 0.75, "high": 1}
    actual_df = exact_quantiles(
        make_grouped_df(spark, [*grouped, ("hot", 0, None)]),
        "value",
        quantiles,
        by=["group"],
    )
    expected = [
        (
            group,
            len(rows),
            *np.quantile([row[2] for row in rows], list(quantiles.values())).tolist(),
        )
        for group, rows in group_rows(grouped).items()
    ]
    assert_same_rows(actual_df.collect(), expected)


@pytest.mark.parametrize("by", [["group"], []])
def test_quantiles_are_exact_for_large_groups(spark, as_if_large, by):
    df = spark.range(0, 90_001, numPartitions=6).selectExpr(
        "CASE WHEN id % 3 = 0 THEN NULL WHEN id < 100 THEN 'tiny' ELSE 'large' END AS group",
        "id",
        "if(id % 4 = 0, 0.1D, sin(id)) AS value",
    )
    quantiles = {
        "low": 0,
        "quarter": 0.25,
        "middle": 0.5,
        "beside_it": 0.5002,
        "upper": 0.9,
        "high": 1,
    }
    groups = group_rows(df.collect()) if by else {None: df.collect()}
    expected = [
        (
            len(rows),
            *np.quantile(
                [row.value for row in rows], list(quantiles.values())
            ).tolist(),
        )
        for rows in groups.values()
    ]
    assert_same_rows(
        exact_quantiles(df, "value", quantiles, by).drop("group").collect(), expected
    )


def test_equal_frequency_splits_handle_high_and_low_cardinality(spark, as_if_large):
    rows = [("many", 0, float(n)) for n in range(100)] + [
        ("few", 0, v) for v in [0.0] * 97 + [1.0, 2.0]
    ]
    splits_df = equal_frequency_splits(
        make_grouped_df(spark, rows), "value", 4, by=["group"]
    )
    expected = [
        ("many", 24.0),
        ("many", 49.0),
        ("many", 74.0),
        ("few", 0.0),
        ("few", 1.0),
    ]
    assert_same_rows(splits_df.collect(), expected)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salting_reduces_skew_without_changing_join_result(spark, as_if_large, how):
    skewed_key = expr(
        "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 3 = 0 THEN NULL ELSE id % 1000 END"
    )
    fact_df = spark.range(12_000).withColumn("key", skewed_key)
    dimension_df = spark.range(900).selectExpr("id AS key", "id * 2 AS payload")
    salted_df = join_star(
        fact_df, [Dimension(dimension_df, "key", how)], spread_by=["id"]
    )
    unsalted_df = fact_df.join(dimension_df, "key", how)
    assert_same_rows(salted_df.collect(), unsalted_df.collect())
    assert largest_partition_share(unsalted_df) > 0.5
    assert largest_partition_share(salted_df) < 0.25


@pytest.mark.parametrize(("groups", "is_broadcast"), [(10, True), (50_000, False)])
def test_broadcasts_only_small_lookups(
    spark, as_if_large, monkeypatch, groups, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_LOOKUP_BYTES", 10_000)
    df = spark.range(100_000).withColumn("key", col("id") % groups)
    joined_df = df.join(broadcast_if_small(df.groupBy("key").count()), "key")
    assert (
        "BroadcastHashJoin" in joined_df._jdf.queryExecution().executedPlan().toString()
    ) == is_broadcast


def test_prefilter_keeps_all_matching_keys_with_few_false_positives(spark, as_if_large):
    ids = {
        row.id
        for row in prefilter_by_keys(
            spark.range(50_000), spark.range(0, 50_000, 50), "id"
        ).collect()
    }
    assert ids >= set(range(0, 50_000, 50)) and len(ids) < 5000


def test_flag_unmatched_does_not_duplicate_rows(spark):
    right_df = create_local_dataframe(spark, [[1], [1], [None]], "id long")
    assert_same_rows(
        flag_unmatched(spark.range(3), right_df, ["id"], "gone").collect(),
        [(0, 1), (1, 0), (2, 1)],
    )


@pytest.mark.parametrize(
    ("negatives", "positives"), [(9000, 1001), (13, 2), (7, 0), (0, 1), (0, 0)]
)
def test_split_and_fold_sizes_are_exact(spark, negatives, positives):
    total = negatives + positives
    rows = sampling.stratified_folds(
        sampling.stratified_split(make_labelled_df(spark, negatives, positives))
    )
    rows = rows.collect()
    assert len({row.features_id for row in rows}) == total

    test_labels = [row.quit_plan for row in rows if row.result_set == "test"]
    assert len(test_labels) == math.ceil(total / 5)
    assert abs(sum(test_labels) * total - len(test_labels) * positives) <= total / 2

    for labels in ([0], [1], [0, 1]):
        sizes = Counter(row.fold for row in rows if row.quit_plan in labels)
        assert set(sizes) <= {0, 1, 2}
        assert (
            max(sizes[fold] for fold in range(3))
            - min(sizes[fold] for fold in range(3))
            <= 1
        )


def test_split_depends_on_seed_not_input_order(spark):
    df = make_labelled_df(spark, 400, 50)
    split = set(sampling.stratified_split(df).collect())
    assert (
        set(sampling.stratified_split(df.orderBy(rand(3)).repartition(5)).collect())
        == split
    )
    assert set(sampling.stratified_split(df, seed=7).collect()) != split


def test_split_rejects_null_labels(spark):
    df = create_local_dataframe(
        spark, [("a", 1), ("b", None)], "features_id string, quit_plan int"
    )
    with pytest.raises(ValueError, match="0 or 1"):
        sampling.stratified_split(df)
