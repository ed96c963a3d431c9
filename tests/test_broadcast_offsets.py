"""Running totals broadcast one offset per range partition, never the rows themselves."""

import pytest

from churnloom.evaluation.curves import ThresholdSweep
from churnloom.operators.quantiles import equal_frequency_splits


def count_broadcast_rows(plan):
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_broadcast_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_broadcast_rows(plan.plan())
    node_rows = (
        plan.metrics().apply("numOutputRows").value()
        if plan.nodeName() == "BroadcastExchange"
        else 0
    )
    children = plan.children()
    return node_rows + sum(
        count_broadcast_rows(children.apply(i)) for i in range(children.size())
    )


def scores(spark, distinct):
    columns = (
        f"double(id div 2 % {distinct}) / {distinct} AS score",
        "int(id % 2) AS quit_plan",
    )
    return spark.range(2_000_000).selectExpr(*columns)


@pytest.mark.parametrize("distinct", [2000, 20_000])
def test_roc_auc_broadcasts_only_partition_offsets(spark, distinct):
    metrics_df = ThresholdSweep.of(scores(spark, distinct)).figures(
        "row_count", "roc_auc"
    )
    assert metrics_df.collect() == [(2_000_000, 0.5)]
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert (
        0
        < count_broadcast_rows(metrics_df._jdf.queryExecution().executedPlan())
        <= num_partitions
    )


def test_equal_frequency_splits_broadcast_only_partition_offsets(spark):
    splits_df = equal_frequency_splits(scores(spark, 20_000), "score", 4)
    assert sorted(row.score for row in splits_df.collect()) == [
        0.24995,
        0.49995,
        0.74995,
    ]
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert (
        0
        < count_broadcast_rows(splits_df._jdf.queryExecution().executedPlan())
        <= num_partitions
    )
