"""Test shard assignment and the balance and stability of the shard lookup table."""

import re
from collections import Counter

import pytest

from churnloom.llm.sharding import ShardTable, assign_shards, write_shards
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    make_edge_case_rows,
)


def test_slots_are_assigned_round_robin_by_shard_preference():
    table, owners = ShardTable([5, 2, 9], 31), {}
    while len(owners) < 31:
        shard = (2, 5, 9)[len(owners) % 3]
        preferences = list(table.preferences(shard))
        assert sorted(preferences) == list(range(31))
        owners[next(slot for slot in preferences if slot not in owners)] = shard
    assert dict(enumerate(table.owners)) == owners


def test_slots_are_balanced_and_shard_removal_reassigns_few_other_slots():
    before = ShardTable().owners
    after = ShardTable([shard for shard in range(64) if shard != 7]).owners
    assert set(Counter(before).values()) == {1024, 1025}
    assert sum(old != new for old, new in zip(before, after) if old != 7) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(
    "arguments",
    [([],), ([1, 1],), (range(8), 7), (range(8), 100), (range(8), 2**31 - 1)],
)
def test_shard_table_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        ShardTable(*arguments)


def test_rows_are_sharded_evenly_without_shuffle_or_python_udf(spark, as_if_large):
    table = ShardTable(range(8), 1009)
    sharded_df = assign_shards(spark.range(16_000), table, key="id")
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and not re.search(
        "hashpartitioning|Python|Arrow|RDD", plan
    )
    rows = sharded_df.collect()
    assert all(row.shard == table.owners[row.slot] for row in rows)
    assert all(
        1800 < size < 2200 for size in Counter(row.shard for row in rows).values()
    )


def test_edge_case_and_empty_inputs_round_trip(spark, folder):
    rows = write_shards(
        make_edge_case_documents(spark), folder / "odd", ShardTable(range(4), 101)
    ).collect()
    assert_same_rows([(row.doc_id, row.text) for row in rows], make_edge_case_rows())
    assert len({(row.doc_id, row.shard) for row in rows}) == len(
        {row.doc_id for row in rows}
    )
    assert (folder / "odd").names("shard=*") == sorted(
        {f"shard={row.shard}" for row in rows}
    )
    assert write_shards(make_documents_df(spark, []), folder / "empty").collect() == []
