"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from dataclasses import replace

import pyarrow as pa
import pytest
from pyspark.sql.functions import count, spark_partition_id

from churnloom.llm import plain_sql, queries
from churnloom.llm.components import connected_components
from churnloom.llm.frames import Workspace, with_group_aggregates
from churnloom.llm.heavy_light import JaccardSetting, find_candidates
from churnloom.llm.jaccard_join import drop_near_duplicates, jaccard_join
from churnloom.llm.shingles import build_shingle_sets
from churnloom.sources.scratch import create_local_dataframe
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_documents,
    make_edge_case_rows,
    words,
)

DEFAULT_SETTING = JaccardSetting()


def reference_shingles(text, size):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def reference_jaccard_join(rows, setting):
    shingle_sets = [reference_shingles(text, setting.shingle_words) for _, text in rows]
    neighbours = [
        {
            index
            for index, right in enumerate(shingle_sets)
            if left and 100 * len(left & right) >= setting.percent * len(left | right)
        }
        for left in shingle_sets
    ]
    result = []
    for index, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {index}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - visited
        ids = [rows[node][0] for node in visited if rows[node][0] is not None]
        result.append(
            (
                doc_id,
                len(shingle_sets[index]),
                min(ids, default=None),
                len(neighbours[index] - {index}),
            )
        )
    return result


def make_near_duplicate_rows():
    """Build a near-duplicate cluster, a transitive chain, near-threshold texts, and short small-vocabulary texts."""
    rng, base, chain, texts = (
        random.Random(1),
        words(120, "crowd"),
        words(260, "chain"),
        [],
    )
    for i in range(70):
        replacements = {
            rng.randrange(120): f"w{rng.randrange(9)}" for _ in range(i % 4)
        }
        texts.append(
            [replacements.get(position, word) for position, word in enumerate(base)]
        )
    texts += [chain[start : start + 60] for start in range(0, 200, 5)]
    texts += [words(14, "edge")[:size] for size in range(1, 15)]
    texts += [rng.choices("ab", k=rng.randint(1, 14)) for _ in range(120)]
    texts += [base[:50] + words(size, size) for size in range(0, 40, 2)]
    texts = [" ".join(text) for text in texts] + [
        " ".join(base).upper(),
        "É b",
        "é b",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    return list(zip(rng.sample(range(-50, 5000), len(texts)), texts))


@pytest.mark.parametrize(
    "setting",
    [
        replace(DEFAULT_SETTING, block_shingles=700),
        replace(DEFAULT_SETTING, boundary=10**6),
        JaccardSetting(
            shingle_words=2, percent=50, subset_size=3, boundary=12, block_shingles=300
        ),
    ],
)
def test_join_matches_reference_for_any_size_boundary(spark, setting):
    rows = make_near_duplicate_rows() + make_edge_case_rows()[-5:]
    assert_same_rows(
        jaccard_join(make_documents_df(spark, rows), setting).collect(),
        reference_jaccard_join(rows, setting),
    )


def test_shingle_set_sizes_match_reference_for_edge_cases():
    texts = [text or "" for _, text in make_edge_case_rows()]
    assert [len(shingles) for shingles in build_shingle_sets(pa.array(texts), 5)] == [
        len(reference_shingles(text, 5)) for text in texts
    ]


def test_deduplication_keeps_one_full_row_per_component(spark):
    deduplicated_df = drop_near_duplicates(make_edge_case_documents(spark))
    assert deduplicated_df.dtypes == make_edge_case_documents(spark).dtypes
    assert_same_rows(
        deduplicated_df.collect(),
        [
            (*row, *["own"] * len(CONFLICTING_COLUMNS))
            for row in set(make_edge_case_rows())
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(make_documents_df(spark, [])).collect() == []


def test_boundary_selects_enumeration_for_small_sets_and_scan_for_large_sets(spark):
    rng = random.Random(2)
    shingle_sets = [sorted(rng.sample(range(60), 4)) for _ in range(600)]
    shingle_sets += [
        list(range(1000 * pair + shift, 1000 * pair + 300))
        for pair in range(1, 9)
        for shift in (0, 1)
    ]
    rows = [
        (set_id, len(shingles), shingles)
        for set_id, shingles in enumerate(shingle_sets)
    ]
    with Workspace(spark, "test") as workspace:
        sets_df = create_local_dataframe(
            spark, rows, "set_id bigint, n_shingles bigint, shingles array<bigint>"
        )
        assert find_candidates(sets_df, DEFAULT_SETTING, workspace).boundary == 4


def test_path_and_star_graphs_each_form_one_component(spark):
    path = random.Random(3).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (7000, 7000),
    ]
    with Workspace(spark, "test") as workspace:
        actual = connected_components(
            create_local_dataframe(spark, edges, "node bigint, other bigint"), workspace
        ).collect()
    assert sorted(actual) == [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in [*range(101, 400), 999]
    ]


def test_group_aggregates_spread_skewed_key_across_partitions(spark, as_if_large):
    skewed_df = spark.range(6000).selectExpr("id", "if(id < 4000, 0, id) AS key")
    actual = (
        with_group_aggregates(skewed_df, "key", "id", size=count("*"))
        .select("key", "size", spark_partition_id())
        .collect()
    )
    assert len(actual) == 6000 and all(
        size == (1 if key else 4000) for key, size, _ in actual
    )
    assert max(Counter(partition_id for *_, partition_id in actual).values()) < 1500


def test_query_matches_reference_sql(spark, samples):
    location = str(samples / "sf0.01")
    assert_matches_sql(
        queries.ngram_jaccard_join(spark, location),
        plain_sql.NGRAM_JACCARD_JOIN,
        location,
    )
