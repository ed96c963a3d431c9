"""Tests for benchmark contamination detection, checked against a full dynamic programming edit distance."""

import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from churnloom.llm.decontamination import (
    BenchmarkIndex,
    ContaminationSetting,
    find_contamination,
)
from churnloom.llm.edit_distance import find_closest_passage
from churnloom.sources.scratch import create_local_dataframe
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_prose,
    words,
)


def reference_edit_distance_row(pattern, text, starts_anywhere):
    row = [0 if starts_anywhere else j for j in range(len(text) + 1)]
    for i, pattern_symbol in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def apply_random_edits(item, num_edits, rng):
    edited_item = list(item)
    for position in sorted(rng.sample(range(len(item)), num_edits), reverse=True):
        edited_item[position : position + 1] = rng.choice(
            [[], [f"new{position}"], [f"new{position}", item[position]]]
        )
    return edited_item


def make_benchmark_df(spark, rows):
    return create_local_dataframe(spark, rows, "item_id bigint, text string")


@given(st.text("abc", min_size=1, max_size=80), st.text("abc", max_size=100))
def test_closest_passage_matches_reference_edit_distance(pattern, text):
    min_distance = min(reference_edit_distance_row(pattern, text, starts_anywhere=True))
    start, end, distance = find_closest_passage(pattern, text, min_distance)
    assert (
        distance
        == min_distance
        == reference_edit_distance_row(pattern, text[start:end], starts_anywhere=False)[
            -1
        ]
    )
    assert find_closest_passage(pattern, text, min_distance - 1) is None


@pytest.mark.parametrize("recall", [0.95, 0.99])
def test_meets_target_recall_at_max_edit_distance(recall):
    rng = random.Random(4)
    items = [
        words(size, f"item {size}") for size in (5, 9, 15, 20, 31, 45, 60, 64, 65, 150)
    ]
    table = pa.table(
        {"item_id": range(len(items)), "text": [" ".join(item) for item in items]}
    )
    index = BenchmarkIndex(table, ContaminationSetting(recall=recall))

    detected_at_limit = []
    for item_id, item in enumerate(items):
        max_edits = len(item) // 5
        variants = [
            apply_random_edits(item, num_edits, rng)
            for num_edits in [0, *[max_edits] * 40, *[max_edits + 2] * 5]
        ]
        texts = [
            words(i % 9, i) + variant + words(i % 7, -i)
            for i, variant in enumerate(variants)
        ]
        for text, matches in zip(
            texts, index.matches(pa.array([" ".join(text) for text in texts]))
        ):
            min_distance = min(
                reference_edit_distance_row(item, text, starts_anywhere=True)
            )
            assert all(
                (match[0], match[3]) == (item_id, min_distance)
                and min_distance <= max_edits
                for match in matches
            )
            assert matches or min_distance > 0
            detected_at_limit += [bool(matches)] * (min_distance == max_edits)
    assert (
        len(detected_at_limit) > 250
        and sum(detected_at_limit) / len(detected_at_limit) >= recall
    )


def build_benchmark_index(items):
    table = pa.table(
        {"item_id": range(len(items)), "text": [" ".join(item) for item in items]}
    )
    return BenchmarkIndex(table, ContaminationSetting())


def compute_match_rate(matches, expected_distance):
    """Return the fraction of texts where text i matches only item i, at the expected edit distance."""
    pairs_per_text = [
        [(match[0], match[3]) for match in text_matches] for text_matches in matches
    ]
    return sum(
        pairs == [(item_id, expected_distance)]
        for item_id, pairs in enumerate(pairs_per_text)
    ) / len(pairs_per_text)


@pytest.mark.parametrize("size", [5, 10, 16, 30, 60, 150])
def test_detects_items_truncated_at_text_boundaries(size):
    items = [
        [f"w{item_id}x{position}" for position in range(size)] for item_id in range(100)
    ]
    index = build_benchmark_index(items)
    num_truncated = size // 5
    for retained_slice in (slice(num_truncated, None), slice(-num_truncated)):
        texts = pa.array([" ".join(item[retained_slice]) for item in items])
        unbatched_matches = [
            index.matches(texts[i : i + 1])[0] for i in range(len(texts))
        ]
        assert (
            min(
                compute_match_rate(unbatched_matches, num_truncated),
                compute_match_rate(index.matches(texts), num_truncated),
            )
            >= 0.95
        )
    assert index.matches(pa.array(["", "!"])) == [[], []]


@pytest.mark.parametrize("size", [10, 15, 19, 30, 47, 60])
@pytest.mark.parametrize(
    ("deletes", "inserts"), [(True, False), (False, True), (True, True)]
)
def test_meets_target_recall_for_contiguous_edits(size, deletes, inserts):
    items = [
        [f"w{item_id}x{position}" for position in range(size)] for item_id in range(300)
    ]
    num_edits, texts = size // 5, []
    for item_id, item in enumerate(items):
        edit_start = num_edits + item_id % (size - 2 * num_edits)
        edited_item = (
            item[:edit_start]
            + ["new"] * num_edits * inserts
            + item[edit_start + num_edits * deletes :]
        )
        texts.append(" ".join(words(9, item_id) + edited_item + words(9, -item_id)))
    assert (
        compute_match_rate(
            build_benchmark_index(items).matches(pa.array(texts)), num_edits
        )
        >= 0.95
    )


def test_match_spans_ignore_case_punctuation_and_block_size(spark):
    first_item, second_item = (" ".join(words(20, seed)) for seed in "ab")
    reformatted_item = first_item.upper().replace(" ", ",\n ")
    texts = [
        f"é\U0001f600 {reformatted_item}! {generate_prose(90, 1)} {second_item}",
        generate_prose(300, 2),
        first_item[:60],
        first_item[60:],
        "so what",
    ]
    benchmark_df = make_benchmark_df(
        spark,
        [
            (1, first_item),
            (1, first_item),
            (None, second_item),
            (3, "so what"),
            (4, None),
            (5, ""),
        ],
    )
    expected = [
        (None, len(texts[0]) - len(second_item), len(texts[0]), 0),
        (1, 3, 3 + len(reformatted_item), 0),
    ]
    for block_bytes in (10_000, 100):
        setting = ContaminationSetting(block_bytes=block_bytes)
        rows = sorted(
            find_contamination(
                make_documents_df(spark, enumerate(texts)).coalesce(1),
                benchmark_df,
                setting,
            ).collect()
        )
        assert [(row.contaminated, row.matches) for row in rows] == [
            (True, expected),
            *[(False, [])] * 4,
        ]


def test_preserves_edge_case_rows_and_detects_match_at_end_of_long_text(spark):
    result_df = find_contamination(
        make_edge_case_documents(spark),
        make_benchmark_df(spark, [(7, dict(make_edge_case_rows())[-3][-150:])]),
    )
    assert sorted(result_df.columns) == sorted(make_edge_case_documents(spark).columns)
    rows = result_df.collect()
    assert len(rows) == len(make_edge_case_rows()) and [
        row.doc_id for row in rows if row.contaminated
    ] == [-3]


def test_empty_tables_have_no_matches(spark):
    result_df = find_contamination(
        make_documents_df(spark, [(1, "a b c d e")]), make_benchmark_df(spark, [])
    )
    assert result_df.select("contaminated", "matches").collect() == [(False, [])]
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a b c d e")])
        ).collect()
        == []
    )
    empty_index = BenchmarkIndex(
        pa.table({"item_id": [1], "text": [""]}), ContaminationSetting()
    )
    assert empty_index.matches(pa.array(["", "a b"])) == [[], []]
