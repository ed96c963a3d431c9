"""Test that each pipeline stage filters out exactly the documents it targets."""

import pytest

import corpus_pipeline
from churnloom.llm.tables import CORPUS_SCHEMAS
from churnloom.sources.scratch import create_local_dataframe, stage_as_table
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    SYLLABLES,
    generate_junk_text,
    generate_prose,
)

BENCHMARK_ITEM = generate_prose(24, "item")


@pytest.fixture
def location(spark, tmp_path):
    create_local_dataframe(
        spark, [(1, BENCHMARK_ITEM)], CORPUS_SCHEMAS["benchmark"]
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    create_local_dataframe(spark, [], CORPUS_SCHEMAS["documents"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    return str(tmp_path)


def test_each_stage_removes_only_its_target_rows(spark, location):
    languages = list(SYLLABLES) * 30
    valid_rows = [
        (n, generate_prose(100, n, lang), lang) for n, lang in enumerate(languages)
    ]
    valid_rows += [
        (None, generate_prose(100, "no id"), None),
        (99, generate_prose(20_000, "long"), "ka"),
    ]
    rejected_by_stage = [
        [
            *((100 + n, generate_junk_text(n), "ka") for n in range(12)),
            (120, None, None),
            (121, "", "ka"),
        ],
        [
            (
                200,
                " ".join(generate_prose(60, "mixed", lang) for lang in SYLLABLES),
                None,
            )
        ],
        [(300, valid_rows[0][1] + " Kata.", "ka"), valid_rows[1]],
        [
            (
                400,
                f"{generate_prose(60, 'before')} {BENCHMARK_ITEM} {generate_prose(60, 'after')}",
                "ka",
            )
        ],
    ]
    input_rows = [(*row, None, None) for row in valid_rows + sum(rejected_by_stage, [])]
    docs_df = create_local_dataframe(spark, input_rows, CORPUS_SCHEMAS["documents"])
    docs_df = docs_df.selectExpr(
        "*", *(f"'own' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )
    expected_dtypes = docs_df.dtypes

    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for stage_number, (_, apply_stage) in enumerate(filter_stages, start=1):
        docs_df = stage_as_table(apply_stage(spark, docs_df, location))
        expected = valid_rows + sum(rejected_by_stage[stage_number:], [])
        assert docs_df.dtypes == expected_dtypes
        assert sorted((row[:3] for row in docs_df.collect()), key=repr) == sorted(
            expected, key=repr
        )
    segments = pack(spark, docs_df, location).collect()
    assert {segment.doc_id for segment in segments} == {row[0] for row in valid_rows}
    assert all(len(segment.ids) == 4 * segment.length for segment in segments)


def test_empty_corpus_passes_through_all_stages(spark, location):
    assert corpus_pipeline.run(spark, location).collect() == []
