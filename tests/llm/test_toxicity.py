"""Test toxicity scoring on held-out texts. All abusive words and sentences are synthetic test data."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32

from churnloom.llm import queries
from churnloom.llm.lexicon import Lexicon
from churnloom.llm.tables import read_corpus_table
from churnloom.llm.toxicity import ToxicityFeaturizer, ToxicityModel, ToxicityConfig
from churnloom.sources.scratch import create_local_dataframe
from tests.builders import pairwise_auc
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_prose,
)

FAST_SETTING = ToxicityConfig(max_training_rows=1000, trees=4)


def make_corpus(spark, seeds):
    """Build a corpus in which every fourth text ends with two toxic words absent from the built-in lexicons."""
    toxic_suffixes = [
        f" zorblax{'aeiu'[n % 16 // 4]} grumfel" * (n % 4 == 0) for n in seeds
    ]
    return make_documents_df(
        spark,
        [
            (n, generate_prose(40 + n % 50, n) + suffix)
            for n, suffix in zip(seeds, toxic_suffixes)
        ],
    )


def make_labels_df(spark, rows):
    return create_local_dataframe(spark, list(rows), "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    labels = [
        *((n, int(n % 4 == 0)) for n in range(100, 500)),
        (None, 1),
        (101, None),
        (104, 0),
        (0, 0),
        (50, 0),
    ]
    docs_df = make_corpus(spark, range(100, 500)).unionByName(
        make_edge_case_documents(spark), allowMissingColumns=True
    )
    return ToxicityModel.fit(docs_df, make_labels_df(spark, labels), FAST_SETTING)


def test_features_handle_obfuscation_and_respect_document_boundaries():
    texts = ["You are an 1D10T!!", "a b c d you", "idiot a b c you", "st*pid sooo", ""]
    features = ToxicityFeaturizer([Lexicon.of([])]).of(
        pa.array(texts), np.zeros(len(texts), int)
    )
    assert features["insult_density"] == pytest.approx([1 / 4, 0, 1 / 5, 0, 0])
    assert features["aimed_density"] == pytest.approx([1 / 4, 0, 0, 0, 0])
    assert (
        features["exclamation_rate"][0] == 2 / 4
        and features["capital_rate"][0] == 3 / 10
    )
    assert features["obfuscation_rate"][3] == 2 / 3
    assert all(values[-1] == 0 for values in features.values())


def test_learned_lexicon_flags_unseen_toxic_texts(spark, model):
    obfuscated_df = make_documents_df(
        spark, [(4000, generate_prose(50, "masked") + " Z0RBL4XES GRUMF3L")]
    )
    for row in model.score(
        make_corpus(spark, range(500, 700)).union(obfuscated_df)
    ).collect():
        assert row.score > 0.9 if row.doc_id % 4 == 0 else row.score < 0.1


def test_edge_case_rows_score_low_and_preserve_columns(spark, model):
    scored_df = model.score(make_edge_case_documents(spark))
    assert sorted(scored_df.columns) == sorted(make_edge_case_documents(spark).columns)
    rows = scored_df.collect()
    assert len(rows) == len(make_edge_case_rows())
    assert all(
        0 <= row.score < 0.5 and row.features == row.probability == "own"
        for row in rows
    )
    assert model.score(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("labels", "is_high"), [([], False), ([0] * 30, False), ([1] * 30, True)]
)
def test_fit_handles_empty_or_single_class_labels(spark, labels, is_high):
    docs_df = make_corpus(spark, range(30))
    model = ToxicityModel.fit(
        docs_df, make_labels_df(spark, enumerate(labels)), FAST_SETTING
    )
    assert {row.score > 0.5 for row in model.score(docs_df).collect()} == {is_high}


def test_query_meets_auc_threshold_on_held_out_documents(spark, samples):
    location = str(samples / "sf0.01")
    scored_df = queries.toxicity(spark, location).join(
        read_corpus_table(spark, location, "labels"), "doc_id"
    )
    rows = scored_df.filter(crc32(col("doc_id").cast("string")) % 3 == 1).collect()
    assert all(row.held_out and row.predicted == (row.score >= 0.7) for row in rows)
    assert pairwise_auc([row.toxic for row in rows], [row.score for row in rows]) > 0.8
