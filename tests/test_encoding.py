"""Test the feature encoder on a small dataset with hand-computed vectors."""

import math

import numpy as np
import pytest

from churnloom.encoding import vocabulary
from churnloom.encoding.encoder import FeatureEncoder
from churnloom.encoding.numeric import apply_numeric, fit_numeric
from churnloom.encoding.spec import FeatureSpec
from churnloom.encoding.vectors import SparseVectorBatch
from churnloom.sources.scratch import create_local_dataframe

SPEC = FeatureSpec.of(
    list=["topics"], nominal=["plan"], count=["calls"], interval=["amount", "never"]
)
SCHEMA = "features_id string, amount double, never double, calls long, plan string, topics string"
TRAINING_ROWS = [
    ("t1", 1.0, None, 4, "b", "b b A"),
    ("t2", 2.0, math.nan, 4, "", "a\u00a0b"),
    ("t3", 3.0, math.inf, 4, "b", None),
    ("t4", 10.0, None, 4, None, " "),
    ("t5", math.nan, None, 4, "missing_value", ""),
]
UNSEEN_ROWS = [
    ("u1", -math.inf, 5.0, None, "unseen", "new a a"),
    ("u2", -1.0, None, 6, None, None),
]

SLOT_NAMES = [
    "amount",
    "calls",
    "plan_",
    "plan_b",
    "plan_missing_value",
    "topics_A",
    "topics_a",
    "topics_b",
]
EXPECTED_VECTORS = {
    "t1": [1, 4, 0, 1, 0, 1, 0, 2],
    "t2": [2, 4, 1, 0, 0, 0, 1, 1],
    "t3": [3, 4, 0, 1, 0, 0, 0, 0],
    "t4": [10, 4, 0, 0, 1, 0, 0, 0],
    "t5": [2.5, 4, 0, 0, 1, 0, 0, 0],
    "u1": [2.5, 0, 0, 0, 0, 0, 2, 0],
    "u2": [-1, 6, 0, 0, 1, 0, 0, 0],
}


@pytest.fixture(scope="module")
def training(spark):
    return create_local_dataframe(spark, TRAINING_ROWS, SCHEMA)


@pytest.fixture(scope="module")
def all_rows(spark):
    return create_local_dataframe(spark, TRAINING_ROWS + UNSEEN_ROWS, SCHEMA)


@pytest.fixture(scope="module")
def encoder(training):
    return FeatureEncoder.fit(training, SPEC)


def encode_dense_vectors(encoder, df):
    table = encoder.transform(df).toArrow()
    vectors = SparseVectorBatch.from_table(table)
    return dict(
        zip(
            table["features_id"].to_pylist(),
            vectors.columns(np.arange(encoder.width)).tolist(),
        )
    )


def test_slots_are_ordered_by_feature_kind_and_code_point(encoder):
    assert [
        (row.slot, row.slot_name) for row in sorted(encoder.slot_names().collect())
    ] == list(enumerate(SLOT_NAMES))


@pytest.mark.parametrize(
    "copy_limit", [vocabulary.COPY_LIMIT_BYTES, 0], ids=["copied", "joined"]
)
def test_broadcast_and_joined_vocabularies_produce_same_vectors(
    encoder, all_rows, monkeypatch, copy_limit
):
    monkeypatch.setattr(vocabulary, "COPY_LIMIT_BYTES", copy_limit)
    assert encode_dense_vectors(encoder, all_rows) == EXPECTED_VECTORS
    entries = [
        (key, slot, v)
        for key, values in EXPECTED_VECTORS.items()
        for slot, v in enumerate(values)
        if v
    ]
    assert sorted(encoder.entries(all_rows).collect()) == entries


def test_encoder_save_load_round_trip(encoder, all_rows, folder):
    encoder.save(folder)
    loaded = FeatureEncoder.load(folder)
    assert loaded.spec == SPEC
    assert (
        encode_dense_vectors(loaded, all_rows.select(*reversed(all_rows.columns)))
        == EXPECTED_VECTORS
    )


def test_z_scores_use_imputed_values_and_leave_constants_unscaled(training, all_rows):
    amount, never, calls = numeric_params = fit_numeric(
        training, SPEC, standardize=True
    )
    assert (amount.fill, amount.mean, amount.deviation) == pytest.approx(
        (2.5, 3.7, 3.218695)
    )
    assert (never.fill, calls.mean, calls.deviation) == (None, 4, 1)
    scaled_row = (
        apply_numeric(all_rows, numeric_params, ["features_id"])
        .filter("features_id = 'u2'")
        .first()
    )
    assert scaled_row[1:] == (pytest.approx(-4.7 / 3.218695), None, 2.0)


@pytest.mark.parametrize(
    ("spec", "expected"),
    [
        (FeatureSpec.of(count=["calls"]), [6]),
        (FeatureSpec.of(nominal=["plan"]), [0, 0, 1]),
    ],
)
def test_supports_spec_with_single_feature_kind(training, all_rows, spec, expected):
    assert (
        encode_dense_vectors(FeatureEncoder.fit(training, spec), all_rows)["u2"]
        == expected
    )


def test_numeric_codes_sort_lexicographically(spark):
    df = create_local_dataframe(
        spark, [("a", 7), ("b", 10), ("c", -1)], "features_id string, code int"
    )
    names_df = FeatureEncoder.fit(df, FeatureSpec.of(nominal=["code"])).slot_names()
    assert [row.slot_name for row in sorted(names_df.collect())] == [
        "code_-1",
        "code_10",
        "code_7",
    ]


def test_transform_rejects_missing_declared_column(encoder, all_rows):
    with pytest.raises(ValueError, match="lack declared columns: plan"):
        encoder.transform(all_rows.drop("plan"))


@pytest.mark.parametrize(
    "kinds", [{"ordinal": ["a"]}, {"count": ["a"], "list": ["a"]}, {"count": ["a`b"]}]
)
def test_rejects_invalid_specs(kinds):
    with pytest.raises(ValueError):
        FeatureSpec.of(**kinds)
