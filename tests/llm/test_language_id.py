"""Test the linear-chain CRF against path enumeration, and language identification on synthetic languages."""

from itertools import pairwise, product

import numpy as np
import pytest

from churnloom.llm import queries
from churnloom.llm.crf import forward_backward
from churnloom.llm.language_id import LanguageModel, LanguageSetting
from churnloom.llm.tables import read_corpus_table
from churnloom.sources.scratch import create_local_dataframe
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_prose,
)


def labelled(spark, rows):
    return create_local_dataframe(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    doc_counts = dict(zip(SYLLABLES, (400, 60, 12)))
    rows = [
        (generate_prose(100, seed, lang), lang)
        for lang, count in doc_counts.items()
        for seed in range(count)
    ]
    rows += [(None, "ka"), ("123", "digits"), (generate_prose(100, 0, "vel"), None)]
    return LanguageModel.fit(
        labelled(spark, rows), LanguageSetting(max_training_rows=60, steps=60)
    )


def test_forward_backward_matches_path_enumeration():
    rng = np.random.default_rng(0)
    bounds = np.array([0, 2, 2, 7, 8, 12])
    emissions = 3 * rng.normal(size=(12, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((12, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(np.unique(bounds)):
        positions = np.arange(start, end)
        paths = np.array(list(product(range(3), repeat=end - start)))
        path_weights = np.exp(
            emissions[positions, paths].sum(axis=1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        for path, probability in zip(paths, path_weights / path_weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = forward_backward(emissions, transitions, bounds)
    assert actual.marginals == pytest.approx(
        marginals
    ) and actual.transitions == pytest.approx(transition_counts)


def test_identifies_unseen_texts_including_rare_languages(spark, model):
    rows = [
        (generate_prose(12, f"new {seed}", lang), lang)
        for lang in SYLLABLES
        for seed in range(30)
    ]
    assert model.languages == sorted(SYLLABLES)
    assert all(
        row.lang_pred == row.lang
        for row in model.identify(labelled(spark, rows)).collect()
    )


def test_segments_code_switched_text_and_resolves_shared_words_from_context(
    spark, model
):
    assert (np.diag(model.transitions) == model.transitions.max(axis=1)).all()
    segments = {
        lang: f"{generate_prose(size, 'x', lang)} mia {generate_prose(size, 'end', lang)}"
        for lang, size in (("vel", 10), ("ka", 30))
    }
    text = " ".join(segments.values())
    (row,) = model.identify(make_documents_df(spark, [(1, text)])).collect()
    assert row.spans == [
        (0, len(segments["vel"]) - 1, "vel"),
        (len(segments["vel"]) + 1, len(text) - 1, "ka"),
    ]
    assert (row.lang_pred, row.score) == ("ka", pytest.approx(0.74, abs=0.03))


def test_only_texts_without_letters_are_undetermined(spark, model):
    accent_df = make_documents_df(spark, [(70, chr(0x301))])
    rows = model.identify(
        make_edge_case_documents(spark).unionByName(accent_df, allowMissingColumns=True)
    ).collect()
    assert len(rows) == len(make_edge_case_rows()) + 1
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1 and row.spans
        else:
            assert (row.lang_pred, row.score, row.spans) == ("und", 0, [])
    assert model.identify(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([("a", "only")], ("only", 1))]
)
def test_fit_handles_empty_or_single_language_training_data(spark, rows, expected):
    model = LanguageModel.fit(labelled(spark, rows), LanguageSetting(steps=2))
    assert model.identify(make_documents_df(spark, [(1, "b c")])).select(
        "lang_pred", "score"
    ).collect() == [expected]


def test_query_identifies_language_of_held_out_documents(spark, samples):
    location = str(samples / "sf0.01")
    predictions_df = queries.language_id(spark, location).join(
        read_corpus_table(spark, location, "documents"), "doc_id"
    )
    is_correct = [
        row.lang_pred == row.lang for row in predictions_df.filter("held_out").collect()
    ]
    assert 200 < len(is_correct) < 300 and np.mean(is_correct) > 0.98
