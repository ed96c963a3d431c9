"""Test text signals against a Python reference, and both weakly supervised filters on synthetic junk text."""

import re
from collections import Counter

import numpy as np
import pytest

from churnloom.llm import queries
from churnloom.llm.label_model import run_expectation_maximisation
from churnloom.llm.quality_classifier import QualityClassifier
from churnloom.llm.quality_rules import apply_quality_rules
from churnloom.llm.tables import read_corpus_table
from churnloom.llm.text_signals import SIGNALS, with_text_signals
from tests.llm.corpus import (
    make_documents_df,
    generate_junk_text,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_prose,
    words,
)


def reference_quality_signals(text):
    text = text or ""
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_lines": len(lines),
        "n_distinct_words": len(set(tokens)),
        "n_letterless_words": sum(not any(map(str.isalpha, token)) for token in tokens),
        "n_capitals": sum(map(str.isupper, text)),
        "n_exclamations": text.count("!"),
    }


def mixed(spark, seeds):
    """Build a corpus in which every fifth document is junk, marked by a negative ID."""
    return make_documents_df(
        spark,
        [
            (
                (-n, generate_junk_text(n))
                if n % 5 == 0
                else (n, generate_prose(40 + n % 200, n))
            )
            for n in seeds
        ],
    )


def test_signals_and_filter_decisions_are_correct_for_edge_cases(spark):
    repetition_cases = [
        "a a a a a a",
        "a b c d e",
        "a b c d e x a b c d e a b c d e f",
        "l\nl\n \n \nl\r\n#$\n#$",
        "a\vb",
    ]
    docs_df = make_edge_case_documents(spark).unionByName(
        make_documents_df(spark, enumerate(repetition_cases)), allowMissingColumns=True
    )
    scored_df = apply_quality_rules(docs_df)
    assert sorted(scored_df.columns) == sorted(
        {*docs_df.columns, *SIGNALS, "base_failed", "quality_probability"}
    )
    rows = scored_df.collect()
    assert len(rows) == len(make_edge_case_rows()) + len(repetition_cases)
    for row in rows:
        assert reference_quality_signals(row.text).items() <= row.asDict().items()
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (not row.base_failed and row.quality_probability >= 0.5)


def test_text_signals_plan_has_no_shuffle_or_python_udf(spark):
    plan = (
        with_text_signals(make_documents_df(spark, make_edge_case_rows()).coalesce(1))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        not re.search("Exchange|Python|Arrow", plan)
        and plan.count("array_remove(split(") == 1
    )


def test_expectation_maximisation_recovers_labelling_function_accuracies():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.linspace(0.99, 0.7, 6)
    accuracy_on_bad = np.linspace(0.5, 0.95, 6)
    is_good = rng.random((50_000, 1)) < 0.7
    is_correct = rng.random((50_000, 6)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_good == is_correct, 1, -1) * (
        rng.random(is_correct.shape) < 0.8
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimates = run_expectation_maximisation(patterns, counts.astype(float))
    assert np.hstack(estimates) == pytest.approx(
        [0.7, *accuracy_on_good, *accuracy_on_bad], abs=0.02
    )


def test_rules_reject_junk_but_tolerate_one_failed_rule(spark):
    unpunctuated_df = make_documents_df(spark, [(1000, " ".join(words(150, "verse")))])
    rows = apply_quality_rules(
        mixed(spark, range(1, 400)).union(unpunctuated_df), keep_text=False
    ).collect()
    assert all(row.kept == (row.doc_id > 0) for row in rows)


def test_rules_keep_all_documents_in_clean_corpus(spark):
    assert all(
        row.kept
        for row in apply_quality_rules(
            mixed(spark, range(1, 900)).filter("doc_id > 0")
        ).collect()
    )


def test_classifier_trained_on_weak_labels_scores_unseen_and_edge_case_texts(spark):
    model = QualityClassifier.fit(
        mixed(spark, range(1, 400)).union(
            make_documents_df(spark, make_edge_case_rows())
        ),
        max_training_rows=300,
    )
    assert all(
        row.kept == (row.doc_id > 0)
        for row in model.score(mixed(spark, range(400, 600))).collect()
    )

    rows = model.score(make_edge_case_documents(spark)).collect()
    assert len(rows) == len(make_edge_case_rows()) and all(
        0 <= row.quality_score <= 1 for row in rows
    )
    assert {row.quality_score for row in rows if not (row.text or "").strip()} == {0}
    assert len({(row.text, row.quality_score) for row in rows}) == len(
        {row.text for row in rows}
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        apply_quality_rules(empty_df).collect()
        == QualityClassifier.fit(empty_df).score(empty_df).collect()
        == []
    )


@pytest.mark.parametrize("query", [queries.quality_rules, queries.quality_classifier])
def test_filter_decisions_agree_with_unseen_labels(spark, samples, query):
    location = str(samples / "sf0.01")
    labelled_rows = (
        query(spark, location)
        .join(read_corpus_table(spark, location, "labels"), "doc_id")
        .collect()
    )
    for quality in (0, 1):
        assert (
            np.mean(
                [row.kept == quality for row in labelled_rows if row.quality == quality]
            )
            > 0.9
        )
