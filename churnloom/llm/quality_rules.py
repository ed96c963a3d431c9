"""Filtering by rules that vote, instead of rules that must all pass.

A label model learns from the whole corpus how reliable each rule is, so that one unusual measure need
not cost a good document its place. Only built-in functions touch the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from churnloom.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from churnloom.llm.text_signals import with_text_signals
from churnloom.sources.scratch import stage

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


class QualityRule(NamedTuple):
    """Two SQL conditions over the text signals. The rule abstains where neither holds."""

    name: str
    bad_if: str
    good_if: str


QUALITY_RULES = (
    QualityRule("length", "n_words < 10", "n_words >= 50"),
    QualityRule(
        "word_length",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        "word_chars BETWEEN 3.5 * n_words AND 7 * n_words",
    ),
    QualityRule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    QualityRule(
        "non_letters",
        "n_non_letters > 0.12 * word_chars",
        "n_non_letters < 0.08 * word_chars",
    ),
    QualityRule(
        "letterless_words",
        "n_letterless_words > 0.2 * n_words",
        "n_letterless_words < 0.05 * n_words",
    ),
    QualityRule(
        "capitals", "n_capitals > 0.4 * word_chars", "n_capitals < 0.15 * word_chars"
    ),
    QualityRule(
        "exclamations",
        "n_exclamations > 0.2 * n_words",
        "n_exclamations < 0.05 * n_words",
    ),
    QualityRule(
        "sentences",
        "n_words >= 50 AND n_sentence_marks NOT BETWEEN 0.01 * n_words AND 0.5 * n_words",
        "n_sentence_marks BETWEEN 0.025 * n_words AND 0.25 * n_words",
    ),
    QualityRule(
        "repeated_lines",
        "n_dup_lines > 0.35 * n_lines",
        "n_lines >= 3 AND n_dup_lines < 0.1 * n_lines",
    ),
    QualityRule(
        "repeated_phrases",
        "n_repeat_words > 0.2 * n_words",
        "n_repeat_words < 0.05 * n_words",
    ),
    QualityRule(
        "vocabulary",
        "n_distinct_words < pow(n_words, 0.7)",
        "n_distinct_words > pow(n_words, 0.85)",
    ),
)


def build_vote_columns(rules: Sequence[QualityRule]) -> dict[str, Column]:
    """Each rule's vote, for rows that have the text signals. No rule speaks for a text without words."""
    return {
        rule.name: when(expr(rule.bad_if), BAD)
        .when(expr(rule.good_if) & (col("n_words") > 0), GOOD)
        .otherwise(ABSTAIN)
        for rule in rules
    }


def apply_quality_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    min_probability: float = 0.5,
    keep_text: bool = True,
) -> DataFrame:
    """Add the text signals, `base_failed`, `quality_probability` and the verdict `kept` to every row.

    A text fails outright if it has under 10 words, as null and empty ones do, or if over a fifth of its
    words lie in repeated phrases. Otherwise its posterior probability decides. Texts of any length are
    measured whole, once. Repeated rows each count and get the same verdict, other columns may be null,
    and those named like an added one are replaced. An empty table stays empty.
    """
    measured = with_text_signals(documents)
    measured = stage(measured if keep_text else measured.drop("text"))
    votes = build_vote_columns(rules)
    words = col("n_words")
    return measured.withColumns(
        {
            "base_failed": (words < MIN_WORDS)
            | (100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * words),
            "quality_probability": LabelModel.fit(measured, votes).posterior(votes),
        }
    ).withColumn(
        "kept", ~col("base_failed") & (col("quality_probability") >= min_probability)
    )
