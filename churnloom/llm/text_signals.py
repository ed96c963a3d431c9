"""Text quality signals computed with built-in Spark functions only.

Words are delimited by ASCII whitespace. All signals are computed per row, in time roughly linear in
the text length, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    concat,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from churnloom.llm.frames import text_or_empty, with_struct_fields

REPEAT_WINDOW = 5

SIGNALS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in any five-word window that the text has twice or more",
    "n_lines": "lines with a word",
    "n_distinct_words": "different words",
    "n_letterless_words": "words without a letter",
    "n_non_letters": "code points in words that are no letters",
    "n_capitals": "upper-case letters",
    "n_exclamations": "exclamation marks",
    "n_sentence_marks": "marks that can end a sentence",
}


def with_text_signals(documents: DataFrame) -> DataFrame:
    """Add the `SIGNALS` columns, computed over the full text. All are 0 for a null or blank text."""
    text = text_or_empty()
    without_ascii_lowercase = regexp_replace(text, "[ a-z]+", "")
    parts = struct(
        array_remove(split(text, r"\s+"), "").alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
        # Only a few percent of typical prose remains, so the character counts scan a much shorter string.
        regexp_replace(without_ascii_lowercase, r"[\p{Ll}\s\p{Lo}\p{M}]+", "").alias(
            "marked"
        ),
    )
    return with_struct_fields(
        documents, _bind_once(parts, _build_signals_struct), list(SIGNALS)
    )


def _build_signals_struct(parts: Column) -> Column:
    words, lines = parts["words"], parts["lines"]

    def count_chars_excluding(pattern: str) -> Column:
        return length(regexp_replace(parts["marked"], f"{pattern}+", ""))

    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": count_chars_excluding("[^#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_distinct_words": size(array_distinct(words)),
        "n_letterless_words": regexp_count(
            concat(lit(" "), text_or_empty()), lit(r"\s[^\s\p{L}]++(?!\S)")
        ),
        "n_non_letters": count_chars_excluding(r"\p{L}"),
        "n_capitals": count_chars_excluding(r"\P{Lu}"),
        "n_exclamations": count_chars_excluding("[^!！]"),
        "n_sentence_marks": count_chars_excluding("[^.!?。！？।؟]"),
    }
    return struct(*(counts[name].cast("bigint").alias(name) for name in SIGNALS))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams.

    Most texts have none, which a cheap hash check confirms. The rest fall back to string comparison.
    """
    ngram_count = size(words) - REPEAT_WINDOW + 1
    starts = sequence(lit(0), ngram_count - 1)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def build_ngram_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_words, next_words = (
                get(sorted_ngrams, i + offset)["words"] for offset in (-1, 1)
            )
            return (ngram["words"] == prev_words) | (ngram["words"] == next_words)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(sorted_starts: Column) -> Column:
        new_word_counts = transform(
            sorted_starts,
            lambda start, i: least(
                get(sorted_starts, i + 1) - start, lit(REPEAT_WINDOW)
            ),
        )
        return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)

    hashes = transform(starts, lambda start: xxhash64(*get_ngram(start)))
    duplicate_starts = _bind_once(
        sort_array(transform(starts, build_ngram_struct)), find_duplicate_starts
    )
    return (
        when(ngram_count < 2, 0)
        .when(size(array_distinct(hashes)) == ngram_count, 0)
        .otherwise(_bind_once(duplicate_starts, count_covered_words))
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`. Spark would otherwise recompute it per array element."""
    return transform(array(value), func)[0]
