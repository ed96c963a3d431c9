"""Test data for the corpus tests. All text, languages and pages are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

from churnloom.sources.scratch import create_local_dataframe

SYLLABLES = {
    "ka": ("ka", "ki", "ku", "ta", "to", "mi", "na", "shi", "ro", "a", "o"),
    "vel": ("vel", "ar", "ith", "en", "dor", "wyn", "gal", "ad", "mi", "a", "os"),
    "žu": ("žu", "če", "prz", "šk", "vý", "ně", "ol", "sk", "ro", "o", "ia"),
}

# Texts chosen to exercise edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "Two  WORDS\r\n",
    "12 345 !?",
    "a\xa0 b\xa0  c \xa0d\x85 e\x1c  f \0 g",
    "it's I'LL ' s a's,.\n\nnext.\n Next.\n's end. ",
    "ΟΔΟΣ İstanbul STRASSE straße e" + chr(0x301) + " 語言 \U0001f600",
    "<|endoftext|> x<|startoftext|>",
    "x" * 3000,
]

# Names that collide with columns the operators create, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "score",
    "kept",
    "features",
    "label",
    "prediction",
    "probability",
    "row",
    "lot",
    "fold",
    "n_words",
    "matches",
    "contaminated",
    "shard",
    "slot",
    "pool",
    "ids",
    "start",
    "shingles",
    "set_id",
    "identity",
    "component_id",
    "lang_pred",
    "spans",
    "quality_score",
    "payload",
    "_salt",
    "odd.name",
)


def words(num_words: int, seed: object, language: str = "ka") -> list[str]:
    rng = random.Random(f"{seed} {language}")
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    ]


def generate_prose(num_words: int, seed: object, language: str = "ka") -> str:
    """Generate text with twelve words per sentence and three sentences per line."""
    tokens = words(num_words, seed, language)
    sentences = [
        " ".join(tokens[start : start + 12]).capitalize() + "."
        for start in range(0, num_words, 12)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def generate_junk_text(seed: int) -> str:
    tokens = words(90, seed)
    variants = [
        " ".join(word + "#$%&*"[i % 5] * 3 for i, word in enumerate(tokens)),
        " ".join(word.upper() + "!!" for word in tokens),
        " | ".join(tokens),
        " ".join(tokens[:2] * 45),
    ]
    return variants[seed % len(variants)]


def make_documents_df(spark: SparkSession, rows: object) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) pairs."""
    return create_local_dataframe(spark, list(rows), "doc_id bigint, text string")


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering edge-case and very long texts, duplicates, and null, negative and reused ids."""
    duplicate_row = (50, generate_prose(60, "twice"))
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (-3, generate_prose(30_000, "long")),
        duplicate_row,
        duplicate_row,
        (50, generate_prose(70, "same id")),
        (None, generate_prose(80, "no id")),
        (None, None),
    ]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create a DataFrame from `make_edge_case_rows` with a string column per `CONFLICTING_COLUMNS` name."""
    return make_documents_df(spark, make_edge_case_rows()).selectExpr(
        "*", *(f"'own' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )
