"""Vocabulary of the terms (categories and tokens) seen in training, with no minimum frequency."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    octet_length,
)

from churnloom.config import KEY
from churnloom.encoding.spec import FeatureSpec
from churnloom.functions.text import tokens
from churnloom.operators.joins import Dimension, join_star
from churnloom.operators.ordering import with_rank
from churnloom.operators.reshape import unpivot_features
from churnloom.sources.scratch import stage

MISSING_CATEGORY = "missing_value"
VOCABULARY_SCHEMA = "feature string, term string, term_index int"

# Vocabularies up to this size are broadcast; larger ones use a shuffle join.
COPY_LIMIT_BYTES = 16 << 20

_ROW_OVERHEAD_BYTES = 32


def category_sql(name: str) -> str:
    """Return SQL that casts a nominal column to string and maps nulls to `MISSING_CATEGORY`."""
    return f"coalesce(string(`{name}`), '{MISSING_CATEGORY}')"


def explode_terms(
    rows: DataFrame, spec: FeatureSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per category or token occurrence, with the `keep` columns, `feature` and `term`."""
    terms = unpivot_features(
        rows, {name: category_sql(name) for name in spec.nominal}, "term", keep
    )
    for name in spec.names("list"):
        terms = terms.union(rows.select(*keep, lit(name), explode(tokens(name))))
    return terms.withColumn("term", col("term").cast("string"))


def term_columns(spec: FeatureSpec) -> list[Column]:
    """Return a category column per nominal feature and a token array column per list feature."""
    return [
        *(expr(category_sql(name)) for name in spec.nominal),
        *map(tokens, spec.names("list")),
    ]


@dataclass(frozen=True)
class Vocabulary:
    """A lookup table of each feature's terms, indexed from 0 in code-point order, with size statistics."""

    terms: DataFrame
    widths: dict[str, int]
    size_bytes: int

    @classmethod
    def fit(cls, train_df: DataFrame, spec: FeatureSpec) -> Vocabulary:
        """Fit the vocabulary for all nominal and list features in one pass."""
        ranked = with_rank(
            explode_terms(train_df, spec).distinct(), ["term"], "rank", by=["feature"]
        )
        terms = stage(
            ranked.selectExpr("feature", "term", "int(rank - 1) AS term_index")
        )
        row_bytes = octet_length("feature") + octet_length("term") + _ROW_OVERHEAD_BYTES
        feature_stats = (
            terms.groupBy("feature").agg(count("*"), F.sum(row_bytes)).collect()
        )
        term_counts = {feature: width for feature, width, _ in feature_stats}
        widths = {name: term_counts.get(name, 0) for name in spec.textual}
        return cls(terms, widths, sum(size for _, _, size in feature_stats))

    @property
    def is_small(self) -> bool:
        """Whether the vocabulary is small enough to broadcast."""
        return self.size_bytes <= COPY_LIMIT_BYTES

    def index(self, rows: DataFrame, how: str) -> DataFrame:
        """Add `term_index` by joining on `feature` and `term`. `rows` must include the `KEY` column."""
        if self.is_small:
            return rows.join(broadcast(self.terms), ["feature", "term"], how)
        return join_star(
            rows,
            [Dimension(self.terms, "term", how, within=["feature"])],
            spread_by=[KEY],
        )

    def one_hot(self, rows: DataFrame, spec: FeatureSpec) -> DataFrame:
        """Return the one-hot index for each row and nominal feature, or null for unseen categories."""
        categories = explode_terms(rows, FeatureSpec.of(nominal=spec.nominal), [KEY])
        return self.index(categories, "left").select(
            KEY,
            "feature",
            col("term").alias("category"),
            col("term_index").alias("category_index"),
            look_up_by_feature(self.widths).alias("width"),
        )

    def token_counts(self, rows: DataFrame, name: str) -> DataFrame:
        """Count occurrences of each in-vocabulary token per row for one list feature."""
        counts = (
            explode_terms(rows, FeatureSpec.of(list=[name]), [KEY])
            .groupBy(KEY, "feature", "term")
            .agg(count("*").alias("token_count"))
        )
        return self.index(counts, "inner").selectExpr(
            KEY, "term AS token", "term_index AS token_index", "token_count"
        )


def look_up_by_feature(values: dict[str, int | str]) -> Column:
    """Build an expression that maps the `feature` column to its entry in `values`."""
    if not values:
        return lit(None)
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {value!r}" for name, value in values.items()
    )
    return expr(f"CASE feature {when_clauses} END")
