"""Feature encoder that maps each row to a sparse vector with a fixed layout.

Slots (vector indices) are ordered as interval columns, count columns, each nominal column's
categories, then each list column's tokens. The vector is stored in two columns: `numbers` holds the
value of every numeric slot, and `term_slots` holds one slot index per term occurrence in the row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    lit,
    posexplode,
)

from churnloom.config import KEY
from churnloom.encoding.numeric import NumericRule, fit_numeric
from churnloom.encoding.spec import FeatureSpec
from churnloom.encoding.vectors import look_up_slots
from churnloom.encoding.vocabulary import (
    VOCABULARY_SCHEMA,
    Vocabulary,
    look_up_by_feature,
    term_columns,
    explode_terms,
)
from churnloom.session import run_concurrently
from churnloom.sources.folders import Folder
from churnloom.sources.scratch import create_local_dataframe


@dataclass(frozen=True)
class FeatureEncoder:
    """Encodes features consistently using numeric rules and a vocabulary fitted on training data."""

    spec: FeatureSpec
    numeric: Sequence[NumericRule]
    vocabulary: Vocabulary

    @classmethod
    def fit(
        cls, train_df: DataFrame, spec: FeatureSpec, standardize: bool = False
    ) -> FeatureEncoder:
        """Fit imputation, scaling and the vocabulary. Interval columns with no values are dropped."""
        spec.require(train_df)
        rules, vocabulary = run_concurrently(
            train_df.sparkSession,
            [
                lambda: fit_numeric(train_df, spec, standardize),
                lambda: Vocabulary.fit(train_df, spec),
            ],
        )
        return cls(spec, [rule for rule in rules if rule.fill is not None], vocabulary)

    @cached_property
    def slots(self) -> dict[str, range]:
        """The slot range of each input feature."""
        numeric_widths = {rule.name: 1 for rule in self.numeric}
        widths = {
            name: (numeric_widths | self.vocabulary.widths).get(name, 0)
            for name in self.spec.inputs
        }
        end_offsets = accumulate(widths.values())
        return {
            name: range(end - width, end)
            for (name, width), end in zip(widths.items(), end_offsets)
        }

    @property
    def width(self) -> int:
        """The number of slots in the feature vector."""
        return sum(map(len, self.slots.values()))

    def slot_names(self) -> DataFrame:
        """Return each `slot` with its source `feature`, that feature's `kind` and a readable name."""
        numeric_df = create_local_dataframe(
            self.vocabulary.terms.sparkSession,
            [
                (slot, rule.name, self.spec.kind_of(rule.name), rule.name)
                for slot, rule in enumerate(self.numeric)
            ],
            "slot int, feature string, kind string, slot_name string",
        )
        terms_df = self.vocabulary.terms.select(
            self._term_slot(),
            "feature",
            look_up_by_feature(dict(self.spec.features)).alias("kind"),
            concat_ws("_", "feature", "term").alias("slot_name"),
        )
        return numeric_df.unionByName(terms_df)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the `numbers` and `term_slots` columns, ignoring out-of-vocabulary terms.

        A small vocabulary is broadcast, which avoids a shuffle and supports streaming. A large one
        is joined, which requires `df` to be keyed by `features_id`.
        """
        self.spec.require(df)
        if self.vocabulary.is_small:
            slots = look_up_slots(self._ordered_terms, term_columns(self.spec))
            return df.withColumns({"numbers": self._numbers(), "term_slots": slots})
        term_slots_df = (
            self._known_terms(df)
            .groupBy(KEY)
            .agg(collect_list("slot").alias("term_slots"))
        )
        return df.join(term_slots_df, KEY, "left").select(
            *df.columns,
            self._numbers().alias("numbers"),
            coalesce("term_slots", array()).alias("term_slots"),
        )

    def entries(self, df: DataFrame) -> DataFrame:
        """Return the non-zero vector entries in long format: `features_id`, `slot` and `value`."""
        self.spec.require(df)
        numeric_df = df.select(KEY, posexplode(self._numbers()).alias("slot", "value"))
        categories_df = self._known_terms(df, "nominal").withColumn("value", lit(1.0))
        entries_df = numeric_df.filter(col("value") != 0).union(categories_df)
        if not self.spec.names("list"):
            return entries_df
        grouped_tokens = self._known_terms(df, "list").groupBy(KEY, "slot")
        return entries_df.union(grouped_tokens.agg(count("*").cast("double")))

    def save(self, folder: Folder) -> None:
        """Save the encoder and its spec. The metadata file is written last as a commit marker."""
        run_concurrently(
            folder.spark,
            [
                lambda: self.spec.save(folder / "feature_spec"),
                lambda: self.vocabulary.terms.write.parquet(
                    (folder / "vocabulary").path
                ),
            ],
        )
        metadata = {
            "numeric": [asdict(rule) for rule in self.numeric],
            "widths": self.vocabulary.widths,
            "vocabulary_bytes": self.vocabulary.size_bytes,
        }
        folder.write_note("encoder.json", metadata)

    @classmethod
    def load(cls, folder: Folder) -> FeatureEncoder:
        """Load an encoder written by `save`."""
        metadata = folder.read_note("encoder.json")
        if metadata is None:
            raise FileNotFoundError(f"No encoder is stored in {folder.path}")
        terms_df = folder.spark.read.schema(VOCABULARY_SCHEMA).parquet(
            (folder / "vocabulary").path
        )
        return cls(
            FeatureSpec.load(folder / "feature_spec"),
            [NumericRule(**rule) for rule in metadata["numeric"]],
            Vocabulary(terms_df, metadata["widths"], metadata["vocabulary_bytes"]),
        )

    def _numbers(self) -> Column:
        values_sql = ", ".join(rule.sql() for rule in self.numeric)
        return expr(f"CAST(array({values_sql}) AS array<double>)")

    def _term_slot(self) -> Column:
        start_offsets = {name: slots.start for name, slots in self.slots.items()}
        return (look_up_by_feature(start_offsets) + col("term_index")).alias("slot")

    def _known_terms(self, df: DataFrame, kind: str | None = None) -> DataFrame:
        spec = FeatureSpec.of(**{kind: self.spec.names(kind)}) if kind else self.spec
        indexed_df = self.vocabulary.index(explode_terms(df, spec, [KEY]), "inner")
        return indexed_df.select(KEY, self._term_slot())

    @cached_property
    def _ordered_terms(self) -> Broadcast:
        """The small vocabulary in slot order, broadcast once to each executor."""
        terms_df = self.vocabulary.terms.select("term", self._term_slot())
        sorted_terms = terms_df.toArrow().sort_by("slot")["term"].combine_chunks()
        terms_by_column = [
            (
                self.slots[name].start,
                sorted_terms.take(np.array(self.slots[name], int) - len(self.numeric)),
            )
            for name in self.spec.textual
        ]
        return terms_df.sparkSession.sparkContext.broadcast(terms_by_column)
