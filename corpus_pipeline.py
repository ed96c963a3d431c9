"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the directory containing the other
tables. All stages but the last only filter rows and preserve the input columns. See each operator's
docstring for how it handles nulls, duplicate rows and empty tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from churnloom.llm.decontamination import find_contamination
from churnloom.llm.jaccard_join import drop_near_duplicates
from churnloom.llm.language_id import LanguageModel
from churnloom.llm.quality_rules import apply_quality_rules
from churnloom.llm.queries import pack_with_checksums
from churnloom.llm.tables import read_corpus_table
from churnloom.session import build_session
from churnloom.sources.scratch import stage_as_table

# Minimum fraction of a document's words that must be in one language. Low enough to keep bilingual text.
MIN_LANGUAGE_SHARE = 0.4


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return (
        apply_quality_rules(_wrap_row_in_struct(docs), keep_text=False)
        .filter("kept")
        .select("row.*")
    )


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or no dominant language. Keep all rows if none has a `lang`."""
    model = LanguageModel.fit(docs)
    if not model.languages:
        return docs
    return (
        model.identify(_wrap_row_in_struct(docs))
        .filter(col("score") >= MIN_LANGUAGE_SHARE)
        .select("row.*")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a benchmark item from `sf_dir`."""
    annotated_df = find_contamination(
        _wrap_row_in_struct(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return annotated_df.filter("NOT contaminated").select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' token ids into 4,096-token sequences and return the sequence segments."""
    return pack_with_checksums(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("language_id", filter_by_language),
    ("ngram_jaccard_join", deduplicate_documents),
    ("benchmark_decontamination", decontaminate_documents),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter, deduplicate, decontaminate and pack the documents, materializing each stage as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, run_stage in STAGES:
        docs = stage_as_table(run_stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line and write the packed segments as Parquet."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder to write to")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


def _wrap_row_in_struct(docs: DataFrame) -> DataFrame:
    """Select `text` and nest all input columns in a `row` struct so operators cannot overwrite them."""
    return docs.select("text", struct("*").alias("row"))


if __name__ == "__main__":
    main()
