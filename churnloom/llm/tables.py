"""Schemas and reader for the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read `<location>/<name>.parquet`, which may be a file or a directory.

    A single-file `documents` table may have only one row group, so it is rebalanced for parallelism.
    """
    df = spark.read.schema(CORPUS_SCHEMAS[name]).parquet(f"{location}/{name}.parquet")
    return (
        df.hint("rebalance")
        if name == "documents" and len(df.inputFiles()) == 1
        else df
    )
