"""Queries that run each corpus operator with its standard settings on the full tables in a directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from churnloom.llm.decontamination import find_contamination
from churnloom.llm.jaccard_join import jaccard_join
from churnloom.llm.language_id import LanguageModel
from churnloom.llm.packing import pack_documents
from churnloom.llm.quality_classifier import QualityClassifier
from churnloom.llm.quality_rules import apply_quality_rules
from churnloom.llm.sharding import write_shards
from churnloom.llm.tables import read_corpus_table
from churnloom.llm.token_files import read_token_files, write_token_files
from churnloom.llm.tokenizing import TextEncoder, tokenizer_path
from churnloom.llm.toxicity import ToxicityModel
from churnloom.llm.warc import read_warc, write_warc
from churnloom.sources.scratch import scratch_folder

TOXICITY_THRESHOLD = 0.7


def benchmark_decontamination(spark: SparkSession, location: str) -> DataFrame:
    """Flag documents that contain a benchmark item or a near duplicate of one, with match locations."""
    documents, benchmark = (
        read_corpus_table(spark, location, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark).select(
        "doc_id", "contaminated", "matches"
    )


def token_files(spark: SparkSession, location: str) -> DataFrame:
    """Write the corpus as binary token files, then read back each document's position and checksum."""
    folder = scratch_folder(spark, "tokens")
    encoder = TextEncoder(tokenizer_path("byte_bpe_50k.json"), end_id=0)
    write_token_files(read_corpus_table(spark, location, "documents"), folder, encoder)
    folder.delete_at_exit()
    return read_token_files(folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_classifier(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's quality score and `kept` flag from a weakly supervised linear model."""
    documents = read_corpus_table(spark, location, "documents")
    return (
        QualityClassifier.fit(documents)
        .score(documents)
        .select("doc_id", "quality_score", "kept")
    )


def ngram_jaccard_join(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count at a Jaccard threshold of 0.8."""
    return jaccard_join(read_corpus_table(spark, location, "documents"))


def packing(spark: SparkSession, location: str) -> DataFrame:
    """Return all document chunks, packed into 4,096-token sequences of roughly equal cost."""
    return pack_with_checksums(read_corpus_table(spark, location, "documents")).drop(
        "ids"
    )


def pack_with_checksums(documents: DataFrame) -> DataFrame:
    """Pack documents with the word-level tokenizer and add a checksum for each chunk."""
    chunks = pack_documents(
        documents, TextEncoder(tokenizer_path("word_bpe_49k.json"), end_id=2)
    )
    return chunks.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
        "ids",
    )


def toxicity(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's calibrated toxicity probability, holding out a third of the labels."""
    documents, labels = (
        read_corpus_table(spark, location, name) for name in ("documents", "labels")
    )
    held_out = _is_held_out(remainder=1, folds=3)
    scored_df = ToxicityModel.fit(documents, labels.filter(~held_out)).score(documents)
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_rules(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's main text signals and whether it passes the weighted rule vote."""
    documents = read_corpus_table(spark, location, "documents").select("doc_id", "text")
    signal_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored_df = apply_quality_rules(documents, keep_text=False)
    return scored_df.select(
        "doc_id", *signal_cols, "base_failed", "kept", "quality_probability"
    )


def sharding(spark: SparkSession, location: str) -> DataFrame:
    """Write the documents to 64 balanced shards, then read back each document's slot and shard."""
    folder = scratch_folder(spark, "shards")
    sharded_df = write_shards(read_corpus_table(spark, location, "documents"), folder)
    folder.delete_at_exit()
    return sharded_df.select(
        "doc_id", "slot", "shard", crc32("text").alias("text_crc32")
    )


def language_id(spark: SparkSession, location: str) -> DataFrame:
    """Predict each document's primary language and language spans, holding out a quarter from training."""
    documents = read_corpus_table(spark, location, "documents")
    held_out = _is_held_out(remainder=2, folds=4)
    predictions = LanguageModel.fit(documents.filter(~held_out)).identify(documents)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def warc_round_trip(spark: SparkSession, location: str) -> DataFrame:
    """Write the pages to WARC with payload deduplication, then read back each record's metadata."""
    folder = scratch_folder(spark, "warc")
    write_warc(read_corpus_table(spark, location, "pages"), folder)
    folder.delete_at_exit()
    records = read_warc(folder, with_payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _is_held_out(remainder: int, folds: int) -> Column:
    """Return whether the CRC32 of `doc_id` assigns a row to the given fold. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(remainder)
