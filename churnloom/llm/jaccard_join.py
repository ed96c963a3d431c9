"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate identical shingle sets, so exact duplicates are never compared.
2. Prune sets that have more unique shingles than any match could be missing. Counting the shingles in one
   slice of the hash range across all sets is enough to prune most of a corpus.
3. Use `heavy_light` to find the blocks that each remaining set must probe.
4. In each task, compare a bounded number of probe sets with one block, returning only counts and local components.
5. Merge the local connected components into global ones.

No step loses a match. Only a 64-bit hash collision between shingles could change the result.
"""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sha1,
    struct,
    unhex,
    when,
    xxhash64,
)

from churnloom.llm.components import connected_components
from churnloom.llm.frames import (
    Workspace,
    salted_join,
    aggregate_with_salts,
    text_or_empty,
    with_group_aggregates,
)
from churnloom.llm.heavy_light import Candidates, JaccardSetting, find_candidates
from churnloom.llm.shingles import (
    local_connected_components,
    intersection_sizes,
    with_shingles,
)
from churnloom.operators.joins import prefilter_by_keys
from churnloom.operators.ordering import keep_first_per_key
from churnloom.session import register_module_by_value
from churnloom.sources.scratch import stage_as_table

register_module_by_value(__name__)

log = logging.getLogger(__name__)

# How much wider the hash slice in step 2 is than the fraction of shingles a match may be missing.
_SLICE_MARGIN = 0.1


def jaccard_join(
    documents: DataFrame, config: JaccardSetting = JaccardSetting()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each row of `documents`.

    `component_id` is the smallest non-null id in the row's connected component, including its own, and
    `n_links` counts the other rows it matches directly. Texts are never truncated. Null texts and texts
    without words match nothing. Duplicate rows match each other, and rows that share an id remain
    separate rows. Other columns are ignored, and empty input produces empty output.
    """
    return _assign_components(documents, config).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame, config: JaccardSetting = JaccardSetting()
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each `jaccard_join` component, with all its columns.

    A hash of the text breaks ties, including in components where every id is null. Rows with the same id
    and text are deduplicated even if they have no words.
    """
    rows = _assign_components(documents, config)
    representatives = keep_first_per_key(
        rows, ["component"], [asc_nulls_last("doc_id"), "text_key"]
    )
    join_key = struct(
        col("doc_id").cast("bigint").alias("doc_id"), _text_key().alias("text_key")
    )
    keyed_df = documents.select(join_key.alias("identity"), struct("*").alias("row"))
    keys_to_keep = representatives.select(
        struct("doc_id", "text_key").alias("identity")
    )
    deduplicated_df = keep_first_per_key(
        keyed_df, ["identity"], [xxhash64(col("row").cast("string"))]
    )
    return deduplicated_df.join(keys_to_keep, "identity", "left_semi").select("row.*")


def _assign_components(documents: DataFrame, config: JaccardSetting) -> DataFrame:
    """Return the `jaccard_join` rows along with their `text_key` and a non-null `component` number."""
    texts = documents.select(
        col("doc_id").cast("bigint"), "text", _text_key().alias("text_key")
    )
    with Workspace(documents.sparkSession, "jaccard") as workspace:
        rows, sets, candidate_keys = _prefilter_sets(texts, config, workspace)
        candidate_texts = prefilter_by_keys(
            texts.drop("doc_id"), candidate_keys, "text_key"
        ).dropDuplicates(["text_key"])
        full_sets = with_shingles(
            candidate_texts.join(candidate_keys, "text_key"), config.shingle_words
        )
        full_sets = workspace.settle(
            full_sets.select("set_id", "copies", "n_shingles", "shingles")
        )

        candidates = find_candidates(full_sets, config, workspace)
        log.info(
            "Sets of up to %d shingles enumerate subsets; larger ones scan lists",
            candidates.boundary,
        )
        matches = workspace.settle(_verify_candidates(full_sets, candidates, config))
        roots = connected_components(
            matches.selectExpr("set_id AS node", "root AS other"), workspace
        )
        sets_with_roots = workspace.settle(
            sets.join(
                matches.groupBy("set_id").agg(F.sum("links").alias("links")),
                "set_id",
                "left",
            )
            .join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
            .withColumn("root", coalesce("root", "set_id"))
        )

        set_components = with_group_aggregates(
            sets_with_roots, "root", "set_id", component_id=F.min("first_doc")
        )
        has_words = col("n_shingles") > 0
        return stage_as_table(
            salted_join(rows, set_components, "fingerprint", "row_id").select(
                "doc_id",
                "text_key",
                "n_shingles",
                when(has_words, col("root"))
                .otherwise(col("row_id"))
                .alias("component"),
                when(has_words, col("component_id"))
                .otherwise(col("doc_id"))
                .alias("component_id"),
                when(has_words, expr("copies - 1 + coalesce(links, 0)"))
                .otherwise(0)
                .alias("n_links"),
            )
        )


def _prefilter_sets(
    texts: DataFrame, config: JaccardSetting, workspace: Workspace
) -> tuple[DataFrame, ...]:
    """Return the rows with a `row_id`, their distinct sets, and the sets that pass the hash slice filter."""
    sliced_df = with_shingles(
        texts, config.shingle_words, 1 - config.percent / 100 + _SLICE_MARGIN
    )
    # Use a short-lived workspace: the slices are the join's largest table and no later step needs them.
    with Workspace(texts.sparkSession, "slices") as slice_workspace:
        rows = slice_workspace.settle(
            sliced_df.drop("text").withColumn("row_id", monotonically_increasing_id())
        )
        aggregations = {
            "set_id": F.min("row_id"),
            "copies": count("*"),
            "first_doc": F.min("doc_id"),
        }
        sets = workspace.settle(
            aggregate_with_salts(rows, "fingerprint", "row_id", **aggregations)
        )

        # A shingle is unique to a set if both have the same minimum row id and the same row count.
        unique_shingle_counts = (
            rows.select("row_id", explode("shingles").alias("shingle"))
            .groupBy("shingle")
            .agg(F.min("row_id").alias("set_id"), count("*").alias("copies"))
            .groupBy("set_id", "copies")
            .agg(count("*").alias("own"))
        )
        candidate_keys = (
            rows.withColumnRenamed("row_id", "set_id")
            .join(sets.select("set_id", "copies"), "set_id")
            .join(unique_shingle_counts, ["set_id", "copies"], "left")
            .filter(
                (col("n_shingles") > 0) & (coalesce("own", lit(0)) <= config.slack())
            )
            .select("set_id", "copies", "text_key")
        )
        return (
            workspace.settle(rows.drop("shingles")),
            sets,
            workspace.settle(candidate_keys),
        )


def _verify_candidates(
    sets: DataFrame, candidates: Candidates, config: JaccardSetting
) -> DataFrame:
    """Compare probe sets with block members. Blocks with many probes are processed in several chunks."""
    percent = config.percent
    chunk_counts = aggregate_with_salts(
        candidates.visits, "block", "set_id", turns=config.parts()
    )
    probes = salted_join(candidates.visits, chunk_counts, "block", "set_id").selectExpr(
        "set_id",
        "block",
        "pmod(xxhash64(set_id, block), turns) AS turn",
        "true AS visits",
    )
    members = candidates.homes.join(chunk_counts, "block").selectExpr(
        "set_id", "block", "explode(sequence(0, turns - 1)) AS turn", "false AS visits"
    )
    chunk_assignments = (
        probes.union(members)
        .groupBy("set_id", "block", "turn")
        .agg(
            bool_or("visits").alias("visits"), bool_or(~col("visits")).alias("resides")
        )
    )
    chunks = chunk_assignments.join(sets, "set_id").groupBy("block", "turn")
    schema = "set_id bigint, root bigint, links bigint"
    return chunks.applyInArrow(
        lambda chunk: _find_similar_pairs(chunk, percent), schema
    )


def _find_similar_pairs(chunk: pa.Table, percent: int) -> pa.Table:
    """Return the sets with a match in one chunk. A pair counts only when its larger set is the probe."""
    chunk = chunk.sort_by([("n_shingles", "ascending"), ("set_id", "ascending")])
    ids, sizes, copies = (
        chunk[name].to_numpy() for name in ("set_id", "n_shingles", "copies")
    )
    probes, members = (
        np.flatnonzero(chunk[flag].to_numpy()) for flag in ("visits", "resides")
    )
    overlaps = intersection_sizes(chunk["shingles"].combine_chunks(), probes, members)
    is_similar = 100 * overlaps >= percent * (
        sizes[probes, None] + sizes[members] - overlaps
    )
    row, column = np.nonzero(is_similar & (probes[:, None] > members))
    left, right = probes[row], members[column]

    match_counts = np.bincount(left, copies[right], len(ids)) + np.bincount(
        right, copies[left], len(ids)
    )
    sorted_ids, ranks = np.unique(ids, return_inverse=True)
    roots = sorted_ids[
        local_connected_components(len(ids), ranks[left], ranks[right])[ranks]
    ]
    return pa.table(
        {"set_id": ids, "root": roots, "links": match_counts.astype(np.int64)}
    ).filter(match_counts > 0)


def _text_key() -> Column:
    return unhex(sha1(text_or_empty()))
