"""Size-aware candidate generation for a Jaccard similarity join (Deng, Tao and Li, 2018).

Shingles are ordered by ascending frequency. Two sets can only meet the similarity threshold if their
prefixes in that order share `subset_size` shingles. Small sets are matched by enumerating the subsets of
that size and joining on them. Large sets would have too many subsets, so they scan their shingles' posting
lists and count overlaps. The boundary between small and large is chosen to minimise the estimated cost.

Posting lists reference blocks of sets rather than individual sets. A block has bounded size and holds sets
with the same anchor shingle, so a cluster of near-duplicates takes only a few entries and is never expanded
into pairs. The result lists the blocks each set must probe to find every match no larger than itself.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from churnloom.llm.frames import (
    Workspace,
    salted_join,
    aggregate_with_salts,
    with_group_aggregates,
)

# Shingles in at most this many sets are treated as equally rare, which avoids joining their counts back.
_RARE_SHINGLE_THRESHOLD = 4

_MAX_BLOCK_SETS = 1024
_SIZE_CLASSES_PER_DOUBLING = 4


@dataclass(frozen=True)
class JaccardSetting:
    """Jaccard join configuration. Sets match if their intersection is at least `percent` of their union.

    The remaining options affect performance but never the result. Sets of up to `boundary` shingles are
    small; None selects the boundary by cost. A block holds about `block_shingles`, which bounds task memory.
    """

    shingle_words: int = 5
    percent: int = 80
    subset_size: int = 2
    boundary: int | None = None
    block_shingles: int = 1 << 19

    def __post_init__(self) -> None:
        if (
            not 1 <= self.percent <= 100
            or min(self.shingle_words, self.subset_size, self.block_shingles) < 1
        ):
            raise ValueError(
                "The percentage must be from 1 to 100, and all sizes at least 1"
            )

    def slack(self) -> Column:
        """Return the maximum number of a set's `n_shingles` that can be missing from a matching set."""
        return expr(f"n_shingles * {100 - self.percent} DIV 100")

    def parts(self) -> Column:
        """Return an aggregate expression for the number of block-sized chunks a group of sets needs."""
        load = greatest(
            col("n_shingles") / self.block_shingles, lit(1 / _MAX_BLOCK_SETS)
        )
        return least(
            ceil(F.sum(load.cast("decimal(28, 8)"))).cast("bigint"), count("*")
        )


class Candidates(NamedTuple):
    """Block assignments (`homes`) and blocks to probe (`visits`), as `set_id`, `n_shingles` and `block`."""

    homes: DataFrame
    visits: DataFrame
    boundary: int


def find_candidates(
    sets: DataFrame, config: JaccardSetting, workspace: Workspace
) -> Candidates:
    """Find the candidate blocks for distinct sets, given as `set_id`, `n_shingles` and `shingles`."""
    assignments = workspace.settle(
        _assign_blocks(
            workspace.settle(_explode_prefixes(sets, config)), config, workspace
        )
    )
    block_hits = workspace.settle(_count_block_hits(assignments, col("prefix"), config))
    boundary = (
        _choose_size_boundary(assignments, block_hits, config)
        if config.boundary is None
        else config.boundary
    )

    # Very small sets can match on fewer than `subset_size` shingles, so they must scan posting lists too.
    min_overlap = least(col("n_shingles") - config.slack(), lit(config.subset_size))
    is_small = col("n_shingles") <= boundary
    heavy = block_hits.filter(
        (~is_small | (min_overlap < config.subset_size)) & (col("hits") >= min_overlap)
    )
    light = _count_block_hits(
        assignments.filter(is_small),
        _hash_subsets(col("prefix"), config.subset_size),
        config,
    )
    columns = ("set_id", "n_shingles", "block")
    probes = workspace.settle(heavy.union(light).select(*columns).distinct())
    return Candidates(assignments.select(*columns), probes, boundary)


def _explode_prefixes(sets: DataFrame, config: JaccardSetting) -> DataFrame:
    """Return one row per `shingle` in each set's prefix, with shingles ranked by (frequency, hash)."""
    postings = sets.select("set_id", explode("shingles").alias("shingle"))
    counts = aggregate_with_salts(
        postings, "shingle", "set_id", holders=count("*")
    ).filter(col("holders") > _RARE_SHINGLE_THRESHOLD)
    common_shingles = (
        salted_join(postings, counts, "shingle", "set_id")
        .groupBy("set_id")
        .agg(
            sort_array(collect_list(struct("holders", "shingle")))["shingle"].alias(
                "common"
            )
        )
    )
    sorted_shingles = coalesce(
        concat(array_except("shingles", "common"), "common"), "shingles"
    )
    prefix = F.slice(
        sorted_shingles, 1, (config.slack() + config.subset_size).cast("int")
    )
    joined_df = sets.join(common_shingles, "set_id", "left")
    return joined_df.select("set_id", "n_shingles", explode(prefix).alias("shingle"))


def _assign_blocks(
    prefixes: DataFrame, config: JaccardSetting, workspace: Workspace
) -> DataFrame:
    """Assign each set a `block` and a sorted `prefix` of the shingles it shares with other prefixes."""
    counts = aggregate_with_salts(
        prefixes, "shingle", "set_id", holders=count("*")
    ).filter("holders > 1")
    anchored_df = (
        salted_join(prefixes, counts, "shingle", "set_id")
        .groupBy("set_id", "n_shingles")
        .agg(
            sort_array(collect_list(struct("holders", "shingle")))["shingle"].alias(
                "by_count"
            )
        )
        .withColumns(
            {"prefix": sort_array("by_count"), "anchor": element_at("by_count", -1)}
        )
        .drop("by_count")
    )
    sized_df = with_group_aggregates(
        workspace.settle(anchored_df), "anchor", "set_id", parts=config.parts()
    )
    return sized_df.withColumn(
        "block", xxhash64("anchor", pmod(xxhash64("set_id"), "parts"))
    )


def _count_block_hits(
    assignments: DataFrame, keys: Column, config: JaccardSetting
) -> DataFrame:
    """Count the keys each set shares with each block, as `hits`, after filtering on compatible set size."""
    keyed_df = assignments.select(
        "set_id", "n_shingles", "block", explode(keys).alias("key")
    )
    size_bounds = F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most")
    postings = keyed_df.groupBy("key", "block").agg(*size_bounds)
    salted_postings = aggregate_with_salts(keyed_df, "key", "set_id").join(
        postings, "key"
    )
    return (
        salted_join(keyed_df.drop("block"), salted_postings, "key", "set_id")
        .filter(f"least <= n_shingles AND 100 * most >= {config.percent} * n_shingles")
        .groupBy("set_id", "n_shingles", "block")
        .agg(count("*").alias("hits"))
    )


def _hash_subsets(elements: Column, size: int) -> Column:
    """Return a hash for each subset of `size` elements of a sorted array."""
    if size == 1:
        return elements

    def hash_subsets_starting_with(first: Column) -> Column:
        remaining = F.filter(elements, lambda element: element > first)
        return transform(
            _hash_subsets(remaining, size - 1),
            lambda tail_hash: xxhash64(first, tail_hash),
        )

    return flatten(transform(elements, hash_subsets_starting_with))


def _choose_size_boundary(
    assignments: DataFrame, block_hits: DataFrame, config: JaccardSetting
) -> int:
    """Return the set size cutoff at which subset enumeration saves the most posting list reads and writes.

    Scanning reads every entry in a set's posting lists. Enumeration writes one entry per subset and reads
    about one per subset for each block of the set's anchor. Sizes fall into at most a few hundred buckets.
    """
    num_subsets = lit(1.0)
    for i in range(config.subset_size):
        num_subsets *= greatest(F.size("prefix") - i, lit(0)) / (i + 1)
    savings = block_hits.select("n_shingles", col("hits").alias("saving")).union(
        assignments.select("n_shingles", -num_subsets * (1 + col("parts")))
    )
    size_bucket = floor(_SIZE_CLASSES_PER_DOUBLING * log2("n_shingles"))
    buckets = sorted(
        savings.groupBy(size_bucket).agg(F.max("n_shingles"), F.sum("saving")).collect()
    )
    cumulative_savings = zip(
        accumulate(saving for _, _, saving in buckets), (size for _, size, _ in buckets)
    )
    return max([(0, 0), *cumulative_savings])[1]
