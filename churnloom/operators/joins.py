"""Skew-tolerant joins for fact tables with hot keys, such as a house account."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
)

from churnloom.sources.scratch import stage

# A key is hot if it appears in at least this fraction of fact rows, so there are at most 100 hot keys.
HOT_KEY_SHARE = 0.01

MAX_LOOKUP_BYTES = 32 << 20

# Spark estimates table size from compressed files, so millions of rows can fit under the broadcast threshold.
MAX_BROADCAST_ROWS = 200_000

# Maximum Bloom filter size in 64-bit words, which is enough for 33 million keys.
MAX_FILTER_WORDS = 1 << 21

# Hot keys cannot be detected in a stream, so a skewed join replicates the whole dimension this many times.
STREAM_SALTS = 16

_BYTES_WORTH_COUNTING = 256 << 10
_SALT = "_salt"
_SALTS_PER_PARTITION = 4


class Dimension(NamedTuple):
    """A dimension table joined on `key` and any `within` columns, whose names must match the fact table's.

    `crowded` marks the fact table as skewed on this key, and only affects streaming joins.
    """

    rows: DataFrame
    key: str
    how: str = "inner"
    within: Sequence[str] = ()
    crowded: bool = False


def join_star(
    fact_df: DataFrame, dimensions: Sequence[Dimension], spread_by: Sequence[str]
) -> DataFrame:
    """Join a fact table to its dimensions, salting hot keys to avoid skew.

    Spark broadcasts dimensions that are under the broadcast threshold and have few rows. For the rest,
    one scan of the fact table's join keys detects hot keys. Their rows are salted by a hash of the
    `spread_by` columns, and only the matching dimension rows are replicated. For streams, only the
    broadcast threshold applies, and every key of a dimension marked `crowded` is salted.
    """
    hot_keys, shuffle_keys = {}, []
    if not fact_df.isStreaming:
        shuffle_keys = [
            dim.key for dim in dimensions if _is_unsafe_auto_broadcast(dim.rows)
        ]
        large_dim_keys = [
            dim.key
            for dim in dimensions
            if dim.key in shuffle_keys or not is_small(dim.rows)
        ]
        if large_dim_keys and (
            (is_unsafe_broadcast := _is_unsafe_auto_broadcast(fact_df))
            or not is_small(fact_df)
        ):
            hot_keys = dict(
                zip(
                    large_dim_keys,
                    fact_df.freqItems(large_dim_keys, HOT_KEY_SHARE).first(),
                )
            )
            # Without a merge hint, Spark would broadcast such a fact table when joining a large dimension.
            shuffle_keys = large_dim_keys if is_unsafe_broadcast else shuffle_keys
    for dimension in dimensions:
        if dimension.key in shuffle_keys:
            dimension = dimension._replace(rows=dimension.rows.hint("merge"))
        if hot_values := hot_keys.get(dimension.key):
            join_key = col(dimension.key)
            is_hot = join_key.isNull() | join_key.isin(
                [value for value in hot_values if value is not None]
            )
            num_salts = _SALTS_PER_PARTITION * int(
                fact_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            fact_df = _join_salted(
                fact_df, dimension, when(is_hot, num_salts).otherwise(1), spread_by
            )
        elif fact_df.isStreaming and dimension.crowded and not is_small(dimension.rows):
            fact_df = _join_salted(fact_df, dimension, lit(STREAM_SALTS), spread_by)
        else:
            fact_df = fact_df.join(
                dimension.rows, [*dimension.within, dimension.key], dimension.how
            )
    return fact_df


def join_lookup(
    fact_df: DataFrame, lookup: Dimension, spread_by: Sequence[str]
) -> DataFrame:
    """Join a lookup table with a few hot keys, broadcasting it if small and using `join_star` otherwise."""
    if _estimated_bytes(lookup.rows) <= MAX_LOOKUP_BYTES:
        return fact_df.join(
            broadcast(lookup.rows), [*lookup.within, lookup.key], lookup.how
        )
    return join_star(fact_df, [lookup._replace(crowded=True)], spread_by)


def join_blocks(
    base: DataFrame, right_dfs: Iterable[DataFrame], key: Sequence[str]
) -> DataFrame:
    """Left join each DataFrame to `base` on `key`. Unmatched rows get nulls in the added columns."""
    for right_df in right_dfs:
        base = base.join(right_df, list(key), "left")
    return base


def flag_unmatched(
    rows: DataFrame, other_df: DataFrame, key: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a flag column that is 1 where `other_df` has no row with the same key, and 0 otherwise."""
    keys_df = other_df.select(*key).distinct().withColumn(flag_col, lit(0))
    return rows.join(keys_df, list(key), "left").fillna({flag_col: 1})


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a lookup table with a few hot keys, provided that it is small.

    Spark estimates an aggregate to be about as large as its input, and would shuffle the other side of
    the join before learning the actual size. If the estimate is high, the lookup is therefore staged and
    measured. A lookup that really is large falls back to a shuffle join.
    """
    if _estimated_bytes(lookup_df) <= MAX_LOOKUP_BYTES:
        return broadcast(lookup_df)
    staged_df = stage(lookup_df)
    size_bytes = staged_df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return broadcast(staged_df) if (size_bytes or 0) <= MAX_LOOKUP_BYTES else staged_df


def shuffle_if_many_rows(rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint if Spark would otherwise broadcast too many rows."""
    return rows.hint("merge") if _is_unsafe_auto_broadcast(rows) else rows


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose key is not in `keys_df` before a shuffle join. Matching rows are always kept.

    A small key set is broadcast for a semi join. A larger one is broadcast as a single-hash Bloom filter
    of bounded size. If there are enough keys to saturate the filter, the rows are returned unfiltered.
    """
    if is_small(keys_df.select(key)) and not _is_unsafe_auto_broadcast(
        keys_df.select(key)
    ):
        return rows.join(keys_df, key, "left_semi")
    num_keys = keys_df.count()
    if num_keys > 16 * MAX_FILTER_WORDS:
        return rows
    key_hash = xxhash64(key)
    word_index = pmod(
        shiftright(key_hash, 6), min(num_keys // 4 + 1, MAX_FILTER_WORDS)
    ).alias("_word")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(key_hash, 64).cast("int")
    )
    bloom_filter_df = keys_df.groupBy(word_index).agg(bit_or(bit_mask).alias("_bits"))
    candidates_df = rows.select("*", word_index).join(
        broadcast(bloom_filter_df), "_word"
    )
    return candidates_df.filter(col("_bits").bitwiseAND(bit_mask) != 0).drop(
        "_word", "_bits"
    )


def is_small(rows: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's auto-broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimated_bytes(rows) <= threshold


def _join_salted(
    fact_df: DataFrame,
    dimension: Dimension,
    num_salts: Column,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join with each key salted into `num_salts` buckets. `num_salts` must depend only on the join key."""
    salted_df = fact_df.withColumn(_SALT, pmod(F.hash(*spread_by), num_salts))
    replicated_df = dimension.rows.withColumn(
        _SALT, explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(
        replicated_df, [*dimension.within, dimension.key, _SALT], dimension.how
    ).drop(_SALT)


def _is_unsafe_auto_broadcast(rows: DataFrame) -> bool:
    """Return whether the DataFrame is under the broadcast threshold but has too many rows to broadcast safely."""
    needs_row_count = is_small(rows) and _estimated_bytes(rows) > _BYTES_WORTH_COUNTING
    return needs_row_count and rows.count() > MAX_BROADCAST_ROWS


def _estimated_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
