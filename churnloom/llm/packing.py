"""Pack documents into training sequences of roughly equal compute cost.

With attention confined to each document, a piece of `n` tokens costs `n + attention_weight * n * n`.
Documents are placed longest first, each in the lowest-cost sequence with enough remaining capacity.

The corpus is hash-partitioned into pools of bounded size. Each pool is a representative sample and is
packed independently. The result does not depend on the order or partitioning of the input.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from churnloom.llm.batches import lengths_to_offsets
from churnloom.llm.frames import text_or_empty
from churnloom.llm.tokenizing import ENCODING_BATCH_BYTES, TextEncoder
from churnloom.session import register_module_by_value, share

register_module_by_value(__name__)

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "cost double, ids binary"
)

# A sequence id is the pool id followed by this many bits for the sequence's index within the pool.
_SEQUENCE_ID_BITS = 32


@dataclass(frozen=True)
class PackingConfig:
    """Packing configuration. For a transformer of width `d`, `attention_weight` is about `1 / (12 * d)`."""

    capacity: int = 4096
    attention_weight: float = 1 / (12 * 1024)
    pool_bytes: int = ENCODING_BATCH_BYTES

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.pool_bytes < 1 or self.attention_weight < 0:
            raise ValueError(
                "Capacity and pool size must be positive, and the weight not negative"
            )

    def cost(self, num_tokens: int | np.ndarray) -> float | np.ndarray:
        """Estimate the compute cost of a piece with `num_tokens` tokens."""
        return num_tokens * (1 + self.attention_weight * num_tokens)


class Placement(NamedTuple):
    """The sequence and offset assigned to `length` tokens of a document, beginning at token `start`."""

    document: int
    start: int
    length: int
    sequence: int
    offset: int


def pack_documents(
    documents: DataFrame, encoder: TextEncoder, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return one row per document piece, with its placement, cost and token `ids` as 32-bit integers.

    Every token belongs to exactly one piece, and each pool needs less than one sequence of padding.
    A null or empty text encodes to just the end token. Duplicate rows and rows with a null or repeated
    `doc_id` are all packed. Other columns are ignored, and empty input produces no pieces.
    """
    rows = documents.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    total_bytes = rows.agg(F.sum(octet_length("text") + 1)).first()[0] or 1
    pool = pmod(xxhash64("doc_id", "text"), math.ceil(total_bytes / config.pool_bytes))
    get_encoder = share(documents.sparkSession, encoder)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = 0
        for (pool_id, _), group in groupby(
            _split_batches_by_pool(batches, config), key=lambda item: item[0]
        ):
            pool_batch = pa.concat_batches([batch for _, batch in group])
            pieces = _pack_pool(
                pool_batch,
                get_encoder(),
                config,
                max(next_id, pool_id << _SEQUENCE_ID_BITS),
            )
            next_id = pc.max(pieces["sequence_id"]).as_py() + 1
            yield pieces

    partitioned_df = (
        rows.withColumn("pool", pool)
        .repartition("pool")
        .sortWithinPartitions("pool", "doc_id", "text")
    )
    return partitioned_df.mapInArrow(pack_partition, _PIECE_SCHEMA)


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return one row per sequence, with its `ids` padded to capacity, its `cost` and its piece `lengths`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    grouped_df = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("cost").alias("cost")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_ids = call_function(
        "rpad", ids, lit(4 * config.capacity), lit(pad_id.to_bytes(4, "little"))
    )
    return grouped_df.select(
        "sequence_id",
        padded_ids.alias("ids"),
        "cost",
        col("pieces.length").alias("lengths"),
    )


def place_by_cost(lengths: Sequence[int], config: PackingConfig) -> list[Placement]:
    """Pack the documents into the minimum number of sequences while balancing their costs.

    A document is split only if it fits in no sequence. It then fills the sequence with the most remaining
    capacity, and the remainder is requeued as a shorter document.
    """
    num_sequences = math.ceil(sum(lengths) / config.capacity)
    remaining = [config.capacity] * num_sequences
    costs = [0.0] * num_sequences
    pending = sorted((-length, document, 0) for document, length in enumerate(lengths))
    # Sequences stay in a max-heap by remaining capacity until the next piece fits, then move to a min-heap by cost.
    capacity_heap = [
        (-capacity, sequence) for sequence, capacity in enumerate(remaining)
    ]
    cost_heap = []
    placements = []
    while pending:
        neg_length, document, start = heapq.heappop(pending)
        length = -neg_length
        while capacity_heap and -capacity_heap[0][0] >= length:
            _, sequence = heapq.heappop(capacity_heap)
            heapq.heappush(cost_heap, (costs[sequence], sequence))
        _, sequence = heapq.heappop(cost_heap or capacity_heap)
        piece_length = min(length, remaining[sequence])
        placements.append(
            Placement(
                document,
                start,
                piece_length,
                sequence,
                config.capacity - remaining[sequence],
            )
        )
        remaining[sequence] -= piece_length
        costs[sequence] += config.cost(piece_length)
        heapq.heappush(capacity_heap, (-remaining[sequence], sequence))
        if piece_length < length:
            heapq.heappush(
                pending, (piece_length - length, document, start + piece_length)
            )
    return placements


def _split_batches_by_pool(
    batches: Iterator[pa.RecordBatch], config: PackingConfig
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    """Yield batch slices keyed by (pool, chunk). A pool skewed by duplicate rows spans multiple chunks."""
    current_pool, bytes_seen = None, 0
    for batch in batches:
        pools, starts, counts = np.unique(
            batch["pool"].to_numpy(), return_index=True, return_counts=True
        )
        for pool, pool_batch in zip(pools.tolist(), map(batch.slice, starts, counts)):
            offsets = lengths_to_offsets(
                pc.binary_length(pool_batch["text"]).to_numpy() + 1
            )
            offsets += bytes_seen if pool == current_pool else 0
            current_pool, bytes_seen = pool, offsets[-1]
            chunk_ids = offsets[:-1] // (2 * config.pool_bytes)
            for chunk_id, start, count in zip(
                *np.unique(chunk_ids, return_index=True, return_counts=True)
            ):
                yield (pool, chunk_id), pool_batch.slice(start, count)


def _pack_pool(
    pool_batch: pa.RecordBatch,
    encoder: TextEncoder,
    config: PackingConfig,
    first_sequence_id: int,
) -> pa.RecordBatch:
    ids, doc_offsets = encoder.encode(pool_batch["text"])
    ids, doc_lengths = ids.astype("<u4"), np.diff(doc_offsets)
    document, start, length, sequence, offset = np.array(
        place_by_cost(doc_lengths.tolist(), config)
    ).T
    return pa.record_batch(
        {
            "doc_id": pool_batch["doc_id"].take(document),
            "start": start,
            "length": length,
            "doc_tokens": doc_lengths[document],
            "sequence_id": first_sequence_id + sequence,
            "offset": offset,
            "cost": config.cost(length.astype(float)),
            "ids": [
                ids[pos : pos + size].tobytes()
                for pos, size in zip(doc_offsets[document] + start, length)
            ],
        }
    )
