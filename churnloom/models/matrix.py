"""Encoded training data, partitioned for iterative learners."""

from __future__ import annotations

import gc
import math
import pickle
import zlib
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import chain, starmap
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from churnloom.config import KEY, LABEL
from churnloom.encoding.encoder import FeatureEncoder
from churnloom.encoding.vectors import SparseVectorBatch
from churnloom.operators.sampling import label_counts
from churnloom.session import register_module_by_value
from churnloom.sources.folders import Folder
from churnloom.sources.scratch import stage

register_module_by_value(__name__)

Block = dict[str, Any]
PrepareFn = Callable[[SparseVectorBatch, np.ndarray, np.ndarray], Block]
MapFn = Callable[[int, Block], Iterable[tuple[Hashable, np.ndarray]]]
ReduceFn = Callable[[Sequence[np.ndarray]], np.ndarray]
FinalizeFn = Callable[[Any, np.ndarray], Any]

BLOCK_ROWS = (1 << 16) - 1
MAX_PARTITION_ROWS = 500_000

_BYTES_WORTH_COMPRESSING = 1 << 20
_MAX_TASK_ROWS = 4_000_000
_OBJECTS_WORTH_FREEZING = 20_000
_RESULTS_PER_REDUCER = 32
_UPDATES_PER_CHECKPOINT = 8

# Blocks are already pickled. A serialized storage level would decompress and copy them on every pass.
_STORAGE = StorageLevel.MEMORY_AND_DISK_DESER


@dataclass(frozen=True)
class TrainingMatrix:
    """Encoded training rows with `lot`, label, `numbers` and `term_slots` columns.

    `lot` is a seeded hash of the row key. It determines partitioning, sort order within a partition and
    all random sampling, so training is independent of input order and cluster size.
    """

    rows: DataFrame
    encoder: FeatureEncoder
    negatives: int
    positives: int
    seed: int

    @classmethod
    def build(
        cls, training_df: DataFrame, encoder: FeatureEncoder, seed: int
    ) -> TrainingMatrix:
        """Encode and stage the training rows."""
        negatives, positives = label_counts(training_df)
        if negatives + positives == 0:
            raise ValueError("There are no labelled rows to learn from")
        encoded_df = (
            encoder.transform(training_df.filter(col(LABEL).isin(0, 1)))
            .select(
                xxhash64(lit(seed), KEY).alias("lot"), LABEL, "numbers", "term_slots"
            )
            .repartition(choose_partition_count(negatives + positives), "lot")
            .sortWithinPartitions("lot")
        )
        return cls(stage(encoded_df), encoder, negatives, positives, seed)

    @property
    def size(self) -> int:
        """The number of rows."""
        return self.negatives + self.positives


def choose_partition_count(rows: int) -> int:
    """Return a partition count that balances per-task work against the cost of merging task results."""
    return max(2, math.ceil(math.sqrt(rows) / 32), math.ceil(rows / MAX_PARTITION_ROWS))


def limit_partitions_to_task_slots(
    matrices: Sequence[TrainingMatrix],
) -> list[TrainingMatrix]:
    """Reduce the matrices' partition counts so all tasks in a pass run concurrently, if their size allows.

    Launching a task and fetching its result takes longer than a short pass over its rows. Partitioning
    then depends on cluster size, so use this only for learners whose sums are exact in any order.
    """
    num_cores = matrices[0].rows.sparkSession.sparkContext.defaultParallelism
    row_counts = np.array([matrix.size for matrix in matrices])
    task_counts = np.ones(len(matrices), int)
    for _ in range(
        num_cores * math.ceil(row_counts.sum() / (num_cores * _MAX_TASK_ROWS))
        - len(matrices)
    ):
        task_counts[np.argmax(row_counts / task_counts)] += 1
    return [
        (
            replace(matrix, rows=matrix.rows.repartition(n, "lot"))
            if n < choose_partition_count(matrix.size)
            else matrix
        )
        for matrix, n in zip(matrices, task_counts.tolist())
    ]


class RowBlocks:
    """Training matrices cached as NumPy blocks of at most `block_rows` rows each.

    This is the only use of the RDD API: a learner makes hundreds of short passes, and planning a
    DataFrame query for each would take longer than the pass itself. Spark recomputes lost blocks from
    the last checkpoint. Functions applied to a block also receive the index of its source matrix.
    """

    def __init__(
        self,
        sources: Sequence[tuple[TrainingMatrix, PrepareFn]],
        block_rows: int = BLOCK_ROWS,
    ) -> None:
        """Each source pairs a matrix with a function that builds a block from vectors, labels and row hashes."""
        block_rdds = [
            _to_block_rdd(i, *source, block_rows) for i, source in enumerate(sources)
        ]
        self.tasks = [rdd.getNumPartitions() for rdd in block_rdds]
        self._cached = [
            block_rdds[0]
            .context.union(block_rdds)
            .map(lambda row: pickle.loads(row.block))
        ]
        self._cached[0].persist(_STORAGE)
        self._updates, self.gathered_bytes = 0, 0
        self._spark = sources[0][0].rows.sparkSession
        self._checkpoint = None

    def __enter__(self) -> RowBlocks:
        return self

    def __exit__(self, *_: object) -> None:
        self._release(keep=0)

    def gather(
        self,
        map_fn: MapFn,
        reduce_fn: ReduceFn,
        finalize_fn: FinalizeFn = lambda _, total: total,
    ) -> dict:
        """Aggregate like `reduce`, for results that are known to be small.

        With few tasks, partial aggregates are collected to the driver to avoid a shuffle. They are
        compressed once the total bytes collected reach a threshold.
        """
        if max(self.tasks) > _RESULTS_PER_REDUCER:
            return self.reduce(map_fn, reduce_fn, finalize_fn)
        partials_by_key = defaultdict(list)
        partials_rdd = self._measured(map_fn, reduce_fn)
        if self.gathered_bytes < _BYTES_WORTH_COMPRESSING:
            for key, partial in partials_rdd.collect():
                partials_by_key[key].append(partial)
                self.gathered_bytes += partial.nbytes
        else:
            for key, (data, *layout) in partials_rdd.mapValues(
                _compress_array
            ).collect():
                partials_by_key[key].append(_decompress_array(data, *layout))
                self.gathered_bytes += len(data)
        self._end_pass()
        return {
            key: finalize_fn(key, reduce_fn(partials))
            for key, partials in partials_by_key.items()
        }

    def reduce(
        self,
        map_fn: MapFn,
        reduce_fn: ReduceFn,
        finalize_fn: FinalizeFn,
        num_keys: float = math.inf,
    ) -> dict:
        """Merge partial aggregates by key on the executors, and collect only the output of `finalize_fn`.

        With many tasks, a tree reduction limits the fan-in of each reducer. Passing `num_keys` avoids
        launching more reducers than there are keys. Partial aggregates are merged in partition order, so
        floating-point totals do not depend on arrival order.
        """
        partials_rdd = self._measured(map_fn, reduce_fn)
        num_buckets = max(self.tasks)
        while (num_buckets := math.ceil(num_buckets / _RESULTS_PER_REDUCER)) > 1:
            partials_rdd = _partial_reduce_by_key(partials_rdd, reduce_fn, num_buckets)
        totals_rdd = _reduce_by_key(
            partials_rdd, reduce_fn, min(sum(self.tasks), num_keys)
        )
        results = totals_rdd.map(lambda kv: (kv[0], finalize_fn(*kv))).collectAsMap()
        self._end_pass()
        return results

    def update(self, update_fn: Callable[[int, Block], Block]) -> None:
        """Apply `update_fn` to every block. It is evaluated lazily during the next pass."""
        updated_rdd = self._cached[-1].map(lambda kv: (kv[0], update_fn(*kv)))
        self._cached.append(updated_rdd.persist(_STORAGE))
        self._updates += 1
        if self._updates % _UPDATES_PER_CHECKPOINT == 0:
            updated_rdd.checkpoint()

    def _measured(self, map_fn: MapFn, reduce_fn: ReduceFn) -> RDD:
        def aggregate_partition(
            blocks: Iterator[tuple[int, Block]],
        ) -> Iterator[tuple[Hashable, np.ndarray]]:
            # A Python worker runs garbage collection after every task. Scanning the objects of its imported
            # libraries takes longer than a small pass, so freeze them once to exclude them from GC.
            if len(gc.get_objects()) > _OBJECTS_WORTH_FREEZING:
                gc.freeze()
            totals = {}
            for key, partial in chain.from_iterable(starmap(map_fn, blocks)):
                totals[key] = (
                    reduce_fn([totals[key], partial]) if key in totals else partial
                )
            return iter(totals.items())

        return self._cached[-1].mapPartitions(aggregate_partition)

    def _end_pass(self) -> None:
        """Unpersist superseded RDDs, and delete the previous checkpoint if this pass wrote a new one."""
        if len(self._cached) > 1 and (
            checkpoint_path := self._cached[-1].getCheckpointFile()
        ):
            if self._checkpoint:
                Folder(self._spark, self._checkpoint).delete()
            self._checkpoint = checkpoint_path
        self._release(keep=1)

    def _release(self, keep: int) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()


def _to_block_rdd(
    number: int, matrix: TrainingMatrix, prepare_fn: PrepareFn, block_rows: int
) -> RDD:
    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch(batches, block_rows):
            row_hashes, labels, numbers, term_slots = batch.columns
            block = prepare_fn(
                SparseVectorBatch.from_arrow(numbers, term_slots),
                labels.to_numpy(),
                row_hashes.to_numpy(),
            )
            yield pa.record_batch({"block": [pickle.dumps((number, block))]})

    return matrix.rows.mapInArrow(serialize_blocks, "block binary").rdd


def _rebatch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Regroup the input into batches of `size` rows. The last batch may be smaller."""
    buffer, remaining = [], size
    for batch in batches:
        while batch.num_rows >= remaining:
            yield pa.concat_batches([*buffer, batch.slice(0, remaining)])
            buffer, remaining, batch = [], size, batch.slice(remaining)
        buffer.append(batch)
        remaining -= batch.num_rows
    if remaining < size:
        yield pa.concat_batches(buffer)


def _compress_array(part: np.ndarray) -> tuple[bytes, str, tuple[int, ...]]:
    """Compress an array losslessly, byte-shuffling it first because the high bytes of sums are similar."""
    byte_matrix = (
        np.ascontiguousarray(part)
        .view(np.uint8)
        .reshape(-1, part.itemsize * math.prod(part.shape[1:]))
    )
    return (
        zlib.compress(byte_matrix.T.tobytes(), zlib.Z_BEST_SPEED),
        part.dtype.str,
        part.shape[1:],
    )


def _decompress_array(
    data: bytes, dtype: str, row_shape: tuple[int, ...]
) -> np.ndarray:
    bytes_per_row = np.dtype(dtype).itemsize * math.prod(row_shape)
    shuffled_bytes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(
        bytes_per_row, -1
    )
    return shuffled_bytes.T.ravel().view(dtype).reshape(-1, *row_shape)


def _partial_reduce_by_key(parts: RDD, reduce_fn: ReduceFn, num_buckets: int) -> RDD:
    """Reduce each key's values to at most `num_buckets` partial aggregates."""

    def salt_keys(partition_id: int, records: Iterator[tuple]) -> Iterator[tuple]:
        return (
            ((key, partition_id % num_buckets), partial) for key, partial in records
        )

    totals_rdd = _reduce_by_key(
        parts.mapPartitionsWithIndex(salt_keys), reduce_fn, parts.getNumPartitions()
    )
    return totals_rdd.map(lambda kv: (kv[0][0], kv[1]))


def _reduce_by_key(parts: RDD, reduce_fn: ReduceFn, num_reducers: int) -> RDD:
    def add_partition_id(
        partition_id: int, records: Iterator[tuple]
    ) -> Iterator[tuple]:
        return ((key, (partition_id, partial)) for key, partial in records)

    def reduce_in_order(indexed_partials: Iterable[tuple]) -> np.ndarray:
        return reduce_fn(
            [
                partial
                for _, partial in sorted(indexed_partials, key=lambda pair: pair[0])
            ]
        )

    return (
        parts.mapPartitionsWithIndex(add_partition_id)
        .groupByKey(num_reducers, _partition_hash)
        .mapValues(reduce_in_order)
    )


def _partition_hash(key: Hashable) -> int:
    return zlib.crc32(repr(key).encode())
