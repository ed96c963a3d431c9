"""Batches of encoded rows inside a task, as Arrow and NumPy arrays."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf

from churnloom.session import register_module_by_value

register_module_by_value(__name__)


class SparseVectorBatch(NamedTuple):
    """A batch of sparse vectors: dense `numbers`, and a (row, slot, count) entry for each term."""

    numbers: np.ndarray
    rows: np.ndarray
    slots: np.ndarray
    counts: np.ndarray

    @classmethod
    def from_arrow(
        cls, numbers: pa.ListArray, term_slots: pa.ListArray
    ) -> SparseVectorBatch:
        """Read the encoder's two columns. The entries come out ordered by row and slot."""
        values = numbers.flatten().to_numpy()
        owners = np.repeat(
            np.arange(len(numbers)), term_slots.value_lengths().to_numpy()
        )
        pairs, counts = np.unique(
            owners << 32 | term_slots.flatten().to_numpy(), return_counts=True
        )
        dense = values.reshape(len(numbers), len(values) // max(len(numbers), 1))
        return cls(dense, pairs >> 32, pairs & 0xFFFFFFFF, counts.astype(float))

    @classmethod
    def from_table(cls, table: pa.Table) -> SparseVectorBatch:
        """Read a small table that has the encoder's two columns."""
        return cls.from_arrow(
            table["numbers"].combine_chunks(), table["term_slots"].combine_chunks()
        )

    @property
    def size(self) -> int:
        """The number of vectors."""
        return len(self.numbers)

    def columns(self, wanted: np.ndarray) -> np.ndarray:
        """A dense matrix of only the wanted slots, which must be sorted and distinct."""
        dense = np.zeros((self.size, len(wanted)))
        numeric = wanted[wanted < self.numbers.shape[1]]
        dense[:, : len(numeric)] = self.numbers[:, numeric]
        places = np.searchsorted(wanted, self.slots)
        found = np.append(wanted, -1)[places] == self.slots
        dense[self.rows[found], places[found]] = self.counts[found]
        return dense

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The row, slot and value of all numbers and terms, ordered by row and slot."""
        rows, slots = np.indices(self.numbers.shape).reshape(2, -1)
        rows = np.concatenate([rows, self.rows])
        order = np.argsort(rows, kind="stable")
        slots = np.concatenate([slots, self.slots])
        values = np.concatenate([self.numbers.ravel(), self.counts])
        return rows[order], slots[order], values[order]

    def squared_lengths(self) -> np.ndarray:
        """The sum of squares of each vector."""
        return (self.numbers**2).sum(axis=1) + np.bincount(
            self.rows, self.counts**2, self.size
        )

    def with_slots_of(
        self, other: SparseVectorBatch, slots: range
    ) -> SparseVectorBatch:
        """These vectors with one range of slots taken, row for row, from another batch."""
        numbers = self.numbers.copy()
        numbers[:, slots.start : slots.stop] = other.numbers[
            :, slots.start : slots.stop
        ]
        kept = (self.slots < slots.start) | (self.slots >= slots.stop)
        taken = (other.slots >= slots.start) & (other.slots < slots.stop)
        parts = (
            np.concatenate([own[kept], new[taken]])
            for own, new in zip(self[1:], other[1:])
        )
        return SparseVectorBatch(numbers, *parts)


def look_up_slots(vocabulary: Broadcast, terms: Sequence[Column]) -> Column:
    """The slots of a row's known terms. The broadcast has each column's first slot and its terms."""

    def slots_of(*columns: pa.Array) -> pa.Array:
        size, owners, slots = len(columns[0]), [], []
        for column, (first_slot, known) in zip(columns, vocabulary.value):
            rows = np.arange(size)
            if pa.types.is_list(column.type):
                rows = rows.repeat(column.value_lengths().to_numpy())
                column = column.flatten()
            places = pc.index_in(column, value_set=known).fill_null(-1).to_numpy()
            owners.append(rows[places >= 0])
            slots.append(places[places >= 0] + first_slot)
        owners = np.concatenate(owners)
        slots = np.concatenate(slots)
        starts = np.append(0, np.bincount(owners, minlength=size).cumsum())
        return pa.ListArray.from_arrays(
            starts, slots[np.argsort(owners, kind="stable")]
        )

    return (
        arrow_udf(slots_of, "array<int>")(*terms)
        if terms
        else array().cast("array<int>")
    )
