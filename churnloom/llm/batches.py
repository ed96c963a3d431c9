"""Helpers for running NumPy code over text in Arrow UDFs, in batches bounded by byte size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from churnloom.llm.frames import text_or_empty, with_struct_fields
from churnloom.session import register_module_by_value

register_module_by_value(__name__)

BATCH_BYTES = 1 << 17


def with_text_columns(
    df: DataFrame,
    batch_fn: Callable[..., Mapping[str, Any]],
    schema: str,
    *extra_columns: Column | str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns that `batch_fn` computes from each batch of texts and `extra_columns`.

    Null texts are passed as empty strings. Only the input columns are sent to Python, with no shuffle.
    """
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        _warm_up_allocator()
        results = []
        for batch_slice in slices_by_size(columns[0], batch_bytes):
            values = batch_fn(*(column[batch_slice] for column in columns))
            arrays = [pa.array(values[field.name], field.type) for field in fields]
            results.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic so that a downstream filter on its output does not evaluate it twice.
    batch_udf = arrow_udf(apply, return_type).asNondeterministic()
    return with_struct_fields(
        df, batch_udf(text_or_empty(), *extra_columns), return_type.names
    )


def slices_by_size(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of `texts`, each at most `max_bytes` plus the size of its last text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    batch_starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
    )
    return (
        slice(start, end)
        for start, end in pairwise([*batch_starts.tolist(), len(texts)])
    )


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings, substituting the replacement character for invalid UTF-8."""
    return [
        raw.decode("utf-8", "replace")
        for raw in texts.cast(pa.large_binary()).to_numpy(False)
    ]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def _warm_up_allocator() -> None:
    """Allocate and free a large block to avoid page faults on each batch's temporary arrays.

    The C allocator returns freed memory to the OS until a large block has been allocated and freed.
    """
    np.empty(30 << 20, np.uint8)
