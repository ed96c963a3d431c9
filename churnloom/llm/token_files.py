"""Store a tokenized corpus as flat binary files that a training job can memory-map.

    <folder>/shards/<name>.ids       token ids, uint16 if the vocabulary fits, otherwise uint32
    <folder>/shards/<name>.offsets   document start offsets plus the final end offset, uint64
    <folder>/shards/<name>.docs      document ids, int64
    <folder>/manifest/               Parquet, one row per shard, written last

All values are little-endian and the files have no header. Offsets are relative to their shard.
The manifest stores each shard's base offset, the prefix sum of the preceding shard sizes, so shards
can be written in parallel and each text is tokenized only once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from churnloom.llm.batches import slices_by_size
from churnloom.llm.frames import text_or_empty
from churnloom.llm.task_files import task_attempt_file_name, create_file, open_file
from churnloom.llm.tokenizing import ENCODING_BATCH_BYTES, TextEncoder
from churnloom.operators.ordering import with_running_totals
from churnloom.session import register_module_by_value, share
from churnloom.sources.folders import Folder
from churnloom.sources.scratch import stage_as_table

register_module_by_value(__name__)

_SHARD_SCHEMA = "name string, id_bytes bigint, documents bigint, tokens bigint"
_MANIFEST_SCHEMA = f"{_SHARD_SCHEMA}, document_base bigint, token_base bigint"
_TOKENS_PER_READ = 1 << 20


class TokenShard:
    """Random-access reader for one shard. Documents with a null id come after those in `doc_ids`."""

    def __init__(self, location: str, id_bytes: int) -> None:
        with (
            open_file(f"{location}.offsets") as offset_file,
            open_file(f"{location}.docs") as doc_file,
        ):
            self.offsets = np.frombuffer(offset_file.read_buffer(), "<i8")
            self.doc_ids = np.frombuffer(doc_file.read_buffer(), "<i8")
        self._ids = open_file(f"{location}.ids")
        self._id_bytes = id_bytes

    def __enter__(self) -> TokenShard:
        return self

    def __exit__(self, *_: object) -> None:
        self._ids.close()

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids of the documents in `[start, stop)`. Zero-copy for memory-mapped files."""
        start_byte, end_byte = (
            int(self.offsets[i]) * self._id_bytes for i in (start, stop)
        )
        self._ids.seek(start_byte)
        return np.frombuffer(
            self._ids.read_buffer(end_byte - start_byte), f"<u{self._id_bytes}"
        )


def write_token_files(
    documents: DataFrame, folder: Folder, encoder: TextEncoder
) -> DataFrame:
    """Write the token ids of all documents in ascending `doc_id` order and return the manifest.

    A null or empty text is encoded as just the end token. All rows are written, including duplicates.
    Ties on `doc_id` are broken by text hash, and null ids sort last. Other columns are ignored.
    Empty input produces an empty manifest. Raises `FileExistsError` if `folder` already has a manifest.
    """
    manifest = folder / "manifest"
    shards_path = (folder / "shards").full_path()
    if manifest.exists():
        raise FileExistsError(f"{folder.path} already holds token files")
    get_encoder = share(folder.spark, encoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            yield _write_shard(
                chain([first_batch], batches), shards_path, get_encoder()
            )

    sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("text")]
    input_df = documents.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    sorted_df = input_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shard_stats = stage_as_table(sorted_df.mapInArrow(write_partition, _SHARD_SCHEMA))
    with_running_totals(shard_stats, ["name"], ["documents", "tokens"]).select(
        *shard_stats.columns,
        (col("running_documents") - col("documents")).alias("document_base"),
        (col("running_tokens") - col("tokens")).alias("token_base"),
    ).write.parquet(manifest.path)
    return read_manifest(folder)


def read_manifest(folder: Folder) -> DataFrame:
    """Read the manifest: one row per shard with its name, sizes, and document and token base offsets."""
    return folder.spark.read.schema(_MANIFEST_SCHEMA).parquet(
        (folder / "manifest").path
    )


def read_token_files(folder: Folder) -> DataFrame:
    """Read each document's `doc_id`, global `start` offset, `n_tokens`, and `ids` as packed uint32."""
    shards_path = (folder / "shards").full_path()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with TokenShard(
                f"{shards_path}/{entry['name']}", entry["id_bytes"]
            ) as shard:
                yield from _read_shard(shard, entry["token_base"])

    manifest_df = read_manifest(folder).repartition(
        int(folder.spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return manifest_df.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch], shards_path: str, encoder: TextEncoder
) -> pa.RecordBatch:
    name = task_attempt_file_name()
    n_documents = 0
    n_tokens = 0
    with (
        create_file(f"{shards_path}/{name}.ids") as id_file,
        create_file(f"{shards_path}/{name}.offsets") as offset_file,
        create_file(f"{shards_path}/{name}.docs") as doc_file,
    ):
        offset_file.write(np.zeros(1, "<u8"))
        for batch in batches:
            doc_file.write(batch["doc_id"].drop_null().to_numpy().astype("<i8"))
            n_documents += batch.num_rows
            for span in slices_by_size(batch["text"], ENCODING_BATCH_BYTES):
                ids, offsets = encoder.encode(batch["text"][span])
                id_file.write(ids)
                offset_file.write((n_tokens + offsets[1:]).astype("<u8"))
                n_tokens += len(ids)
    entry = {
        "name": name,
        "id_bytes": encoder.id_bytes,
        "documents": n_documents,
        "tokens": n_tokens,
    }
    return pa.RecordBatch.from_pylist([entry])


def _read_shard(shard: TokenShard, token_base: int) -> Iterator[pa.RecordBatch]:
    doc_ids = pa.concat_arrays(
        [pa.array(shard.doc_ids), pa.nulls(len(shard) - len(shard.doc_ids), "int64")]
    )
    batch_starts = np.flatnonzero(
        np.diff(shard.offsets[:-1] // _TOKENS_PER_READ, prepend=-1)
    )
    for start, stop in pairwise([*batch_starts.tolist(), len(shard)]):
        offsets = shard.offsets[start : stop + 1]
        ids_per_doc = np.split(
            shard.ids(start, stop).astype("<u4"), offsets[1:-1] - offsets[0]
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids[start:stop],
                "start": token_base + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pa.array([ids.tobytes() for ids in ids_per_doc], pa.binary()),
            }
        )
