"""Write web pages to WARC archives and read archives back, tolerating corruption.

<folder>/archives/<name>.warc.gz   one gzip member per record
<folder>/manifest/                 Parquet, one row per archive, written last
"""

from __future__ import annotations

import base64
import logging
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import Any
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    desc,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    replace,
    sha1,
    struct,
    url_decode,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from churnloom.llm.frames import with_group_aggregates
from churnloom.llm.task_files import task_attempt_file_name, create_file, open_file
from churnloom.llm.warc_format import (
    BLANK_LINE,
    CorruptRange,
    WarcRecord,
    serialize_record,
    scan_archive,
    sha1_digest,
)
from churnloom.operators.ordering import keep_first_per_key
from churnloom.session import register_module_by_value
from churnloom.sources.folders import Folder
from churnloom.sources.scratch import stage_as_table

register_module_by_value(__name__)

log = logging.getLogger(__name__)

# The `record_type` of a row that represents a corrupt byte range.
QUARANTINED = "quarantined"

# The standard WARC profile URI for a revisit record that duplicates an earlier payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_MANIFEST_SCHEMA = "name string, records bigint, bytes bigint"
_ENTRY_SCHEMA = (
    "archive string, offset bigint, record_type string, record_id string, url string, page_id bigint, "
    "refers_to bigint, payload binary, payload_bytes bigint, payload_digest string, "
    "gap_bytes bigint, problem string"
)
_BATCH_BYTES = 4 << 20
_ENTRY_BYTES = 1024


def write_warc(
    pages: DataFrame,
    folder: Folder,
    captured_at: datetime | None = None,
    gzip_level: int | None = 3,
    archive_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per row of `page_id`, `url` and `html`, and return the manifest.

    Payloads are deduplicated: the row with the largest `page_id` becomes the response record and the rest
    become revisit records. Null ids rank lowest, ties go to the largest URL, and exact duplicate rows yield
    only one response. Null html becomes an empty payload, a null id or URL omits that field, and spaces and
    control characters in URLs are percent-encoded. Other columns are ignored, and empty input produces no
    archives. Archives roll over on reaching `archive_bytes`; a `gzip_level` of None disables compression.
    """
    manifest = folder / "manifest"
    archives_path = (folder / "archives").full_path()
    if manifest.exists():
        raise FileExistsError(f"{folder.path} already holds archives")
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _serialize_page(page, warc_date)
            for batch in batches
            for page in _iter_rows(batch)
        )
        for first_record in records:
            name = task_attempt_file_name() + (
                ".warc" if gzip_level is None else ".warc.gz"
            )
            count = 0
            with create_file(f"{archives_path}/{name}") as file:
                for count, record in enumerate(chain([first_record], records), start=1):
                    file.write(
                        record
                        if gzip_level is None
                        else zlib.compress(record, gzip_level, wbits=31)
                    )
                    if file.tell() >= archive_bytes:
                        break
                file_size = file.tell()
            yield pa.RecordBatch.from_pylist(
                [{"name": name, "records": count, "bytes": file_size}]
            )

    _deduplicate_payloads(pages).mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    ).write.parquet(manifest.path)
    return folder.spark.read.schema(_MANIFEST_SCHEMA).parquet(manifest.path)


def read_warc(
    folder: Folder, with_payloads: bool = True, max_record_bytes: int = 1 << 30
) -> DataFrame:
    """Read the folder's archives into one row per valid record and one per corrupt byte range.

    Reads the archives listed in the manifest or, if there is none, all `.warc` and `.warc.gz` files under the
    folder. Corrupt ranges are logged and returned with `record_type` "quarantined", `offset`, `gap_bytes` and
    `problem`. Revisit records have no payload, but carry the size and digest of the original one.
    """
    spark = folder.spark
    schema = to_arrow_schema(StructType.fromDDL(_ENTRY_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, buffered_bytes = [], 0
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            for entry in _read_entries(path, max_record_bytes):
                entries.append(entry if with_payloads else {**entry, "payload": None})
                buffered_bytes += _ENTRY_BYTES + len(entries[-1].get("payload") or b"")
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(entries, schema)
                    entries, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(entries, schema)

    if (folder / "manifest").exists():
        manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
            (folder / "manifest").path
        )
        paths = manifest.select(
            concat(lit((folder / "archives").full_path() + "/"), "name").alias("path")
        )
    else:
        reader = spark.read.options(
            pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
        )
        escaped_path = replace("path", lit("+"), lit("%2B"))
        paths = reader.load(folder.path, "binaryFile").select(
            url_decode(escaped_path).alias("path")
        )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return paths.repartition(num_partitions).mapInArrow(read_partition, _ENTRY_SCHEMA)


def _deduplicate_payloads(pages: DataFrame) -> DataFrame:
    """Build response and revisit rows. Revisits omit the payload, so a task shuffles each payload once."""
    payload = coalesce(col("html").cast("binary"), lit(b""))
    hashed = pages.select(
        col("page_id").cast("bigint"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        sha1(payload).alias("sha1"),
        octet_length(payload).alias("size"),
        payload.alias("payload"),
    )
    responses = keep_first_per_key(hashed, ["sha1"], [desc("page_id"), desc("url")])

    numbered = stage_as_table(
        hashed.drop("payload").withColumn("row", monotonically_increasing_id())
    )
    ranked = with_group_aggregates(
        numbered, "sha1", "row", response=F.max(struct("page_id", "url", "row"))
    )
    revisits = ranked.where("row != response.row").select(
        "page_id", "url", "sha1", "size", col("response.page_id").alias("refers_to")
    )
    return responses.unionByName(revisits, allowMissingColumns=True)


def _iter_rows(batch: pa.RecordBatch) -> Iterator[dict[str, Any]]:
    for start in range(0, batch.num_rows, 64):
        yield from batch.slice(start, 64).to_pylist()


def _serialize_page(page: dict[str, Any], warc_date: str) -> bytes:
    digest = base64.b32encode(bytes.fromhex(page["sha1"])).decode()
    response_id = f"<{uuid5(NAMESPACE_URL, f'{warc_date} {digest}').urn}>"
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": response_id,
        "WARC-Date": warc_date,
        "WARC-Target-URI": page["url"]
        and re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if page["payload"] is None:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Record-ID": f"<{uuid4().urn}>",
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": response_id,
            "Refers-To-Page-ID": page["refers_to"],
        }
    headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}"
    return serialize_record(
        fields, headers.encode() + BLANK_LINE + (page["payload"] or b"")
    )


def _read_entries(path: str, max_record_bytes: int) -> Iterator[dict[str, Any]]:
    with open_file(path) as file:
        for item in scan_archive(file, max_record_bytes):
            location = {"archive": path, "offset": item.offset}
            if isinstance(item, CorruptRange):
                log.warning("Quarantined in %s: %s", path, item)
                details = {"gap_bytes": item.length, "problem": item.problem}
                yield {**location, "record_type": QUARANTINED, **details}
            else:
                yield {**location, **_record_to_entry(item)}


def _record_to_entry(record: WarcRecord) -> dict[str, Any]:
    fields = record.fields
    headers = b""
    payload = record.block
    if fields.get("content-type", "").startswith("application/http"):
        headers, _, payload = record.block.partition(BLANK_LINE)
    if fields["warc-type"] == "revisit":
        match = re.search(
            r"(?im)^content-length: *(\d+)", headers.decode(errors="replace")
        )
        digest = fields.get("warc-payload-digest", "").partition(":")[2]
        content = {
            "payload_bytes": _parse_int64(match and match[1]),
            "payload_digest": digest or None,
        }
    else:
        content = {
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": sha1_digest(payload),
        }
    return {
        "record_type": fields["warc-type"],
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_int64(fields.get("page-id")),
        "refers_to": _parse_int64(fields.get("refers-to-page-id")),
        **content,
    }


def _parse_int64(text: str | None) -> int | None:
    """Parse a signed 64-bit integer, returning None if it is missing, malformed or out of range."""
    is_integer = re.fullmatch(r"-?[0-9]{1,19}", text or "")
    return int(text) if is_integer and -(2**63) <= int(text) < 2**63 else None
