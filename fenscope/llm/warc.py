"""Read and write indexed web archives (WARC 1.1) that support byte-range reads of any subset of records.

An archive is a folder containing ``records/*.warc.gz``, with one gzip member per record, and an
``index`` table. Each task attempt writes its own files and only successful attempts are indexed,
so losing an executor can at worst leave an orphaned file.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import string
import uuid
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fenscope.llm.tables import ColumnBatch, join_null_safe, map_batches, save
from fenscope.operators.frames import (
    broadcast_if_small,
    max_row_per_key,
    project,
    summarise,
)
from fenscope.runtime import qualify_folder_path, get_shuffle_partitions

_SUMMARY_FIELDS = "page_id long, url string, record_type string, payload_digest string, payload_bytes long"
INDEX_FIELDS = f"{_SUMMARY_FIELDS}, file string, offset long, length long"
RECORD_FIELDS = f"{_SUMMARY_FIELDS}, refers_to long, payload binary"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_COMPRESSION_LEVEL = 3


def _resolve_records_dir(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve an archive's Spark-qualified folder URI to the filesystem and path of its records directory."""
    scheme, _, rest = folder.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}records"
    )


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _format_headers(first_line: str, headers: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_headers(data: bytes) -> tuple[dict[str, str], bytes]:
    header_block, _, body = data.partition(_BLANK_LINE)
    return (
        dict(line.split(": ", 1) for line in header_block.decode().split("\r\n")[1:]),
        body,
    )


def _format_record(page: dict, date: str) -> tuple[bytes, dict]:
    """Serialise a page as a gzipped WARC record and return it with its index metadata."""
    payload = page["payload"]
    is_revisit = page["revisit"]
    digest = _digest(page["payload"])
    record_type = "revisit" if is_revisit else "response"
    http_headers = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block = http_headers if is_revisit else http_headers + payload
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _record_id(date, digest, page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(date, digest, page["response_id"])
        headers["Refers-To-Page-ID"] = page["response_id"]
    record = gzip.compress(
        _format_headers("WARC/1.1", headers) + block + _BLANK_LINE,
        _COMPRESSION_LEVEL,
        mtime=0,
    )
    summary = {
        "record_type": record_type,
        "payload_digest": digest,
        "payload_bytes": len(payload),
    }
    return record, {
        "page_id": page["page_id"],
        "url": page["url"],
        **summary,
        "length": len(record),
    }


def _parse_record(record: bytes, entry: dict) -> dict:
    """Parse a gzipped WARC record and validate its payload digest against the index ``entry``."""
    headers, block = _parse_headers(gzip.decompress(record))
    http_headers, payload = _parse_headers(block[: int(headers["Content-Length"])])
    is_revisit = headers["WARC-Type"] == "revisit"
    digest = (
        headers["WARC-Payload-Digest"].removeprefix("sha1:")
        if is_revisit
        else _digest(payload)
    )
    if digest != entry["payload_digest"]:
        raise ValueError(
            f"the record at {entry['offset']} of {entry['file']} does not match the index"
        )
    ids = {
        "page_id": headers.get("Page-ID"),
        "refers_to": headers.get("Refers-To-Page-ID"),
    }
    return {
        **{name: value and int(value) for name, value in ids.items()},
        "url": entry["url"],
        "record_type": headers["WARC-Type"],
        "payload_digest": digest,
        "payload_bytes": (
            int(http_headers["Content-Length"]) if is_revisit else len(payload)
        ),
        "payload": None if is_revisit else payload,
    }


def _rows_to_columns(rows: list[dict]) -> ColumnBatch:
    return {name: [row[name] for row in rows] for name in rows[0]}


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, file_bytes: int
) -> Iterator[ColumnBatch]:
    filesystem, path = _resolve_records_dir(folder)
    batches = filter(len, batches)
    batch = next(batches, None)
    while batch is not None:
        filesystem.create_dir(path)
        filename = f"{uuid.uuid4().hex}.warc.gz"
        with filesystem.open_output_stream(
            f"{path}/{filename}", compression=None, buffer_size=1 << 20
        ) as file:
            while batch is not None and file.tell() < file_bytes:
                entries = []
                for record, entry in (
                    _format_record(page, date) for page in batch.to_pylist()
                ):
                    entries.append({**entry, "file": filename, "offset": file.tell()})
                    file.write(record)
                yield _rows_to_columns(entries)
                batch = next(batches, None)


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new archive and return its index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is a
    response record, and the others are revisit records that refer to it and have no payload. Rows tied for
    the largest id are all responses, and null ids rank lowest. Null html is written as an empty payload.
    The index stores each URL unchanged; the record percent-encodes it, or uses ``about:blank`` if it is
    missing. Empty input gives an empty index, and other columns are ignored.

    Duplicates are found by grouping on the payload hash. The duplicated hashes are counted first, and
    payloads are shuffled only if there are too many of those to broadcast.
    """
    folder = qualify_folder_path(pages.sparkSession, folder)
    payloads = project(
        pages,
        page_id="bigint(page_id)",
        url="url",
        payload="binary(coalesce(html, ''))",
    )
    content_hash = F.unhex(F.sha2("payload", 256))
    dedup_candidates = payloads.filter(F.length("payload") >= min_revisit_bytes)
    hash_counts = summarise(
        dedup_candidates,
        [content_hash.alias("content")],
        response_id="max(page_id)",
        copies="count(*)",
    )
    duplicates = broadcast_if_small(hash_counts.filter("copies > 1").drop("copies"))
    flagged = join_null_safe(
        payloads, {"content": content_hash}, duplicates
    ).withColumn(
        "revisit", F.expr("response_id IS NOT NULL AND NOT response_id <=> page_id")
    )
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    return save(
        map_batches(flagged, _write_files, INDEX_FIELDS, folder, date, file_bytes),
        f"{folder}index",
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive's index, which has one row per record and the schema ``INDEX_FIELDS``."""
    return spark.read.schema(INDEX_FIELDS).parquet(f"{folder}/index")


def coalesce_ranges(
    entries: Iterable[dict], max_gap: int, max_read: int
) -> Iterator[list[dict]]:
    """Group one file's sorted index entries so that nearby records can be fetched with a single range read."""
    group: list[dict] = []
    for entry in entries:
        if group:
            gap = entry["offset"] - group[-1]["offset"] - group[-1]["length"]
            if (
                not 0 <= gap <= max_gap
                or entry["offset"] + entry["length"] - group[0]["offset"] > max_read
            ):
                yield group
                group = []
        group.append(entry)
    if group:
        yield group


def _read_ranges(
    batches: Iterator[pa.RecordBatch], folder: str, max_gap: int, max_read: int
) -> Iterator[ColumnBatch]:
    filesystem, path = _resolve_records_dir(folder)
    for filename, entries in groupby(
        (entry for batch in batches for entry in batch.to_pylist()), itemgetter("file")
    ):
        with filesystem.open_input_file(f"{path}/{filename}") as file:
            for group in coalesce_ranges(entries, max_gap, max_read):
                start = group[0]["offset"]
                data = memoryview(
                    file.read_at(
                        group[-1]["offset"] + group[-1]["length"] - start, start
                    )
                )
                yield _rows_to_columns(
                    [
                        _parse_record(data[e["offset"] - start :][: e["length"]], e)
                        for e in group
                    ]
                )


def read_records(
    index_rows: DataFrame, folder: str, max_gap: int = 64 << 10, max_read: int = 4 << 20
) -> DataFrame:
    """Read the records referenced by ``index_rows`` into a DataFrame with the schema ``RECORD_FIELDS``.

    Rows are range-partitioned and sorted by file and offset, so a large file is read by many tasks.
    Records up to ``max_gap`` bytes apart are fetched together, up to ``max_read`` bytes at a time.
    Duplicate index rows yield duplicate records, a revisit's ``payload`` is null, and a checksum or
    digest mismatch raises an error.
    """
    spark = index_rows.sparkSession
    entries = index_rows.select("file", "offset", "length", "url", "payload_digest")
    partitioned = entries.repartitionByRange(
        get_shuffle_partitions(spark), "file", "offset"
    )
    partitioned = partitioned.sortWithinPartitions("file", "offset")
    return map_batches(
        partitioned,
        _read_ranges,
        RECORD_FIELDS,
        qualify_folder_path(spark, folder),
        max_gap,
        max_read,
    )


def read_pages(index_rows: DataFrame, folder: str) -> DataFrame:
    """Add an ``html`` column to ``index_rows``, resolving revisits and reading each distinct payload once."""
    responses = read_index(index_rows.sparkSession, folder).filter(
        "record_type = 'response'"
    )
    unique_responses = max_row_per_key(
        responses, ["payload_digest"], ["file", "offset"]
    )
    responses_to_read = unique_responses.join(
        index_rows.select("payload_digest").distinct(), "payload_digest"
    )
    payloads = project(
        read_records(responses_to_read, folder),
        "payload_digest",
        html="string(payload)",
    )
    return join_null_safe(
        index_rows, {"payload_digest": index_rows["payload_digest"]}, payloads
    )
