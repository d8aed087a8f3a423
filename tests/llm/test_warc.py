"""Test reading and writing indexed WARC archives, using synthetic pages and URLs."""

from __future__ import annotations

import base64
import gzip
import hashlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from fenscope.llm import warc
from fenscope.operators import frames
from tests.builders import collect_sorted_rows, settings
from tests.llm.corpus import make_prose, with_extra_columns

SCHEMA = "page_id long, url string, html string"
PAGES = [
    (0, "http://a.example/", "<p>same</p>"),
    (5, "http://b.example/é ?q", "<p>same</p>"),
    (2, None, None),
    (3, "http://c.example/\r\nWARC-Type: forged", ""),
    (4, "http://d.example/", "\r\n\r\nWARC/1.1\r\n\x00😀\r\n\r\n"),
    (6, "http://e.example/", make_prose(1, 300_000)),
]


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> str:
    archive_dir = str(tmp_path_factory.mktemp("warc") / "an archive")
    warc.write_archive(
        with_extra_columns(
            spark.createDataFrame(PAGES, SCHEMA), "payload", "content", "revisit"
        ),
        archive_dir,
    )
    return archive_dir


def test_records_round_trip(spark, archive):
    records_df = warc.read_records(warc.read_index(spark, archive), archive)
    expected = []
    for page_id, url, html in sorted(PAGES):
        payload = (html or "").encode()
        refers_to = {0: 5, 2: 3}.get(page_id)
        record_type = "revisit" if refers_to else "response"
        expected.append(
            (
                page_id,
                url,
                record_type,
                digest(html),
                len(payload),
                refers_to,
                None if refers_to else payload,
            )
        )
    assert collect_sorted_rows(records_df) == expected


def test_read_pages_resolves_revisit_payloads(spark, archive):
    pages_df = warc.read_pages(
        warc.read_index(spark, archive).filter("page_id IN (0, 2, 4)"), archive
    )
    assert collect_sorted_rows(pages_df, "page_id", "html") == [
        (0, "<p>same</p>"),
        (2, ""),
        (4, PAGES[4][2]),
    ]


def test_each_indexed_byte_range_is_a_valid_warc_record(spark, archive):
    headers_by_page = {}
    for entry in warc.read_index(spark, archive).collect():
        record = gzip.decompress(
            Path(archive, "records", entry.file).read_bytes()[entry.offset :][
                : entry.length
            ]
        )
        header, block = record.split(b"\r\n\r\n", 1)
        version, *lines = header.decode("ascii").split("\r\n")
        headers_by_page[entry.page_id] = dict(line.split(": ", 1) for line in lines)
        assert (
            version == "WARC/1.1"
            and headers_by_page[entry.page_id]["WARC-Type"] == entry.record_type
        )
        assert (
            block[int(headers_by_page[entry.page_id]["Content-Length"]) :]
            == b"\r\n\r\n"
        )
    assert headers_by_page[0]["WARC-Refers-To"] == headers_by_page[5]["WARC-Record-ID"]
    assert len(
        {headers["WARC-Record-ID"] for headers in headers_by_page.values()}
    ) == len(PAGES)


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_deduplication_with_ties_null_ids_and_small_payloads(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", broadcast_rows)
    rows = [(n, "u", "long") for n in (-1, 0, 0, None)] + [(1, "u", "x"), (2, "u", "x")]
    index_df = warc.write_archive(
        spark.createDataFrame(rows, SCHEMA), str(tmp_path), min_revisit_bytes=2
    )
    actual = collect_sorted_rows(
        warc.read_records(index_df, str(tmp_path)), "page_id", "refers_to"
    )
    assert actual == [(-1, 0), (0, None), (0, None), (1, None), (2, None), (None, 0)]


def test_task_rolls_over_to_new_file_at_size_limit(spark, tmp_path):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        index_df = warc.write_archive(
            spark.createDataFrame(PAGES, SCHEMA).coalesce(1),
            str(tmp_path),
            file_bytes=1,
        )
    assert index_df.select("file").distinct().count() == 3
    assert warc.read_records(
        index_df.union(index_df), str(tmp_path)
    ).count() == 2 * len(PAGES)


def test_digest_mismatch_with_index_raises(spark, archive):
    index_df = warc.read_index(spark, archive).withColumn(
        "payload_digest", F.lit(digest("other"))
    )
    with pytest.raises(PythonException, match="does not match the index"):
        warc.read_records(index_df, archive).collect()


def test_empty_archive(spark, tmp_path):
    index_df = warc.write_archive(spark.createDataFrame([], SCHEMA), str(tmp_path))
    assert warc.read_records(index_df, str(tmp_path)).isEmpty()


def test_nearby_byte_ranges_are_coalesced():
    entries = [
        {"offset": offset, "length": 10} for offset in (0, 10, 25, 41, 51, 61, 71, 81)
    ]
    groups = warc.coalesce_ranges(entries, max_gap=5, max_read=40)
    assert [[entry["offset"] for entry in group] for group in groups] == [
        [0, 10, 25],
        [41, 51, 61, 71],
        [81],
    ]
