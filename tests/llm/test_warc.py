"""Tests WARC round trips (write, normalise, read) and handling of corrupt input."""

import base64
import gzip
import hashlib
import json
import zlib
from pathlib import Path

import pytest

from adtally.llm.warc.normaliser import normalise_archives
from adtally.llm.warc.reader import capture_summary, read_archives, read_record
from adtally.llm.warc.records import GZIP_WBITS, serialize_record
from adtally.llm.warc.writer import write_archives
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    pages,
    prose,
    add_dirty_data,
)

# Synthetic records. One has a content block that itself looks like a WARC record.
BLOCKS = [
    b"",
    b"\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\nx",
    bytes(range(256)) * 9000,
    prose(1, 900).encode(),
]
RECORDS = [
    serialize_record({"WARC-Type": "resource", "WARC-Target-URI": f"x:{i}"}, block)
    for i, block in enumerate(BLOCKS)
]


def local(uri):
    return Path(uri.removeprefix("file:"))


def iter_gzip_members(data):
    while data:
        decompressor = zlib.decompressobj(GZIP_WBITS)
        yield decompressor.decompress(data)
        data = decompressor.unused_data


def normalised(spark, tmp_path, contents):
    for name, data in contents.items():
        (tmp_path / name).write_bytes(data)
    files = spark.createDataFrame(
        [(str(tmp_path / name),) for name in contents] * 2 + [(None,)], "path string"
    )
    return {
        Path(row.source).name: row
        for row in normalise_archives(files, str(tmp_path / "with space")).collect()
    }


def test_each_record_becomes_an_indexed_gzip_member(spark, tmp_path):
    uncompressed = b"".join(RECORDS)
    sources = {"whole.warc.gz": gzip.compress(uncompressed), "plain.warc": uncompressed}
    sources["halves.warc.gz"] = gzip.compress(uncompressed[:99]) + gzip.compress(
        uncompressed[99:]
    )
    manifest = normalised(spark, tmp_path, sources)
    assert manifest.keys() == sources.keys()
    for row in manifest.values():
        assert (row.records, row.error) == (4, None) and list(
            iter_gzip_members(local(row.path).read_bytes())
        ) == RECORDS
        entries = [
            json.loads(line) for line in local(row["index"]).read_text().splitlines()
        ]
        with local(row.path).open("rb") as archive:
            for i, entry in reversed(list(enumerate(entries))):
                assert entry["url"] == f"x:{i}"
                assert (
                    read_record(archive, entry["offset"], entry["length"])[1]
                    == BLOCKS[i]
                )


@pytest.mark.parametrize("records_per_task, tasks", [(1, 12), (5, 3), (12, 1)])
def test_splits_file_across_tasks_and_reads_each_record_once(
    spark, tmp_path, records_per_task, tasks
):
    urls = [f"x:{'long' * 500 * (i == 3)}{i}" for i in range(12)]
    records = [
        serialize_record(
            {"WARC-Type": "resource", "WARC-Target-URI": url}, url.encode()
        )
        for url in urls
    ]
    (row,) = normalised(
        spark, tmp_path, {"one.warc.gz": gzip.compress(b"".join(records))}
    ).values()
    manifest = spark.createDataFrame(
        [(row.path, row["index"], row.records)] * 2, ["path", "index", "records"]
    )
    result = read_archives(manifest, records_per_task)
    assert result.rdd.getNumPartitions() == tasks
    assert sorted(
        (row.url, row.payload.decode()) for row in result.collect()
    ) == sorted(zip(urls, urls))


def test_recovers_complete_records_from_corrupt_files_and_reports_errors(
    spark, tmp_path
):
    # These files are corrupted on purpose.
    sources = {
        "cut.gz": gzip.compress(b"".join(RECORDS))[:-500],
        "junk.gz": gzip.compress(RECORDS[0] + b"junk"),
        "unsized": RECORDS[0] + b"WARC/1.1\r\n\r\n",
        "empty": b"",
    }
    manifest = normalised(spark, tmp_path, sources)
    outcomes = {
        name: (row.records, row.error is not None) for name, row in manifest.items()
    }
    assert outcomes == {
        "cut.gz": (3, True),
        "junk.gz": (1, True),
        "unsized": (1, True),
        "empty": (0, False),
    }
    assert all(
        list(iter_gzip_members(local(row.path).read_bytes())) == RECORDS[: row.records]
        for row in manifest.values()
    )


@pytest.mark.parametrize(
    "bodies",
    [
        [],
        [
            *EDGE_CASE_TEXTS,
            prose(1, 300_000),
            "\r\n\r\n",
            *EDGE_CASE_TEXTS,
            *["x"] * 50,
        ],
    ],
    ids=len,
)
def test_pages_round_trip_and_duplicates_become_revisit_records(
    spark, tmp_path, bodies
):
    urls = [None, "http://a.example/é ü\r\nContent-Length: 0", "http://a.example/"]
    pages_df = add_dirty_data(
        pages(spark, [(urls[i % 3], body) for i, body in enumerate(bodies)])
    )
    manifest = write_archives(pages_df, str(tmp_path / "whole"), file_bytes=5000)
    assert all(
        len(list(iter_gzip_members(local(row.path).read_bytes()))) == 1
        for row in manifest.collect()
    )

    records = read_archives(normalise_archives(manifest, str(tmp_path / "seekable")))
    records_by_id = collect_by_id(records)
    summary = collect_by_id(capture_summary(records))
    payloads = [(body or "").encode() for body in bodies]
    assert len(summary) == len(payloads)
    for page_id, payload in enumerate(payloads):
        original_id = payloads.index(payload)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        assert summary[page_id] == (page_id, len(payload), digest, *type_and_reference)
        assert records_by_id[page_id].payload == (
            payload if original_id == page_id else b""
        )
