"""Write pages to WARC files with payload deduplication."""

from __future__ import annotations

import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, unhex

from adtally.folders import HadoopDirectory, ScratchTables
from adtally.llm.batches import Columns, iter_rows, rows_to_batches, map_partitions
from adtally.llm.corpus import deduplicate_by_id, as_utf8_bytes
from adtally.llm.files import create_file
from adtally.llm.warc.records import GZIP_WBITS, payload_digest, serialize_record
from adtally.operators.joins import broadcast_if_small, join_lookup

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    file_bytes: int = 1 << 30,
    level: int = 1,
) -> DataFrame:
    """Write a record for each page, and return the manifest: the ``path`` and number of ``records`` of each file.

    Each file is a single gzip stream holding about ``file_bytes`` of uncompressed records. This is the most compact
    form for transfer; ``normalise_archives`` makes it seekable. Among pages with identical HTML, the one with the
    smallest ``page_id`` is written as a response and the rest as revisit records. Null HTML becomes an empty payload,
    and a missing URL becomes ``about:blank``. Duplicate and null ids are handled by ``deduplicate_by_id``. Other
    columns are ignored, and empty input produces no files.
    """
    spark = pages.sparkSession
    folder = HadoopDirectory(spark, folder).path
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = deduplicate_by_id(pages.select("page_id", "url", "html"), "page_id", "html")
    pages = pages.select(
        col("page_id").cast("long"), as_utf8_bytes("url"), as_utf8_bytes("html")
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        records = (_build_page_record(*row, date) for row in iter_rows(batches))
        return rows_to_batches(
            _write_file(chain([first], records), folder, file_bytes, level)
            for first in records
        )

    with ScratchTables(spark, "archives") as scratch:
        pages_with_original = pages.join(
            broadcast_if_small(_find_revisits(pages, scratch)), "page_id", "left"
        )
        return scratch.keep(
            map_partitions(
                pages_with_original, write_partition, "path string, records long"
            )
        )


def _find_revisits(pages: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Map each ``page_id`` with duplicate HTML to its earliest ``original``. Uses SHA-256, as SHA-1 can collide."""
    digests = scratch.store(
        pages.select("page_id", unhex(sha2("html", 256)).alias("digest"))
    )
    digest_counts = digests.groupBy("digest").agg(
        F.min("page_id").alias("original"), count("*").alias("copies")
    )
    duplicates = join_lookup(
        digests,
        scratch.store(digest_counts.filter("copies > 1")),
        ["digest"],
        "page_id",
    )
    return scratch.store(
        duplicates.filter("page_id != original").select("page_id", "original")
    )


def _build_page_record(
    page_id: int, url: bytes, html: bytes, original_id: int | None, date: str
) -> bytes:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(page_id, date),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=string.punctuation) or "about:blank",
        "WARC-Payload-Digest": f"sha1:{payload_digest(html)}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(html)
    )
    if original_id is None:
        return serialize_record(fields, http_header + html)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(original_id, date),
    }
    return serialize_record(fields | revisit_fields, http_header)


def _make_record_id(page_id: int, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}@{date}').urn}>"


def _write_file(
    records: Iterator[bytes], folder: str, file_bytes: int, level: int
) -> tuple[str, int]:
    """Write records to a new file until they run out or their uncompressed size reaches ``file_bytes``."""
    path = f"{folder}/pages-{uuid.uuid4().hex}.warc.gz"
    record_count = 0
    uncompressed_bytes = 0
    compressor = zlib.compressobj(level, wbits=GZIP_WBITS)
    with create_file(path) as file:
        for record_count, record in enumerate(records, 1):
            file.write(compressor.compress(record))
            if (uncompressed_bytes := uncompressed_bytes + len(record)) >= file_bytes:
                break
        file.write(compressor.flush())
    return path, record_count
