"""Read records from normalised archives using their offset indexes."""

from __future__ import annotations

import io
import json
import zlib
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, explode, lit, octet_length, sequence

from adtally.folders import materialize
from adtally.llm.batches import map_rows
from adtally.llm.files import open_file
from adtally.llm.warc.normaliser import repartition_manifest
from adtally.llm.warc.records import (
    GZIP_WBITS,
    SEPARATOR,
    parse_header_fields,
    payload_digest,
    read_block,
    read_header,
)
from adtally.operators.joins import salted_join

_FIELDS = {
    "page_id": "page-id",
    "url": "warc-target-uri",
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to": "warc-refers-to",
}


def read_record(
    archive: BinaryIO, offset: int, length: int
) -> tuple[dict[str, str], bytes]:
    """Return the header fields and payload of the record at ``offset``, decompressing only that record."""
    archive.seek(offset)
    record = io.BytesIO(zlib.decompress(archive.read(length), GZIP_WBITS))
    fields = parse_header_fields(read_header(record))
    block = b"".join(read_block(record, fields))
    is_http = fields.get("content-type", "").startswith("application/http")
    return fields, block.partition(SEPARATOR)[2] if is_http else block


def read_archives(manifest: DataFrame, records_per_task: int = 20_000) -> DataFrame:
    """Read every record, with its raw ``payload``, from the files in a ``normalise_archives`` manifest.

    ``payload_digest`` is computed from the stored bytes. ``page_id`` is null for records written by other tools.
    The index splits each file across tasks of about ``records_per_task`` records, so files can be of any size.
    """
    schema = (
        ", ".join(f"{name} string" for name in _FIELDS)
        + ", payload binary, payload_digest string"
    )
    files = manifest.filter("records > 0").withColumn(
        "parts", ceil(col("records") / records_per_task)
    )
    splits = files.select(
        "path",
        "index",
        explode(sequence(lit(0), col("parts") - 1)).alias("part"),
        "parts",
    )
    records = map_rows(repartition_manifest(splits), _read_indexed_records, schema)
    return records.withColumn("page_id", col("page_id").try_cast("long"))


def capture_summary(records: DataFrame) -> DataFrame:
    """Return the full payload size and digest of each response and revisit, and the ``page_id`` it ``refers_to``.

    Revisits take these values from the referenced response, or get nulls if it is missing from the archives.
    """
    metadata = records.withColumn(
        "payload_bytes", octet_length("payload").cast("long")
    ).drop("payload", "url")
    metadata = materialize(metadata, "captures")
    payload_cols = ["payload_bytes", "payload_digest"]
    responses, revisits = (
        metadata.filter(col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    originals = responses.select(
        col("record_id").alias("refers_to"),
        col("page_id").alias("original"),
        *payload_cols,
    )
    resolved_revisits = salted_join(
        revisits.drop(*payload_cols), originals, ["refers_to"], "record_id", "left"
    )
    captures = responses.unionByName(resolved_revisits, allowMissingColumns=True)
    return captures.select(
        "page_id", *payload_cols, "record_type", col("original").alias("refers_to")
    )


def _read_indexed_records(
    path: str, index: str, part: int, parts: int
) -> Iterator[tuple]:
    with io.BufferedReader(open_file(path), 1 << 20) as archive, io.BufferedReader(
        open_file(index), 1 << 20
    ) as index_file:
        for entry in map(json.loads, _read_split_lines(index_file, part, parts)):
            fields, payload = read_record(archive, entry["offset"], entry["length"])
            yield *map(fields.get, _FIELDS.values()), payload, payload_digest(payload)


def _read_split_lines(stream: BinaryIO, part: int, parts: int) -> Iterator[bytes]:
    """Yield the lines that start in split ``part`` of a file divided into ``parts`` equal byte ranges."""
    size = stream.seek(0, io.SEEK_END)
    start = size * part // parts
    end = size * (part + 1) // parts
    position = (
        stream.seek(start - 1) + len(stream.readline()) if start else stream.seek(0)
    )
    while position < end and (line := stream.readline()):
        yield line
        position += len(line)
