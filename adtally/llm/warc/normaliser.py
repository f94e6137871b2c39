"""Make archives seekable by writing one gzip member per record and a sidecar offset index for each file."""

from __future__ import annotations

import gzip
import io
import json
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

from pyspark.sql import DataFrame

from adtally.folders import HadoopDirectory, materialize
from adtally.llm.batches import map_rows
from adtally.llm.files import create_file, open_file
from adtally.llm.warc.records import (
    GZIP_MAGIC,
    GZIP_WBITS,
    SEPARATOR,
    MalformedWarcError,
    parse_header_fields,
    read_block,
    read_header,
)

# Maps each index field, other than ``offset`` and ``length``, to its source WARC header.
_INDEX_FIELDS = {
    "type": "warc-type",
    "id": "warc-record-id",
    "url": "warc-target-uri",
    "date": "warc-date",
    "digest": "warc-payload-digest",
}


def normalise_archives(files: DataFrame, folder: str, level: int = 6) -> DataFrame:
    """Rewrite the archive at each ``path`` into ``folder``, and return the manifest of the new files.

    Reading a record from a whole-file gzip stream requires decompressing everything before it. This decompresses each
    stream in a single pass and writes every record, unchanged, as a separate gzip member. Multi-member and
    uncompressed files are also accepted. Each task holds one compressed record in memory at a time.

    The manifest has the ``source``, the new ``path``, its JSON Lines ``index``, the number of ``records``, and an
    ``error`` if the source is truncated or corrupt; records before the error are kept. Input paths are deduplicated,
    null paths and other columns are ignored, and an empty input file produces an empty output file.
    """
    rewrite = partial(
        _normalise_archive,
        folder=HadoopDirectory(files.sparkSession, folder).path,
        level=level,
    )
    schema = "source string, path string, index string, records long, error string"
    return materialize(
        map_rows(repartition_manifest(files.select("path")), rewrite, schema),
        "normalised-archives",
    )


def repartition_manifest(manifest: DataFrame) -> DataFrame:
    """Repartition the distinct, non-null manifest rows. They are so small that Spark would otherwise use one task."""
    entries = manifest.dropna().distinct()
    return entries.repartition(max(entries.count(), 1))


def _normalise_archive(source: str, folder: str, level: int) -> Iterator[tuple]:
    stem = posixpath.basename(source).removesuffix(".gz").removesuffix(".warc")
    path = f"{folder}/{stem}-{uuid.uuid4().hex}.warc.gz"
    index_path = f"{path}.index.jsonl"
    offset = 0
    record_count = 0
    error = None
    with open_file(source) as raw, create_file(path) as archive, create_file(
        index_path
    ) as index:
        stream = io.BufferedReader(raw, 1 << 20)
        if stream.peek().startswith(GZIP_MAGIC):
            stream = gzip.GzipFile(fileobj=stream, mode="rb")
        try:
            for fields, member in _iter_gzip_members(stream, level):
                metadata = {
                    name: fields.get(field) for name, field in _INDEX_FIELDS.items()
                }
                archive.write(member)
                index.write(
                    json.dumps(
                        {"offset": offset, "length": len(member), **metadata}
                    ).encode()
                    + b"\n"
                )
                offset, record_count = offset + len(member), record_count + 1
        except (MalformedWarcError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            error = str(exc)
    yield source, path, index_path, record_count, error


def _iter_gzip_members(
    stream: BinaryIO, level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    while header := read_header(stream):
        fields = parse_header_fields(header)
        compressor = zlib.compressobj(level, wbits=GZIP_WBITS)
        chunks = [
            compressor.compress(header),
            *map(compressor.compress, read_block(stream, fields)),
        ]
        yield fields, b"".join(
            [*chunks, compressor.compress(SEPARATOR), compressor.flush()]
        )
