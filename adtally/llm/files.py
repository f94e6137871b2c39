"""Files in shared storage, as tasks reach them."""

from __future__ import annotations

import posixpath
import uuid
from functools import cache

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem


def create_file(uri: str) -> pa.NativeFile:
    store, path = _resolve_uri(uri)
    store.create_dir(posixpath.dirname(path))
    return store.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_file(uri: str) -> pa.NativeFile:
    store, path = _resolve_uri(uri)
    return store.open_input_file(path)


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """The file system and the path in it, from a location as Hadoop writes it: with nothing escaped."""
    if uri.startswith("file:") or "://" not in uri:
        return LocalFileSystem(), posixpath.abspath(uri.removeprefix("file:"))
    scheme, _, rest = uri.partition("://")
    authority, _, path = rest.partition("/")
    store, root = _get_file_system(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return store, posixpath.join(root, path)


@cache
def _get_file_system(root_uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(root_uri)


class SpillFile:
    """A file that one task attempt writes from start to end, reads back once and deletes.

    Its name is drawn at random, so a retried or speculative attempt never meets the files of another.
    """

    def __init__(self, folder: str) -> None:
        self._uri = f"{folder}/{uuid.uuid4().hex}"
        self._stream = create_file(self._uri)

    def write(self, data: memoryview) -> None:
        self._stream.write(data)

    def rewind(self) -> None:
        self._stream.close()
        self._stream = open_file(self._uri)

    def read(self, size: int) -> bytes:
        return self._stream.read(size)

    def delete(self) -> None:
        self._stream.close()
        store, path = _resolve_uri(self._uri)
        store.delete_file(path)
