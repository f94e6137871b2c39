"""Directory utilities for Hadoop-compatible file systems, and per-application scratch storage."""

from __future__ import annotations

import tempfile
import uuid
from typing import Self

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from adtally.session import is_local, setting


class HadoopDirectory:
    """A directory accessed through the session's Hadoop file system. Entry names are relative to the directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        root = self._path_type(str(path))
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._made: set[str] = set()
        self.path: str = self._fs.makeQualified(root).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _at(self, name: str) -> JavaObject:
        return self._path_type(self / name)

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def is_file(self, name: str = "") -> bool:
        return self._fs.isFile(self._at(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def names(self, name: str = "") -> list[str]:
        """Return sorted entry names, excluding those Spark treats as hidden. Empty if the directory is missing."""
        return sorted(self._entries(name))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted base names of paths matching a glob pattern. Filtering happens in the JVM."""
        return sorted(
            status.getPath().getName()
            for status in self._fs.globStatus(self._at(pattern)) or []
        )

    def sizes(self, name: str) -> dict[str, int]:
        """Return the size in bytes of each entry listed by ``names``."""
        return {entry: status.getLen() for entry, status in self._entries(name).items()}

    def _entries(self, name: str) -> dict[str, JavaObject]:
        statuses = self._fs.listStatus(self._at(name)) if self.exists(name) else []
        entries = {status.getPath().getName(): status for status in statuses}
        return {
            entry: status
            for entry, status in entries.items()
            if not entry.startswith(("_", "."))
        }

    def new_name(self, prefix: str) -> str:
        """Generate and track a unique name for a file or directory that the caller is about to write."""
        name = prefix + uuid.uuid4().hex
        self._made.add(name)
        return name

    def move(self, source: str, target: str) -> bool:
        """Rename without overwriting. Return False if the target exists or the source does not."""
        source_path = self._at(source)
        target_path = self._at(target)
        if self._fs.exists(target_path) or not self._fs.exists(source_path):
            return False
        self._fs.mkdirs(target_path.getParent())
        return self._fs.rename(source_path, target_path)

    def create(self, name: str, content: str | bytes) -> bool:
        """Create a small file atomically. Return False if the path already exists."""
        temp_name = self.new_name("_draft-")
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(
                bytearray(content.encode() if isinstance(content, str) else content)
            )
        finally:
            stream.close()
        created = self.move(temp_name, name)
        if created:
            self._made.add(name)
        self.discard(temp_name)
        return created

    def stamp(self, name: str, mtime_millis: int) -> None:
        """Set a file's modification time, in epoch milliseconds."""
        self._fs.setTimes(self._at(name), mtime_millis, -1)

    def read(self, name: str) -> str:
        try:
            stream = self._fs.open(self._at(name))
        except Py4JJavaError as error:
            if self.exists(name):
                raise
            raise FileNotFoundError(self / name) from error
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def discard(self, name: str) -> None:
        """Delete an entry only if this instance created it."""
        if name in self._made:
            self._fs.delete(self._at(name), True)
            self._made.remove(name)


_scratch: dict[tuple[str, str], tuple[HadoopDirectory, str]] = {}


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors share: ``spark.checkpoint.dir``.

    A local session that names none gets a temporary one. On a cluster that would scatter files over the
    executors' own disks, so there the setting is required.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="adtally-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this application's scratch directory."""
    return f"{_get_app_scratch_dir(spark)}/{label}-{uuid.uuid4().hex}"


def _get_app_scratch_dir(spark: SparkSession) -> str:
    key = (spark.sparkContext.applicationId, get_shared_dir(spark))
    if key not in _scratch:
        shared_dir = HadoopDirectory(spark, key[1])
        _scratch[key] = shared_dir, shared_dir.new_name("adtally-")
    shared_dir, name = _scratch[key]
    return shared_dir / name


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete this application's scratch files. DataFrames backed by them become unusable."""
    if scratch_entry := _scratch.pop(
        (spark.sparkContext.applicationId, get_shared_dir(spark)), None
    ):
        shared_dir, name = scratch_entry
        shared_dir.discard(name)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to the shared directory and read it back.

    This truncates the lineage in a way that survives executor loss, and gives Spark accurate size statistics
    for choosing between a broadcast join and a shuffle join.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class ScratchTables:
    """Context manager for a multi-step job's intermediate tables, which can be dropped once no longer needed.

    Like ``materialize``, ``store`` writes a DataFrame to the shared directory and reads it back. It also cleans up
    upstream shuffle files, so peak disk usage is that of the largest step rather than the sum of all steps.
    Remaining tables are deleted when the ``with`` block exits, so use ``keep`` for results that must outlive it.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark, self._label = spark, label
        self._folder = HadoopDirectory(spark, _get_app_scratch_dir(spark))
        self._tables: dict[str, DataFrame] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.drop(*self._tables.values())

    def store(self, df: DataFrame) -> DataFrame:
        name = self._folder.new_name(f"{self._label}-")
        self._tables[name] = self._write(df, self._folder / name)
        return self._tables[name]

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame that outlives the ``with`` block, until ``cleanup_scratch`` is called."""
        return self._write(df, new_scratch_path(self._spark, self._label))

    def drop(self, *dfs: DataFrame) -> None:
        """Delete the given tables returned by ``store``. Other DataFrames are ignored."""
        for name, stored_df in list(self._tables.items()):
            if any(stored_df is df for df in dfs):
                self._folder.discard(name)
                del self._tables[name]

    def _write(self, df: DataFrame, path: str) -> DataFrame:
        with setting(
            self._spark,
            "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
            "true",
        ):
            df.write.parquet(path, compression="zstd")
        return self._spark.read.schema(df.schema).parquet(path)
