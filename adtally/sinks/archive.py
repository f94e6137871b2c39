"""The log archive: a plain Parquet directory partitioned by day (``pt=<day>``).

Spark's streaming file sink tracks its files in a metadata log, and readers ignore all other files, including
existing history and compacted or merged partitions. All writers here use a shared commit protocol instead:
write to a staging directory, record the renames in a manifest, then apply them. A pending change is completed
by the next job that opens the archive; a change without a manifest is never visible.

Log files are never deleted. Files removed from the archive are moved to ``_retired``, which readers ignore.
Cleaning them up is left to the archive's owner.
"""

from __future__ import annotations

import json
import logging
import posixpath
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from adtally.folders import HadoopDirectory
from adtally.schema import FULL_LOG, LogSchema, enforce_schema, to_ddl
from adtally.session import setting

logger = logging.getLogger(__name__)

# Spark writes both null and empty values to the default partition, so empty values get a separate one.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_EMPTY_PARTITION = "__EMPTY__"

_PENDING_DIR = "_changes/pending"
_DONE_DIR = "_changes/done"
RETIRED_DIR = "_retired"
# ID prefix for changes that expire old partitions.
EXPIRY_PREFIX = "expiry-"
_RENAME_THREADS = 8

MAX_DIRECT_WRITERS = 64
# A task keeps one file open per day. At this limit it falls back to sorting its remaining rows by day.
MAX_OPEN_DAYS = 64


def needs_rebalance(df: DataFrame) -> bool:
    """Return whether writing one file per task and day would create too many small files."""
    return df.rdd.getNumPartitions() > MAX_DIRECT_WRITERS


class Archive:
    """A day-partitioned log directory that applies each change exactly once, even after failures."""

    def __init__(
        self, spark: SparkSession, path: str, schema: LogSchema = FULL_LOG
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.folder = HadoopDirectory(spark, path)

    @classmethod
    def as_stored(
        cls, spark: SparkSession, path: str, time_field: str = FULL_LOG.time_field
    ) -> Archive:
        """Open an existing archive with the schema inferred from its files, so rewrites preserve all columns."""
        return cls(
            spark,
            path,
            LogSchema.of_archive(dict(spark.read.parquet(path).dtypes), time_field),
        )

    def exists(self) -> bool:
        return self.folder.exists()

    def read(self) -> DataFrame:
        """Read all rows, with ``pt`` as a string. Filtering on ``pt`` prunes partitions."""
        self._finish_pending()
        return self._scan("")

    def day_folders(self) -> dict[str | None, str]:
        """Map each day key to its partition directory name."""
        self._finish_pending()
        return {
            _parse_partition_day(name): name
            for name in self.folder.names()
            if name.startswith("pt=")
        }

    def files_of(self, partition_dir: str) -> dict[str, int]:
        """Return the relative paths and sizes of a partition's data files."""
        return {
            f"{partition_dir}/{name}": size
            for name, size in self.folder.sizes(partition_dir).items()
        }

    def read_files(self, names: Iterable[str]) -> DataFrame:
        """Read only the given files or partition directories."""
        return self._scan("", [self.folder / name for name in names])

    def changes(self) -> list[str]:
        """Return the IDs of all completed changes."""
        self._finish_pending()
        return self.folder.names(_DONE_DIR)

    def files_added_by(self, change_id: str) -> list[str]:
        """Return the files published by a completed change. A later change may have retired them."""
        return list(self._renames(change_id)["publish"].values())

    def read_change(self, change_id: str, after_day: str) -> DataFrame:
        """Read the rows a change added to partitions after ``after_day``. Their files must still be in place."""
        self._finish_pending()
        return self.read_files(
            name
            for name in self.files_added_by(change_id)
            if (_parse_partition_day(name) or "") > after_day
        )

    def last_expired_day(self) -> str | None:
        """Return the latest expired day, if any. The archive is incomplete up to that day."""
        self._finish_pending()
        expiry_ids = self.folder.matching(f"{_DONE_DIR}/{EXPIRY_PREFIX}*")
        return max(
            (
                _parse_partition_day(name)
                for change_id in expiry_ids
                for name in self._renames(change_id)["retire"]
            ),
            default=None,
        )

    def holds(self, change_id: str) -> bool:
        """Return whether a change with this ID is pending or completed."""
        return self.folder.exists(f"{_PENDING_DIR}/{change_id}") or self.folder.exists(
            f"{_DONE_DIR}/{change_id}"
        )

    def append(
        self, df: DataFrame, change_id: str, rebalance: bool | None = None
    ) -> None:
        """Append rows to their day partitions. Idempotent for a given ``change_id``."""
        if self.holds(change_id):
            self._finish_pending()
        else:
            self.commit(
                change_id,
                self.stage(df, needs_rebalance(df) if rebalance is None else rebalance),
            )

    def stage(self, df: DataFrame, rebalance: bool) -> str:
        """Write rows to a staging directory hidden from readers and return its relative path.

        Rebalancing coalesces a small day into one file and splits a large one across tasks. The shuffle
        nearly doubles the cost of the write; see ``needs_rebalance``.

        Concurrent output writers avoid sorting each task's full rows, which would spill several times their stored
        size. They are enabled through a session config, so threads that write concurrently need separate sessions.
        """
        self._require_plain_folder()
        df = enforce_schema(df, self.schema.archive_columns).withColumn(
            "pt", _replace_day_key("", _EMPTY_PARTITION)
        )
        staging_dir = self.folder.new_name("_staging/")
        writer = (df.hint("rebalance", "pt") if rebalance else df).write
        with setting(
            df.sparkSession,
            "spark.sql.maxConcurrentOutputFileWriters",
            str(MAX_OPEN_DAYS),
        ):
            writer.partitionBy("pt").parquet(self.folder / staging_dir)
        return staging_dir

    def stage_day(self, partition_dir: str, df: DataFrame) -> str:
        """Stage one day's rows, writing one file per DataFrame partition without a shuffle or sort."""
        self._require_plain_folder()
        staging_dir = self.folder.new_name("_staging/")
        enforce_schema(df, self.schema.archive_columns).drop("pt").write.parquet(
            self.folder / f"{staging_dir}/{partition_dir}"
        )
        return staging_dir

    def read_staged(self, staging_dir: str) -> DataFrame:
        return self._scan(staging_dir)

    def commit(
        self, change_id: str, staging_dir: str | None = None, retire: Iterable[str] = ()
    ) -> None:
        """Retire the given files or partition directories and publish the staged files as a single change."""
        self._require_plain_folder()
        day_dirs = self.folder.names(staging_dir) if staging_dir else []
        files = [
            f"{day_dir}/{name}"
            for day_dir in day_dirs
            for name in self.folder.names(f"{staging_dir}/{day_dir}")
        ]
        renames = {
            "retire": {name: f"{RETIRED_DIR}/{change_id}/{name}" for name in retire},
            "publish": {f"{staging_dir}/{name}": name for name in files},
        }
        if self.holds(change_id) or not self.folder.create(
            f"{_PENDING_DIR}/{change_id}", json.dumps(renames)
        ):
            raise FileExistsError(
                f"{self.folder.path} already holds a change called {change_id}"
            )
        self._finish_pending()
        if staging_dir:
            self.folder.discard(staging_dir)
        if renames["retire"]:
            retired_dir = f"{RETIRED_DIR}/{change_id}"
            logger.info(
                "%d bytes are no longer read and can go: %s",
                self.folder.size(retired_dir),
                self.folder / retired_dir,
            )

    def _renames(self, change_id: str) -> dict[str, dict[str, str]]:
        return json.loads(self.folder.read(f"{_DONE_DIR}/{change_id}"))

    def _finish_pending(self) -> None:
        for change_id in self.folder.names(_PENDING_DIR):
            try:
                renames = json.loads(self.folder.read(f"{_PENDING_DIR}/{change_id}"))
            except FileNotFoundError:
                # Another job completed the change after it was listed.
                continue
            with ThreadPoolExecutor(_RENAME_THREADS) as pool:
                for phase in (renames["retire"], renames["publish"]):
                    list(pool.map(self._rename_once, phase.keys(), phase.values()))
            self._rename_once(f"{_PENDING_DIR}/{change_id}", f"{_DONE_DIR}/{change_id}")

    def _rename_once(self, source: str, target: str) -> None:
        if not self.folder.move(source, target) and not self.folder.exists(target):
            raise OSError(f"cannot rename {source} to {target} in {self.folder.path}")

    def _scan(self, root: str, paths: list[str] | None = None) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(self.schema.archive_columns))
        base_path = self.folder / root
        df = (
            reader.parquet(base_path)
            if paths is None
            else reader.option("basePath", base_path).parquet(*paths)
        )
        has_empty_day_key = self.folder.exists(
            posixpath.join(root, f"pt={_EMPTY_PARTITION}")
        )
        return (
            df.withColumn("pt", _replace_day_key(_EMPTY_PARTITION, ""))
            if has_empty_day_key
            else df
        )

    def _require_plain_folder(self) -> None:
        if self.folder.exists("_spark_metadata"):
            raise ValueError(
                f"{self.folder.path} belongs to a streaming file sink, whose readers would miss any change; "
                "adopt its rows into a new archive instead"
            )


def _parse_partition_day(name: str) -> str | None:
    """Parse the day key from the relative path of a partition directory or one of its files."""
    key = unquote(name.partition("/")[0].removeprefix("pt="))
    return {_NULL_PARTITION: None, _EMPTY_PARTITION: ""}.get(key, key)


def _replace_day_key(old: str, new: str) -> Column:
    return when(col("pt") == old, new).otherwise(col("pt"))
