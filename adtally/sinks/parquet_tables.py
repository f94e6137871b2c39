"""Keyed Parquet tables, for when results are too large for a database or no database is available.

An upsert writes only the changed rows as a new revision, so its cost does not grow with the table. Reads merge
the active revisions to get the latest values per key. Active revisions are listed in a small commit file that is
written last, so an interrupted job leaves the table unchanged. Revisions are compacted as they accumulate.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, min_by, when

from adtally.folders import HadoopDirectory
from adtally.operators.joins import join_null_safe
from adtally.schema import enforce_schema, to_ddl
from adtally.sinks.tables import TableSpec

MAX_REVISIONS = 12
# Below this size, re-aggregating the oldest revision is faster than collecting the updated days.
MIN_SPLIT_BYTES = 32 << 20
_MAX_LISTED_DAYS = 1000

# Stored flag column marking rows whose nulls overwrite older values.
_RESTATED = "_restated"


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    revisions: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)
    layout: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def latest(cls, folder: HadoopDirectory) -> _Commit:
        commits = folder.names("_commits")
        return (
            cls(**json.loads(folder.read(f"_commits/{commits[-1]}")))
            if commits
            else cls()
        )


class ParquetTable:
    """A keyed table stored in a directory. Supports concurrent reads and upserts from multiple jobs."""

    def __init__(self, spark: SparkSession, path: str, layout: TableSpec) -> None:
        self.spark = spark
        self.layout = layout
        self.folder = HadoopDirectory(spark, path)
        self._superseded: list[str] = []

    def is_new(self) -> bool:
        """Return whether the table has never been written to."""
        return not self._head().revisions

    def note(self, name: str) -> Any:
        """Return a commit metadata value stored by an earlier upsert, or None."""
        return self._head().notes.get(name)

    def upsert(self, df: DataFrame, notes: Mapping[str, Any] | None = None) -> None:
        """See ``Table.upsert``. Metadata in ``notes``, such as a batch name, is committed atomically with the rows."""
        self._add_revision(enforce_schema(df, self.layout.columns), notes or {})

    def restate(self, df: DataFrame) -> None:
        """See ``Table.restate``."""
        self._add_revision(
            enforce_schema(df, self.layout.columns).withColumn(_RESTATED, lit(True)), {}
        )

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the table with ``df``."""
        revision = self._write(enforce_schema(df, self.layout.columns))
        self._commit(lambda active_revisions: [revision], {})

    def read(self) -> DataFrame:
        """Return the current row for each key. Days with no updates are read directly from the oldest revision."""
        revisions = self._head().revisions
        if (
            len(revisions) < 2
            or "pt" not in self.layout.keys
            or self.folder.size(revisions[0]) < MIN_SPLIT_BYTES
        ):
            return self._newest(self._scan(revisions), revisions).drop(_RESTATED)
        is_updated_day = _build_day_filter(self._scan(revisions[1:]))
        merged_df = self._newest(
            self._scan(revisions).filter(is_updated_day), revisions
        ).drop(_RESTATED)
        return merged_df.unionByName(
            self._scan(revisions[:1]).filter(~is_updated_day).drop("_age", _RESTATED)
        )

    def lookup(self, wanted: DataFrame, condition: Column | None = None) -> DataFrame:
        """Return the current rows matching ``wanted``, which contains some or all of the key columns.

        Other keys are filtered out before revisions are merged. If ``wanted`` includes ``pt``, a filter on its
        days is pushed down to the Parquet reader. The optional ``condition`` is also pushed down and must be
        monotonic: once true for a key, it must stay true.
        """
        revisions = self._head().revisions
        df = self._scan(revisions).filter(lit(True) if condition is None else condition)
        if revisions and "pt" in wanted.columns:
            df = df.filter(_build_day_filter(wanted))
        return self._newest(
            join_null_safe(df, wanted, wanted.columns, "left_semi"), revisions
        ).drop(_RESTATED)

    def keys_ever_matching(self, condition: Column) -> DataFrame:
        """Scan for keys that match a condition in any active revision, for use in narrowing a ``lookup``."""
        return (
            self._scan(self._head().revisions)
            .filter(condition)
            .select(*self.layout.keys)
        )

    def last_upsert(self) -> DataFrame:
        """Return the rows written by the latest upsert."""
        return self._scan(self._head().revisions[-1:]).drop("_age", _RESTATED)

    def _head(self) -> _Commit:
        head = _Commit.latest(self.folder)
        if head.layout and TableSpec(**head.layout) != self.layout:
            raise TypeError(
                f"{self.folder.path} holds a table of another layout: {head.layout}"
            )
        return head

    def _add_revision(self, df: DataFrame, notes: Mapping[str, Any]) -> None:
        if len(self._head().revisions) >= MAX_REVISIONS:
            self._fold()
        revision = self._write(df)
        self._commit(lambda active_revisions: [*active_revisions, revision], notes)

    def _commit(
        self,
        update_revisions: Callable[[list[str]], list[str]],
        notes: Mapping[str, Any],
    ) -> None:
        """Commit an updated revision list, retrying on conflict with a concurrent writer."""
        while True:
            head = self._head()
            commit = _Commit(
                head.number + 1,
                update_revisions(head.revisions),
                {**head.notes, **notes},
                asdict(self.layout),
            )
            commit_path = f"_commits/{commit.number:012d}.json"
            if self.folder.create(commit_path, json.dumps(asdict(commit))):
                return
            if not self.folder.exists(commit_path):
                raise OSError(f"cannot write {self.folder / commit_path}")

    def _write(self, df: DataFrame) -> str:
        revision = self.folder.new_name("revision-")
        if self.layout.order:
            df = df.sortWithinPartitions(*map(expr, self.layout.order))
        df.write.parquet(self.folder / revision)
        return revision

    def _scan(self, revisions: list[str]) -> DataFrame:
        if not revisions:
            null_columns = [
                lit(None).cast(dtype).alias(name)
                for name, dtype in self.layout.columns.items()
            ]
            return self.spark.range(0).select(*null_columns).filter(lit(False))
        reader = self.spark.read.schema(
            to_ddl(self.layout.columns | {_RESTATED: "boolean"})
        )
        revision_dfs = [
            reader.parquet(self.folder / revision).withColumn("_age", lit(age))
            for age, revision in enumerate(reversed(revisions))
        ]
        return reduce(DataFrame.unionByName, revision_dfs)

    def _newest(self, df: DataFrame, revisions: list[str]) -> DataFrame:
        if len(revisions) < 2:
            return df.drop("_age")
        latest_values = [
            min_by(
                name, when(col(name).isNotNull() | col(_RESTATED), col("_age"))
            ).alias(name)
            for name in self.layout.values
        ]
        return df.groupBy(*self.layout.keys).agg(
            *latest_values, F.max(_RESTATED).alias(_RESTATED)
        )

    def _fold(self) -> None:
        """Compact recent revisions into one, sorted by ``layout.order`` (if any) and then by key.

        Older revisions are included only once the newer ones add up to their size, so a row is rewritten a
        logarithmic number of times. Superseded files are retained for in-flight readers until the next
        compaction, and are then deleted only if this instance wrote them.
        """
        revisions = self._head().revisions
        sizes = [self.folder.size(revision) for revision in revisions]
        start = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        recent_revisions = revisions[start:]
        sort_columns = [*map(expr, self.layout.order), *self.layout.keys]
        merged_df = self._newest(self._scan(recent_revisions), recent_revisions)
        compacted_revision = self._write(
            merged_df.repartitionByRange(*sort_columns).sortWithinPartitions(
                *sort_columns
            )
        )

        def apply_compaction(active: list[str]) -> list[str]:
            is_unchanged = active[: len(revisions)] == revisions
            return (
                [*active[:start], compacted_revision, *active[len(revisions) :]]
                if is_unchanged
                else active
            )

        old_commits = [f"_commits/{name}" for name in self.folder.names("_commits")]
        self._commit(apply_compaction, {})
        for name in self._superseded:
            self.folder.discard(name)
        self._superseded = [
            *({*recent_revisions, compacted_revision} - {*self._head().revisions}),
            *old_commits,
        ]


def _build_day_filter(df: DataFrame) -> Column:
    """Build a filter covering all days in ``df``. Matches everything if there are too many, e.g. from bad clocks."""
    days = [
        row.pt for row in df.select("pt").dropna().distinct().take(_MAX_LISTED_DAYS + 1)
    ]
    return (
        col("pt").isin(days) | col("pt").isNull()
        if len(days) <= _MAX_LISTED_DAYS
        else lit(True)
    )


@dataclass(frozen=True)
class ParquetStore:
    """A table store with one subdirectory per table."""

    spark: SparkSession
    path: str

    def table(self, layout: TableSpec) -> ParquetTable:
        return ParquetTable(self.spark, f"{self.path}/{layout.name}", layout)

    def stored_table(self, name: str) -> ParquetTable:
        """Open an existing table using the spec stored in its latest commit."""
        layout = _Commit.latest(
            HadoopDirectory(self.spark, f"{self.path}/{name}")
        ).layout
        if not layout:
            available_tables = (
                ", ".join(HadoopDirectory(self.spark, self.path).names()) or "none"
            )
            raise FileNotFoundError(
                f"there is no table {name} in {self.path}; there are: {available_tables}"
            )
        return self.table(TableSpec(**layout))

    def seed(self, layout: TableSpec, df: DataFrame) -> None:
        """Load a table's initial rows, unless it has already been written to."""
        table = self.table(layout)
        if table.is_new():
            table.upsert(df)
