"""A registry of each user's first-seen and last-seen day per app, so reports can avoid a full history scan."""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, least, when

from adtally.functions.fields import all_not_null
from adtally.operators.users import USER_APP_KEYS, visits
from adtally.sinks.archive import Archive
from adtally.sinks.parquet_tables import ParquetStore
from adtally.sinks.tables import TableSpec, text
from adtally.sources.dataset import Dataset
from adtally.sources.messages import parse_fields
from adtally.workspace import Workspace

FIRST_SEEN = TableSpec(
    "first_seen", text(*USER_APP_KEYS), text("first_pt", "last_pt", "merge_state")
)


class FirstSeenRegistry:
    """A Parquet-backed registry. Each merge is a single upsert, so an interrupted merge leaves it unchanged."""

    def __init__(self, store: ParquetStore) -> None:
        self.table = store.table(FIRST_SEEN)

    def merge(
        self, log_df: DataFrame, metadata: Mapping[str, Any] | None = None
    ) -> None:
        """Extend each user-app pair's date range to cover ``log_df``, upserting only the pairs that change.

        ``merge_state`` records how a pair has changed since the initial load. In order of precedence, it is
        ``inserted``, ``backdated``, ``extended`` or ``unchanged``, regardless of how later rows were batched.
        """
        date_ranges = (
            visits(log_df)
            .filter(all_not_null("imei"))
            .distinct()
            .groupBy(*USER_APP_KEYS)
        )
        date_ranges = date_ranges.agg(
            F.min("pt").alias("earliest"), F.max("pt").alias("latest")
        )
        is_new = isnull("first_pt")
        stored_state = col("merge_state")
        is_earlier = col("earliest") < col("first_pt")
        is_later = col("latest") > col("last_pt")
        merge_state = (
            when(is_new, "unchanged" if self.table.is_new() else "inserted")
            .when(stored_state.isin("inserted", "backdated"), stored_state)
            .when(is_earlier, "backdated")
            .otherwise("extended")
        )
        changed_df = date_ranges.join(
            self.table.read(), list(USER_APP_KEYS), "left"
        ).filter(is_new | is_earlier | is_later)
        updated_bounds = {
            "first_pt": least("first_pt", "earliest"),
            "last_pt": greatest("last_pt", "latest"),
        }
        self.table.upsert(
            changed_df.withColumns({**updated_bounds, "merge_state": merge_state}),
            metadata,
        )

    def catch_up(self, archive: Archive, day: str) -> None:
        """Incrementally merge unprocessed partitions before ``day``, plus files since added to processed ones.

        Late files are found through the archive's change log, regardless of their age. Files compacted in the
        meantime are picked up through the compaction output. A directory without a change log is read in full.
        """
        changes = {change: _parse_change_id(change) for change in archive.changes()}
        last_merged = self.table.note("merged_changes") or {}
        first_unread_day = self.table.note("first_unread_day") if last_merged else ""
        unread_df = archive.read().filter(
            (col("pt") >= first_unread_day) & (col("pt") < day)
        )
        if first_unread_day:
            new_changes = [
                change
                for change, (writer, batch_id) in changes.items()
                if batch_id > last_merged.get(writer, -1)
            ]
            late_files = filter(
                archive.folder.exists,
                (
                    name
                    for change in new_changes
                    for name in archive.files_added_by(change)
                ),
            )
            unread_df = unread_df.union(
                archive.read_files(late_files).filter(col("pt") < first_unread_day)
            )
        metadata = {
            "first_unread_day": max(first_unread_day, day),
            "merged_changes": dict(sorted(changes.values())),
        }
        self.merge(unread_df, metadata)

    def first_visits(self) -> DataFrame:
        """Return the first visit of each user-app pair, which is the only history needed to count new users."""
        return self.table.read().select(*USER_APP_KEYS, col("first_pt").alias("pt"))


def _parse_change_id(change_id: str) -> tuple[str, int]:
    """Split a streaming change ID into ``(writer, batch_id)``, or return ``(change_id, 0)`` for other changes.

    A stream commits its batches in order, so the latest batch ID serves as a high-water mark.
    """
    batch_match = re.fullmatch(r"([0-9a-f-]{36})-([0-9]+)", change_id)
    return (batch_match[1], int(batch_match[2])) if batch_match else (change_id, 0)


def first_seen_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Bootstrap the registry from the archive if needed, merge in the topic's messages, and return its rows."""
    dataset = Dataset(spark, data_dir)
    registry = FirstSeenRegistry(Workspace(spark, work_dir).store)
    if registry.table.is_new():
        registry.merge(dataset.log())
    registry.merge(parse_fields(dataset.topic(), *USER_APP_KEYS))
    return registry.table.read()
