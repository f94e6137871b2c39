"""Access to a data directory containing Parquet exports of the topic, archive and report tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from adtally.sinks.archive import Archive
from adtally.sources.topic import StoredTopic

# Default dates for jobs that read a data directory.
FIRST_ARCHIVED_DAY = "2024-01-29"
FIRST_HELD_OUT_DAY = "2024-02-26"
LAST_ARCHIVED_DAY = "2024-03-03"
FIRST_TOPIC_DAY = "2024-03-04"
TODAY = "2024-03-10"


@dataclass(frozen=True)
class Dataset:
    """A directory of tables, each stored as a file or subdirectory named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def archive(self) -> Archive:
        return Archive(self.spark, self.path("ad_log_archive"))

    def log(self) -> DataFrame:
        """Read the archived log rows."""
        return self.archive().read()

    def topic(self) -> DataFrame:
        """Read the raw messages as a batch."""
        return StoredTopic(self.path("ad_log_topic")).read(self.spark)

    def topic_stream(self) -> DataFrame:
        """Read the raw messages as a stream."""
        return StoredTopic(self.path("ad_log_topic")).stream(self.spark)

    def topic_stream_in_order(self, staging_dir: str) -> DataFrame:
        """Stream the raw messages in arrival order from a sorted copy in ``staging_dir``."""
        return StoredTopic(self.path("ad_log_topic")).stream_in_order(
            self.spark, staging_dir
        )
