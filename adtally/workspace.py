"""Working directory for the tables, archive and checkpoint of a job that runs on a dataset."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from adtally.folders import new_scratch_path
from adtally.operators.counts import CounterTables, CounterTarget
from adtally.schema import FULL_LOG, LogSchema
from adtally.sinks.archive import Archive, needs_rebalance
from adtally.sinks.parquet_tables import ParquetStore
from adtally.sources.dataset import Dataset
from adtally.streaming.runner import StreamSettings


class Workspace:
    """A job's output directory. Inputs are read-only, so the job keeps its own tables and working copies here.

    If no path is given, a new one under the shared scratch directory is used. Rerunning a job with the same
    path resumes from where it stopped.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = path or new_scratch_path(spark, "job")
        self.store = ParquetStore(spark, self / "tables")
        self.replay = StreamSettings(checkpoint=self / "checkpoint")

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def archive(self, schema: LogSchema = FULL_LOG) -> Archive:
        return Archive(self.spark, self / "archive", schema)

    def archive_copy(self, dataset: Dataset, min_files_per_day: int = 1) -> Archive:
        """Return the workspace archive, seeded with a date-partitioned copy of the dataset's archive.

        Each task writes one file per date it holds. A log with fewer than ``min_files_per_day`` files is repartitioned.
        """
        archive, log_df = self.archive(), dataset.log()
        should_rebalance = not dataset.archive().day_folders() and needs_rebalance(
            log_df
        )
        if not should_rebalance and len(log_df.inputFiles()) < min_files_per_day:
            log_df = log_df.repartition(
                max(min_files_per_day, log_df.rdd.getNumPartitions())
            )
        archive.append(log_df, "history", should_rebalance)
        return archive

    def counter_copies(
        self, dataset: Dataset, targets: Sequence[CounterTarget]
    ) -> CounterTables:
        """Return the workspace counter tables, seeded with the dataset's prior counts."""
        prior_counts_df = dataset.table("prior_mid_counts")
        for target in targets:
            self.store.seed(
                target.layout, prior_counts_df.filter(col("target") == target.name)
            )
        return CounterTables(self.store, targets)
