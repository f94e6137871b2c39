"""Job state stored in the checkpoint alongside Spark's own: the initial snapshot and running totals."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.folders import HadoopDirectory, ScratchTables
from adtally.sinks.parquet_tables import ParquetStore
from adtally.sinks.tables import TableSpec
from adtally.streaming.runner import StreamSettings


def get_state_store(spark: SparkSession, settings: StreamSettings) -> ParquetStore:
    """Return the store for a job's state tables, which are kept in the checkpoint and share its lifecycle."""
    return ParquetStore(spark, f"{settings.checkpoint}/tables")


def create_snapshot_stream(df: DataFrame, settings: StreamSettings) -> DataFrame:
    """Create a stream that emits ``df`` once, in the first micro-batch, to bootstrap the job's state.

    The snapshot is written on the first start. Restarts reuse it even if the source data has changed.
    """
    spark = df.sparkSession
    history_dir = HadoopDirectory(spark, f"{settings.checkpoint}/history")
    if not history_dir.exists("current"):
        snapshot_name = history_dir.new_name("snapshot-")
        df.write.parquet(history_dir / snapshot_name)
        history_dir.create("current", snapshot_name)
    return spark.readStream.schema(df.schema).parquet(
        history_dir / history_dir.read("current")
    )


class RunningTotals:
    """Running totals per key, updated exactly once per micro-batch.

    Incrementing is not idempotent, so the batch name is committed together with the new totals. Sinks then
    receive absolute values, which are safe to write repeatedly. Columns listed in ``absolute`` are already
    monotonically increasing totals, so they are merged with max instead of sum.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: StreamSettings,
        table_spec: TableSpec,
        absolute: Collection[str] = (),
    ) -> None:
        self._table = get_state_store(spark, settings).table(table_spec)
        self._keys = list(table_spec.keys)
        self._combine = {
            name: F.max if name in absolute else F.sum for name in table_spec.values
        }

    def add(self, updates_df: DataFrame, batch_name: str) -> DataFrame:
        """Apply a micro-batch and return the totals for the keys it updated.

        ``updates_df`` is materialized exactly once, even on replay, because Spark's streaming state only advances
        when the batch is evaluated.
        """
        with ScratchTables(updates_df.sparkSession, "changes") as scratch:
            updates_df = scratch.store(updates_df)
            if self._table.note("batch") != batch_name:
                combined_df = self._table.lookup(
                    updates_df.select(self._keys)
                ).unionByName(updates_df)
                totals_df = combined_df.groupBy(self._keys).agg(
                    *(
                        agg_fn(name).alias(name)
                        for name, agg_fn in self._combine.items()
                    )
                )
                self._table.upsert(totals_df, {"batch": batch_name})
        return self._table.last_upsert()
