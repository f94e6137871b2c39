"""Fan-out job that writes the archive and all counter tables from a single read of the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.streaming import StreamingQuery

from adtally.operators import counts
from adtally.sinks.archive import Archive
from adtally.sinks.tables import Store
from adtally.sources.dataset import TODAY, Dataset
from adtally.sources.messages import to_archive_rows
from adtally.streaming.runner import StreamSettings, start_stream
from adtally.streaming.state import RunningTotals
from adtally.workspace import Workspace


def start_fanout(
    topic: DataFrame,
    archive: Archive,
    store: Store,
    settings: StreamSettings,
    today: str | None = None,
) -> StreamingQuery:
    """Archive each micro-batch and add its fresh counts to the four counter tables.

    Counting reads only the required columns from the newly archived files, so the topic is read and parsed
    once. Each write is idempotent on batch replay, so the job can safely stop between any two of them.
    """
    tables = counts.CounterTables(store)
    totals = RunningTotals(
        topic.sparkSession, settings, counts.counter_layout("counters")
    )

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        archive.append(batch_df, batch_id)
        fresh_events = archive.read_change(batch_id, counts.get_last_stale_day(today))
        tables.upsert(totals.add(counts.aggregate_wide_counts(fresh_events), batch_id))

    return start_stream(to_archive_rows(topic, archive.schema), write_batch, settings)


def all_outputs_fanout_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, today: str = TODAY
) -> DataFrame:
    """Run the fan-out job and return the daily row and event counts stored in each of its five outputs."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    archive = workspace.archive()
    start_fanout(
        dataset.topic_stream(), archive, workspace.store, workspace.replay, today
    ).awaitTermination()

    has_user = col("imei").isNotNull().cast("bigint")
    counter_total = sum(coalesce(name, lit(0)) for name in counts.COUNTERS)
    archive_rows = archive.read().select(
        lit("archive").alias("target"), "pt", has_user.alias("events")
    )
    counter_rows = (
        counts.CounterTables(workspace.store)
        .read()
        .select("target", "pt", counter_total.alias("events"))
    )
    return (
        archive_rows.unionByName(counter_rows)
        .groupBy("target", "pt")
        .agg(count("*").alias("stored_rows"), F.sum("events").alias("counted_events"))
    )
