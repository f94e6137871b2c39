"""A console view of the traffic per ad zone."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc
from pyspark.sql.streaming import StreamingQuery

from adtally.sinks.console import show_all
from adtally.sinks.parquet_tables import ParquetTable
from adtally.sinks.tables import TableSpec, long_columns, text
from adtally.sources.dataset import Dataset
from adtally.sources.messages import parse_fields
from adtally.sources.topic import KafkaTopic
from adtally.streaming.runner import StreamSettings, start_stream
from adtally.workspace import Workspace

ZONE_COUNTS = TableSpec("zone_counts", text("zone_id", "pt"), long_columns("count"))

MIN_PARTITIONS = 10


def configure_zone_source(topic: KafkaTopic) -> KafkaTopic:
    """Return a copy of the Kafka source that fails on data loss and reads into at least ten Spark partitions."""
    return replace(
        topic,
        fail_on_data_loss=True,
        min_partitions=max(topic.min_partitions or 0, MIN_PARTITIONS),
    )


def zone_counts(topic: DataFrame) -> DataFrame:
    """Count messages per zone and UTC date of the event time (``create_time``)."""
    messages_df = parse_fields(topic, "zone_id", time_field="create_time")
    return (
        messages_df.filter(col("pt").isNotNull())
        .groupBy("zone_id", "pt")
        .count()
        .select("zone_id", "count", "pt")
    )


def start_zone_counts(
    topic: DataFrame, settings: StreamSettings, table: ParquetTable | None = None
) -> StreamingQuery:
    """Start a query that prints all counts on each trigger, latest day first, and upserts them into ``table`` if given."""

    def write_batch(counts_df: DataFrame, batch_name: str) -> None:
        if table:
            table.upsert(counts_df)
            counts_df = table.last_upsert().select(counts_df.columns)
        show_all(counts_df.orderBy(desc("pt"), "zone_id"), batch_name)

    return start_stream(zone_counts(topic), write_batch, settings, "complete")


def zone_counts_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the final message count per ad zone and creation date."""
    workspace = Workspace(spark, work_dir)
    table = workspace.store.table(ZONE_COUNTS)
    start_zone_counts(
        Dataset(spark, data_dir).topic_stream(), workspace.replay, table=table
    ).awaitTermination()
    return table.read().select("zone_id", "count", "pt")
