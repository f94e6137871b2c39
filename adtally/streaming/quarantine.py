"""A stricter archive job that quarantines messages that cannot be assigned a day partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, octet_length, when
from pyspark.sql.streaming import StreamingQuery

from adtally.sinks.archive import Archive
from adtally.sinks.tables import TableSpec, Store, long_columns
from adtally.sources.dataset import Dataset
from adtally.sources.messages import parse_messages
from adtally.sources.topic import POSITION_COLUMNS
from adtally.streaming.runner import StreamSettings, cached, start_stream
from adtally.workspace import Workspace

# The topic's columns plus a rejection reason, so the quarantine table can be replayed like a topic.
QUARANTINE = TableSpec(
    "quarantine",
    long_columns(*POSITION_COLUMNS),
    {"arrived_at": "timestamp", "reason": "string", "value": "binary"},
)


def get_rejection_reason(time_field: str) -> Column:
    """Return the reason a parsed message has no day partition, or null if it has one."""
    return (
        when(coalesce(octet_length("raw_value"), lit(0)) == 0, "no_value")
        .when(~col("well_formed"), "malformed")
        .when(col(time_field).isNull(), "missing_time")
        .when(col("event_time").isNull(), "bad_time")
    )


def start_quarantine(
    topic: DataFrame, archive: Archive, store: Store, settings: StreamSettings
) -> StreamingQuery:
    """Route valid messages to the archive and rejected messages, with their raw bytes, to the quarantine table."""
    quarantine_table = store.table(QUARANTINE)
    is_rejected = col("reason").isNotNull()
    classified_messages = (
        parse_messages(topic, archive.schema)
        .withColumn("reason", get_rejection_reason(archive.schema.time_field.lower()))
        .withColumn("raw_value", when(is_rejected, col("raw_value")))
    )

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df):
            archive.append(batch_df.filter(~is_rejected), batch_id)
            quarantine_table.upsert(
                batch_df.filter(is_rejected).withColumn("value", col("raw_value"))
            )

    return start_stream(classified_messages, write_batch, settings)


def log_quarantine_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the topic position, arrival time, rejection reason and size of each quarantined message."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    start_quarantine(
        dataset.topic_stream(), workspace.archive(), workspace.store, workspace.replay
    ).awaitTermination()
    size_bytes = octet_length("value").cast("bigint").alias("value_bytes")
    return (
        workspace.store.table(QUARANTINE)
        .read()
        .select(*POSITION_COLUMNS, "arrived_at", "reason", size_bytes)
    )
