"""Daily event counts with deduplication of events resent by clients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from adtally.functions.fields import valid_uuid_or_null
from adtally.operators.columns import with_event_time
from adtally.sinks.tables import TableSpec, Store, long_columns, text
from adtally.sources.dataset import Dataset
from adtally.sources.messages import parse_fields
from adtally.streaming.distinct import start_distinct_counts
from adtally.streaming.runner import StreamSettings
from adtally.workspace import Workspace

UNIQUE_EVENTS = TableSpec(
    "unique_events",
    text("ad_id", "event", "pt"),
    long_columns("messages", "unique_events"),
)


def start_unique_events(
    topic: DataFrame, store: Store, settings: StreamSettings
) -> StreamingQuery:
    """Start a query that counts events, deduplicating by UUID regardless of how late a duplicate arrives.

    Each message without a valid UUID counts as a distinct event.
    """
    table = store.table(UNIQUE_EVENTS)
    events_df = with_event_time(
        parse_fields(topic, "imei", "ad_id", "event", "uuid"), "imei"
    ).withColumn("uuid", valid_uuid_or_null())

    def upsert_counts(totals_df: DataFrame) -> None:
        unique_count = col("distinct_items") + col("blank_rows")
        table.upsert(
            totals_df.withColumns(
                {"messages": col("all_rows"), "unique_events": unique_count}
            )
        )

    return start_distinct_counts(
        events_df, list(UNIQUE_EVENTS.keys), "uuid", upsert_counts, settings
    )


def deduplicated_counts_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return message and unique event counts per ad, event code and day."""
    workspace = Workspace(spark, work_dir)
    start_unique_events(
        Dataset(spark, data_dir).topic_stream(), workspace.store, workspace.replay
    ).awaitTermination()
    return workspace.store.table(UNIQUE_EVENTS).read()
