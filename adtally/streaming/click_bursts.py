"""Streaming alerts for users who click many distinct ads within a minute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_seconds
from pyspark.sql.streaming import StreamingQuery

from adtally.functions.fields import all_not_null
from adtally.functions.times import MINUTE, time_bucket
from adtally.schema import CLICK
from adtally.sinks.tables import TableSpec, Store, timestamp_columns, long_columns, text
from adtally.sources.dataset import Dataset
from adtally.sources.messages import parse_events
from adtally.streaming.distinct import start_distinct_counts
from adtally.streaming.runner import StreamSettings
from adtally.workspace import Workspace

CLICK_BURSTS = TableSpec(
    "click_bursts",
    text("imei") | timestamp_columns("minute_start"),
    long_columns("ads", "clicks"),
)

MIN_BURST_ADS = 4


def start_click_bursts(
    topic: DataFrame,
    store: Store,
    settings: StreamSettings,
    min_ads: int = MIN_BURST_ADS,
) -> StreamingQuery:
    """Upsert an alert when a user clicks ``min_ads`` distinct ads in a minute, and update it as more clicks arrive."""
    table = store.table(CLICK_BURSTS)
    clicks = (
        parse_events(topic, [CLICK], "ad_id")
        .filter(all_not_null("ad_id"))
        .withColumn(
            "minute_start",
            timestamp_seconds(time_bucket("event_time", MINUTE) * MINUTE),
        )
    )

    def upsert_alerts(totals: DataFrame) -> None:
        minute_counts = totals.withColumnsRenamed(
            {"distinct_items": "ads", "all_rows": "clicks"}
        )
        table.upsert(minute_counts.filter(col("ads") >= min_ads))

    return start_distinct_counts(
        clicks, ["pt", *CLICK_BURSTS.keys], "ad_id", upsert_alerts, settings
    )


def click_burst_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    min_ads: int = MIN_BURST_ADS,
) -> DataFrame:
    """Return each user and minute with clicks on at least ``min_ads`` distinct ads (four by default)."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    start_click_bursts(
        dataset.topic_stream(), workspace.store, workspace.replay, min_ads
    ).awaitTermination()
    return workspace.store.table(CLICK_BURSTS).read()
