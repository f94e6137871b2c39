"""Streaming ad delivery metrics: click-through rate over the last hour and daily reach per ad."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, hll_sketch_estimate, try_divide, window
from pyspark.sql.streaming import StreamingQuery

from adtally.functions.fields import count_event, user_sketch
from adtally.schema import CLICK, IMPRESSION
from adtally.sinks.tables import TableSpec, Store, timestamp_columns, long_columns, text
from adtally.sources.dataset import Dataset
from adtally.sources.messages import parse_events
from adtally.streaming.runner import StreamSettings, start_upsert_stream
from adtally.workspace import Workspace

CLICK_RATES = TableSpec(
    "provider_click_rates",
    text("provider") | timestamp_columns("window_start"),
    long_columns("impressions", "clicks") | {"click_rate": "double"},
)
AD_REACH = TableSpec(
    "ad_reach", text("ad_id", "pt"), long_columns("impressions", "reach")
)


def start_click_rates(
    topic: DataFrame,
    store: Store,
    settings: StreamSettings,
    length: str = "1 hour",
    slide: str = "15 minutes",
) -> StreamingQuery:
    """Start upserting impressions, clicks and click-through rate per provider and sliding event-time window."""
    click_rates_df = (
        parse_events(topic, [IMPRESSION, CLICK], "provider")
        .groupBy("provider", window("event_time", length, slide))
        .agg(
            count_event(IMPRESSION).alias("impressions"),
            count_event(CLICK).alias("clicks"),
        )
        .withColumns(
            {
                "window_start": col("window.start"),
                "click_rate": try_divide("clicks", "impressions"),
            }
        )
    )
    return start_upsert_stream(click_rates_df, store.table(CLICK_RATES), settings)


def start_ad_reach(
    topic: DataFrame, store: Store, settings: StreamSettings
) -> StreamingQuery:
    """Start upserting impressions and approximate reach per ad and day. An HLL sketch bounds the state per key."""
    reach_df = (
        parse_events(topic, [IMPRESSION], "ad_id")
        .groupBy("ad_id", "pt")
        .agg(
            count("*").alias("impressions"),
            hll_sketch_estimate(user_sketch()).alias("reach"),
        )
    )
    return start_upsert_stream(reach_df, store.table(AD_REACH), settings)


def sliding_click_rate_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return each provider's click-through rate over one-hour windows sliding every 15 minutes."""
    workspace = Workspace(spark, work_dir)
    start_click_rates(
        Dataset(spark, data_dir).topic_stream(), workspace.store, workspace.replay
    ).awaitTermination()
    return workspace.store.table(CLICK_RATES).read()


def approx_ad_reach_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return exact impression counts and approximate distinct users per ad and day."""
    workspace = Workspace(spark, work_dir)
    start_ad_reach(
        Dataset(spark, data_dir).topic_stream(), workspace.store, workspace.replay
    ).awaitTermination()
    return workspace.store.table(AD_REACH).read()
