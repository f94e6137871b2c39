"""Streaming attribution of each click to its preceding impression.

An impression may arrive weeks after its click, so no watermark can bound a stream-stream join. Both sides are
stored in Parquet instead, sorted by 30-minute time bucket (``slot``). Each trigger reads only the slots
affected by its micro-batch and recomputes the matches for the affected users and ads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, timestamp_seconds
from pyspark.sql.streaming import StreamingQuery

from adtally.functions.fields import all_not_null, is_event
from adtally.functions.times import MINUTE, time_bucket, utc_day
from adtally.operators.ranges import build_range_filter
from adtally.operators.running import asof_join
from adtally.schema import CLICK, IMPRESSION
from adtally.sinks.parquet_tables import ParquetStore, ParquetTable
from adtally.sinks.tables import TableSpec, timestamp_columns, long_columns, text
from adtally.sources.dataset import Dataset
from adtally.sources.messages import parse_events
from adtally.sources.topic import POSITION_COLUMNS
from adtally.streaming.runner import StreamSettings, cached, start_stream
from adtally.streaming.state import get_state_store
from adtally.workspace import Workspace

MATCH_WINDOW = 30 * MINUTE

_USER_AD_KEYS = ("imei", "ad_id")
_SLOT_COLUMNS = text("pt", *_USER_AD_KEYS) | long_columns("slot")
CLICK_MATCHES = TableSpec(
    "click_matches",
    _SLOT_COLUMNS | long_columns(*POSITION_COLUMNS),
    timestamp_columns("clicked_at", "shown_at"),
    order=["slot"],
)
_IMPRESSIONS = TableSpec(
    "impressions", _SLOT_COLUMNS | timestamp_columns("shown_at"), {}, order=["slot"]
)


def start_click_matching(
    topic: DataFrame, store: ParquetStore, settings: StreamSettings
) -> StreamingQuery:
    """Upsert each click with the time of its latest impression in the preceding 30 minutes, or null while unmatched."""
    matches_table = store.table(CLICK_MATCHES)
    impressions_table = get_state_store(topic.sparkSession, settings).table(
        _IMPRESSIONS
    )
    events = (
        parse_events(topic, [IMPRESSION, CLICK], "ad_id")
        .filter(all_not_null("ad_id"))
        .withColumn("slot", time_bucket("event_time", MATCH_WINDOW))
        .select(*_SLOT_COLUMNS, *POSITION_COLUMNS, "event", "event_time")
    )

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df):
            new_impressions = batch_df.filter(is_event(IMPRESSION)).select(
                *_SLOT_COLUMNS, col("event_time").alias("shown_at")
            )
            impressions_table.upsert(new_impressions.distinct())
            new_clicks = batch_df.filter(is_event(CLICK)).select(
                *_SLOT_COLUMNS, *POSITION_COLUMNS, col("event_time").alias("clicked_at")
            )
            affected_clicks = _read_neighbouring_slots(
                matches_table, new_impressions, 1
            )
            with cached(
                new_clicks.unionByName(affected_clicks, allowMissingColumns=True)
            ) as clicks:
                matches_table.upsert(
                    _match(
                        clicks, _read_neighbouring_slots(impressions_table, clicks, -1)
                    )
                )

    return start_stream(events, write_batch, settings)


def _read_neighbouring_slots(
    table: ParquetTable, events: DataFrame, slot_offset: int
) -> DataFrame:
    """Read the stored rows for each event's user and ad, in its own slot and the slot at ``slot_offset``."""
    slots = events.select(
        *_USER_AD_KEYS, explode(array("slot", col("slot") + slot_offset)).alias("slot")
    )
    lookup_keys = slots.withColumn(
        "pt", utc_day(timestamp_seconds(col("slot") * MATCH_WINDOW))
    ).distinct()
    return table.lookup(lookup_keys, build_range_filter(slots.select("slot"), "slot"))


def _match(clicks: DataFrame, impressions: DataFrame) -> DataFrame:
    """As-of join clicks to impressions. Clicks with the same user, ad and timestamp share a single lookup."""
    clicks = clicks.drop("shown_at").distinct()
    click_keys = clicks.select(*_USER_AD_KEYS, "clicked_at").distinct()
    matches = asof_join(
        click_keys,
        impressions.select(*_USER_AD_KEYS, "shown_at"),
        _USER_AD_KEYS,
        "clicked_at",
        "shown_at",
        MATCH_WINDOW,
    )
    return clicks.join(matches, click_keys.columns)


def impression_click_match_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return each click message with the time of its preceding impression, or null if unmatched."""
    workspace = Workspace(spark, work_dir)
    start_click_matching(
        Dataset(spark, data_dir).topic_stream(), workspace.store, workspace.replay
    ).awaitTermination()
    return (
        workspace.store.table(CLICK_MATCHES)
        .read()
        .select(*POSITION_COLUMNS, *_USER_AD_KEYS, *CLICK_MATCHES.values)
    )
