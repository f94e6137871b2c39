"""Streaming sessionization per user and app, where late events can extend or merge sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count
from pyspark.sql.streaming import StreamingQuery

from adtally.functions.fields import app_id_or_default, count_event
from adtally.functions.times import HOUR, add_seconds, time_bucket, utc_day
from adtally.operators.columns import with_event_time
from adtally.operators.ranges import build_range_filter
from adtally.operators.sessions import (
    SESSION_GAP,
    aggregate_activity_spans,
    with_session_no,
)
from adtally.operators.users import USER_APP_KEYS
from adtally.schema import CLICK
from adtally.sinks.parquet_tables import ParquetStore
from adtally.sinks.tables import TableSpec, timestamp_columns, long_columns, text
from adtally.sources.dataset import Dataset
from adtally.sources.messages import parse_fields
from adtally.streaming.runner import StreamSettings, cached, start_stream
from adtally.workspace import Workspace

_HOURS = ("first_hour", "last_hour")
# ``pt`` is the session's start day. Long sessions sort separately so they don't widen every Parquet page's hour range.
APP_SESSIONS = TableSpec(
    "app_sessions",
    text("pt", *USER_APP_KEYS) | timestamp_columns("started_at"),
    timestamp_columns("ended_at")
    | long_columns("event_count", "clicks", *_HOURS)
    | {"superseded": "boolean"},
    order=["last_hour - first_hour > 3", "first_hour"],
)


def start_app_sessions(
    topic: DataFrame,
    store: ParquetStore,
    settings: StreamSettings,
    gap: int = SESSION_GAP,
) -> StreamingQuery:
    """Merge each micro-batch into the stored sessions of its users.

    Spark's session windows either drop late events or emit all sessions on every trigger. This job upserts only
    the changed sessions and marks those merged into another session as ``superseded``.
    """
    table = store.table(APP_SESSIONS)
    events = with_event_time(
        parse_fields(topic, *USER_APP_KEYS, "event"), "imei"
    ).select("imei", app_id_or_default(), "event", "event_time")

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        if table.note("batch") == batch_id:
            return
        aggregates = count("*").alias("event_count"), count_event(CLICK).alias("clicks")
        with cached(
            aggregate_activity_spans(batch_df, USER_APP_KEYS, *aggregates, gap=gap)
        ) as spans:
            hour_ranges = spans.select(*_build_hour_bounds(margin=gap).values())
            stored_sessions = table.lookup(
                spans.select(*USER_APP_KEYS), build_range_filter(hour_ranges, *_HOURS)
            ).filter(~col("superseded"))
            table.upsert(_merge(spans, stored_sessions, gap), {"batch": batch_id})

    return start_stream(events, write_batch, settings)


def _build_hour_bounds(margin: int = 0) -> dict[str, Column]:
    """Return the first and last hour buckets of a span padded by ``margin`` seconds on both sides."""
    bounds = add_seconds("started_at", -margin), add_seconds("ended_at", margin)
    return {
        name: time_bucket(bound, HOUR).alias(name)
        for name, bound in zip(_HOURS, bounds)
    }


def _merge(spans: DataFrame, stored_sessions: DataFrame, gap: int) -> DataFrame:
    """Return a row for each session affected by the new spans, and for each stored session it supersedes."""
    is_stored = col("superseded").isNotNull()
    session_window = Window.partitionBy(*USER_APP_KEYS, "session_no")
    return (
        with_session_no(
            spans.unionByName(stored_sessions, allowMissingColumns=True),
            USER_APP_KEYS,
            gap,
        )
        .select(
            *USER_APP_KEYS,
            "started_at",
            F.max("ended_at").over(session_window).alias("ended_at"),
            F.sum("event_count").over(session_window).alias("event_count"),
            F.sum("clicks").over(session_window).alias("clicks"),
            (col("started_at") > F.min("started_at").over(session_window)).alias(
                "superseded"
            ),
            bool_or(~is_stored).over(session_window).alias("is_touched"),
            is_stored.alias("is_stored"),
        )
        .filter("is_touched AND (is_stored OR NOT superseded)")
        .withColumns({"pt": utc_day("started_at"), **_build_hour_bounds()})
        .select(*APP_SESSIONS.columns)
        .distinct()
    )


def read_current_sessions(store: ParquetStore) -> DataFrame:
    """Read the stored sessions that have not been superseded."""
    return (
        store.table(APP_SESSIONS)
        .read()
        .filter(~col("superseded"))
        .drop("pt", *_HOURS, "superseded")
    )


def app_sessions_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the sessions of each user and app in the topic, including open sessions."""
    workspace = Workspace(spark, work_dir)
    start_app_sessions(
        Dataset(spark, data_dir).topic_stream(), workspace.store, workspace.replay
    ).awaitTermination()
    return read_current_sessions(workspace.store)
