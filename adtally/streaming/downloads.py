"""Streaming status tracking for downloads: running, done, slow or stalled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from adtally.functions.fields import is_event
from adtally.functions.times import MINUTE, add_seconds
from adtally.operators.columns import with_event_time
from adtally.operators.ranges import build_range_filter
from adtally.operators.running import asof_join
from adtally.schema import DOWNLOAD_BEGUN, DOWNLOAD_DONE
from adtally.sinks.parquet_tables import ParquetStore
from adtally.sinks.tables import TableSpec, timestamp_columns, long_columns, text
from adtally.sources.dataset import Dataset
from adtally.sources.messages import may_contain, parse_fields
from adtally.streaming.runner import StreamSettings, cached, start_stream
from adtally.streaming.state import get_state_store
from adtally.workspace import Workspace

DOWNLOAD_LIMIT = 30 * MINUTE

_DOWNLOAD_KEYS = ("imei", "ad_id")
_KEY_COLUMNS = long_columns("key_hash") | text(*_DOWNLOAD_KEYS)
# ``deadline`` is the time, in epoch microseconds, after which a running download is stalled. Running downloads sort
# by deadline and all others by key hash, so either kind can be found without a full scan.
_NO_DEADLINE = (1 << 63) - 1
DOWNLOADS = TableSpec(
    "downloads",
    _KEY_COLUMNS,
    timestamp_columns("begun_at", "done_at")
    | text("status")
    | long_columns("deadline"),
    ["deadline", "key_hash"],
)
_COMPLETIONS = TableSpec(
    "finishes", _KEY_COLUMNS | timestamp_columns("done_at"), {}, order=["key_hash"]
)


def start_downloads(
    topic: DataFrame,
    store: ParquetStore,
    settings: StreamSettings,
    limit: int = DOWNLOAD_LIMIT,
) -> StreamingQuery:
    """Maintain one download status per user and ad.

    Stream time is the latest arrival time of any message, so a download can become stalled without a new message
    of its own. All completions are retained, because a late message can move the start time before any of them.
    """
    downloads_table = store.table(DOWNLOADS)
    completions_table = get_state_store(topic.sparkSession, settings).table(
        _COMPLETIONS
    )
    # Non-download messages only advance stream time, so skip parsing them.
    topic = topic.withColumn(
        "value", when(may_contain("event", DOWNLOAD_BEGUN, DOWNLOAD_DONE), col("value"))
    )
    messages = parse_fields(topic, *_DOWNLOAD_KEYS, "event").select(
        *_DOWNLOAD_KEYS, "event", "event_time", "arrived_at"
    )

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df):
            previous_micros = downloads_table.note("clock")
            current_micros = batch_df.agg(
                greatest(F.max(unix_micros("arrived_at")), lit(previous_micros))
            ).first()[0]
            stream_time = timestamp_micros(lit(current_micros).cast("bigint"))

            new_starts = _select_events(batch_df, DOWNLOAD_BEGUN, "begun_at")
            new_completions = _select_events(batch_df, DOWNLOAD_DONE, "done_at")
            completions_table.upsert(new_completions.distinct())
            overdue_keys = downloads_table.keys_ever_matching(
                (col("deadline") >= previous_micros)
                & (col("deadline") < current_micros)
            )
            with cached(
                new_starts.select(*_KEY_COLUMNS)
                .union(new_completions.select(*_KEY_COLUMNS))
                .union(overdue_keys)
                .distinct()
            ) as affected_keys:
                hash_filter = build_range_filter(
                    affected_keys.select("key_hash"), "key_hash"
                )
                stored_starts = downloads_table.lookup(
                    affected_keys, hash_filter
                ).select(*new_starts.columns)
                earliest_starts = (
                    new_starts.union(stored_starts)
                    .groupBy(*_KEY_COLUMNS)
                    .agg(F.min("begun_at").alias("begun_at"))
                )
                downloads = asof_join(
                    earliest_starts,
                    completions_table.lookup(affected_keys, hash_filter),
                    [*_KEY_COLUMNS],
                    "begun_at",
                    "done_at",
                    forward=True,
                )
                status_updates = downloads.withColumn(
                    "status", _derive_status(stream_time, limit)
                ).withColumn("deadline", _compute_deadline(limit))
                downloads_table.upsert(status_updates, {"clock": current_micros})

    return start_stream(messages, write_batch, settings)


def read_current_downloads(store: ParquetStore) -> DataFrame:
    """Read each download's ``begun_at``, ``done_at`` and ``status``."""
    return store.table(DOWNLOADS).read().drop("key_hash", "deadline")


def _select_events(messages: DataFrame, event_code: str, time_alias: str) -> DataFrame:
    events = with_event_time(messages, *_DOWNLOAD_KEYS).filter(is_event(event_code))
    return events.select(
        xxhash64(*_DOWNLOAD_KEYS).alias("key_hash"),
        *_DOWNLOAD_KEYS,
        col("event_time").alias(time_alias),
    )


def _compute_deadline(limit: int) -> Column:
    return when(
        col("status") == "running", unix_micros(add_seconds("begun_at", limit))
    ).otherwise(_NO_DEADLINE)


def _is_past_deadline(timestamp: Column, limit: int) -> Column:
    return timestamp > add_seconds("begun_at", limit)


def _derive_status(stream_time: Column, limit: int) -> Column:
    return (
        when(_is_past_deadline(col("done_at"), limit), "slow")
        .when(col("done_at").isNotNull(), "done")
        .when(_is_past_deadline(stream_time, limit), "stalled")
        .otherwise("running")
    )


def stalled_downloads_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the final status of the first download for each user and ad."""
    workspace = Workspace(spark, work_dir)
    start_downloads(
        Dataset(spark, data_dir).topic_stream(), workspace.store, workspace.replay
    ).awaitTermination()
    return read_current_downloads(workspace.store)
