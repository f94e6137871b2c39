"""Exact new and active user counts per app and day, updated incrementally between the nightly reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_min,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    isnull,
    least,
    size,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from adtally.functions.fields import all_not_null
from adtally.operators.users import USER_APP_KEYS, visits
from adtally.sinks.tables import TableSpec, Store, long_columns, text
from adtally.sources.dataset import Dataset
from adtally.sources.messages import parse_fields
from adtally.streaming.distinct import track_items
from adtally.streaming.runner import StreamSettings, start_stream
from adtally.streaming.state import RunningTotals, create_snapshot_stream
from adtally.workspace import Workspace

LIVE_USERS = TableSpec(
    "live_user_counts",
    text("app_id", "pt"),
    long_columns("new_user_count", "active_user_count"),
)


def start_live_users(
    topic: DataFrame, history: DataFrame, store: Store, settings: StreamSettings
) -> StreamingQuery:
    """Upsert the user counts that changed in each trigger. ``history`` is the archived log.

    The first batch seeds the streaming state with first-seen days from ``history``. Later triggers update
    only the users in their batch. A late message can move a user's first-seen day earlier, in which case the
    day that had counted them as new is corrected.
    """
    table = store.table(LIVE_USERS)
    totals = RunningTotals(topic.sparkSession, settings, LIVE_USERS)
    live_visits = visits(parse_fields(topic, *USER_APP_KEYS)).filter(
        all_not_null("imei")
    )
    known_users = (
        visits(history)
        .filter(all_not_null("imei"))
        .groupBy(*USER_APP_KEYS)
        .agg(F.min("pt").alias("known_since"))
    )
    tracked = track_items(
        live_visits.unionByName(
            create_snapshot_stream(known_users, settings), allowMissingColumns=True
        ),
        USER_APP_KEYS,
        "pt",
        collect_set("pt").alias("days"),
        F.min("known_since").alias("known_since"),
    )

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        table.upsert(totals.add(_compute_metric_deltas(batch_df), batch_id))

    return start_stream(tracked, write_batch, settings, "update")


def _compute_metric_deltas(batch_df: DataFrame) -> DataFrame:
    """Compute count deltas per app and day from each user-app pair's contribution before and after the batch."""
    user_apps = (
        batch_df.filter(size("days") > 0)
        .groupBy(*USER_APP_KEYS)
        .agg(
            F.max(when(isnull("tracked"), col("days"))).alias("days"),
            collect_list(when(col("is_new"), col("tracked"))).alias("added"),
            F.min("known_since").alias("known_since"),
        )
        .filter(size("added") > 0)
    )

    def is_first_seen_day(days: Column) -> Column:
        return (col("pt") == array_min(days)) & (
            col("pt") == least("pt", "known_since")
        )

    new_users_after = count_if(is_first_seen_day(col("days")))
    new_users_before = count_if(is_first_seen_day(array_except("days", "added")))
    return (
        user_apps.withColumn("pt", explode("days"))
        .groupBy("app_id", "pt")
        .agg(
            (new_users_after - new_users_before).alias("new_user_count"),
            count_if(array_contains("added", col("pt"))).alias("active_user_count"),
        )
        .filter("new_user_count != 0 OR active_user_count != 0")
    )


def live_user_counts_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the topic's new and active user counts per app and day, using the archive to identify existing users."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    start_live_users(
        dataset.topic_stream(), dataset.log(), workspace.store, workspace.replay
    ).awaitTermination()
    return workspace.store.table(LIVE_USERS).read()
