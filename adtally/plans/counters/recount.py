"""Batch event counts computed from the archive instead of the stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from adtally.functions.fields import app_id_or_default
from adtally.functions.times import local_day
from adtally.operators.columns import with_event_time
from adtally.operators.counts import count_by_day
from adtally.sources.dataset import Dataset


def count_activity_by_local_day(log: DataFrame, zone: str) -> DataFrame:
    """Count events with a non-null IMEI and distinct users, per app and calendar day in the given time zone."""
    return (
        with_event_time(log)
        .groupBy(app_id_or_default(), local_day("event_time", zone).alias("local_day"))
        .agg(
            count("imei").alias("event_count"),
            count_distinct("imei").alias("active_user_count"),
        )
    )


def event_counts_by_chosen_keys(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = ("location_id", "app_id", "provider", "ad_id", "event"),
) -> DataFrame:
    """Return daily event counts from the archive, grouped by the given log fields."""
    return count_by_day(Dataset(spark, data_dir).log(), keys)


def local_day_report(
    spark: SparkSession, data_dir: str, zone: str = "+08:00"
) -> DataFrame:
    """Return event and active user counts per app and day in the business time zone rather than UTC."""
    return count_activity_by_local_day(Dataset(spark, data_dir).log(), zone)
