"""User profiles: current device attributes, lifetime activity, SDK version history and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct, when

from adtally.folders import materialize
from adtally.functions.fields import app_id_or_default, count_event
from adtally.functions.times import utc_date
from adtally.operators.columns import with_event_time
from adtally.operators.periods import build_validity_periods
from adtally.operators.sessions import (
    SESSION_GAP,
    aggregate_activity_spans,
    build_span_aggregates,
    with_session_no,
)
from adtally.operators.users import USER_APP_KEYS
from adtally.schema import CLICK, IMPRESSION, INSTALL
from adtally.sinks.tables import TableSpec, timestamp_columns, long_columns, text
from adtally.sources.dataset import Dataset
from adtally.workspace import Workspace

_ATTRIBUTES = ("brand", "model", "os_version", "language", "oper")
_TOTALS = {"impressions": IMPRESSION, "clicks": CLICK, "installs": INSTALL}

USER_PROFILES = TableSpec(
    "user_profiles",
    text("imei"),
    timestamp_columns("first_seen", "last_seen")
    | text(*_ATTRIBUTES)
    | long_columns("active_days", "apps", *_TOTALS),
)


def user_profiles(log: DataFrame) -> DataFrame:
    """Build one profile per user, taking the latest non-null, non-empty value of each attribute independently."""
    events = with_event_time(log, "imei")
    app_device_stats = events.groupBy("imei", app_id_or_default(), *_ATTRIBUTES).agg(
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        *(count_event(code).alias(name) for name, code in _TOTALS.items()),
    )
    profiles = app_device_stats.groupBy("imei").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        *(
            F.max(when(col(name) != "", struct("last_seen", name)))[name].alias(name)
            for name in _ATTRIBUTES
        ),
        count_distinct("app_id").alias("apps"),
        *(F.sum(name).alias(name) for name in _TOTALS),
    )
    active_days = events.groupBy("imei").agg(
        count_distinct(utc_date("event_time")).alias("active_days")
    )
    return profiles.join(active_days, "imei").select(*USER_PROFILES.columns)


def build_version_history(log: DataFrame) -> DataFrame:
    """Build SDK version validity periods per user and app. Timestamp ties resolve to the greatest value."""
    versions = with_event_time(log, "imei", "sdk_version").withColumn(
        "app_id", app_id_or_default()
    )
    return build_validity_periods(versions, USER_APP_KEYS, "event_time", "sdk_version")


def build_cross_app_sessions(log: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Build numbered sessions per user, with counts of events, impressions, clicks and distinct apps."""
    metrics = {
        "event_count": count("*"),
        "impressions": count_event(IMPRESSION),
        "clicks": count_event(CLICK),
    }
    events = with_event_time(log, "imei").withColumn("app_id", app_id_or_default())
    app_spans = aggregate_activity_spans(
        events,
        USER_APP_KEYS,
        *(agg.alias(name) for name, agg in metrics.items()),
        gap=gap,
    )
    app_spans = materialize(app_spans, "app-spans")
    slots = with_session_no(
        app_spans.groupBy("imei", "slot").agg(*build_span_aggregates()), ["imei"], gap
    )
    return (
        app_spans.join(slots.select("imei", "slot", "session_no"), ["imei", "slot"])
        .groupBy("imei", "session_no")
        .agg(*build_span_aggregates(*metrics), count_distinct("app_id").alias("apps"))
    )


def user_profile_latest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rebuild and return the profile table with each user's latest device attributes and lifetime activity."""
    table = Workspace(spark, work_dir).store.table(USER_PROFILES)
    table.replace(user_profiles(Dataset(spark, data_dir).log()))
    return table.read()


def sdk_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity periods of the ad SDK version per user and app, showing upgrades and rollbacks."""
    return build_version_history(Dataset(spark, data_dir).log())


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events across apps using a 30-minute inactivity gap."""
    return build_cross_app_sessions(Dataset(spark, data_dir).log())
