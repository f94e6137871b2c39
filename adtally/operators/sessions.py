"""Sessionization by inactivity gap.

Events in the same gap-sized time bucket always share a session. Events are therefore pre-aggregated to one span
per key and bucket, and only the spans are sorted: at most 48 a day, however many events a key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from adtally.functions.times import MINUTE, add_seconds, time_bucket

SESSION_GAP = 30 * MINUTE


def aggregate_activity_spans(
    events: DataFrame, keys: Sequence[str], *agg_exprs: Column, gap: int = SESSION_GAP
) -> DataFrame:
    """Compute ``started_at``, ``ended_at`` and the given aggregates per key and time bucket (``slot``)."""
    return events.groupBy(*keys, time_bucket("event_time", gap).alias("slot")).agg(
        F.min("event_time").alias("started_at"),
        F.max("event_time").alias("ended_at"),
        *agg_exprs,
    )


def with_session_no(
    spans: DataFrame, keys: Sequence[str], gap: int = SESSION_GAP
) -> DataFrame:
    """Number each key's sessions from 1, starting a new one after more than ``gap`` seconds of inactivity."""
    window = Window.partitionBy(*keys).orderBy("started_at")
    last_active_at = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_flag = when(
        col("started_at") <= add_seconds(last_active_at, gap), 0
    ).otherwise(1)
    return (
        spans.withColumn("_opens", new_session_flag)
        .withColumn("session_no", F.sum("_opens").over(window))
        .drop("_opens")
    )


def build_span_aggregates(*sum_columns: str) -> list[Column]:
    """Return aggregate expressions that merge spans and sum the given columns."""
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *(F.sum(name).alias(name) for name in sum_columns),
    ]
