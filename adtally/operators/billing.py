"""Deduplication and aggregation of billable events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from adtally.functions.fields import (
    app_id_or_default,
    all_not_null,
    is_event,
    price,
    valid_uuid_or_null,
)
from adtally.functions.times import parse_day_column
from adtally.schema import CLICK, IMPRESSION, INSTALL

BILLED_EVENTS = (IMPRESSION, CLICK, INSTALL)
AMOUNT_TYPE = "decimal(38,4)"


def count_billed_events(log_df: DataFrame, *keys: str) -> DataFrame:
    """Return deduplicated ``events`` counts with the keys, ``app_id``, ``event``, ``price`` and first-seen ``day``.

    Rows with the same valid uuid, keys, app, event code and value count as one event. Rows without a valid uuid
    each count as a separate event; they are grouped by day only to pre-aggregate them before the shuffle.
    """
    has_uuid = col("uuid").isNotNull()
    return (
        log_df.filter(is_event(*BILLED_EVENTS))
        .withColumns({"uuid": valid_uuid_or_null(), "day": parse_day_column("pt")})
        .filter(all_not_null("day"))
        .groupBy(
            "uuid",
            *keys,
            app_id_or_default(),
            "event",
            "value",
            when(~has_uuid, col("day")),
        )
        .agg(
            F.min("day").alias("day"),
            when(has_uuid, 1).otherwise(count("*")).alias("events"),
        )
        .select(*keys, "app_id", "event", "day", price().alias("price"), "events")
    )


def sum_events_where(condition: Column) -> Column:
    """Sum the ``events`` of the ``count_billed_events`` rows that match a condition."""
    return F.sum(when(condition, col("events")).otherwise(0))


def total_amount() -> Column:
    """Sum the exact billed amount over ``count_billed_events`` rows, returning 0 if none has a price."""
    return coalesce(F.sum(col("price") * col("events")), lit(0)).cast(AMOUNT_TYPE)
