"""Install reports: conversion funnel, last-click attribution and click-to-install time."""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    col,
    collect_list,
    collect_set,
    count_if,
    lit,
    sort_array,
    struct,
    timestamp_seconds,
    transform,
    unix_seconds,
    when,
)

from adtally.folders import materialize
from adtally.functions.fields import (
    app_id_or_default,
    all_not_null,
    is_event,
    nulls_last_sort_fields,
)
from adtally.functions.times import DAY, MINUTE, time_bucket
from adtally.operators.columns import with_event_time
from adtally.operators.quantiles import compute_exact_quantiles
from adtally.operators.running import asof_join
from adtally.schema import (
    CLICK,
    DOWNLOAD_BEGUN,
    DOWNLOAD_DONE,
    IMPRESSION,
    INSTALL,
    LAUNCH,
)
from adtally.sources.dataset import Dataset

# The stages of the funnel, in order.
FUNNEL_STAGES = {
    "shown": IMPRESSION,
    "clicked": CLICK,
    "download_begun": DOWNLOAD_BEGUN,
    "download_done": DOWNLOAD_DONE,
    "installed": INSTALL,
    "launched": LAUNCH,
}
ATTRIBUTION_WINDOW = 7 * DAY
SUSPICIOUS_DELAY_SECONDS = 10

_USER_AD_KEYS = ("imei", "ad_id")
_DELAY_QUANTILES = {
    "p10_seconds": Fraction(1, 10),
    "p50_seconds": Fraction(1, 2),
    "p90_seconds": Fraction(9, 10),
}
# Enough bits for a delay of two thousand years, in seconds.
_DELAY_BITS = 36


def compute_install_funnel(log: DataFrame) -> DataFrame:
    """Count the users per apk ad who reach each funnel stage at or after reaching the previous one.

    To avoid collecting all of a user's events into one array, each minute is reduced to a seven-entry transition
    table that maps the stages completed at its start (0 to 6) to those completed at its end. Minute tables are
    composed into daily tables, and those into the result, so arrays stay small even for the most active user.
    """
    event_codes = list(FUNNEL_STAGES.values())
    stage = (
        (array_position(lit(event_codes), col("event")) - 1).cast("int").alias("stage")
    )

    def build_transition_table(
        steps_column: str, transition_func: Callable[[Column, Column], Column]
    ) -> Column:
        initial_states = lit(list(range(len(event_codes) + 1)))
        return transform(
            initial_states,
            lambda state: aggregate(steps_column, state, transition_func),
        ).alias("exits")

    def apply_event(state: Column, event: Column) -> Column:
        return state + (event["stage"] == state).cast("int")

    def apply_bucket(state: Column, bucket: Column) -> Column:
        return bucket["exits"][state]

    return (
        with_event_time(
            log.filter((col("ad_type") == "apk") & is_event(*event_codes)),
            *_USER_AD_KEYS,
        )
        .groupBy(
            *_USER_AD_KEYS,
            time_bucket("event_time", DAY).alias("day"),
            time_bucket("event_time", MINUTE).alias("minute"),
        )
        .agg(sort_array(collect_set(struct("event_time", stage))).alias("events"))
        .groupBy(*_USER_AD_KEYS, "day")
        .agg(
            sort_array(
                collect_list(
                    struct("minute", build_transition_table("events", apply_event))
                )
            ).alias("minutes")
        )
        .groupBy(*_USER_AD_KEYS)
        .agg(
            sort_array(
                collect_list(
                    struct("day", build_transition_table("minutes", apply_bucket))
                )
            ).alias("days")
        )
        .select("ad_id", aggregate("days", lit(0), apply_bucket).alias("passed"))
        .groupBy("ad_id")
        .agg(
            *(
                count_if(col("passed") > stage_index).alias(name)
                for stage_index, name in enumerate(FUNNEL_STAGES)
            )
        )
        .filter("shown > 0")
    )


def attribute_installs_to_last_click(
    log: DataFrame, lookback_seconds: int = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Return each install with the time, app and placement of the user's last click on the ad within the lookback."""
    installs = with_event_time(log.filter(is_event(INSTALL)), *_USER_AD_KEYS)
    installs = installs.select(
        *_USER_AD_KEYS, col("event_time").alias("installed_at")
    ).distinct()
    clicks = (
        with_event_time(log.filter(is_event(CLICK)), *_USER_AD_KEYS)
        .groupBy(*_USER_AD_KEYS, col("event_time").alias("clicked_at"))
        .agg(
            F.min(
                struct(
                    *nulls_last_sort_fields("app_id"),
                    *nulls_last_sort_fields("location_id"),
                )
            ).alias("click")
        )
        .select(*_USER_AD_KEYS, "clicked_at", "click.app_id", "click.location_id")
    )
    return asof_join(
        installs, clicks, _USER_AD_KEYS, "installed_at", "clicked_at", lookback_seconds
    )


def compute_install_delays(log: DataFrame) -> DataFrame:
    """Compute the ``delay`` in whole seconds from the last click to the first install, per user, ad and app."""
    keys = (*_USER_AD_KEYS, "app_id")
    event_second = timestamp_seconds(unix_seconds("event_time"))
    events = with_event_time(log.filter(is_event(CLICK, INSTALL)), *_USER_AD_KEYS)
    events = materialize(
        events.select(
            *_USER_AD_KEYS, app_id_or_default(), "event", event_second.alias("at")
        ).distinct(),
        "events",
    )
    first_installs = (
        events.filter(is_event(INSTALL))
        .groupBy(*keys)
        .agg(F.min("at").alias("installed_at"))
    )
    matched = asof_join(
        first_installs,
        events.filter(is_event(CLICK)).drop("event"),
        keys,
        "installed_at",
        "at",
    )
    delay = unix_seconds("installed_at") - unix_seconds("at")
    return matched.filter(all_not_null("at")).select(*keys, delay.alias("delay"))


def compute_delay_distribution(delays: DataFrame) -> DataFrame:
    """Summarize ``compute_install_delays`` per app: installs, suspiciously short delays and exact quantiles."""
    histogram = materialize(delays.groupBy("app_id", "delay").count(), "delays")
    suspicious_count = when(
        col("delay") < SUSPICIOUS_DELAY_SECONDS, col("count")
    ).otherwise(0)
    totals = histogram.groupBy("app_id").agg(
        F.sum("count").alias("installs"), F.sum(suspicious_count).alias("under_10s")
    )
    return totals.join(
        compute_exact_quantiles(
            histogram, ["app_id"], "delay", _DELAY_QUANTILES, _DELAY_BITS
        ),
        "app_id",
    )


def install_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report user counts per apk ad for the ordered funnel of impression, click, download, install and launch."""
    return compute_install_funnel(Dataset(spark, data_dir).log())


def install_last_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each install to the app and placement of the last click on that ad within seven days."""
    return attribute_installs_to_last_click(Dataset(spark, data_dir).log())


def click_to_install_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report click-to-install times per app; very short times suggest click injection."""
    return compute_delay_distribution(
        compute_install_delays(Dataset(spark, data_dir).log())
    )
