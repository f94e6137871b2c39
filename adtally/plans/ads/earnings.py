"""Ad yield by zone and ad fatigue by exposure count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, least, lit, try_divide

from adtally.functions.fields import is_event
from adtally.operators.billing import (
    count_billed_events,
    sum_events_where,
    total_amount,
)
from adtally.operators.columns import with_event_time
from adtally.operators.handsets import filter_valid_imeis, find_shared_imeis
from adtally.operators.running import SlicedWindow, with_running
from adtally.schema import CLICK, IMPRESSION, INSTALL
from adtally.sources.dataset import Dataset

MAX_EXPOSURE_BUCKET = 10


def compute_zone_yield(log: DataFrame) -> DataFrame:
    """Compute billed event counts, ``amount`` and amount per thousand impressions (eCPM) by app, zone and day."""
    event_codes = {"impressions": IMPRESSION, "clicks": CLICK, "installs": INSTALL}
    return (
        count_billed_events(log, "zone_id")
        .groupBy("app_id", "zone_id", col("day").cast("string").alias("pt"))
        .agg(
            *(
                sum_events_where(is_event(code)).alias(name)
                for name, code in event_codes.items()
            ),
            total_amount().alias("amount"),
        )
        .withColumn(
            "amount_per_mille",
            try_divide(col("amount").cast("double") * 1000, "impressions"),
        )
    )


def compute_fatigue_curve(
    log: DataFrame, open_exposure: int = MAX_EXPOSURE_BUCKET
) -> DataFrame:
    """Compute click rate per ad and exposure number, attributing clicks to the user's latest impression of the ad.

    The ``exposure = open_exposure`` bucket also includes all later exposures. Impressions are deduplicated by
    timestamp. Imeis shared by many devices are excluded because their exposures do not belong to a single user.
    """
    user_ad_keys = ["imei", "ad_id"]
    events = with_event_time(
        filter_valid_imeis(
            log.filter(is_event(IMPRESSION, CLICK)), find_shared_imeis(log)
        ),
        *user_ad_keys,
    )
    events = events.select(
        *user_ad_keys, "event_time", is_event(CLICK).alias("is_click")
    ).distinct()
    window = SlicedWindow.by_minute(user_ad_keys, "event_time", "is_click")
    return (
        with_running(
            events, "exposure", F.sum, (~col("is_click")).cast("bigint"), window
        )
        .filter("exposure > 0")
        .groupBy(*user_ad_keys, "exposure")
        .agg(bool_or("is_click").alias("was_clicked"))
        .groupBy(
            "ad_id", least("exposure", lit(open_exposure)).cast("int").alias("exposure")
        )
        .agg(count("*").alias("impressions"), count_if("was_clicked").alias("clicked"))
        .withColumn("click_rate", col("clicked") / col("impressions"))
    )


def zone_yield_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily revenue and eCPM per app and ad zone."""
    return compute_zone_yield(Dataset(spark, data_dir).log())


def ad_fatigue_curve(
    spark: SparkSession, data_dir: str, open_exposure: int = MAX_EXPOSURE_BUCKET
) -> DataFrame:
    """Report how each ad's click rate changes with repeated exposure, to help set its frequency cap."""
    return compute_fatigue_curve(Dataset(spark, data_dir).log(), open_exposure)
