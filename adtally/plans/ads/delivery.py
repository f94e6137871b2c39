"""Ad delivery reports: top ads by clicks, reach and frequency, and frequency cap breaches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    inline,
    lit,
    row_number,
    struct,
    unix_micros,
)

from adtally.folders import materialize
from adtally.functions.fields import (
    app_id_or_default,
    count_event,
    all_not_null,
    is_event,
)
from adtally.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    add_seconds,
    time_bucket,
)
from adtally.operators.columns import with_event_time
from adtally.operators.joins import spread
from adtally.operators.running import split_hot_keys
from adtally.schema import CLICK, IMPRESSION
from adtally.sources.dataset import Dataset

TOP_ADS = 5
FREQUENCY_CAP = 5
CAP_HOURS = 24

_USER_AD_KEYS = ("imei", "ad_id")


def rank_top_ads(log: DataFrame, places: int = TOP_ADS) -> DataFrame:
    """Return the most clicked ads per app and day, breaking ties by fewest impressions."""
    app_day_keys = ["app_id", "pt"]
    clicked_ads = (
        log.filter(all_not_null("imei", "ad_id", "pt"))
        .filter(is_event(IMPRESSION, CLICK))
        .groupBy(app_id_or_default(), "pt", "ad_id")
        .agg(
            count_event(IMPRESSION).alias("impressions"),
            count_event(CLICK).alias("clicks"),
        )
        .filter("clicks > 0")
    )
    clicked_ads = materialize(clicked_ads, "clicked-ads")
    rank = row_number().over(
        Window.partitionBy(app_day_keys).orderBy(desc("clicks"), "impressions", "ad_id")
    )
    top_ads = clicked_ads.withColumn("ad_rank", rank).filter(col("ad_rank") <= places)
    totals = clicked_ads.groupBy(app_day_keys).agg(F.sum("clicks").alias("all_clicks"))
    return top_ads.join(totals, app_day_keys).selectExpr(
        *app_day_keys,
        "ad_rank",
        "ad_id",
        "impressions",
        "clicks",
        "clicks / all_clicks AS click_share",
    )


def compute_reach_and_frequency(log: DataFrame) -> DataFrame:
    """Compute reach and frequency per ad and day. Cumulative reach counts each user on their first day only."""
    first_day = F.min("pt").over(Window.partitionBy("ad_id", "imei"))
    cumulative_window = Window.partitionBy("ad_id").orderBy("pt")
    return (
        log.filter(all_not_null("imei", "ad_id", "pt"))
        .filter(is_event(IMPRESSION))
        .groupBy("ad_id", "imei", "pt")
        .count()
        .withColumn("is_first", col("pt") == first_day)
        .groupBy("ad_id", "pt")
        .agg(
            F.sum("count").alias("impressions"),
            F.count("*").alias("daily_reach"),
            count_if("is_first").alias("added"),
        )
        .withColumns(
            {
                "total_reach": F.sum("added").over(cumulative_window),
                "frequency": F.sum("impressions").over(cumulative_window)
                / F.sum("added").over(cumulative_window),
            }
        )
        .drop("added")
    )


def find_frequency_cap_breaches(
    log: DataFrame, cap: int = FREQUENCY_CAP, window_hours: int = CAP_HOURS
) -> DataFrame:
    """Find user-ad pairs with more than ``cap`` impressions in any rolling window of ``window_hours``.

    An impression's ``load`` is the number of impressions in the window ending at it. Regular keys are shuffled
    once and sorted in a single task. Only hot keys incur the extra shuffles that distribute them across tasks.
    """
    impressions = with_event_time(log.filter(is_event(IMPRESSION)), *_USER_AD_KEYS)
    regular_rows, hot_rows = split_hot_keys(impressions, _USER_AD_KEYS)
    return (
        _count_rolling_impressions(regular_rows, window_hours)
        .unionByName(_count_rolling_impressions_by_minute(hot_rows, cap, window_hours))
        .filter(col("load") > cap)
        .groupBy(*_USER_AD_KEYS, "impressions")
        .agg(
            F.sum("count").alias("over_cap"),
            F.max("load").alias("peak_load"),
            F.min("at").alias("first_breach_at"),
        )
    )


def _count_rolling_impressions(impressions: DataFrame, window_hours: int) -> DataFrame:
    """Return each impression with its rolling count (``load``) and the total ``impressions`` for its user and ad.

    Uses the difference of two running counts, since Spark would recompute a sliding frame for every row.
    """
    window = Window.partitionBy(*_USER_AD_KEYS).orderBy("micros")

    def count_up_to(offset_micros: int) -> Column:
        return F.count("*").over(
            window.rangeBetween(Window.unboundedPreceding, offset_micros)
        )

    return impressions.withColumn("micros", unix_micros("event_time")).select(
        *_USER_AD_KEYS,
        col("event_time").alias("at"),
        lit(1).alias("count"),
        (count_up_to(0) - count_up_to(-window_hours * HOUR * MICROS_PER_SECOND)).alias(
            "load"
        ),
        count_up_to(Window.unboundedFollowing).alias("impressions"),
    )


def _count_rolling_impressions_by_minute(
    impressions: DataFrame, cap: int, window_hours: int
) -> DataFrame:
    """Count rolling impressions for hot keys, with one row and ``count`` per timestamp that may exceed the cap.

    ``load`` is a running sum of deltas: each impression is added when it enters the window and subtracted when it
    leaves. Per-minute counts give each minute's starting value and prune minutes that cannot exceed the cap.
    The rest are evaluated per timestamp, partitioned by user, ad and minute.
    """
    count = col("count")
    key_window = Window.partitionBy(*_USER_AD_KEYS).orderBy("minute")
    minute_window = Window.partitionBy(*_USER_AD_KEYS, "minute")

    def count_before(minutes_ago: int) -> Column:
        preceding_minutes = key_window.rangeBetween(
            Window.unboundedPreceding, -1 - minutes_ago
        )
        return coalesce(F.sum(count).over(preceding_minutes), lit(0))

    candidate_minutes = (
        impressions.groupBy(
            *_USER_AD_KEYS, time_bucket("event_time", MINUTE).alias("minute")
        )
        .count()
        .withColumn(
            "carried", count_before(0) - count_before(window_hours * HOUR // MINUTE)
        )
        .withColumn(
            "impressions", F.sum(count).over(Window.partitionBy(*_USER_AD_KEYS))
        )
        .filter(col("carried") + count > cap)
        .drop("count")
    )
    delta_structs = array(
        struct(col("event_time").alias("at"), count.alias("change")),
        struct(
            add_seconds("event_time", window_hours * HOUR).alias("at"),
            (-count).alias("change"),
        ),
    )
    deltas = (
        impressions.groupBy(*_USER_AD_KEYS, "event_time")
        .count()
        .select(*_USER_AD_KEYS, inline(delta_structs))
        .withColumn("minute", time_bucket("at", MINUTE))
    )
    # Rows with few distinct keys compress well, so coalescing partitions by size would give each task more to sort.
    return (
        spread(deltas, *_USER_AD_KEYS, "minute")
        .join(
            materialize(candidate_minutes, "busy-minutes"), [*_USER_AD_KEYS, "minute"]
        )
        .withColumn(
            "load", col("carried") + F.sum("change").over(minute_window.orderBy("at"))
        )
        .filter(col("change") > 0)
        .select(
            *_USER_AD_KEYS, "at", col("change").alias("count"), "load", "impressions"
        )
    )


def top_ads_per_app(
    spark: SparkSession, data_dir: str, places: int = TOP_ADS
) -> DataFrame:
    """Report the most clicked ads per app and day (top five by default)."""
    return rank_top_ads(Dataset(spark, data_dir).log(), places)


def ad_reach_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ad's daily reach, cumulative reach and average impressions per user."""
    return compute_reach_and_frequency(Dataset(spark, data_dir).log())


def frequency_cap_breaches(
    spark: SparkSession, data_dir: str, cap: int = FREQUENCY_CAP
) -> DataFrame:
    """Report users who were shown the same ad more than ``cap`` times in any 24-hour window."""
    return find_frequency_cap_breaches(Dataset(spark, data_dir).log(), cap)
