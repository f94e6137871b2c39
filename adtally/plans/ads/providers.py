"""Ad provider reports: monthly settlement and traffic anomaly detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    posexplode,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from adtally.functions.fields import all_not_null, is_event
from adtally.functions.times import day_range, shift_day
from adtally.operators.billing import (
    count_billed_events,
    sum_events_where,
    total_amount,
)
from adtally.schema import IMPRESSION
from adtally.sources.dataset import LAST_ARCHIVED_DAY, Dataset

BASELINE_DAYS = 7
MIN_BASELINE = 10
ANOMALY_FACTOR = 3


def compute_monthly_settlement(log: DataFrame) -> DataFrame:
    """Compute exact amounts per month, provider and app. Duplicate events are billed once, in the month first seen."""
    return (
        count_billed_events(log, "provider")
        .groupBy(
            substring(col("day").cast("string"), 1, 7).alias("billing_month"),
            "provider",
            "app_id",
        )
        .agg(
            sum_events_where(isnotnull("price")).alias("priced_events"),
            sum_events_where(isnull("price")).alias("unpriced_events"),
            total_amount().alias("amount"),
        )
    )


def detect_traffic_anomalies(
    log: DataFrame, first_day: str, last_day: str
) -> DataFrame:
    """Compare each provider's daily impressions with the median of the prior seven days, zero-filling missing days."""
    days = day_range(shift_day(first_day, -BASELINE_DAYS), last_day)
    day_no = col("day_no")
    impressions = col("impressions")
    baseline = col("baseline")
    counts_by_day = map_from_entries(
        collect_list(when(col("pt").isNotNull(), struct("pt", "count")))
    )
    anomaly_status = (
        when(baseline < MIN_BASELINE, "too_small")
        .when(impressions * ANOMALY_FACTOR < baseline, "drop")
        .when(impressions > baseline * ANOMALY_FACTOR, "spike")
        .otherwise("normal")
    )
    # Group out-of-range days under a null day, so providers with no traffic in the range are still reported.
    return (
        log.filter(all_not_null("imei", "provider"))
        .filter(is_event(IMPRESSION))
        .groupBy("provider", when(col("pt").isin(days), col("pt")).alias("pt"))
        .count()
        .groupBy("provider")
        .agg(counts_by_day.alias("by_day"))
        .withColumn(
            "series",
            transform(lit(days), lambda day: coalesce(col("by_day")[day], lit(0))),
        )
        .select(
            "provider",
            "series",
            posexplode(lit(days[BASELINE_DAYS:])).alias("day_no", "pt"),
        )
        .select(
            "provider",
            "pt",
            col("series")[day_no + BASELINE_DAYS].alias("impressions"),
            sort_array(F.slice("series", day_no + 1, BASELINE_DAYS))[
                BASELINE_DAYS // 2
            ].alias("baseline"),
        )
        .withColumn("verdict", anomaly_status)
    )


def provider_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly amounts per provider and app, billing duplicate events only once."""
    return compute_monthly_settlement(Dataset(spark, data_dir).log())


def provider_traffic_anomalies(
    spark: SparkSession,
    data_dir: str,
    first_day: str = "2024-02-05",
    last_day: str = LAST_ARCHIVED_DAY,
) -> DataFrame:
    """Flag drops and spikes in each provider's daily impressions relative to the previous week."""
    return detect_traffic_anomalies(Dataset(spark, data_dir).log(), first_day, last_day)
