"""User retention by cohort, by week and by acquisition channel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    inline,
    lag,
    lead,
    lit,
    struct,
    trunc,
    when,
)

from adtally.functions.fields import is_event, nulls_last_sort_fields
from adtally.functions.times import parse_day, utc_date
from adtally.operators.columns import with_event_time
from adtally.operators.users import USER_APP_KEYS, get_distinct_user_days
from adtally.schema import INSTALL
from adtally.sources.dataset import LAST_ARCHIVED_DAY, Dataset

RETENTION_OFFSETS = (1, 3, 7, 14, 30)
TRIAL_DAYS = 7


def compute_cohort_retention(
    log: DataFrame, report_day: str, offsets: Sequence[int] = RETENTION_OFFSETS
) -> DataFrame:
    """Compute exact day-N retention per app and first-seen cohort at each day offset reached by ``report_day``."""
    age = datediff("day", "cohort")
    retention_aggs = [
        struct(lit(days).alias("day_offset"), count_if(age == days).alias("retained"))
        for days in offsets
    ]
    return (
        get_distinct_user_days(log.filter(col("pt") <= report_day))
        .withColumn("cohort", F.min("day").over(Window.partitionBy(*USER_APP_KEYS)))
        .groupBy("app_id", "cohort")
        .agg(
            count_if(age == 0).alias("cohort_size"),
            array(*retention_aggs).alias("returns"),
        )
        .select("app_id", "cohort", "cohort_size", inline("returns"))
        .filter(date_add("cohort", col("day_offset")) <= lit(parse_day(report_day)))
        .select(
            "app_id",
            col("cohort").cast("string").alias("cohort_pt"),
            "day_offset",
            "cohort_size",
            "retained",
        )
        .withColumn("retention", col("retained") / col("cohort_size"))
    )


def compute_weekly_growth(log: DataFrame, report_day: str) -> DataFrame:
    """Count new, retained, returning (reactivated) and lost (churned) users per app and week, starting on Monday."""
    user_window = Window.partitionBy(*USER_APP_KEYS).orderBy("week")
    gap_days, week = col("days_away"), col("week")
    active_status = (
        when(gap_days.isNull(), "new")
        .when(gap_days == 7, "retained")
        .when(gap_days > 7, "returning")
    )
    churn_status = when(coalesce(col("days_to_next") > 7, lit(True)), "lost")
    # Within a week, only a user's first row can get an active status and only the last a churn status.
    transitions = array(
        struct(week.alias("week"), active_status.alias("move")),
        struct(date_add(week, 7).alias("week"), churn_status.alias("move")),
    )
    status = col("move")
    return (
        get_distinct_user_days(log.filter(col("pt") <= report_day))
        .withColumn("week", trunc("day", "week"))
        .withColumns(
            {
                "days_away": datediff(week, lag(week).over(user_window)),
                "days_to_next": datediff(lead(week).over(user_window), week),
            }
        )
        .select("app_id", inline(transitions))
        .filter(status.isNotNull() & (week <= lit(parse_day(report_day))))
        .groupBy("app_id", week.cast("string").alias("week_start"))
        .agg(
            count_if(status != "lost").alias("active_users"),
            *(
                count_if(status == name).alias(f"{name}_users")
                for name in ("new", "retained", "returning", "lost")
            ),
        )
    )


def compute_channel_quality(log: DataFrame, window_days: int = TRIAL_DAYS) -> DataFrame:
    """Count new users per first-touch channel and day, and how many return or install within ``window_days``."""
    age = datediff("day", "first.day")
    return (
        with_event_time(log, "imei")
        .withColumn("day", utc_date("event_time"))
        .groupBy("imei", "day")
        .agg(
            F.min(
                struct("day", "event_time", *nulls_last_sort_fields("channel"))
            ).alias("first"),
            bool_or(is_event(INSTALL)).alias("installed"),
        )
        .withColumn("first", F.min("first").over(Window.partitionBy("imei")))
        .groupBy(
            "imei", "first.channel", col("first.day").cast("string").alias("first_day")
        )
        .agg(
            bool_or(age.between(1, window_days)).alias("returned"),
            bool_or(col("installed") & (age <= window_days)).alias("installed"),
        )
        .groupBy("channel", "first_day")
        .agg(
            count("*").alias("new_users"),
            count_if("returned").alias("returned_users"),
            count_if("installed").alias("installing_users"),
        )
    )


def retention_cohorts(
    spark: SparkSession, data_dir: str, report_day: str = LAST_ARCHIVED_DAY
) -> DataFrame:
    """Return the retention rate of each app's new-user cohorts at days 1, 3, 7, 14 and 30."""
    return compute_cohort_retention(Dataset(spark, data_dir).log(), report_day)


def weekly_growth_accounting(
    spark: SparkSession, data_dir: str, report_day: str = LAST_ARCHIVED_DAY
) -> DataFrame:
    """Return each app's weekly active users, split into new, retained and returning, along with churned users."""
    return compute_weekly_growth(Dataset(spark, data_dir).log(), report_day)


def channel_acquisition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare acquisition channels by how many of their new users return or install in the first week."""
    return compute_channel_quality(Dataset(spark, data_dir).log())
