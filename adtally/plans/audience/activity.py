"""Exact active user counts over rolling windows and by device and channel attributes."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    grouping_id,
    isnull,
    lead,
    least,
    lit,
    sequence,
    when,
)

from adtally.folders import materialize
from adtally.functions.fields import all_not_null
from adtally.operators.users import USER_APP_KEYS, scope, get_distinct_user_days
from adtally.sources.dataset import Dataset

ROLLING_WINDOW_DAYS = {"dau": 1, "wau": 7, "mau": 30}


def count_rolling_active_users(log: DataFrame) -> DataFrame:
    """Count distinct users over trailing 1-, 7- and 30-day windows for each day with traffic, per app and overall.

    Each visit represents its user until that user's next visit. Visits are pre-aggregated by the length of this
    interval, so only the counts, not the individual users, are exploded across the following days.
    """
    max_window_days = max(ROLLING_WINDOW_DAYS.values())
    next_day = lead("day").over(Window.partitionBy(*USER_APP_KEYS).orderBy("day"))
    interval_counts = (
        get_distinct_user_days(log, network=True)
        .withColumn("lasts", least(datediff(next_day, "day"), lit(max_window_days)))
        .groupBy("app_id", "day", "lasts")
        .count()
    )
    interval_counts = materialize(interval_counts, "lasting-visits")
    age = col("age")
    return (
        interval_counts.withColumn("age", explode(sequence(lit(0), col("lasts") - 1)))
        .groupBy("app_id", date_add("day", age).alias("day"))
        .agg(
            *(
                F.sum(when(age < days, col("count")).otherwise(0)).alias(name)
                for name, days in ROLLING_WINDOW_DAYS.items()
            )
        )
        .join(interval_counts.select("day").distinct(), "day", "left_semi")
        .select(
            scope(),
            "app_id",
            col("day").cast("string").alias("pt"),
            *ROLLING_WINDOW_DAYS,
        )
        .withColumn("stickiness", col("dau") / col("mau"))
    )


def build_users_cube(log: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Count new and active users per day and attribute subset. ``rolled_up`` is a bitmask of the omitted attributes.

    Only users with multiple attribute combinations on one day can be double-counted in a group. All other IMEIs are
    nulled before the grouping sets are expanded, so those users are shuffled as one count per group, not one row each.
    """
    user_attributes = (
        log.filter(all_not_null("imei", "pt"))
        .select("imei", "pt", *attributes)
        .distinct()
    )
    user_attributes = materialize(user_attributes, "user-attributes")
    # Including the day in the join key spreads a skewed IMEI over as many tasks as it has days.
    first_seen = user_attributes.groupBy("imei").agg(
        F.min("pt").alias("pt"), lit(True).alias("is_new")
    )
    has_multiple_rows = count("*").over(Window.partitionBy("imei", "pt")) > 1
    grouping_sets = [
        ["pt", "imei", *subset]
        for size in range(len(attributes) + 1)
        for subset in combinations(attributes, size)
    ]

    def count_distinct_users(count_col: str) -> Column:
        """Build an aggregate that counts each null-IMEI row as one user and each non-null IMEI at most once."""
        return F.sum(
            when(isnull("imei"), col(count_col)).otherwise(least(count_col, lit(1)))
        )

    return (
        user_attributes.join(first_seen, ["imei", "pt"], "left")
        .withColumn("imei", when(has_multiple_rows, col("imei")))
        .groupingSets(grouping_sets, *grouping_sets[-1])
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            count("is_new").alias("new_rows"),
            count("*").alias("rows"),
        )
        .groupBy("pt", "rolled_up", *attributes)
        .agg(
            count_distinct_users("new_rows").alias("new_user_count"),
            count_distinct_users("rows").alias("active_user_count"),
        )
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily, 7-day and 30-day active users with stickiness (DAU/MAU), per app and overall."""
    return count_rolling_active_users(Dataset(spark, data_dir).log())


def active_users_cube(
    spark: SparkSession,
    data_dir: str,
    attributes: Sequence[str] = ("channel", "brand", "os_version"),
) -> DataFrame:
    """Return daily new and active users by channel, brand and OS version, with exact subtotals."""
    return build_users_cube(Dataset(spark, data_dir).log(), attributes)
