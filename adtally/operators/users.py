"""New and active user counts, per app and across all apps.

A user is a non-null imei and counts as new on their first-seen day. Network-wide metrics are rollup rows
with a null ``app_id`` alongside the per-app rows, so one pass over the log yields both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    when,
)

from adtally.functions.fields import app_id_or_default, all_not_null
from adtally.functions.times import day_range, parse_day_column

USER_APP_KEYS = ("imei", "app_id")


def visits(log: DataFrame) -> DataFrame:
    """Select ``imei``, ``app_id`` and ``pt`` where ``pt`` is not null, keeping null imeis and duplicates."""
    return log.filter(col("pt").isNotNull()).select("imei", app_id_or_default(), "pt")


def get_distinct_user_days(log: DataFrame, network: bool = False) -> DataFrame:
    """Return distinct user, app and calendar ``day`` combinations, excluding null imeis and invalid day keys."""
    user_visits = visits(log).filter(all_not_null("imei"))
    distinct_visits = (
        distinct_with_network_rollup(user_visits) if network else user_visits.distinct()
    )
    return distinct_visits.select(
        *USER_APP_KEYS, parse_day_column("pt").alias("day")
    ).filter(all_not_null("day"))


def with_network_rollup(df: DataFrame) -> DataFrame:
    """Emit each row twice: with its own ``app_id``, and with a null ``app_id`` for the network-wide rollup."""
    return df.withColumn("app_id", explode(array("app_id", lit(None))))


def distinct_with_network_rollup(df: DataFrame) -> DataFrame:
    """Return distinct ``with_network_rollup`` rows, deduplicating first to avoid doubling the largest shuffle."""
    return with_network_rollup(df.distinct()).distinct()


def scope() -> Column:
    """Return a row's aggregation level: ``app`` for a single app or ``all`` for the network rollup."""
    return when(col("app_id").isNull(), "all").otherwise("app").alias("scope")


def count_users(user_visits: DataFrame) -> DataFrame:
    """Count daily new and active users, per app and across all apps.

    An app's ``new_user_count`` is null on days when it has no first-seen imei, including the null imei. This
    tells sinks not to overwrite the stored value. The network-wide count is never null.
    """
    first_day = F.min("pt").over(Window.partitionBy(*USER_APP_KEYS))
    is_new = col("is_new")
    is_user = col("imei").isNotNull()
    return (
        distinct_with_network_rollup(user_visits)
        .withColumn("is_new", col("pt") == first_day)
        .groupBy("app_id", "pt")
        .agg(
            when(bool_or(is_new) | isnull("app_id"), count_if(is_new & is_user)).alias(
                "new_user_count"
            ),
            count("imei").alias("active_user_count"),
        )
    )


def count_users_between(
    user_visits: DataFrame, first_day: str, last_day: str
) -> DataFrame:
    """Run ``count_users`` over a date range, with a network row for every day, zero-filled if necessary.

    A malformed day key that sorts within the range, such as a padded one, counts as history but is not output.
    """
    days = day_range(first_day, last_day)
    pt = col("pt")
    # Collapse all earlier days into the empty key, reducing history to one row per user and app before the shuffle.
    collapsed_visits = user_visits.filter(pt <= last_day).withColumn(
        "pt", when(pt >= first_day, pt).otherwise("")
    )
    date_spine = user_visits.sparkSession.range(1).select(
        explode(lit(days)).alias("pt")
    )
    return count_users(
        collapsed_visits.unionByName(date_spine, allowMissingColumns=True)
    ).filter(pt.isin(days))
