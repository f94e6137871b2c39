"""Early lifetime value (LTV) of each app's new users, which sets the upper bound on acquisition cost."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_add,
    datediff,
    inline,
    lit,
    struct,
    when,
)

from adtally.functions.fields import price
from adtally.functions.times import parse_day
from adtally.operators.billing import AMOUNT_TYPE, count_billed_events, total_amount
from adtally.operators.handsets import filter_valid_imeis, find_shared_imeis
from adtally.operators.users import USER_APP_KEYS, get_distinct_user_days
from adtally.sources.dataset import LAST_ARCHIVED_DAY, Dataset

LTV_DAY_OFFSETS = (0, 1, 3, 7, 14, 30)


def compute_cohort_revenue(
    log: DataFrame, report_day: str, offsets: Sequence[int] = LTV_DAY_OFFSETS
) -> DataFrame:
    """Compute cumulative billed revenue per app and first-seen cohort at each day offset reached by ``report_day``.

    IMEIs shared by many devices are excluded, as all their revenue would be attributed to a single user.
    """
    valid_events = filter_valid_imeis(
        log.filter(col("pt") <= report_day), find_shared_imeis(log)
    )
    billed_counts = count_billed_events(
        valid_events.filter(price().isNotNull()), "imei"
    )
    # Spark gives the smaller side of a union few tasks, so keep that side at one row per user and do not regroup it.
    first_seen = (
        get_distinct_user_days(valid_events)
        .groupBy(*USER_APP_KEYS)
        .agg(F.min("day").alias("day"))
    )
    first_seen = first_seen.withColumns(
        {"amount": lit(0).cast(AMOUNT_TYPE), "is_debut": lit(True)}
    )

    def sum_revenue_through(day_offset: int) -> Column:
        amount = F.sum(
            when(datediff("day", "cohort") <= day_offset, col("amount"))
        ).cast(AMOUNT_TYPE)
        return struct(lit(day_offset).alias("day_offset"), amount.alias("amount"))

    return (
        billed_counts.groupBy(*USER_APP_KEYS, "day")
        .agg(total_amount().alias("amount"))
        .unionByName(first_seen, allowMissingColumns=True)
        .withColumn("cohort", F.min("day").over(Window.partitionBy(*USER_APP_KEYS)))
        .groupBy("app_id", "cohort")
        .agg(
            count_if("is_debut").alias("cohort_size"),
            array(*map(sum_revenue_through, offsets)).alias("earnings"),
        )
        .select("app_id", "cohort", "cohort_size", inline("earnings"))
        .filter(date_add("cohort", col("day_offset")) <= lit(parse_day(report_day)))
        .select(
            "app_id",
            col("cohort").cast("string").alias("cohort_pt"),
            "day_offset",
            "cohort_size",
            "amount",
        )
        .withColumn(
            "amount_per_user", col("amount").cast("double") / col("cohort_size")
        )
    )


def cohort_lifetime_value(
    spark: SparkSession, data_dir: str, report_day: str = LAST_ARCHIVED_DAY
) -> DataFrame:
    """Return the cumulative revenue of each app's new-user cohorts at days 0, 1, 3, 7, 14 and 30."""
    return compute_cohort_revenue(Dataset(spark, data_dir).log(), report_day)
