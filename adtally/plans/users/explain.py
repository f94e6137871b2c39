"""User report drill-downs: which users are new, and how late-arriving messages would change the metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count, count_if, lit, when

from adtally.folders import materialize
from adtally.functions.times import parse_day
from adtally.operators.users import USER_APP_KEYS, distinct_with_network_rollup, visits
from adtally.sources.dataset import LAST_ARCHIVED_DAY, Dataset
from adtally.sources.messages import parse_fields


def find_new_user_app_pairs(log_df: DataFrame, day: str) -> DataFrame:
    """Return the IMEI-app pairs first seen on ``day``, with a ``new_overall`` flag. IMEI matching is null-safe."""
    pt = col("pt")
    visits_df = (
        visits(log_df)
        .filter(pt <= parse_day(day).isoformat())
        .select(*USER_APP_KEYS, (pt == day).alias("on_the_day"))
    )
    new_users_df = (
        distinct_with_network_rollup(visits_df)
        .groupBy(*USER_APP_KEYS)
        .agg(bool_and("on_the_day").alias("is_new"))
        .filter("is_new")
    )
    new_users_df = materialize(new_users_df, "debuts")
    per_app_df = new_users_df.filter(col("app_id").isNotNull()).select(*USER_APP_KEYS)
    overall_df = new_users_df.filter(col("app_id").isNull()).select(
        col("imei").alias("user"), "is_new"
    )
    joined_df = per_app_df.join(overall_df, col("imei").eqNullSafe(col("user")), "left")
    return joined_df.select(
        *USER_APP_KEYS, col("is_new").isNotNull().alias("new_overall")
    )


def find_restated_days(
    log_df: DataFrame, late_log_df: DataFrame, last_closed_day: str
) -> DataFrame:
    """Return the closed days whose per-app metrics change when late rows are added, scanning each input once."""
    pt, is_old = col("pt"), col("is_old")
    visits_df = (
        visits(log_df)
        .withColumn("is_old", lit(True))
        .union(visits(late_log_df).withColumn("is_old", lit(False)))
    )
    pair_window = Window.partitionBy(*USER_APP_KEYS)
    return (
        visits_df.filter(col("imei").isNotNull() & (pt <= last_closed_day))
        .groupBy(*USER_APP_KEYS, "pt")
        .agg(bool_or(is_old).alias("is_old"))
        .withColumns(
            {
                "old_first": F.min(when(is_old, pt)).over(pair_window),
                "first": F.min(pt).over(pair_window),
            }
        )
        .groupBy("app_id", "pt")
        .agg(
            count_if(pt == col("old_first")).alias("old_new"),
            count_if(pt == col("first")).alias("restated_new"),
            count_if(is_old).alias("old_active"),
            count("*").alias("restated_active"),
        )
        .filter("old_new != restated_new OR old_active != restated_active")
    )


def new_user_list(
    spark: SparkSession, data_dir: str, day: str = LAST_ARCHIVED_DAY
) -> DataFrame:
    """List the users counted as new on the given day."""
    return find_new_user_app_pairs(Dataset(spark, data_dir).log(), day)


def user_report_restatement(
    spark: SparkSession, data_dir: str, last_closed_day: str = LAST_ARCHIVED_DAY
) -> DataFrame:
    """Report the closed days whose user metrics change when the topic's late-arriving messages are added."""
    dataset = Dataset(spark, data_dir)
    return find_restated_days(
        dataset.log(), parse_fields(dataset.topic(), *USER_APP_KEYS), last_closed_day
    )
