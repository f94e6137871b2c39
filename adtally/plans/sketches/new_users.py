"""Daily new-user estimates that check a Bloom filter of known users instead of the full history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct, col, count, count_if, xxhash64

from adtally.functions.fields import all_not_null
from adtally.operators.bloom import bloom_word_count, build_bloom, with_bloom_match
from adtally.operators.users import USER_APP_KEYS, visits
from adtally.sinks.tables import TableSpec, long_columns
from adtally.sources.dataset import LAST_ARCHIVED_DAY, Dataset
from adtally.workspace import Workspace

KNOWN_PAIRS = TableSpec(
    "known_pairs_filter", long_columns("word_no"), long_columns("bits", "words")
)


def build_known_pairs_filter(log_df: DataFrame) -> DataFrame:
    """Build a Bloom filter of the log's user-app pairs, sized by their approximate distinct count."""
    pairs_df = visits(log_df).filter(all_not_null("imei"))
    distinct_pair_count = pairs_df.agg(
        approx_count_distinct(xxhash64(*USER_APP_KEYS))
    ).first()[0]
    return build_bloom(pairs_df, USER_APP_KEYS, bloom_word_count(distinct_pair_count))


def estimate_new_users(day_log_df: DataFrame, bloom_filter_df: DataFrame) -> DataFrame:
    """Return exact active and estimated new user counts per app. Known users are never counted as new."""
    pairs_df = (
        visits(day_log_df)
        .filter(all_not_null("imei"))
        .select(*USER_APP_KEYS)
        .distinct()
    )
    return (
        with_bloom_match(pairs_df, "is_known", USER_APP_KEYS, bloom_filter_df)
        .groupBy("app_id")
        .agg(
            count_if(~col("is_known")).alias("new_user_count"),
            count("*").alias("active_user_count"),
        )
    )


def approx_new_users(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    day: str = LAST_ARCHIVED_DAY,
) -> DataFrame:
    """Store a Bloom filter of the days before ``day`` and use it to estimate that day's new users per app."""
    log_df = Dataset(spark, data_dir).log()
    table = Workspace(spark, work_dir).store.table(KNOWN_PAIRS)
    table.replace(build_known_pairs_filter(log_df.filter(col("pt") < day)))
    return estimate_new_users(log_df.filter(col("pt") == day), table.read())
