"""Traffic profiling in bounded memory: heavy hitters and arrival delay quantiles."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    inline,
    percentile_approx,
    spark_partition_id,
    unix_millis,
)

from adtally.functions.fields import all_not_null
from adtally.functions.times import utc_date, utc_day
from adtally.operators.columns import with_event_time
from adtally.operators.counts import is_in_write_window
from adtally.sources.dataset import Dataset
from adtally.sources.messages import parse_fields

HEAVY_HITTER_THRESHOLD = 0.01

_MERGE_FAN_IN = 256
_DELAY_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
# The relative rank error of each quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def find_heavy_hitters(
    log_df: DataFrame, fields: Sequence[str], share: float = HEAVY_HITTER_THRESHOLD
) -> DataFrame:
    """Return every value that accounts for more than ``share`` of a field's non-null rows, and none below half that.

    Input partitions are aggregated into frequent-items sketches per field, sized to keep the error below
    ``share / 5``. The sketches are merged in two stages so that no single task has to merge them all.
    """
    max_items = math.ceil(20 / share)
    threshold = 0.75 * share
    salted_df = log_df.withColumn("part", spark_partition_id() % _MERGE_FAN_IN)
    return (
        salted_df.unpivot("part", list(fields), "field_name", "field_value")
        .filter(all_not_null("field_value"))
        .groupBy("field_name", "part")
        .agg(
            expr(f"approx_top_k_accumulate(field_value, {max_items})").alias("sketch"),
            count("*").alias("rows"),
        )
        .groupBy("field_name")
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items})").alias("sketch"),
            F.sum("rows").alias("rows"),
        )
        .select(
            "field_name",
            "rows",
            inline(expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / share)})")),
        )
        .filter(col("count") >= col("rows") * threshold)
        .selectExpr("field_name", "item AS field_value", "count AS estimated_rows")
    )


def summarize_arrival_delays(topic_df: DataFrame) -> DataFrame:
    """Return the message count, the number too late for the counters, and delay quantiles per arrival day."""
    delay_ms = unix_millis("arrived_at") - unix_millis("event_time")
    quantiles = percentile_approx(
        delay_ms, list(_DELAY_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        with_event_time(parse_fields(topic_df))
        .groupBy(utc_day("arrived_at").alias("arrival_day"))
        .agg(
            count("*").alias("messages"),
            count_if(~is_in_write_window(utc_date("arrived_at"))).alias(
                "stale_messages"
            ),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(_DELAY_QUANTILES)
            ),
        )
    )


def approx_heavy_hitters(
    spark: SparkSession,
    data_dir: str,
    fields: Sequence[str] = ("imei", "app_id", "ad_id", "zone_id"),
) -> DataFrame:
    """Estimate which users, apps, ads and zones each account for more than 1% of traffic."""
    return find_heavy_hitters(Dataset(spark, data_dir).log(), fields)


def approx_arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily arrival delay quantiles, for tuning the allowed lateness of the counter jobs."""
    return summarize_arrival_delays(Dataset(spark, data_dir).topic())
