"""Audience size estimates from bounded-size sketches that can be merged across days, apps and providers."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    trunc,
    xxhash64,
)

from adtally.folders import materialize
from adtally.functions.fields import all_not_null, is_event, user_sketch
from adtally.functions.times import parse_day_column
from adtally.operators.overlap import tiled_self_join
from adtally.operators.users import scope, visits, with_network_rollup
from adtally.schema import IMPRESSION
from adtally.sinks.tables import TableSpec, text
from adtally.sources.dataset import Dataset
from adtally.workspace import Workspace

USER_SKETCHES = TableSpec("user_sketches", text("pt", "app_id"), {"sketch": "binary"})

# Retaining 2^14 hashes (about 128 KB) keeps the standard error below 0.8% of the union size.
_THETA_BITS = 14
_SKETCHES_PER_TILE = 50


def build_daily_user_sketches(log_df: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of users per app and day, dropping invalid dates."""
    sketches_df = (
        visits(log_df)
        .filter(all_not_null("imei"))
        .groupBy("pt", "app_id")
        .agg(user_sketch().alias("sketch"))
    )
    return sketches_df.filter(parse_day_column("pt").isNotNull())


def estimate_active_users_by_period(sketches_df: DataFrame) -> DataFrame:
    """Estimate DAU, WAU and MAU, per app and overall, using only the output of ``build_daily_user_sketches``."""
    day = parse_day_column("pt")
    period_starts = {
        "day": day,
        "week": trunc(day, "week"),
        "month": trunc(day, "month"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.cast("string").alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        with_network_rollup(sketches_df)
        .select("app_id", "sketch", inline(array(*periods)))
        .groupBy(scope(), "app_id", "grain", "period_start")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("active_users"))
    )


def estimate_provider_overlap(log_df: DataFrame) -> DataFrame:
    """Estimate the union and intersection sizes of users with impressions for each pair of providers.

    Returns one row per pair. The self-join runs on Theta sketches rather than on user-level rows.
    """
    sketches_df = (
        log_df.filter(all_not_null("imei", "provider"))
        .filter(is_event(IMPRESSION))
        .groupBy("provider")
        .agg(theta_sketch_agg(xxhash64("imei"), _THETA_BITS).alias("sketch"))
    )
    sketches_df = materialize(sketches_df, "provider-sketches")
    members_df = sketches_df.select(
        lit("providers").alias("group"), struct("provider", "sketch").alias("member")
    )
    tiles_per_side = max(1, math.ceil(sketches_df.count() / _SKETCHES_PER_TILE))
    union_size = theta_sketch_estimate(theta_union("a.sketch", "b.sketch", _THETA_BITS))
    intersection_size = theta_sketch_estimate(
        theta_intersection("a.sketch", "b.sketch")
    )
    return tiled_self_join(members_df, lit(tiles_per_side).cast("bigint")).select(
        col("a.provider").alias("provider_a"),
        col("b.provider").alias("provider_b"),
        union_size.alias("combined_users"),
        least(intersection_size, union_size).alias("shared_users"),
    )


def approx_active_users_rollup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the daily user sketches, then estimate daily, weekly and monthly active users from them."""
    table = Workspace(spark, work_dir).store.table(USER_SKETCHES)
    table.upsert(build_daily_user_sketches(Dataset(spark, data_dir).log()))
    return estimate_active_users_by_period(table.read())


def approx_provider_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the shared and combined audience of each pair of ad providers."""
    return estimate_provider_overlap(Dataset(spark, data_dir).log())
