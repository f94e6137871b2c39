"""Audience overlap between apps and frequent app itemsets."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_sort,
    col,
    collect_list,
    lit,
    size,
    try_divide,
)

from adtally.folders import materialize
from adtally.functions.fields import app_id_or_default, all_not_null
from adtally.operators.overlap import find_overlapping_pairs, shared_memberships
from adtally.operators.users import USER_APP_KEYS
from adtally.sources.dataset import Dataset


def compute_audience_overlap(log: DataFrame, min_shared: int = 2) -> DataFrame:
    """Compute audience sizes and the Jaccard index for each app pair with at least ``min_shared`` common users."""
    app_users = log.filter(all_not_null("imei")).select(
        app_id_or_default().alias("member"), col("imei").alias("group")
    )
    memberships = materialize(app_users.distinct(), "app-users")
    audience_sizes = materialize(memberships.groupBy("member").count(), "audiences")
    return (
        find_overlapping_pairs(shared_memberships(memberships), min_shared)
        .join(audience_sizes.toDF("a", "users_a"), "a")
        .join(audience_sizes.toDF("b", "users_b"), "b")
        .selectExpr(
            "a AS app_a",
            "b AS app_b",
            "users_a",
            "users_b",
            "overlap AS shared_users",
            "overlap / (users_a + users_b - overlap) AS jaccard",
        )
    )


def find_frequent_app_sets(
    log: DataFrame,
    min_users: int = 3,
    min_support: Fraction = Fraction(2, 1000),
    max_size: int = 5,
) -> DataFrame:
    """Find the itemsets of two to ``max_size`` apps that meet both ``min_users`` and ``min_support``.

    Infrequent apps are pruned before baskets are built. At most ``mean basket size / min_support`` apps can be
    frequent, which bounds the basket size even for a placeholder IMEI that appears in every app.
    """
    user_apps = materialize(
        log.filter(all_not_null(*USER_APP_KEYS)).select(*USER_APP_KEYS).distinct(),
        "owned-apps",
    )
    user_count = user_apps.select("imei").distinct().count()
    min_count = max(min_users, math.ceil(user_count * min_support))
    frequent_apps = materialize(
        user_apps.groupBy("app_id").count().filter(col("count") >= min_count),
        "frequent-apps",
    )
    baskets = (
        user_apps.join(frequent_apps, "app_id", "left_semi")
        .groupBy("imei")
        .agg(collect_list("app_id").alias("apps"))
        .filter(size("apps") > 1)
    )
    # Mine each basket as a single-itemset sequence: unlike FPGrowth, PrefixSpan supports a maximum pattern length.
    sequences = materialize(baskets.select(array("apps").alias("sequence")), "baskets")
    support = (min_count - 0.5) / max(sequences.count(), min_count)
    patterns = PrefixSpan(
        minSupport=support, maxPatternLength=max_size
    ).findFrequentSequentialPatterns(sequences)
    apps = array_sort(col("sequence")[0])
    return patterns.filter((size(apps) > 1) & (col("freq") >= min_count)).select(
        apps.alias("apps"),
        size(apps).alias("bundle_size"),
        col("freq").alias("users"),
        try_divide("freq", lit(user_count)).alias("support"),
    )


def app_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user overlap of each app pair, which explains why per-app counts sum to more than the total."""
    return compute_audience_overlap(Dataset(spark, data_dir).log())


def frequent_app_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sets of apps that are frequently used together, for cross-promotion."""
    return find_frequent_app_sets(Dataset(spark, data_dir).log())
