"""Recommend the ads that each user is likely to click next.

Apps have different ads and audiences, so the model follows paths from a user to the apps in which they
click, and then to the ads others click in those apps. An ad's score is the probability of its most likely
path. The network-wide rollup is treated as an extra app, so every ad has a score for every user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    explode,
    least,
    left,
    lit,
    row_number,
    sequence,
    sign,
    struct,
    when,
)

from adtally.folders import materialize
from adtally.functions.fields import app_id_or_default, all_not_null, is_event
from adtally.functions.times import parse_day_column
from adtally.operators.joins import join_null_safe, join_lookup, spread
from adtally.operators.running import SlicedWindow, with_running
from adtally.operators.users import USER_APP_KEYS, with_network_rollup
from adtally.plans.models.evaluation import report_metrics
from adtally.schema import CLICK
from adtally.sinks.tables import TableSpec, text
from adtally.sources.dataset import FIRST_HELD_OUT_DAY, Dataset
from adtally.workspace import Workspace

RECOMMENDATIONS = TableSpec(
    "ad_recommendations",
    text("imei") | {"ad_rank": "int"},
    text("ad_id") | {"score": "double"},
)

TOP_K = 5

# Weight of the network-wide rollup, equivalent to this many clicked ads in an app.
_NETWORK_WEIGHT = 0.5
_USER_AD_KEYS = ["imei", "ad_id"]


def score_candidates(clicks: DataFrame, top_k: int = TOP_K) -> DataFrame:
    """Return each user's unclicked candidate ads with their ``score`` and, as a baseline, network-wide ``popularity``.

    This avoids a cross join of users and ads. If a user has clicked n ads, their best ``top_k`` unclicked ads
    rank within the top n + ``top_k`` of their apps, so looking up only those ranks gives an exact result.
    """
    clicked = materialize(
        with_network_rollup(
            clicks.select(*_USER_AD_KEYS, app_id_or_default())
        ).distinct(),
        "clicked",
    )
    is_rollup = col("app_id").isNull()

    clicker_counts = clicked.groupBy("app_id", "ad_id").agg(
        count("*").alias("clickers"), (-count("*")).alias("fewer")
    )
    rank_window = SlicedWindow(
        ["app_id"], ["fewer", "ad_id"], struct("fewer", left("ad_id", lit(4)))
    )
    ranked_ads = materialize(
        with_running(clicker_counts, "place", F.sum, lit(1), rank_window), "charts"
    )
    app_totals = ranked_ads.groupBy("app_id").agg(
        count("*").alias("chart_ads"), F.sum("clickers").alias("chart_votes")
    )

    weight = when(is_rollup, _NETWORK_WEIGHT).otherwise(col("count"))
    user_apps = clicked.groupBy(*USER_APP_KEYS).count().withColumn("weight", weight)
    user_totals = user_apps.groupBy("imei").agg(
        F.max("count").alias("own_ads"), F.sum("weight").alias("all_weight")
    )
    user_apps = join_null_safe(
        user_apps.join(user_totals, "imei"),
        materialize(app_totals, "chart-sizes"),
        ["app_id"],
    )

    max_rank = least(col("own_ads") + top_k, "chart_ads")
    lookups = spread(user_apps, *USER_APP_KEYS).withColumn(
        "place", explode(sequence(lit(1).cast("bigint"), max_rank))
    )
    score = col("weight") / col("all_weight") * col("clickers") / col("chart_votes")
    return (
        join_lookup(lookups, ranked_ads, ["app_id", "place"], "imei")
        .groupBy(_USER_AD_KEYS)
        .agg(
            F.max(score).alias("score"),
            F.max(when(is_rollup, col("clickers"))).alias("popularity"),
        )
        .join(clicked.filter(is_rollup), _USER_AD_KEYS, "left_anti")
    )


def select_top_k_per_user(
    candidates: DataFrame, score_column: str, top_k: int = TOP_K
) -> DataFrame:
    """Return each user's ``top_k`` candidates by descending ``score_column``, with their ``ad_rank``."""
    rank = row_number().over(
        Window.partitionBy("imei").orderBy(desc(score_column), "ad_id")
    )
    return candidates.withColumn("ad_rank", rank).filter(col("ad_rank") <= top_k)


def compute_hit_rates(
    train_df: DataFrame, test_df: DataFrame, **recommendations: DataFrame
) -> dict[str, float | None]:
    """Compute, for each recommendation set, the share of eligible users who later click a recommended ad."""
    hits = (
        test_df.select(_USER_AD_KEYS)
        .distinct()
        .join(train_df.select(_USER_AD_KEYS).distinct(), _USER_AD_KEYS, "left_anti")
        .join(train_df.select("ad_id").distinct(), "ad_id", "left_semi")
        .join(train_df.select("imei").distinct(), "imei", "left_semi")
    )
    for name, recommended in recommendations.items():
        hits = hits.join(
            recommended.select(*_USER_AD_KEYS, lit(1).alias(name)),
            _USER_AD_KEYS,
            "left",
        )
    per_user = hits.groupBy("imei").agg(
        *(sign(count(name)).alias(name) for name in recommendations)
    )
    return (
        per_user.agg(*(avg(name).alias(name) for name in recommendations))
        .first()
        .asDict()
    )


def recommend_ads(
    log: DataFrame, first_held_out_day: str, workspace: Workspace
) -> DataFrame:
    """Save recommendations built from training clicks and report their hit rate alongside a popularity baseline."""
    clicks = log.filter(all_not_null(*_USER_AD_KEYS)).filter(
        is_event(CLICK) & parse_day_column("pt").isNotNull()
    )
    is_training = (col("pt") < first_held_out_day).alias("is_training")
    clicks = materialize(
        clicks.select(*_USER_AD_KEYS, "app_id", is_training).distinct(), "clicks"
    )
    train_df = clicks.filter("is_training")
    test_df = clicks.filter("NOT is_training")

    candidates = materialize(score_candidates(train_df), "candidates")
    table = workspace.store.table(RECOMMENDATIONS)
    table.replace(select_top_k_per_user(candidates, "score"))
    baseline = select_top_k_per_user(candidates, "popularity")
    hit_rates = compute_hit_rates(
        train_df, test_df, hit_rate=table.read(), popularity_hit_rate=baseline
    )
    report_metrics("ad_recommendations", hit_rates, workspace)
    return table.read()


def ad_recommendations(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    first_held_out_day: str = FIRST_HELD_OUT_DAY,
) -> DataFrame:
    """Return the top five unclicked ads, ranked by score, for each user with a click history."""
    return recommend_ads(
        Dataset(spark, data_dir).log(), first_held_out_day, Workspace(spark, work_dir)
    )
