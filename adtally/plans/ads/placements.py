"""Placement reports: multi-touch install attribution and placement-adjusted click rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, try_divide

from adtally.folders import ScratchTables, materialize
from adtally.functions.fields import count_event, all_not_null, is_event
from adtally.operators.columns import with_event_time
from adtally.operators.joins import join_lookup
from adtally.operators.markov import compute_removal_effects
from adtally.operators.running import SlicedWindow, with_previous
from adtally.schema import CLICK, IMPRESSION, INSTALL
from adtally.sources.dataset import Dataset

FIT_ITERATIONS = 20

_JOURNEY_KEYS = ["imei", "ad_id"]


def get_journey_touchpoints(log: DataFrame) -> DataFrame:
    """Return the placements where a user saw an ad, up to their first install of it, with a ``converted`` flag."""
    impressions = with_event_time(
        log.filter(is_event(IMPRESSION)), *_JOURNEY_KEYS, "location_id"
    )
    impressions = impressions.select(
        *_JOURNEY_KEYS, "event_time", "location_id"
    ).distinct()
    installs = with_event_time(log.filter(is_event(INSTALL)), *_JOURNEY_KEYS)
    installs = installs.groupBy(_JOURNEY_KEYS).agg(
        F.min("event_time").alias("installed_at")
    )
    converted = col("installed_at").isNotNull()
    return (
        impressions.join(materialize(installs, "first-installs"), _JOURNEY_KEYS, "left")
        .filter(~converted | (col("event_time") <= col("installed_at")))
        .select(*impressions.columns, converted.alias("converted"))
    )


def compute_markov_attribution(log: DataFrame) -> DataFrame:
    """Compute each placement's share of install credit from its removal effect, the drop in conversion without it."""
    touchpoints = materialize(get_journey_touchpoints(log), "touches")
    transitions = (
        with_previous(
            touchpoints,
            "before",
            SlicedWindow.by_minute(_JOURNEY_KEYS, "event_time", "location_id"),
        )
        .groupBy(
            col("before.location_id").alias("source"),
            col("location_id").alias("target"),
            "converted",
        )
        .count()
    )
    removal_effects = compute_removal_effects(transitions).withColumnRenamed(
        "state", "location_id"
    )
    total_effect = removal_effects.agg(F.sum("success_through")).scalar()
    return (
        touchpoints.groupBy("location_id")
        .agg(count_distinct(*_JOURNEY_KEYS).alias("journeys"))
        .join(removal_effects, "location_id")
        .withColumn("credit_share", try_divide("success_through", total_effect))
        .drop("success_through")
    )


def fit_adjusted_click_rates(
    log: DataFrame, iterations: int = FIT_ITERATIONS
) -> DataFrame:
    """Estimate each ad's click rate with a multiplicative model: observed rate = ad rate * placement factor.

    Rates and factors are fitted alternately, each to match its observed clicks with the other held fixed. Each
    iteration shuffles the ad-placement counts once, by ad, and stores only the updated placement factors.
    """
    counts = (
        log.filter(all_not_null("imei", "ad_id", "location_id"))
        .filter(is_event(IMPRESSION, CLICK))
        .groupBy("ad_id", "location_id")
        .agg(
            count_event(IMPRESSION).alias("impressions"),
            count_event(CLICK).alias("clicks"),
        )
        .filter("impressions > 0")
    )
    weighted_impressions = F.sum(col("impressions") * col("factor"))
    ad_window = Window.partitionBy("ad_id")
    with ScratchTables(log.sparkSession, "click-rates") as scratch:
        counts = scratch.store(counts)
        with_factors = counts.withColumn("factor", lit(1.0))
        for _ in range(iterations - 1):
            with_rates = with_factors.withColumn(
                "rate",
                _safe_divide(
                    F.sum("clicks").over(ad_window),
                    weighted_impressions.over(ad_window),
                ),
            )
            factor = _safe_divide(
                F.sum("clicks"), F.sum(col("impressions") * col("rate"))
            ).alias("factor")
            with_factors = join_lookup(
                counts,
                scratch.store(with_rates.groupBy("location_id").agg(factor)),
                ["location_id"],
                "ad_id",
            )
        totals = [F.sum(name).alias(name) for name in ("impressions", "clicks")]
        adjusted_rate = _safe_divide(F.sum("clicks"), weighted_impressions).alias(
            "adjusted_rate"
        )
        return scratch.keep(with_factors.groupBy("ad_id").agg(*totals, adjusted_rate))


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def placement_removal_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute installs to placement types in proportion to their removal effect."""
    return compute_markov_attribution(Dataset(spark, data_dir).log())


def placement_adjusted_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ad's click rate, adjusted for placement bias."""
    return fit_adjusted_click_rates(Dataset(spark, data_dir).log())
