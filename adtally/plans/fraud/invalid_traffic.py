"""Score users and apps for invalid traffic before their events are settled.

Each fraud signal is a rate: of events that are clicks, of clicks without an impression, of clicks made in
bursts, or of installs with a suspiciously short click-to-install time. Each signal's baseline is estimated from
the log itself, weighting every user or app equally so that a high-volume offender cannot skew it. Each rate is
then scored against the baseline, taking its sample size into account.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asin,
    avg,
    broadcast,
    col,
    collect_list,
    count_distinct,
    explode,
    format_string,
    greatest,
    least,
    lit,
    percentile_approx,
    sin,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from adtally.folders import materialize
from adtally.functions.fields import app_id_or_default, all_not_null, is_event
from adtally.functions.times import MINUTE, add_seconds, time_bucket
from adtally.operators.columns import with_event_time
from adtally.operators.handsets import filter_valid_imeis, find_shared_imeis
from adtally.operators.sessions import aggregate_activity_spans
from adtally.plans.ads.installs import SUSPICIOUS_DELAY_SECONDS, compute_install_delays
from adtally.schema import CLICK, IMPRESSION
from adtally.sources.dataset import Dataset
from adtally.streaming.click_bursts import MIN_BURST_ADS
from adtally.streaming.click_matching import MATCH_WINDOW

ALERT_Z_SCORE = 4.0

_USER_AD_KEYS = ("imei", "ad_id")
_ENTITY_KEYS = ("entity_type", "entity_id")
# Entities with fewer trials are too noisy to include in the baseline quartiles.
_MIN_TRIALS = 10
# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349


def warning_signs(log: DataFrame) -> DataFrame:
    """Count the ``hits`` and ``trials`` of each fraud signal (``sign``) for every user and every app."""
    clicks = (
        with_event_time(log.filter(is_event(CLICK)), *_USER_AD_KEYS)
        .groupBy(*_USER_AD_KEYS, app_id_or_default(), "event_time")
        .count()
        .withColumn("minute", time_bucket("event_time", MINUTE))
    )
    clicks = materialize(clicks, "clicks")
    # Many devices sharing a default imei would look like a burst, so check only valid, unshared imeis for bursts.
    unshared_clicks = filter_valid_imeis(clicks, find_shared_imeis(log), "event_time")
    ads_per_minute = unshared_clicks.groupBy("imei", "minute").agg(
        count_distinct("ad_id").alias("ads")
    )

    count = col("count")
    in_burst = col("ads") >= MIN_BURST_ADS
    signals = [
        _build_signal(
            "high_click_rate",
            log,
            hits=is_event(CLICK),
            trials=is_event(IMPRESSION, CLICK),
        ),
        _build_signal("clicks_without_impression", clicks, hits=lit(0), trials=count),
        _build_signal(
            "clicks_without_impression",
            _find_orphan_clicks(clicks, log),
            hits=count,
            trials=lit(0),
        ),
        _build_signal(
            "click_bursts",
            unshared_clicks.join(ads_per_minute, ["imei", "minute"]),
            hits=when(in_burst, count),
            trials=count,
        ),
        _build_signal(
            "instant_installs",
            compute_install_delays(log),
            hits=col("delay") < SUSPICIOUS_DELAY_SECONDS,
            trials=lit(1),
        ),
    ]
    return (
        reduce(DataFrame.unionByName, signals)
        .unpivot(["sign", "hits", "trials"], ["user", "app"], *_ENTITY_KEYS)
        .filter(all_not_null("entity_id"))
        .groupBy(*_ENTITY_KEYS, "sign")
        .agg(F.sum("hits").alias("hits"), F.sum("trials").alias("trials"))
    )


def _find_orphan_clicks(clicks: DataFrame, log: DataFrame) -> DataFrame:
    """Return the clicks with no preceding impression of the ad within the match window.

    Impressions are grouped into window-sized time buckets, each covering the range from its first impression to one
    window after its last. Each click is therefore compared with two buckets instead of individual impressions.
    """
    spans = aggregate_activity_spans(
        with_event_time(log.filter(is_event(IMPRESSION)), *_USER_AD_KEYS),
        _USER_AD_KEYS,
        gap=MATCH_WINDOW,
    )
    spans = spans.withColumn("slot", explode(array("slot", col("slot") + 1))).alias(
        "span"
    )
    join_conditions = [
        *(col(f"click.{key}") == col(f"span.{key}") for key in _USER_AD_KEYS),
        time_bucket("event_time", MATCH_WINDOW) == col("slot"),
        col("event_time").between(
            col("started_at"), add_seconds("ended_at", MATCH_WINDOW)
        ),
    ]
    return clicks.alias("click").join(spans, join_conditions, "left_anti")


def _build_signal(name: str, df: DataFrame, hits: Column, trials: Column) -> DataFrame:
    return df.select(
        col("imei").alias("user"),
        app_id_or_default().alias("app"),
        lit(name).alias("sign"),
        zeroifnull(hits.cast("bigint")).alias("hits"),
        zeroifnull(trials.cast("bigint")).alias("trials"),
    )


def score_entities(signals: DataFrame, z_threshold: float = ALERT_Z_SCORE) -> DataFrame:
    """Compute each entity's ``score``, in standard deviations above the baseline, and list the signals behind it.

    An entity is ``flagged`` if any signal's z-score reaches ``z_threshold``. ``reasons`` lists those signals,
    and ``evidence`` summarizes their counts and baselines as text.

    Rates are compared after an arcsine square root transform, which makes the sampling variance ``1 / (4 * trials)``
    regardless of the rate. The variance between normal entities that sampling does not explain is added to it.
    """
    trials = col("trials")
    arcsine_rate = asin(sqrt(try_divide("hits", trials)))
    sampling_variance = try_divide(lit(0.25), trials)
    signal_stats = materialize(
        signals.withColumns({"level": arcsine_rate, "noise": sampling_variance}),
        "warning-signs",
    )

    quartiles = percentile_approx(
        when(trials >= _MIN_TRIALS, col("level")), [0.25, 0.5, 0.75]
    )
    median_variance = percentile_approx(when(trials >= _MIN_TRIALS, col("noise")), 0.5)
    # If only offenders have enough trials, they determine the median, so cap it at the mean rate of all entities.
    baseline_cap = asin(sqrt(avg(try_divide("hits", trials))))
    baselines = signal_stats.groupBy("entity_type", "sign").agg(
        least(quartiles[1], baseline_cap).alias("norm"),
        greatest(
            ((quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV) ** 2 - median_variance,
            lit(0.0),
        ).alias("spread"),
    )

    z_score = greatest(
        (col("level") - col("norm")) / sqrt(col("noise") + col("spread")), lit(0.0)
    )
    evidence = format_string(
        "%s: %d of %d, normally %.1f%%",
        "sign",
        "hits",
        "trials",
        100 * sin("norm") ** 2,
    )
    alert = when(
        col("excess") >= z_threshold,
        struct("excess", "sign", evidence.alias("figures")),
    )
    alerts = sort_array(collect_list(alert), asc=False)
    # Safe to broadcast: there is only one baseline per entity type and signal.
    return (
        signal_stats.join(broadcast(baselines), ["entity_type", "sign"])
        .withColumn("excess", z_score)
        .groupBy(*_ENTITY_KEYS)
        .agg(
            F.round(sqrt(F.sum(col("excess") ** 2)), 3).alias("score"),
            (size(alerts) > 0).alias("flagged"),
            alerts["sign"].alias("reasons"),
            array_join(alerts["figures"], "; ").alias("evidence"),
        )
    )


def invalid_traffic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an invalid traffic score for every user and app, with reasons ordered by descending z-score."""
    return score_entities(warning_signs(Dataset(spark, data_dir).log()))
