"""Mix/rate decomposition of the week-over-week change in network click rate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, try_divide, when

from adtally.folders import materialize
from adtally.functions.fields import all_not_null, is_event
from adtally.functions.times import day_range, shift_day
from adtally.schema import CLICK, DIMENSIONS, IMPRESSION
from adtally.sources.dataset import FIRST_HELD_OUT_DAY, Dataset

_PERIODS = ("before", "after")


def decompose_rate_change(
    log: DataFrame, turning_day: str, period_days: int = 7
) -> DataFrame:
    """Decompose the click rate change between the periods before and from ``turning_day``, per dimension value.

    ``mix_effect`` is the change in impression share times the mean click rate, and ``rate_effect`` is the change in
    click rate times the mean share. Within a dimension they sum to the total change. A value with no impressions
    in one period has only a mix effect, and both effects are null if a period has no impressions at all.
    """
    days = day_range(
        shift_day(turning_day, -period_days), shift_day(turning_day, period_days - 1)
    )
    period_filters = dict(
        zip(_PERIODS, [col("pt") < turning_day, col("pt") >= turning_day])
    )
    count_exprs = [
        count_if(period_filters[period] & is_event(code)).alias(f"{metric}_{period}")
        for period in _PERIODS
        for metric, code in [("impressions", IMPRESSION), ("clicks", CLICK)]
    ]
    events = log.filter(
        all_not_null("imei") & is_event(IMPRESSION, CLICK) & col("pt").isin(days)
    )
    segments = events.unpivot(
        ["pt", "event"], list(DIMENSIONS), "field_name", "field_value"
    )
    segments = materialize(
        segments.groupBy("field_name", "field_value").agg(*count_exprs), "weekly-counts"
    )

    def divide_by_total_impressions(metric: str) -> list[Column]:
        return [
            try_divide(f"{metric}_{period}", lit(total))
            for period, total in zip(_PERIODS, impression_totals)
        ]

    first_dimension = segments.filter(col("field_name") == DIMENSIONS[0])
    impression_totals = [
        total or 0
        for total in first_dimension.agg(
            *(F.sum(f"impressions_{p}") for p in _PERIODS)
        ).first()
    ]
    share = divide_by_total_impressions("impressions")
    contribution = divide_by_total_impressions("clicks")
    rate = [
        try_divide(f"clicks_{period}", f"impressions_{period}") for period in _PERIODS
    ]
    mix_effect = coalesce(
        (share[1] - share[0]) * (rate[0] + rate[1]) / 2,
        contribution[1] - contribution[0],
    )
    rate_effect = coalesce(
        (rate[1] - rate[0]) * (share[0] + share[1]) / 2,
        when(mix_effect.isNotNull(), 0.0),
    )
    return segments.withColumns({"mix_effect": mix_effect, "rate_effect": rate_effect})


def click_rate_change_drivers(
    spark: SparkSession, data_dir: str, turning_day: str = FIRST_HELD_OUT_DAY
) -> DataFrame:
    """Report each dimension value's mix and rate effects on the week-over-week change in click rate."""
    return decompose_rate_change(Dataset(spark, data_dir).log(), turning_day)
