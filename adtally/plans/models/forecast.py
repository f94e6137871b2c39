"""Forecast next week's daily active users per app.

Most apps are too small to estimate their own weekly seasonality or trend, so the forecast is top-down: both are
estimated from the total across all apps, and each app is allocated its recent share of that total.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    avg,
    col,
    count_if,
    lit,
    posexplode,
    try_divide,
    zip_with,
)

from adtally.folders import materialize
from adtally.functions.fields import all_not_null
from adtally.functions.times import day_range, shift_day
from adtally.operators.users import visits
from adtally.plans.models.evaluation import report_metrics
from adtally.sources.dataset import FIRST_HELD_OUT_DAY, Dataset
from adtally.workspace import Workspace

DAYS_PER_WEEK = 7
TRAINING_WEEKS = 4
SHARE_HALF_LIFE_DAYS = 5


def forecast_next_week(totals: np.ndarray) -> np.ndarray:
    """Forecast one week from whole weeks of daily totals, using medians for robustness to launches and outages."""
    log_totals = np.log1p(totals).reshape(-1, DAYS_PER_WEEK)
    growth = np.median(np.diff(log_totals, axis=0))
    weeks_ahead = np.arange(len(log_totals), 0, -1)[:, None]
    return np.maximum(
        np.expm1(np.median(log_totals + growth * weeks_ahead, axis=0)), 0.0
    )


def forecast_active_users(log: DataFrame, first_day: str) -> DataFrame:
    """Return ``forecast``, ``actual`` and ``week_before`` users per app and day for the week from ``first_day``."""
    history_days = TRAINING_WEEKS * DAYS_PER_WEEK
    calendar = day_range(
        shift_day(first_day, -history_days), shift_day(first_day, DAYS_PER_WEEK - 1)
    )
    app_series = (
        visits(log)
        .filter(col("pt").isin(calendar))
        .filter(all_not_null("imei"))
        .distinct()
        .groupBy("app_id")
        .agg(array(*(count_if(col("pt") == day) for day in calendar)).alias("series"))
        .filter(array_max(F.slice("series", 1, history_days)) > 0)
    )
    app_series = materialize(app_series, "daily-users")
    history = app_series.select(posexplode(F.slice("series", 1, history_days)))
    totals_by_day = dict(history.groupBy("pos").sum("col").collect())
    totals = np.array(
        [totals_by_day.get(day, 0) for day in range(history_days)], dtype=float
    )

    weights = 0.5 ** (np.arange(history_days)[::-1] / SHARE_HALF_LIFE_DAYS)
    weighted = zip_with(
        F.slice("series", 1, history_days),
        lit(weights),
        lambda users, weight: users * weight,
    )
    share = try_divide(
        aggregate(weighted, lit(0.0), lambda acc, x: acc + x),
        lit(float(weights @ totals)),
    )
    days_ahead = col("ahead")
    return app_series.select(
        "*",
        share.alias("share"),
        posexplode(lit(calendar[history_days:])).alias("ahead", "pt"),
    ).select(
        "app_id",
        "pt",
        col("series")[days_ahead + history_days].alias("actual"),
        (col("share") * lit(forecast_next_week(totals))[days_ahead]).alias("forecast"),
        col("series")[days_ahead + history_days - DAYS_PER_WEEK].alias("week_before"),
    )


def active_users_forecast(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    first_day: str = FIRST_HELD_OUT_DAY,
) -> DataFrame:
    """Return a week of forecast and actual daily users per app, reporting MAE alongside a previous-week baseline."""
    forecasts = forecast_active_users(Dataset(spark, data_dir).log(), first_day)
    errors = forecasts.agg(
        avg(F.abs(col("forecast") - col("actual"))).alias("mean_absolute_error"),
        avg(F.abs(col("week_before") - col("actual"))).alias(
            "mean_absolute_error_of_last_week"
        ),
    )
    report_metrics(
        "active_users_forecast", errors.first().asDict(), Workspace(spark, work_dir)
    )
    return forecasts.drop("week_before")
