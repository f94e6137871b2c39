"""Churn prediction: which recently active users will be inactive in the coming week."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    datediff,
    explode,
    least,
    lit,
    log1p,
    median,
    product,
    sqrt,
    when,
)

from adtally.folders import materialize
from adtally.functions.fields import all_not_null
from adtally.functions.times import day_range, parse_day_column, shift_day
from adtally.plans.models.evaluation import train_and_score
from adtally.sources.dataset import Dataset
from adtally.workspace import Workspace

ACTIVE_DAYS = 14
HORIZON_DAYS = 7
TRAINING_WEEKS = 2

# Every feature is oriented so that a higher value means a higher churn risk.
_FEATURES = ("idleness", "few_days_last_week", "few_days", "few_rows", "is_newcomer")


def with_activity_weights(activity: DataFrame, cut: str) -> DataFrame:
    """Add a ``weight`` for how strongly each user-day indicates a regular user, using the days up to the cutoff.

    Normal days have weight 1. Above twice the median user count, as in a campaign or a replay, the weight falls
    with the square root of the day's user count. No day is excluded, and the weighting is scale-invariant.
    """
    daily_users = (
        activity.filter(col("pt") <= cut).groupBy("pt").agg(count("*").alias("users"))
    )
    spike_threshold = daily_users.agg(2 * median("users")).first()[0]
    # Safe to broadcast: there is one weight per day, and only a few weeks are read.
    weights = broadcast(
        daily_users.select(
            "pt", sqrt(lit(spike_threshold) / col("users")).alias("weight")
        )
    )
    return activity.join(weights, "pt", "left").withColumn(
        "weight", least("weight", lit(1.0))
    )


def build_features_at_cutoffs(activity: DataFrame, cutoffs: Sequence[str]) -> DataFrame:
    """Build point-in-time features and the next week's ``label`` for users active in the two weeks up to each cutoff.

    ``activity`` has the row ``count`` and ``weight`` per user and day key. ``presence`` is the probability of
    regular activity on at least one recent day, and the label is the probability of none in the next week.
    """
    days_ago = datediff(col("cut").cast("date"), "day")
    weight = col("weight")
    is_recent = days_ago.between(0, ACTIVE_DAYS - 1)

    def neg_log_sum(amount: Column, condition: Column) -> Column:
        return -log1p(F.sum(when(condition, amount).otherwise(0)))

    def inactivity_probability(condition: Column) -> Column:
        return product(when(condition, 1 - weight).otherwise(1))

    return (
        activity.repartition("imei")
        .select(
            "*",
            parse_day_column("pt").alias("day"),
            explode(lit(list(cutoffs))).alias("cut"),
        )
        .groupBy("imei", "cut")
        .agg(
            F.min(when(is_recent, days_ago)).alias("idle_days"),
            log1p(
                F.min(when(is_recent, weight * days_ago + (1 - weight) * ACTIVE_DAYS))
            ).alias("idleness"),
            neg_log_sum(weight, days_ago.between(0, HORIZON_DAYS - 1)).alias(
                "few_days_last_week"
            ),
            neg_log_sum(weight, is_recent).alias("few_days"),
            neg_log_sum(weight * col("count"), is_recent).alias("few_rows"),
            inactivity_probability(
                days_ago.between(HORIZON_DAYS, ACTIVE_DAYS - 1)
            ).alias("is_newcomer"),
            (1 - inactivity_probability(is_recent)).alias("presence"),
            inactivity_probability(days_ago.between(-HORIZON_DAYS, -1)).alias("label"),
        )
        .filter(all_not_null("idle_days"))
    )


def predict_churn(
    log: DataFrame, cut: str, workspace: Workspace, training_weeks: int = TRAINING_WEEKS
) -> DataFrame:
    """Score users as of ``cut``, training on all daily cutoffs whose outcomes fall in the last ``training_weeks``."""
    train_cutoffs = day_range(
        shift_day(cut, -training_weeks * HORIZON_DAYS), shift_day(cut, -HORIZON_DAYS)
    )
    days = day_range(
        shift_day(min(train_cutoffs), 1 - ACTIVE_DAYS), shift_day(cut, HORIZON_DAYS)
    )
    activity = materialize(
        log.filter(all_not_null("imei") & col("pt").isin(days))
        .groupBy("imei", "pt")
        .count(),
        "activity",
    )
    users = materialize(
        build_features_at_cutoffs(
            with_activity_weights(activity, cut), [cut, *train_cutoffs]
        ),
        "churn-users",
    )

    weighted_labels = (
        "stack(2, 1d, presence * label, 0d, presence * (1 - label)) AS (label, weight)"
    )
    train_df = users.filter(col("cut") < cut).selectExpr(*_FEATURES, weighted_labels)
    scored = train_and_score(
        "churn_model", _FEATURES, train_df, users.filter(col("cut") == cut), workspace
    )
    return scored.select(
        "imei", "idle_days", (col("label") == 1).alias("churned"), "probability"
    )


def user_churn_prediction(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cut: str = "2024-02-25",
    training_weeks: int = TRAINING_WEEKS,
) -> DataFrame:
    """Return the predicted one-week churn probability and the actual outcome for each recently active user.

    The log must cover ``training_weeks`` weeks before the cutoff, plus two more for the earliest cutoff's features.
    """
    return predict_churn(
        Dataset(spark, data_dir).log(), cut, Workspace(spark, work_dir), training_weeks
    )
