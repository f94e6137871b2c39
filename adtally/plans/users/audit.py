"""Reconciliation of the stored user report against the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from adtally.functions.times import between_days
from adtally.operators.counts import classify_discrepancy
from adtally.operators.users import scope, count_users_between, visits
from adtally.plans.users.report import APP_REPORT
from adtally.sources.dataset import FIRST_ARCHIVED_DAY, LAST_ARCHIVED_DAY, Dataset


def find_report_discrepancies(
    log_df: DataFrame, report_df: DataFrame, first_day: str, last_day: str
) -> DataFrame:
    """Return the metrics in a date range that differ from their recomputed values, treating missing ones as 0.

    ``report_df`` is the union of both report tables. Rows from the overall table have a null ``app_id``.
    """
    keys = list(APP_REPORT.keys)
    metrics = list(APP_REPORT.values)
    stored_df = report_df.filter(between_days(first_day, last_day)).unpivot(
        keys, metrics, "figure", "stored_count"
    )
    expected_df = count_users_between(visits(log_df), first_day, last_day).unpivot(
        keys, metrics, "figure", "archive_count"
    )
    return (
        stored_df.unionByName(expected_df, allowMissingColumns=True)
        .groupBy(scope(), *keys, "figure")
        .agg(*(F.max(name).alias(name) for name in ("stored_count", "archive_count")))
        .filter(zeroifnull("stored_count") != zeroifnull("archive_count"))
        .withColumn("status", classify_discrepancy("stored_count", "archive_count"))
    )


def user_report_reconcile(
    spark: SparkSession,
    data_dir: str,
    first_day: str = FIRST_ARCHIVED_DAY,
    last_day: str = LAST_ARCHIVED_DAY,
) -> DataFrame:
    """Find user report metrics that are missing, stale or left over from an interrupted run."""
    dataset = Dataset(spark, data_dir)
    per_app_df = dataset.table("prior_app_user_counts")
    overall_df = dataset.table("prior_day_user_counts")
    return find_report_discrepancies(
        dataset.log(),
        per_app_df.unionByName(overall_df, allowMissingColumns=True),
        first_day,
        last_day,
    )
