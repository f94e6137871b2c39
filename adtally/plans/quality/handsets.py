"""Data quality checks for device clock skew and imei values shared by multiple devices."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, unix_millis, when

from adtally.folders import materialize
from adtally.functions.fields import all_not_null, device_time_millis, null_if_empty
from adtally.functions.times import read_time
from adtally.operators.joins import join_null_safe
from adtally.operators.quantiles import compute_exact_quantiles
from adtally.sources.dataset import Dataset

CLOCK_TOLERANCE_MS = 300_000

_CLIENT_KEYS = ("sdk_version", "brand")
# A 15-digit device timestamp differs from any server time by less than 2^50 ms.
_SKEW_BITS = 51


def measure_clock_skew(
    log: DataFrame, tolerance_ms: int = CLOCK_TOLERANCE_MS
) -> DataFrame:
    """Count rows whose clock is ahead or behind, and compute the exact median skew, per SDK version and brand."""
    skew = col("skew")
    skew_ms = device_time_millis() - unix_millis(read_time("server_time"))
    histogram = materialize(
        log.groupBy(*_CLIENT_KEYS, skew_ms.alias("skew")).count(), "skews"
    )

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    totals = histogram.groupBy(*_CLIENT_KEYS).agg(
        F.sum("count").alias("row_count"),
        count_where(skew.isNotNull()).alias("measured"),
        count_where(skew > tolerance_ms).alias("ahead"),
        count_where(skew < -tolerance_ms).alias("behind"),
    )
    medians = compute_exact_quantiles(
        histogram, _CLIENT_KEYS, "skew", {"median_skew_ms": Fraction(1, 2)}, _SKEW_BITS
    )
    return join_null_safe(totals, medians, _CLIENT_KEYS, "left")


def shared_imeis(log: DataFrame) -> DataFrame:
    """Return each imei seen with multiple Android ids or models, and its share of all log rows."""
    device_columns = [
        null_if_empty(name).alias(name) for name in ("android_id", "model")
    ]
    daily_counts = materialize(
        log.groupBy("imei", "pt", *device_columns).count(), "sightings"
    )
    imei_counts = daily_counts.filter(all_not_null("imei"))
    shared = (
        imei_counts.groupBy("imei")
        .agg(
            count_distinct("android_id").alias("android_ids"),
            count_distinct("model").alias("models"),
            F.sum("count").alias("row_count"),
        )
        .filter("android_ids > 1 OR models > 1")
    )
    peaks = (
        imei_counts.filter(all_not_null("pt"))
        .groupBy("imei", "pt")
        .agg(count_distinct("android_id").alias("ids"))
        .groupBy("imei")
        .agg(F.max("ids").alias("peak"))
    )
    total_rows = daily_counts.agg(F.sum("count")).scalar()
    return shared.join(peaks, "imei", "left").select(
        "imei",
        "android_ids",
        "models",
        coalesce("peak", lit(0)).alias("peak_daily_ids"),
        "row_count",
        (col("row_count") / total_rows).alias("row_share"),
    )


def client_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report device clock skew relative to server time, per SDK version and brand."""
    return measure_clock_skew(Dataset(spark, data_dir).log())


def shared_imei_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report imei values that are shared by multiple devices and therefore distort user counts."""
    return shared_imeis(Dataset(spark, data_dir).log())
