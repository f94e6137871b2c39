"""Overall user counts by linked device, showing how much default and changed IMEIs distort the user report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from adtally.functions.fields import all_not_null
from adtally.plans.fraud.devices import link_devices
from adtally.sources.dataset import Dataset


def count_users_and_devices(log_df: DataFrame, devices_df: DataFrame) -> DataFrame:
    """Count new and active IMEIs and devices per day, using the device mapping from ``link_devices``."""
    user_days_df = log_df.filter(all_not_null("imei", "pt")).select(
        "pt", col("imei").alias("id"), lit(False).alias("is_device")
    )
    install_days_df = (
        log_df.filter(all_not_null("mid", "pt")).select("mid", "pt").distinct()
    )
    device_days_df = install_days_df.join(devices_df, "mid").select(
        "pt", "device_id", lit(True)
    )
    is_device = col("is_device")
    is_new = col("is_new")
    return (
        user_days_df.union(device_days_df)
        .distinct()
        .withColumn(
            "is_new", col("pt") == F.min("pt").over(Window.partitionBy("id", is_device))
        )
        .groupBy("pt")
        .agg(
            count_if(~is_device & is_new).alias("new_user_count"),
            count_if(~is_device).alias("active_user_count"),
            count_if(is_device & is_new).alias("new_device_count"),
            count_if(is_device).alias("active_device_count"),
        )
    )


def device_user_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily new and active users, counted both by IMEI and by linked device."""
    log_df = Dataset(spark, data_dir).log()
    return count_users_and_devices(log_df, link_devices(log_df))
