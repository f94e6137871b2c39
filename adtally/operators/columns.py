"""Helpers for adding expensive columns that are evaluated only once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode

from adtally.functions.times import read_time


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate its expression only once per row.

    Predicate pushdown inlines a projected expression into the filter, so three conditions on parsed fields
    would parse each message four times. Generator output is never inlined, and filters on the other columns
    are still pushed down to the scan.
    """
    return df.select("*", explode(array(expr)).alias(name))


def with_event_time(log_df: DataFrame, *required_cols: str) -> DataFrame:
    """Parse ``server_time`` into ``event_time``, dropping rows with an invalid time or a null required column."""
    for name in required_cols:
        log_df = log_df.filter(col(name).isNotNull())
    if "event_time" not in log_df.columns:
        log_df = with_column_once(log_df, "event_time", read_time("server_time"))
    return log_df.filter(col("event_time").isNotNull())
