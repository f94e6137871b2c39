"""Skew-resistant running aggregates and as-of joins.

A window function sorts all rows of a key in a single task, and one factory-default imei can account for a large
part of the log. Here each key's rows are split into ordered slices. Each slice is pre-aggregated to one row,
a prefix scan over those rows gives each slice its starting value, and the slices are then processed in parallel.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    floor,
    lit,
    pmod,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from adtally.folders import materialize
from adtally.functions.times import MICROS_PER_SECOND, MINUTE, time_bucket
from adtally.operators.joins import spread

# A key is hot if it exceeds both this row count (a few MB) and this fraction of an average partition.
MIN_HOT_ROWS = 50_000
_HOT_PARTITION_FRACTION = 1 / 8
_BUCKETS_PER_PARTITION = 32


@dataclass(frozen=True)
class SlicedWindow:
    """Window partitioned by ``keys`` and sorted ascending by ``order``. ``slices`` must be non-decreasing in it."""

    keys: Sequence[str]
    order: Sequence[str]
    slices: Column

    @classmethod
    def by_minute(
        cls, keys: Sequence[str], time: str, *tiebreakers: str
    ) -> SlicedWindow:
        """Order by time and slice by minute, so a task handles one minute of a key or one row per minute."""
        return cls(keys, (time, *tiebreakers), time_bucket(time, MINUTE))


def split_hot_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split rows into regular keys, which fit a standard window, and hot keys, which need a sliced window.

    Scans the input once to count rows per hash bucket, which shuffles far less than counting per key. Regular
    keys that share a bucket with a hot key are also treated as hot. Only the hot bucket IDs are collected.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = pmod(xxhash64(*keys), num_partitions * _BUCKETS_PER_PARTITION)
    bucket_sizes = materialize(
        df.groupBy(bucket.alias("bucket")).count(), "bucket-sizes"
    )
    total_rows = bucket_sizes.agg(F.sum("count")).first()[0] or 0
    threshold = max(MIN_HOT_ROWS, total_rows / num_partitions * _HOT_PARTITION_FRACTION)
    is_hot = bucket.isin(
        [row.bucket for row in bucket_sizes.filter(col("count") > threshold).collect()]
    )
    # Rows sharing a key compress well, so coalescing partitions by size would give each task more rows to sort.
    return spread(df.filter(~is_hot), *keys), df.filter(is_hot)


def with_running(
    df: DataFrame,
    name: str,
    agg_func: Callable[[str], Column],
    value: Column,
    window: SlicedWindow,
    include_current: bool = True,
) -> DataFrame:
    """Add a column with the running ``F.sum``, ``F.min`` or ``F.max`` of ``value`` per key."""
    df = df.withColumns({"_slice": window.slices, "_value": value})
    preceding_slices = (
        Window.partitionBy(*window.keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        df.groupBy(*window.keys, "_slice")
        .agg(agg_func("_value").alias("_value"))
        .withColumns(
            {"_value": agg_func("_value").over(preceding_slices), "_carried": lit(True)}
        )
        .filter(col("_value").isNotNull())
    )
    slice_window = (
        Window.partitionBy(*window.keys, "_slice")
        .orderBy(asc_nulls_last("_carried"), *window.order)
        .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    )
    return (
        df.unionByName(prefix_aggregates, allowMissingColumns=True)
        .withColumn(name, agg_func("_value").over(slice_window))
        .filter(col("_carried").isNull())
        .drop("_slice", "_value", "_carried")
    )


def with_previous(
    df: DataFrame, name: str, window: SlicedWindow, *columns: str
) -> DataFrame:
    """Add the key's previous row as a struct of its order columns and ``columns``; null for the first row."""
    return with_running(
        df, name, F.max, struct(*window.order, *columns), window, include_current=False
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    within_seconds: int | None = None,
    forward: bool = False,
) -> DataFrame:
    """Left join each row to the latest right row with the same key at or before its timestamp.

    With ``forward``, match the earliest right row at or after it instead. Deduplicate both sides by key and
    timestamp first. To avoid generating candidate pairs, the two sides are unioned, sorted by time and
    filled from the nearest right row.
    """

    def sort_key(time: str) -> Column:
        return (-unix_micros(time) if forward else unix_micros(time)).alias("_place")

    right_columns = [name for name in right.columns if name not in keys]
    left_rows = left.select("*", sort_key(left_time), lit(True).alias("_asks"))
    right_rows = right.select(
        *keys,
        sort_key(right_time),
        struct(sort_key(right_time), *right_columns).alias("_offer"),
    )
    combined = left_rows.unionByName(right_rows, allowMissingColumns=True)
    window = SlicedWindow(
        keys, ("_place", "_asks"), floor(col("_place") / (MINUTE * MICROS_PER_SECOND))
    )
    matched = with_running(combined, "_match", F.max, col("_offer"), window).filter(
        "_asks"
    )

    match = col("_match")
    if within_seconds is not None:
        match = when(
            col("_place") - match["_place"] <= within_seconds * MICROS_PER_SECOND, match
        )
    return matched.select(
        *left.columns, *(match[name].alias(name) for name in right_columns)
    )
