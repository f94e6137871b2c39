"""Exact distinct counts on a stream, which Spark's streaming aggregations do not support.

``dropDuplicates`` would shuffle all duplicates of a value to one task, and a set per group would grow without bound.
Instead, each distinct value has its own state row in a regular aggregation, which combines duplicates before
the shuffle. A group's count is incremented by the number of state rows that a batch creates for it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    current_timestamp,
    explode,
    isnull,
    lit,
)
from pyspark.sql.streaming import StreamingQuery

from adtally.sinks.tables import TableSpec, long_columns
from adtally.streaming.runner import StreamSettings, start_stream
from adtally.streaming.state import RunningTotals


def track_groups(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Aggregate a stream by ``keys``. In update mode, ``is_new`` flags a group in the batch where it first appears.

    The flag is derived from the batch timestamp, which Spark checkpoints and reuses on replay.
    """
    is_new = F.min("batch_time") == F.max("batch_time")
    return (
        df.withColumn("batch_time", current_timestamp())
        .groupBy(*keys)
        .agg(is_new.alias("is_new"), *aggregates)
    )


def track_items(
    df: DataFrame, keys: Sequence[str], item_col: str, *aggregates: Column
) -> DataFrame:
    """Apply ``track_groups`` with one row per group and non-null item, plus a rollup row per group.

    The rollup row has a null ``tracked`` and is never flagged as new.
    """
    exploded = df.withColumn(
        "tracked", explode(array_distinct(array(lit(None), item_col)))
    )
    tracked = track_groups(exploded, [*keys, "tracked"], *aggregates)
    return tracked.withColumn("is_new", col("is_new") & col("tracked").isNotNull())


def start_distinct_counts(
    df: DataFrame,
    keys: Sequence[str],
    item_col: str,
    publish: Callable[[DataFrame], None],
    settings: StreamSettings,
) -> StreamingQuery:
    """Call ``publish`` on each trigger with the running totals of the groups that changed.

    The totals are ``all_rows``, ``blank_rows`` (rows where ``item_col`` is null) and ``distinct_items``.
    """
    df = df.select(*keys, item_col)
    row_count_cols = ("all_rows", "blank_rows")
    table_spec = TableSpec(
        "distinct_counts",
        dict(df.drop(item_col).dtypes),
        long_columns(*row_count_cols, "distinct_items"),
    )
    totals = RunningTotals(
        df.sparkSession, settings, table_spec, absolute=row_count_cols
    )
    tracked = track_items(
        df,
        keys,
        item_col,
        count("*").alias("all_rows"),
        count_if(isnull(item_col)).alias("blank_rows"),
    )

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        # An item never has more rows than its group, so the maximum is the rollup row's count.
        group_counts = batch_df.groupBy(*keys).agg(
            *(F.max(name).alias(name) for name in row_count_cols),
            count_if("is_new").alias("distinct_items"),
        )
        publish(totals.add(group_counts, batch_id))

    return start_stream(tracked, write_batch, settings, "update")
