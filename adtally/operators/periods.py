"""Conversion of timestamped observations into validity periods (SCD Type 2)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    when,
)

from adtally.folders import materialize
from adtally.functions.fields import all_not_null
from adtally.functions.times import MINUTE, time_bucket
from adtally.operators.joins import spread
from adtally.operators.running import split_hot_keys
from adtally.session import setting


def build_validity_periods(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Collapse consecutive equal values into one row with ``period_no``, the value, ``valid_from`` and ``valid_to``.

    Requires non-null columns. Timestamp ties are resolved by keeping the greatest value. Regular keys need only
    one shuffle and sort; hot keys use additional shuffles to distribute their rows across tasks.
    """
    regular_df, hot_df = split_hot_keys(
        df.select(*keys, time_col, value_col).filter(all_not_null(*keys, time_col)),
        keys,
    )
    periods = _find_run_starts(regular_df, keys, time_col, value_col).select(
        *keys,
        (col("_step") + 1).cast("bigint").alias("period_no"),
        value_col,
        col(time_col).alias("valid_from"),
        col("_next").alias("valid_to"),
    )
    return periods.unionByName(
        _build_periods_by_minute(hot_df, keys, time_col, value_col)
    )


def _find_run_starts(
    df: DataFrame, partition_cols: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Return each run's first row with its 0-based ``_step``, prior value (``_before``) and next start (``_next``)."""
    window = Window.partitionBy(*partition_cols).orderBy(time_col, value_col)
    return (
        df.withColumn("_next", lead(time_col).over(window))
        .filter(~col("_next").eqNullSafe(col(time_col)))
        .withColumn("_before", lag(value_col).over(window))
        .filter(~col("_before").eqNullSafe(col(value_col)))
        .withColumns(
            {
                "_step": row_number().over(window) - 1,
                "_next": lead(time_col).over(window),
            }
        )
    )


def _build_periods_by_minute(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Build validity periods without sending all rows of a key to a single task.

    Changes are detected within one-minute buckets, then linked by a second pass over one summary row per bucket.
    """
    bucket_keys = [*keys, "_minute"]
    bucketed = df.distinct().withColumn("_minute", time_bucket(time_col, MINUTE))
    # Rows with few distinct keys compress well, so size-based partition coalescing would increase memory use per task.
    with setting(
        df.sparkSession, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        run_starts = materialize(
            _find_run_starts(bucketed, bucket_keys, time_col, value_col),
            "value-changes",
        )

    window = Window.partitionBy(*keys).orderBy("_minute")
    later_minutes = (
        Window.partitionBy(*keys)
        .orderBy(desc("_minute"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_start = when(col("_opens"), col("_first_at")).otherwise(
        col("_first_change_at")
    )
    bucket_summaries = (
        run_starts.groupBy(*bucket_keys)
        .agg(
            min_by(value_col, time_col).alias("_first"),
            max_by(value_col, time_col).alias("_last"),
            count("_before").alias("_changes"),
            F.min(time_col).alias("_first_at"),
            F.min(when(col("_before").isNotNull(), col(time_col))).alias(
                "_first_change_at"
            ),
        )
        .withColumn("_opens", ~col("_first").eqNullSafe(lag("_last").over(window)))
        .select(
            *bucket_keys,
            "_opens",
            (
                F.sum(col("_changes") + col("_opens").cast("int")).over(window)
                - col("_changes")
            ).alias("_period"),
            F.min(first_start).over(later_minutes).alias("_next_start"),
        )
    )

    # Both sides grow with the input, so use a sort-merge join instead of a broadcast.
    return (
        spread(run_starts, *bucket_keys)
        .join(bucket_summaries.hint("merge"), bucket_keys)
        .filter((col("_step") > 0) | col("_opens"))
        .select(
            *keys,
            (col("_period") + col("_step")).alias("period_no"),
            value_col,
            col(time_col).alias("valid_from"),
            coalesce("_next", "_next_start").alias("valid_to"),
        )
    )
