"""Exact integer quantiles per group, computed without sorting or collecting an entire group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lit,
    shiftright,
    struct,
    when,
)

from adtally.functions.fields import all_not_null
from adtally.operators.joins import join_null_safe

_RADIX_BITS = 18


def compute_exact_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    value_bits: int = 64,
) -> DataFrame:
    """Return one row per group, with a column for each quantile ``q`` holding the value at rank ``ceil(q * n)``.

    ``histogram`` has a ``count`` per group and value. It is read several times, so materialize it first. Null
    values are ignored, and groups with only null values are omitted.

    Uses radix selection: bucket the values by their leading 18 bits, select the bucket containing the target
    rank, and repeat on the next 18 bits within that bucket. If the values fit in ``value_bits``, no task sorts
    more than 2^18 rows per group. The result is exact either way.
    """
    histogram = histogram.filter(all_not_null(value_col))
    quantile_specs = array(
        *(
            struct(
                lit(name).alias("_name"),
                lit(q.numerator).alias("_num"),
                lit(q.denominator).alias("_den"),
            )
            for name, q in quantiles.items()
        )
    )
    window = Window.partitionBy(*keys, "_name")
    count = col("count")
    position = col("_position")

    selected = None
    for shift in reversed(range(0, value_bits, _RADIX_BITS)):
        buckets = histogram.select(
            *keys,
            shiftright(col(value_col).cast("bigint"), shift).alias("_cell"),
            "count",
        )
        if selected is None:
            buckets = (
                buckets.groupBy(*keys, "_cell")
                .agg(F.sum(count).alias("count"))
                .select("*", inline(quantile_specs))
                .withColumn("_total", F.sum(count).over(window))
                .withColumn(
                    "_position",
                    expr("greatest(1, (_total * _num + _den - 1) div _den)"),
                )
            )
        else:
            buckets = buckets.withColumn("_prefix", shiftright("_cell", _RADIX_BITS))
            buckets = join_null_safe(buckets, selected, [*keys, "_prefix"])
            buckets = buckets.groupBy(*keys, "_name", "_position", "_cell").agg(
                F.sum(count).alias("count")
            )
        selected = (
            buckets.withColumn(
                "_position",
                position - (F.sum(count).over(window.orderBy("_cell")) - count),
            )
            .filter(position.between(1, count))
            .select(*keys, "_name", "_position", col("_cell").alias("_prefix"))
        )
    return selected.groupBy(*keys).agg(
        *(
            F.max(when(col("_name") == name, col("_prefix"))).alias(name)
            for name in quantiles
        )
    )
