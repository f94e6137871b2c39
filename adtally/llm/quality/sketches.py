"""Mergeable quantile sketches stored as DataFrames (DDSketch: Masson, Rim and Lee, 2019).

A sketch counts values in logarithmically spaced buckets. Merging sums the bucket counts, so it is lossless and
order-independent: task retries and repartitioning do not change the quantiles.
Sketches can be persisted and merged incrementally with sketches of new data.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, lit, log, percentile, when

RELATIVE_ERROR = 0.005
# Smaller values are treated as 0. Covering the range from here to one billion takes at most 3,500 buckets.
_MIN_POSITIVE_VALUE = 1e-6
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the ``count`` of non-null values per key and ``bucket``. Zeros go in the null bucket."""
    bucket = when(
        col(column) >= _MIN_POSITIVE_VALUE,
        ceil(log(column) / math.log(_BUCKET_GROWTH_FACTOR)),
    )
    return (
        df.filter(col(column).isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .count()
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches into one per key, equivalent to sketching all the underlying values at once."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return the total count (``values``) and each named quantile per key, accurate to within ``RELATIVE_ERROR``."""
    bucket_value = coalesce(
        2 * F.pow(lit(_BUCKET_GROWTH_FACTOR), "bucket") / (_BUCKET_GROWTH_FACTOR + 1),
        lit(0.0),
    )
    quantiles = [
        percentile(bucket_value, p, col("count")).alias(name)
        for name, p in probabilities.items()
    ]
    return sketches.groupBy(*keys).agg(F.sum("count").alias("values"), *quantiles)
