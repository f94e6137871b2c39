"""Ad delivery report aggregated from the counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, coalesce, col, grouping_id, lit, try_divide

from adtally.operators.counts import CP
from adtally.schema import CLICK, DOWNLOAD_DONE, IMPRESSION, INSTALL
from adtally.sources.dataset import Dataset

_LEVELS = ("pt", "provider", "ad_type")
_MEASURES = {
    "impressions": IMPRESSION,
    "clicks": CLICK,
    "downloads": DOWNLOAD_DONE,
    "installs": INSTALL,
}


def roll_up_counters(counters: DataFrame) -> DataFrame:
    """Roll up totals and rates by day, provider and ad type. ``depth`` is the number of dimensions a row groups by."""
    depth = (len(_LEVELS) - bit_count(grouping_id())).alias("depth")
    totals = [
        F.sum(coalesce(f"event{code}", lit(0))).alias(name)
        for name, code in _MEASURES.items()
    ]
    return (
        counters.rollup(*_LEVELS)
        .agg(depth, *totals)
        .select(
            "depth",
            *_LEVELS,
            *_MEASURES,
            try_divide("clicks", "impressions").alias("click_rate"),
            try_divide("installs", "clicks").alias("install_rate"),
        )
    )


def counts_rollup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CP counters by day, provider and ad type, with subtotals and click and install rates."""
    return roll_up_counters(
        Dataset(spark, data_dir)
        .table("prior_mid_counts")
        .filter(col("target") == CP.name)
    )
