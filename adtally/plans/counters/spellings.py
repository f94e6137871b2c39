"""Detect values that differ from a more frequent value only in case or leading and trailing spaces.

Counters match strings exactly, so ``APK`` gets separate CP rows and is never written to the apk table. The
client release that sends such a variant has to be identified and fixed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower, struct, trim

from adtally.folders import materialize
from adtally.functions.fields import all_not_null
from adtally.operators.counts import COUNT_KEYS
from adtally.sources.dataset import Dataset


def find_spelling_variants(log: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return each variant ``spelling`` with its canonical spelling and its row count per SDK version.

    The canonical spelling is the most frequent one; ties resolve to the lexicographically smallest.
    """
    group_keys = ["field_name", "folded"]
    spelling_counts = (
        log.select(col("sdk_version").alias("sender"), *fields)
        .unpivot("sender", list(fields), "field_name", "spelling")
        .filter(all_not_null("spelling"))
        .groupBy("field_name", "spelling", "sender")
        .count()
        .withColumn("folded", lower(trim("spelling")))
    )
    spelling_counts = materialize(spelling_counts, "spellings")
    canonical_spellings = (
        spelling_counts.groupBy(*group_keys, "spelling")
        .agg((-F.sum("count")).alias("rarity"))
        .groupBy(group_keys)
        .agg(
            F.min(struct("rarity", "spelling"))["spelling"].alias("usual_spelling"),
            count("*").alias("ways"),
        )
        .filter("ways > 1")
    )
    return (
        spelling_counts.join(canonical_spellings, group_keys)
        .filter("spelling != usual_spelling")
        .selectExpr(
            "field_name",
            "spelling",
            "usual_spelling",
            "sender AS sdk_version",
            "count AS row_count",
        )
    )


def counts_spelling_audit(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = COUNT_KEYS
) -> DataFrame:
    """Report the spelling variants that split counters or exclude events from their tables, by SDK version."""
    return find_spelling_variants(Dataset(spark, data_dir).log(), fields)
