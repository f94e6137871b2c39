"""Audit the counter jobs for filtered-out messages and cross-table consistency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    explode,
    isnull,
    when,
)

from adtally.operators import counts
from adtally.operators.counts import (
    APK,
    COUNTER_JOBS,
    COUNTER_KEYS,
    COUNTERS,
    CP,
    GS,
    LINK,
    CounterTarget,
)
from adtally.sources.dataset import TODAY, Dataset
from adtally.sources.messages import parse_fields


def count_filter_outcomes(messages: DataFrame, today: str | None = None) -> DataFrame:
    """Count messages per counter job by the first filter they fail, if any, using the jobs' own predicates."""

    def classify_outcome(targets: Sequence[CounterTarget]) -> Column:
        return (
            when(~col("well_formed"), "malformed")
            .when(isnull("event_time"), "no_time")
            .when(~counts.is_counted_event(), "other_event")
            .when(~counts.matches_any_target(targets), "other_job")
            .when(~counts.is_in_write_window(counts.resolve_today(today)), "stale")
            .when(isnull("imei"), "no_user")
            .otherwise("counted")
        )

    return (
        parse_fields(messages, "imei", "event", "ad_type", "data_source")
        .groupBy(
            *(
                classify_outcome(targets).alias(job)
                for job, targets in COUNTER_JOBS.items()
            )
        )
        .count()
        .unpivot("count", list(COUNTER_JOBS), "job", "outcome")
        .groupBy("job", "outcome")
        .agg(F.sum("count").alias("messages"))
    )


def check_table_consistency(counters: DataFrame) -> DataFrame:
    """Reconcile the apk, link and gs tables against their corresponding subsets of the CP table, per day.

    ``counters`` is the union of all counter tables, with each row's table name in the ``target`` column.
    """
    targets = (APK, LINK, GS)
    matching_targets = array_compact(
        array(*(when(target.takes(), target.name) for target in targets))
    )
    expected = counters.filter(col("target") == CP.name).select(
        explode(matching_targets).alias("target"),
        *COUNTER_KEYS,
        array(*COUNTERS).alias("expected"),
    )
    actual = counters.filter(
        col("target").isin([target.name for target in targets])
    ).select("target", *COUNTER_KEYS, array(*COUNTERS).alias("found"))
    return (
        expected.join(actual, ["target", *COUNTER_KEYS], "full")
        .groupBy("target", "pt")
        .agg(
            count_if(col("expected") == col("found")).alias("equal_rows"),
            count_if(col("expected") != col("found")).alias("differing_rows"),
            count_if(isnull("found")).alias("only_in_cp"),
            count_if(isnull("expected")).alias("only_in_target"),
        )
    )


def counts_gate_audit(
    spark: SparkSession, data_dir: str, today: str = TODAY
) -> DataFrame:
    """Report how many messages each counter job counts and why it filters out the rest."""
    return count_filter_outcomes(Dataset(spark, data_dir).topic(), today)


def counts_cross_table_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the apk, link and gs counter tables are consistent with the CP table, per day."""
    return check_table_consistency(Dataset(spark, data_dir).table("prior_mid_counts"))
