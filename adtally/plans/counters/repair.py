"""Reconcile counters against the archive and repair discrepancies, such as those caused by a lost checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, equal_null

from adtally.folders import materialize
from adtally.functions.times import between_days
from adtally.operators.counts import (
    ALL_TARGETS,
    CP,
    CounterTables,
    classify_discrepancy,
    align_counter_tables,
    aggregate_wide_counts,
)
from adtally.sinks.tables import Store
from adtally.sources.dataset import LAST_ARCHIVED_DAY, Dataset
from adtally.workspace import Workspace


def repair_counters(
    log: DataFrame, store: Store, first_day: str, last_day: str
) -> None:
    """Recount a date range once and upsert the result into all four counter tables. This is idempotent."""
    recount = aggregate_wide_counts(log.filter(between_days(first_day, last_day)))
    CounterTables(store).upsert(materialize(recount, "recount"))


def find_counter_discrepancies(
    log: DataFrame, counters: DataFrame, first_day: str, last_day: str
) -> DataFrame:
    """Find the counters in a date range that are ``missing``, ``unbacked`` by log rows, too ``low`` or too ``high``."""
    in_range = between_days(first_day, last_day)
    count_cols = ("stored_count", "archive_count")
    aligned = align_counter_tables(
        counters.filter(in_range),
        aggregate_wide_counts(log.filter(in_range)),
        count_cols,
    )
    return aligned.filter(~equal_null(*count_cols)).withColumn(
        "status", classify_discrepancy(*count_cols)
    )


def counts_repair_from_archive(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    first_day: str = "2024-02-26",
    last_day: str = LAST_ARCHIVED_DAY,
) -> DataFrame:
    """Backfill a date range from the archive and return the four repaired counter tables."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    tables = workspace.counter_copies(dataset, ALL_TARGETS)
    repair_counters(dataset.log(), workspace.store, first_day, last_day)
    return tables.read()


def counts_reconcile(
    spark: SparkSession,
    data_dir: str,
    first_day: str = "2024-02-19",
    last_day: str = LAST_ARCHIVED_DAY,
) -> DataFrame:
    """Return the stored CP counters that differ from a recount of the archive."""
    dataset = Dataset(spark, data_dir)
    stored_counters = dataset.table("prior_mid_counts").filter(col("target") == CP.name)
    return find_counter_discrepancies(
        dataset.log(), stored_counters, first_day, last_day
    )
