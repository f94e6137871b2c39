"""The report of new and active users, computed for a single day, a date range or a full backfill."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from adtally.folders import materialize
from adtally.functions.times import parse_day
from adtally.operators.users import scope, count_users, count_users_between, visits
from adtally.plans.users.registry import FirstSeenRegistry
from adtally.sinks.archive import Archive
from adtally.sinks.parquet_tables import ParquetStore
from adtally.sinks.tables import TableSpec, Store, long_columns, text
from adtally.sources.dataset import FIRST_TOPIC_DAY, LAST_ARCHIVED_DAY, TODAY, Dataset
from adtally.streaming.archiving import start_archive
from adtally.workspace import Workspace

logger = logging.getLogger(__name__)

# The per-app and overall report tables.
_METRIC_COLUMNS = long_columns("new_user_count", "active_user_count")
APP_REPORT = TableSpec(
    "report_user_count_appId_date", text("app_id", "pt"), _METRIC_COLUMNS
)
DAY_REPORT = TableSpec("report_user_count_date", text("pt"), _METRIC_COLUMNS)


def report_users(
    archive: Archive, store: Store, day: str, registry: FirstSeenRegistry | None = None
) -> bool:
    """Upsert the user metrics for one day. Return False without writing if the archive does not exist.

    If given, ``registry`` supplies the history before ``day``; it is required once any of those days has expired.
    It is updated first, so a nightly run reads two daily partitions plus late files instead of the whole archive.
    """
    parse_day(day)
    if not archive.exists():
        logger.warning(
            "there is no archive at %s, so nothing is reported", archive.folder.path
        )
        return False
    if (
        last_expired_day := _get_last_expired_day(archive, registry)
    ) and day <= last_expired_day:
        raise ValueError(f"{day} has expired, so its users can no longer be counted")
    visits_df = visits(archive.read())
    if registry:
        registry.catch_up(archive, day)
        is_history = col("pt") < day
        visits_df = visits_df.filter(~is_history).unionByName(
            registry.first_visits().filter(is_history)
        )
    write_report(count_users_between(visits_df, day, day), store)
    return True


def backfill_report(
    archive: Archive, store: Store, registry: FirstSeenRegistry | None = None
) -> None:
    """Restate the metrics for every day in the archive, at the cost of a single daily run.

    Metrics for expired days are left unchanged, and ``registry`` is required to supply those days' user history.
    """
    visits_df = visits(archive.read())
    last_expired_day = _get_last_expired_day(archive, registry)
    if last_expired_day is None:
        metrics_df = count_users(visits_df)
    else:
        is_expired = col("pt") <= last_expired_day
        metrics_df = count_users(
            visits_df.unionByName(registry.first_visits().filter(is_expired))
        ).filter(~is_expired)
    write_report(metrics_df, store, restate=True)


def _get_last_expired_day(
    archive: Archive, registry: FirstSeenRegistry | None
) -> str | None:
    last_expired_day = archive.last_expired_day()
    if last_expired_day is not None and (registry is None or registry.table.is_new()):
        raise ValueError(
            f"the days up to {last_expired_day} have expired; without their registry, known users would seem new"
        )
    return last_expired_day


def write_report(metrics_df: DataFrame, store: Store, restate: bool = False) -> None:
    """Materialize the metrics once and upsert them into both tables. If interrupted, a rerun completes both writes.

    An app with no new users keeps its stored ``new_user_count``. With ``restate`` that value is cleared, which is
    necessary when late-arriving messages show that all of the day's new users were first seen earlier.
    """
    metrics_df = materialize(metrics_df, "user-figures")
    app_table = store.table(APP_REPORT)
    write_app_metrics = app_table.restate if restate else app_table.upsert
    write_app_metrics(metrics_df.filter(col("app_id").isNotNull()))
    store.table(DAY_REPORT).upsert(metrics_df.filter(col("app_id").isNull()))


def read_report(store: ParquetStore) -> DataFrame:
    """Return the union of both report tables, with a ``scope`` column to distinguish them."""
    report_df = (
        store.table(APP_REPORT)
        .read()
        .unionByName(store.table(DAY_REPORT).read(), allowMissingColumns=True)
    )
    return report_df.select(scope(), *APP_REPORT.columns)


def user_report_upsert(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    day: str = LAST_ARCHIVED_DAY,
) -> DataFrame:
    """Upsert one day's metrics into both user report tables and return the combined report."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    workspace.store.seed(APP_REPORT, dataset.table("prior_app_user_counts"))
    workspace.store.seed(DAY_REPORT, dataset.table("prior_day_user_counts"))
    report_users(dataset.archive(), workspace.store, day)
    return read_report(workspace.store)


def user_report_from_registry(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    day: str = LAST_ARCHIVED_DAY,
) -> DataFrame:
    """Run the nightly job incrementally, reading only unprocessed days, and return the combined user report."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    report_users(
        dataset.archive(),
        workspace.store,
        day,
        registry=FirstSeenRegistry(workspace.store),
    )
    return read_report(workspace.store)


def user_report_backfill(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill both user report tables for every archived day and return the combined report."""
    workspace = Workspace(spark, work_dir)
    backfill_report(Dataset(spark, data_dir).archive(), workspace.store)
    return read_report(workspace.store)


def topic_to_user_report(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    first_day: str = FIRST_TOPIC_DAY,
    last_day: str = TODAY,
) -> DataFrame:
    """Stream the topic into a copy of the existing archive and return the user report for the new days."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    archive = workspace.archive_copy(dataset)
    start_archive(dataset.topic_stream(), archive, workspace.replay).awaitTermination()
    write_report(
        count_users_between(visits(archive.read()), first_day, last_day),
        workspace.store,
        restate=True,
    )
    return read_report(workspace.store)
