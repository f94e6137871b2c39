"""Apply right-to-be-forgotten requests to the archive and the user report."""

from __future__ import annotations

import logging
import uuid
from functools import reduce
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from adtally.folders import materialize
from adtally.functions.fields import app_id_or_default, all_not_null, has_valid_imei
from adtally.operators.joins import broadcast_if_small, join_null_safe
from adtally.operators.users import scope, count_users, visits, with_network_rollup
from adtally.plans.users.report import APP_REPORT, DAY_REPORT, read_report, write_report
from adtally.session import run_concurrently
from adtally.sinks.archive import RETIRED_DIR, Archive
from adtally.sinks.parquet_tables import ParquetTable
from adtally.sinks.tables import TableSpec, Store, long_columns, text
from adtally.sources.dataset import Dataset
from adtally.workspace import Workspace

logger = logging.getLogger(__name__)

_APP_DAY_KEYS = ["app_id", "pt"]
# Audit table of rows erased per archive file. It contains no user identifiers.
ERASED_ROWS = TableSpec(
    "erased_rows", text(*_APP_DAY_KEYS, "file_name"), long_columns("rows_erased")
)


def get_users_to_erase(requests: DataFrame) -> DataFrame:
    """Return the distinct requested IMEIs. Placeholders would match unrelated users, so they are logged and skipped."""
    is_valid_request = coalesce(
        has_valid_imei() & (col("imei") != "unknown"), lit(False)
    )
    for request in requests.filter(~is_valid_request).toLocalIterator():
        logger.warning(
            "request %d is ignored, as %r names no single user",
            request.request_id,
            request.imei,
        )
    return materialize(
        requests.filter(is_valid_request).select("imei").distinct(), "erased-users"
    )


def erase_users(archive: Archive, users: DataFrame, audit_table: ParquetTable) -> None:
    """Rewrite each partition's affected files without the materialized ``users``, then verify that no rows remain.

    Erased row counts are upserted into ``audit_table`` before any file is retired, so a rerun after an interruption
    still has the complete counts.
    """
    users = broadcast_if_small(users)

    def read_user_rows() -> DataFrame:
        df = (
            archive.read()
            .filter(has_valid_imei())
            .select("imei", app_id_or_default(), "pt", "_metadata.file_name")
        )
        return df.join(users, "imei", "left_semi")

    match_counts = materialize(
        read_user_rows()
        .groupBy(*ERASED_ROWS.keys)
        .agg(count("*").alias("rows_erased")),
        "erased",
    )
    audit_table.upsert(match_counts)
    folders = archive.day_folders()
    commit_lock = Lock()

    def rewrite_partition(day: str | None) -> None:
        file_names = (
            match_counts.filter(col("pt").eqNullSafe(day)).select("file_name").collect()
        )
        files = sorted({f"{folders[day]}/{name}" for (name,) in file_names})
        staged = archive.stage_day(
            folders[day], archive.read_files(files).join(users, "imei", "left_anti")
        )
        with commit_lock:
            archive.commit(f"erasure-{uuid.uuid4().hex}", staged, retire=files)

    run_concurrently(
        archive.spark,
        rewrite_partition,
        [day for (day,) in match_counts.select("pt").distinct().collect()],
    )
    if remaining := read_user_rows().count():
        raise RuntimeError(
            f"{remaining} rows of erased users have reached the archive meanwhile; run the erasure again"
        )
    for change_id in archive.folder.names(RETIRED_DIR):
        logger.warning(
            "superseded files may still hold erased users: %s",
            archive.folder / f"{RETIRED_DIR}/{change_id}",
        )


def recount_after_erasure(
    log: DataFrame, erased_counts: DataFrame, store: Store
) -> None:
    """Recompute both user counts for each affected app-day and daily total, writing 0 where no rows remain."""
    affected_keys = with_network_rollup(
        erased_counts.filter(all_not_null("pt")).select(_APP_DAY_KEYS)
    ).distinct()
    write_report(
        join_null_safe(
            affected_keys, count_users(visits(log)), _APP_DAY_KEYS, "left"
        ).fillna(0),
        store,
    )


def archive_user_erasure(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Erase the requested users from an archive copy; report erased and remaining rows and restated user counts."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    workspace.store.seed(APP_REPORT, dataset.table("prior_app_user_counts"))
    workspace.store.seed(DAY_REPORT, dataset.table("prior_day_user_counts"))
    archive = workspace.archive_copy(dataset, min_files_per_day=3)
    audit_table = workspace.store.table(ERASED_ROWS)
    erase_users(
        archive, get_users_to_erase(dataset.table("erasure_requests")), audit_table
    )
    erased_counts = audit_table.read().drop("file_name")
    recount_after_erasure(archive.read(), erased_counts, workspace.store)

    remaining_counts = (
        archive.read()
        .groupBy(app_id_or_default(), "pt")
        .agg(count("*").alias("rows_left"))
    )
    dfs = [
        with_network_rollup(erased_counts),
        with_network_rollup(remaining_counts),
        read_report(workspace.store),
    ]
    grouped = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    ).groupBy(scope(), *_APP_DAY_KEYS)
    count_aggs = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in ("rows_erased", "rows_left")
    ]
    return grouped.agg(
        *count_aggs, *(F.max(name).alias(name) for name in APP_REPORT.values)
    )
