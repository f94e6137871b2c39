"""Expire old archive partitions, preserving first-seen dates so that existing users are not counted as new."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull

from adtally.functions.fields import all_not_null
from adtally.functions.times import parse_day
from adtally.operators.users import USER_APP_KEYS, distinct_with_network_rollup, visits
from adtally.plans.users.registry import FirstSeenRegistry
from adtally.sinks.archive import EXPIRY_PREFIX, Archive
from adtally.sources.dataset import Dataset
from adtally.workspace import Workspace


def expire_days(
    archive: Archive, registry: FirstSeenRegistry, first_kept_day: str
) -> None:
    """Retire the partitions before ``first_kept_day`` after merging their users into the registry.

    Rows with a null day are retained.
    """
    cutoff = parse_day(first_kept_day).isoformat()
    expired_partitions = [
        name
        for day, name in archive.day_folders().items()
        if day is not None and day < cutoff
    ]
    if expired_partitions:
        registry.merge(archive.read_files(expired_partitions))
        archive.commit(EXPIRY_PREFIX + uuid.uuid4().hex, retire=expired_partitions)


def count_new_users_per_day(log: DataFrame, registry: FirstSeenRegistry) -> DataFrame:
    """Count rows, new users and new user-app pairs per day in the log, using the registry for earlier history."""
    new_user_counts = (
        distinct_with_network_rollup(
            visits(log)
            .filter(all_not_null("imei"))
            .unionByName(registry.first_visits())
        )
        .groupBy(*USER_APP_KEYS)
        .agg(F.min("pt").alias("pt"))
        .groupBy("pt")
        .agg(
            count_if(isnull("app_id")).alias("new_user_count"),
            count("app_id").alias("new_pair_count"),
        )
    )
    return (
        log.groupBy("pt")
        .agg(count("*").alias("row_count"))
        .join(new_user_counts, "pt", "left")
        .fillna(0)
    )


def archive_expiry(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    first_kept_day: str = "2024-02-12",
) -> DataFrame:
    """Expire old partitions in an archive copy and return row and new-user counts for the remaining days."""
    workspace = Workspace(spark, work_dir)
    archive = workspace.archive_copy(Dataset(spark, data_dir))
    registry = FirstSeenRegistry(workspace.store)
    expire_days(archive, registry, first_kept_day)
    return count_new_users_per_day(archive.read(), registry)
