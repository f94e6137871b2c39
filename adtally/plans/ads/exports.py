"""Daily event log exports that providers can use to reconcile their bills."""

from __future__ import annotations

import hashlib
import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    lit,
    sha2,
    substring,
    unhex,
)

from adtally.folders import HadoopDirectory
from adtally.functions.fields import is_event
from adtally.functions.times import parse_day_column
from adtally.operators.joins import join_lookup
from adtally.schema import COUNTED_EVENTS, to_ddl, create_local_dataframe
from adtally.sinks.tables import text
from adtally.sources.dataset import Dataset
from adtally.workspace import Workspace

logger = logging.getLogger(__name__)

SECRET_ENV_VAR = "ADTALLY_EXPORT_SECRET"
_DEMO_SECRET = "a public secret for trial runs"

_FIELDS = (
    "provider",
    "pt",
    "server_time",
    "uuid",
    "event",
    "ad_id",
    "app_id",
    "location_id",
    "value",
)


class ProviderExportStore:
    """Export directory with one partition per provider and day, and a manifest of the partition paths."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = HadoopDirectory(spark, path)

    def deliver(self, log: DataFrame, secret: str) -> None:
        """Export provider-day partitions not yet in the manifest, publishing data and manifest entries together."""
        events = log.filter(
            is_event(*COUNTED_EVENTS)
            & (col("provider") != "")
            & parse_day_column("pt").isNotNull()
        )
        events = join_lookup(
            events,
            self.manifest().select("provider", "pt"),
            ["provider", "pt"],
            "server_time",
            "left_anti",
        )
        events = events.select(
            *_FIELDS,
            user_token(self._spark, secret).alias("user_token"),
            _export_folder_name().alias("delivery"),
        )
        staging_dir = self._folder.new_name("_draft-")
        run_dir = f"run-{len(self._folder.names()):06d}"
        events.hint("rebalance", "delivery").write.partitionBy("delivery").parquet(
            self._folder / staging_dir
        )

        row_counts = (
            self._rows([staging_dir])
            .groupBy("provider", "pt")
            .agg(count("*").alias("row_count"))
        )
        partition_path = concat(
            lit(self._folder / f"{run_dir}/delivery="), _export_folder_name()
        )
        row_counts.withColumn("place", partition_path).write.parquet(
            self._folder / f"{staging_dir}/_manifest/list"
        )
        if not self._folder.move(staging_dir, run_dir):
            raise FileExistsError(
                f"another export has just published {self._folder / run_dir}"
            )

    def manifest(self) -> DataFrame:
        """Return the ``row_count`` and path (``place``) of each export by ``provider`` and ``pt``."""
        manifest_paths = [
            self._folder / f"{run_dir}/_manifest/list"
            for run_dir in self._folder.names()
        ]
        return self._spark.read.schema(
            "provider string, pt string, row_count bigint, place string"
        ).parquet(*manifest_paths)

    def read(self) -> DataFrame:
        return self._rows(self._folder.names())

    def _rows(self, run_dirs: list[str]) -> DataFrame:
        reader = self._spark.read.schema(to_ddl(text(*_FIELDS, "user_token"))).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*(self._folder / run_dir for run_dir in run_dirs))


def user_token(spark: SparkSession, secret: str) -> Column:
    """Return the HMAC-SHA256 of ``provider`` and ``imei``, or null if the imei is null.

    Tokens are provider-specific, so providers cannot cross-match their users. The key is passed to tasks as
    data because a literal would be exposed in query plans, and therefore in logs.
    """
    key = (
        hashlib.sha256(secret.encode())
        .digest()
        .ljust(hashlib.sha256().block_size, b"\0")
    )
    inner_key, outer_key = (
        create_local_dataframe(
            spark, [(bytes(byte ^ pad for byte in key),)], {"key": "binary"}
        ).scalar()
        for pad in (0x36, 0x5C)
    )
    message = concat(sha2("provider", 256), "imei").cast("binary")
    return sha2(concat(outer_key, unhex(sha2(concat(inner_key, message), 256))), 256)


def provider_log_export(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    secret: str | None = None,
) -> DataFrame:
    """Export event logs with users pseudonymized per provider, and return all exported rows.

    ``secret`` defaults to the ``ADTALLY_EXPORT_SECRET`` environment variable, then to a public demo secret.
    """
    if not (secret := secret or os.environ.get(SECRET_ENV_VAR)):
        logger.warning(
            "%s is not set, so anyone can match these tokens to a guessed imei",
            SECRET_ENV_VAR,
        )
    export_store = ProviderExportStore(spark, Workspace(spark, work_dir) / "deliveries")
    export_store.deliver(Dataset(spark, data_dir).log(), secret or _DEMO_SECRET)
    return export_store.read()


def _export_folder_name() -> Column:
    """Build the partition folder name, hashing the provider to keep it short and safe on any file system."""
    return concat_ws("-", substring(sha2("provider", 256), 1, 32), "pt")
