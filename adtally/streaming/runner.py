"""Utilities for starting streaming queries and restarting them on failure."""

from __future__ import annotations

import logging
import re
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adtally.session import is_local
from adtally.sinks.tables import Table
from adtally.streaming.progress import monitor_query

logger = logging.getLogger(__name__)

TRIGGER_UNITS = ("seconds", "minutes", "hours", "days")

MAX_ATTEMPTS = 20

_MAX_BACKOFF_SECONDS = 300
_MAX_BACKOFF_EXPONENT = 30
_MIN_CLUSTER_PARTITIONS = 200

# Use RocksDB to keep state on disk rather than on the heap. Batches are cached for only seconds, so skip compression.
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}


def format_trigger_interval(amount: str | int, unit: str) -> str:
    """Format a whole number of seconds, minutes, hours or days (case-insensitive) as a Spark trigger interval."""
    if not re.fullmatch(r"\+?[0-9]+", str(amount)):
        raise ValueError(f"the trigger interval must be a whole number, not {amount!r}")
    if unit.lower() not in TRIGGER_UNITS:
        raise ValueError(
            f"the trigger unit must be one of {', '.join(TRIGGER_UNITS)}, not {unit!r}"
        )
    return f"{int(amount)} {unit.lower()}"


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint location and trigger interval for a streaming query.

    Without a trigger interval, the query processes all available messages and then stops.
    """

    checkpoint: str
    trigger: str | None = None


def start_stream(
    rows: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    settings: StreamSettings,
    output_mode: str = "append",
    defaults: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch(batch_df, batch_name)`` for each micro-batch.

    Batch names are stable across replays and unique across checkpoints, so sinks can use them for idempotent
    writes. ``defaults`` holds Spark configuration defaults that apply only to this query.
    """
    spark = rows.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if query_id is None:
            raise RuntimeError(
                "the batch does not run on its query's thread, so it cannot be named"
            )
        write_batch(batch_df, f"{query_id}-{batch_id}")

    trigger = (
        {"processingTime": settings.trigger}
        if settings.trigger
        else {"availableNow": True}
    )
    writer = (
        rows.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    with _apply_conf_defaults(
        spark,
        {**_STREAM_DEFAULTS, **_get_state_partition_conf(spark), **(defaults or {})},
    ):
        return writer.option("checkpointLocation", settings.checkpoint).start()


def start_upsert_stream(
    aggregate_df: DataFrame, table: Table, settings: StreamSettings
) -> StreamingQuery:
    """Sync a streaming aggregate to a table by upserting the groups updated in each micro-batch."""
    return start_stream(
        aggregate_df,
        lambda updates_df, batch_name: table.upsert(updates_df),
        settings,
        "update",
    )


def _get_state_partition_conf(spark: SparkSession) -> dict[str, str]:
    """Return the configuration for one state partition per core.

    The partition count is fixed at the first start, so a minimum is applied on clusters to allow for scaling out.
    """
    cores = spark.sparkContext.defaultParallelism
    return {
        "spark.sql.shuffle.partitions": str(
            cores if is_local(spark) else max(cores, _MIN_CLUSTER_PARTITIONS)
        )
    }


@contextmanager
def _apply_conf_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session config keys. A query copies the config when it starts."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch within the context so that writing to multiple sinks reads the source only once."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_with_retries(
    start_query: Callable[[], StreamingQuery],
    attempts: int | None = MAX_ATTEMPTS,
    pause: float = 1.0,
) -> None:
    """Run a query until it terminates, restarting it from its checkpoint on failure.

    The backoff starts at ``pause`` seconds and doubles while there is no progress, up to five minutes. The error is
    raised after ``attempts`` consecutive failures so that a broken job does not appear healthy. An error on the
    initial start is raised immediately, as it suggests misconfiguration. If ``attempts`` is None, all failures are
    logged and retried indefinitely.
    """
    query = start_query() if attempts else None
    failures = 0
    while True:
        try:
            query = query or start_query()
            monitor_query(query)
            return
        except Exception:
            failures = 1 if query and query.lastProgress else failures + 1
            if attempts and failures >= attempts:
                raise
            logger.exception("the stream failed and will be restarted")
        query = None
        time.sleep(
            min(
                pause * 2 ** min(failures - 1, _MAX_BACKOFF_EXPONENT),
                _MAX_BACKOFF_SECONDS,
            )
        )
