"""SparkSession setup for the CLI, and helpers for jobs that share a session."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the Python call site of every column expression slows down each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A multi-step micro-batch generates more classes than the default codegen cache can keep for the next batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Messages compress more than 10x and are expensive to parse, so even small files benefit from multiple tasks.
    "spark.sql.files.openCostInBytes": "1m",
}
_MAX_CONCURRENT_ACTIONS = 8


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session in the UTC time zone. Master, memory and parallelism are left to ``spark-submit``.

    Results do not depend on these settings, so the library also works with an externally created session.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_DEFAULT_SPARK_CONF, **(settings or {})})
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config value, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def run_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Run ``action`` on each item in a thread pool and return the results in input order.

    Intended for Spark actions that are too small to saturate the cluster individually.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
