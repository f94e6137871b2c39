"""Streaming counter jobs that maintain event counts per ad, placement and day in wide counter tables.

Running counts are held in streaming state, and each trigger upserts those that changed. They are written as
absolute values, so replaying a batch is idempotent. A job that loses its checkpoint would restart the day
from zero and overwrite higher counters. It can be bootstrapped from the archive instead, and
``plans.counters.repair`` backfills the days that are already closed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, date_sub, lit, when
from pyspark.sql.streaming import StreamingQuery

from adtally.functions.times import day_start, parse_day_column, utc_date
from adtally.operators import counts
from adtally.operators.columns import with_event_time
from adtally.operators.counts import (
    COUNT_KEYS,
    COUNTER_JOBS,
    COUNTERS,
    CounterTables,
    CounterTarget,
)
from adtally.sinks.tables import Store
from adtally.sources.dataset import FIRST_TOPIC_DAY, TODAY, Dataset
from adtally.sources.messages import may_be_later_than, may_contain, parse_fields
from adtally.streaming.runner import StreamSettings, cached, start_stream
from adtally.streaming.state import create_snapshot_stream
from adtally.workspace import Workspace

FULL_COUNTS = counts.counter_layout("data_full_mid_count")


def start_counters(
    topic: DataFrame,
    store: Store,
    settings: StreamSettings,
    targets: Sequence[CounterTarget],
    today: str | None = None,
    history: DataFrame | None = None,
) -> StreamingQuery:
    """Upsert the topic's event counts into the target tables. Without ``today``, freshness uses the current date.

    Irrelevant and stale messages are filtered out before aggregation. A stale day never becomes fresh again, so
    its state is evicted and the job can run indefinitely.

    If ``history`` (the archived log up to the start of the topic stream) is given, fresh days start from its
    counts instead of zero. A checkpoint created with ``history`` requires it on every restart.
    """
    tables = CounterTables(store, targets)
    today_col = counts.resolve_today(today)
    should_count = (
        counts.is_counted_event()
        & counts.matches_any_target(targets)
        & counts.is_in_write_window(today_col)
    )
    events = parse_fields(
        topic.filter(_build_message_prefilter(targets, today_col)), "imei", *COUNT_KEYS
    )
    events = events.select(
        *COUNT_KEYS, "pt", "event_time", counts.row_count().alias("count")
    )
    if history is not None:
        events = events.unionByName(
            create_snapshot_stream(_compute_archived_counts(history, today), settings)
        )
    grouped = _with_expiring_day(events.filter(should_count), today_col).groupBy(
        "day", *counts.build_counter_keys()
    )
    running_counts = grouped.agg(*counts.build_counter_aggregates(col("count"))).drop(
        "day"
    )

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df):
            tables.upsert(batch_df)

    # Evicting stale days produces no output, so it can wait for the next non-empty batch.
    return start_stream(
        running_counts,
        write_batch,
        settings,
        "update",
        {"spark.sql.streaming.noDataMicroBatches.enabled": "false"},
    )


def _build_message_prefilter(targets: Sequence[CounterTarget], today: Column) -> Column:
    """Build a filter that drops raw messages that cannot match a target, and backlog messages for stale days."""
    may_match_target = reduce(
        or_, (may_contain(t.field, t.value) if t.field else lit(True) for t in targets)
    )
    last_stale_day = date_sub(today, counts.FRESH_DAYS)
    return may_match_target & (
        (utc_date("arrived_at") > last_stale_day) | may_be_later_than(last_stale_day)
    )


def _compute_archived_counts(log: DataFrame, today: str | None) -> DataFrame:
    fresh_groups = log.filter(col("pt") > counts.get_last_stale_day(today)).groupBy(
        *COUNT_KEYS, "pt"
    )
    return fresh_groups.agg(
        day_start(parse_day_column("pt")).alias("event_time"),
        count("imei").alias("count"),
    )


def _with_expiring_day(events: DataFrame, today: Column) -> DataFrame:
    """Add ``day``, a grouping key whose state Spark evicts once that day is stale relative to ``today``.

    With an event-time watermark, one message with clock skew could close every valid day. The watermark is
    therefore defined on ``today``, and that column's watermark metadata is copied to ``day``.
    """
    watermarked = events.withColumn("today", day_start(today)).withWatermark(
        "today", f"{counts.FRESH_DAYS} days"
    )
    day = day_start(utc_date("event_time")).alias(
        "day", metadata=watermarked.schema["today"].metadata
    )
    return watermarked.select(*events.columns, day)


def start_moving_day_counts(
    topic: DataFrame, store: Store, settings: StreamSettings
) -> StreamingQuery:
    """Count a backlog as if it were consumed live, using each message's arrival date as today.

    The CP table receives what the live job would have written. A second table receives the counts including
    stale messages, which shows how many events the freshness rule drops.
    """
    written_table = store.table(counts.CP.layout)
    full_table = store.table(FULL_COUNTS)
    fresh_count = when(
        counts.is_in_write_window(utc_date("arrived_at")), counts.row_count()
    )
    running_counts = (
        with_event_time(parse_fields(topic, "imei", *COUNT_KEYS))
        .filter(counts.is_counted_event())
        .groupBy(*counts.build_counter_keys())
        .agg(
            *counts.build_counter_aggregates(fresh_count),
            *counts.build_counter_aggregates(counts.row_count(), prefix="full_"),
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df):
            written_table.upsert(batch_df.dropna(how="all", subset=list(COUNTERS)))
            full_table.upsert(
                batch_df.withColumns({name: col(f"full_{name}") for name in COUNTERS})
            )

    return start_stream(running_counts, write_batch, settings, "update")


def cp_counts_stream_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, today: str = TODAY
) -> DataFrame:
    """Upsert the topic's fresh counts into the CP counter table and return its contents."""
    return _replay_counters(
        "cp", Dataset(spark, data_dir), Workspace(spark, work_dir), today
    ).drop("target")


def apk_link_counts_stream_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, today: str = TODAY
) -> DataFrame:
    """Upsert fresh counts into the apk and link counter tables by ad type and return their contents."""
    return _replay_counters(
        "apk_link", Dataset(spark, data_dir), Workspace(spark, work_dir), today
    )


def gs_counts_stream_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, today: str = TODAY
) -> DataFrame:
    """Upsert the gs data source's fresh counts into the gs counter table and return its contents."""
    return _replay_counters(
        "gs", Dataset(spark, data_dir), Workspace(spark, work_dir), today
    ).drop("target")


def _replay_counters(
    job_name: str, dataset: Dataset, workspace: Workspace, today: str
) -> DataFrame:
    targets = COUNTER_JOBS[job_name]
    tables = workspace.counter_copies(dataset, targets)
    start_counters(
        dataset.topic_stream(), workspace.store, workspace.replay, targets, today
    ).awaitTermination()
    return tables.read()


def counts_recovery_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    today: str = FIRST_TOPIC_DAY,
) -> DataFrame:
    """Resume counting from the end of the archive without a checkpoint, and return the four counter tables."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    tables = workspace.counter_copies(dataset, counts.ALL_TARGETS)
    query = start_counters(
        dataset.topic_stream(),
        workspace.store,
        workspace.replay,
        counts.ALL_TARGETS,
        today,
        dataset.log(),
    )
    query.awaitTermination()
    return tables.read()


def counts_moving_day_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return each full count alongside the written count, which excludes messages that were stale on arrival."""
    workspace = Workspace(spark, work_dir)
    start_moving_day_counts(
        Dataset(spark, data_dir).topic_stream(), workspace.store, workspace.replay
    ).awaitTermination()
    full_counts = workspace.store.table(FULL_COUNTS).read()
    written_counts = workspace.store.table(counts.CP.layout).read()
    aligned_counts = counts.align_counter_tables(
        full_counts, written_counts, ("full_count", "written_count")
    )
    return aligned_counts.select(*COUNT_KEYS, "pt", "full_count", "written_count")
