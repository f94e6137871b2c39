"""Handlers for the CLI subcommands."""

from __future__ import annotations

from argparse import Namespace
from functools import partial
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame, SparkSession

from adtally.catalog import JOBS
from adtally.folders import new_scratch_path
from adtally.functions.times import between_days
from adtally.operators.counts import COUNTER_JOBS
from adtally.plans.archive.catchup import merge_messages
from adtally.plans.archive.compaction import compact_archive
from adtally.plans.archive.expiry import expire_days
from adtally.plans.archive.resends import copy_deduplicated
from adtally.plans.counters.repair import repair_counters
from adtally.plans.users.registry import FirstSeenRegistry
from adtally.plans.users.report import backfill_report, report_users
from adtally.settings import Settings, SettingsError
from adtally.sinks.archive import Archive
from adtally.sources.topic import KafkaTopic, StoredTopic
from adtally.streaming.ad_monitors import start_ad_reach, start_click_rates
from adtally.streaming.app_sessions import start_app_sessions
from adtally.streaming.archiving import start_archive, start_console
from adtally.streaming.click_bursts import start_click_bursts
from adtally.streaming.click_matching import start_click_matching
from adtally.streaming.counters import start_counters, start_moving_day_counts
from adtally.streaming.downloads import start_downloads
from adtally.streaming.event_counts import start_bounded_counts, start_event_counts
from adtally.streaming.fanout import start_fanout
from adtally.streaming.live_users import start_live_users
from adtally.streaming.quarantine import start_quarantine
from adtally.streaming.runner import StreamSettings, run_with_retries
from adtally.streaming.spend import start_ad_spend
from adtally.streaming.unique_events import start_unique_events
from adtally.streaming.zones import start_zone_counts, configure_zone_source

# TABLE_STREAMS need only the topic and a table store; ARCHIVE_STREAMS also need an archive.
TABLE_STREAMS = {
    "event_counts": start_event_counts,
    "bounded_counts": start_bounded_counts,
    "moving_day_counts": start_moving_day_counts,
    "unique_events": start_unique_events,
    "click_rates": start_click_rates,
    "click_matches": start_click_matching,
    "click_bursts": start_click_bursts,
    "ad_reach": start_ad_reach,
    "ad_spend": start_ad_spend,
    "sessions": start_app_sessions,
    "downloads": start_downloads,
}
ARCHIVE_STREAMS = ("fanout", "quarantine", "live_users")

_MAX_DISPLAY_ROWS = 100


def counts(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Stream events from the topic and update the tables of one counter job."""
    source = settings.source()
    store = settings.report_store(spark)
    stream_settings = StreamSettings(
        settings.checkpoint(f"counts_{args.job}"), args.trigger
    )
    targets = COUNTER_JOBS[args.job]
    history_df = _read_event_log(spark, args) if args.archive else None
    start_query = partial(
        start_counters,
        store=store,
        settings=stream_settings,
        targets=targets,
        today=settings.today,
    )
    run_with_retries(
        lambda: start_query(source.stream(spark), history=history_df),
        settings.attempt_limit(),
    )


def tally(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Stream daily counts, grouped by the given log fields, into the given table."""
    source = settings.source()
    stream_settings = StreamSettings(
        settings.checkpoint(f"tally_{args.table}"), args.trigger
    )
    start_query = partial(
        start_event_counts,
        store=settings.parquet_store(spark),
        keys=args.keys,
        table=args.table,
    )
    run_with_retries(
        lambda: start_query(source.stream(spark), settings=stream_settings),
        settings.attempt_limit(),
    )


def archive(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Archive every topic message by day, or print the parsed messages to the console."""
    source = settings.source()
    if args.console:
        stream_settings = StreamSettings(
            new_scratch_path(spark, "console"), args.trigger
        )
        run_with_retries(
            lambda: start_console(source.stream(spark), stream_settings, args.schema),
            settings.attempt_limit(),
        )
    else:
        sink, stream_settings = Archive(
            spark, args.output, args.schema
        ), StreamSettings(args.checkpoint, args.trigger)
        run_with_retries(
            lambda: start_archive(source.stream(spark), sink, stream_settings),
            settings.attempt_limit(),
        )


def zones(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Show running counts of messages per ad zone and day until stopped."""
    source = settings.source()
    messages_df = (
        configure_zone_source(source) if isinstance(source, KafkaTopic) else source
    ).stream(spark)
    start_zone_counts(
        messages_df, StreamSettings(new_scratch_path(spark, "zones"), args.trigger)
    ).awaitTermination()


def stream(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Run one of the other streaming jobs."""
    source = settings.source()
    stream_settings = StreamSettings(settings.checkpoint(args.job), args.trigger)
    if args.job == "fanout":
        store = settings.report_store(spark)
        start_query = partial(
            start_fanout,
            archive=Archive(spark, args.archive),
            store=store,
            today=settings.today,
        )
    elif args.job == "quarantine":
        start_query = partial(
            start_quarantine,
            archive=Archive(spark, args.archive),
            store=settings.parquet_store(spark),
        )
    elif args.job == "live_users":
        start_query = partial(
            start_live_users,
            history=_read_event_log(spark, args),
            store=settings.parquet_store(spark),
        )
    else:
        start_query = partial(
            TABLE_STREAMS[args.job], store=settings.parquet_store(spark)
        )
    run_with_retries(
        lambda: start_query(source.stream(spark), settings=stream_settings),
        settings.attempt_limit(),
    )


def users(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Upsert one day's new and active users into the two report tables."""
    event_archive = Archive(spark, args.archive)
    report_users(
        event_archive,
        settings.report_store(spark),
        args.day,
        _get_registry_if_needed(event_archive, settings, args.registry),
    )


def backfill(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Rebuild the two user report tables for every archived day."""
    event_archive = Archive(spark, args.archive)
    backfill_report(
        event_archive,
        settings.report_store(spark),
        _get_registry_if_needed(event_archive, settings),
    )


def register(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Merge a date range of the archive into the first-seen registry."""
    FirstSeenRegistry(settings.parquet_store(spark)).merge(
        _read_event_log(spark, args).filter(between_days(args.first_day, args.last_day))
    )


def repair(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Recompute the four counter tables from the archive for a date range."""
    repair_counters(
        _read_event_log(spark, args),
        settings.report_store(spark),
        args.first_day,
        args.last_day,
    )


def compact(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Compact small files in the archive's closed day partitions."""
    _show_daily_report(
        compact_archive(Archive.as_stored(spark, args.archive), args.last_closed_day)
    )


def expire(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Expire old archive partitions, preserving their users in the first-seen registry."""
    expire_days(
        Archive(spark, args.archive),
        FirstSeenRegistry(settings.parquet_store(spark)),
        args.first_kept_day,
    )


def catchup(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Insert events from a topic dump that are missing from the archive."""
    event_archive = Archive.as_stored(spark, args.archive, args.time_field)
    _show_daily_report(
        merge_messages(StoredTopic(args.topic_dump).read(spark), event_archive)
    )


def deduplicate(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Write a deduplicated copy of the archive, dropping client resends."""
    source = Archive.as_stored(spark, args.archive)
    _show_daily_report(
        copy_deduplicated(source.read(), _open_target_archive(source, args.copy))
    )


def adopt(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Add the rows of an archive, such as one that Spark's streaming file sink wrote, to another archive, once."""
    source = Archive.as_stored(spark, args.archive)
    change_id = f"adoption-{uuid5(NAMESPACE_URL, source.folder.path).hex}"
    _open_target_archive(source, args.target).append(
        source.read(), change_id, rebalance=True
    )


def run(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Run any job or report on the tables in a data directory."""
    _write_or_show(JOBS[args.job](spark, args.data_dir, **args.parameters), args.output)


def export(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    """Show the current rows of a table in the tables directory, or write them as plain Parquet."""
    _write_or_show(
        settings.parquet_store(spark).stored_table(args.table).read(), args.output
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(_MAX_DISPLAY_ROWS)


def _read_event_log(spark: SparkSession, args: Namespace) -> DataFrame:
    return Archive(spark, args.archive).read()


def _get_registry_if_needed(
    event_archive: Archive, settings: Settings, wanted: bool = False
) -> FirstSeenRegistry | None:
    """Return the registry if requested, or if it is the only record of users from expired partitions."""
    is_needed = wanted or event_archive.last_expired_day() is not None
    return (
        FirstSeenRegistry(settings.parquet_store(event_archive.spark))
        if is_needed
        else None
    )


def _open_target_archive(source: Archive, path: str) -> Archive:
    target = Archive(source.spark, path, source.schema)
    if target.folder.path == source.folder.path:
        raise SettingsError("an archive cannot be copied onto itself")
    return target


def _show_daily_report(report_df: DataFrame) -> None:
    report_df.orderBy("pt", ascending=False).show(_MAX_DISPLAY_ROWS)
