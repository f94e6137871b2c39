"""Test sources, triggers and restarts of streaming jobs."""

import re
from datetime import UTC
from itertools import count
from types import SimpleNamespace

import pytest

from adtally.operators.counts import COUNT_KEYS
from adtally.sinks.archive import Archive
from adtally.sources.dataset import Dataset
from adtally.sources.topic import TOPIC_COLUMNS, KafkaTopic, from_kafka_records
from adtally.streaming.archiving import start_archive
from adtally.streaming.runner import (
    StreamSettings,
    run_with_retries,
    start_stream,
    format_trigger_interval,
)
from adtally.streaming.zones import configure_zone_source
from tests.support import (
    NOON,
    append_table_file,
    collect_rows,
    fetch_sql_rows,
    make_topic_table,
)

# The broker address is a placeholder for the tests.
TOPIC = KafkaTopic("broker.example:9092", "ads")


def test_kafka_source_starts_at_latest_offsets_and_tolerates_data_loss():
    assert TOPIC.options() == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "ads",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "kafkaConsumer.pollTimeoutMs": "512",
    }


def test_zone_source_fails_on_data_loss_and_sets_min_partitions():
    assert configure_zone_source(TOPIC).options() == TOPIC.options() | {
        "failOnDataLoss": "true",
        "minPartitions": "10",
    }


def test_kafka_records_are_converted_to_topic_dump_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    topic_df = from_kafka_records(
        spark.createDataFrame(
            [(None, b"{}", "ads", 3, 9, NOON.replace(tzinfo=UTC))], schema
        )
    )
    assert dict(topic_df.dtypes) == TOPIC_COLUMNS and collect_rows(topic_df) == [
        (9, 3, NOON, b"{}")
    ]


def test_trigger_interval_normalizes_case_and_rejects_invalid_input():
    assert format_trigger_interval("15", "SECONDS") == "15 seconds"
    for amount, unit in [
        ("-1", "days"),
        ("1_0", "days"),
        ("", "days"),
        ("1", "day"),
        ("1", "milliseconds"),
    ]:
        with pytest.raises(ValueError):
            format_trigger_interval(amount, unit)


def test_job_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    append_table_file(tmp_path, "ad_log_topic", make_topic_table([{"imei": "a"}]))
    archive = Archive(spark, f"{tmp_path}/archive")
    settings = StreamSettings(f"{tmp_path}/checkpoint", "1 seconds")
    query = start_archive(
        Dataset(spark, str(tmp_path)).topic_stream(), archive, settings
    )
    try:
        query.processAllAvailable()
        append_table_file(
            tmp_path, "incoming", make_topic_table([{"imei": "b"}], first_offset=1)
        )
        (tmp_path / "incoming.parquet/part-000.parquet").rename(
            tmp_path / "ad_log_topic.parquet/part-001.parquet"
        )
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert collect_rows(archive.read().select("imei")) == [("a",), ("b",)]


def test_failed_batch_is_retried_with_same_name_and_session_conf_is_unchanged(
    spark, tmp_path
):
    append_table_file(tmp_path, "ad_log_topic", make_topic_table([{}, {}]))
    topic_df = Dataset(spark, str(tmp_path)).topic_stream()
    settings = StreamSettings(f"{tmp_path}/checkpoint")
    batches, original_conf = [], spark.conf.getAll

    def write_batch(df, batch_name):
        batches.append((batch_name, df.count()))
        if len(batches) == 1:
            raise OSError("failure made up for the test")

    run_with_retries(lambda: start_stream(topic_df, write_batch, settings), pause=0)
    assert batches == [(batches[0][0], 2)] * 2
    assert spark.conf.getAll == original_conf


def test_every_trigger_is_logged_before_job_returns(spark, tmp_path, caplog):
    append_table_file(tmp_path, "ad_log_topic", make_topic_table([{}, {}]))
    topic_df = Dataset(spark, str(tmp_path)).topic_stream()
    settings = StreamSettings(f"{tmp_path}/checkpoint")
    with caplog.at_level("INFO", "adtally"):
        run_with_retries(
            lambda: start_stream(topic_df, lambda df, batch_name: df.count(), settings)
        )
    assert "batch 0: messages=2 " in caplog.text


def test_job_without_progress_retries_with_backoff_then_raises(monkeypatch):
    delays = []
    monkeypatch.setattr(
        "adtally.streaming.runner.time", SimpleNamespace(sleep=delays.append)
    )

    def fail(timeout=None):
        raise OSError("failure made up for the test")

    with pytest.raises(OSError):
        run_with_retries(
            lambda: SimpleNamespace(awaitTermination=fail, lastProgress=None),
            attempts=4,
        )
    assert delays == [1, 2, 4]
    with pytest.raises(OSError):
        run_with_retries(fail)
    assert delays == [1, 2, 4]


def assert_within_late_data_bounds(result_df, data_dir):
    bounds_sql = f"""
        SELECT {", ".join(COUNT_KEYS)}, event_time::DATE::VARCHAR,
            bool_or(timely), count(imei) FILTER (timely), count(imei)
        FROM (
            SELECT *, event_time > max(event_time) OVER (ORDER BY arrived_at) - INTERVAL 48 HOUR AS timely
            FROM messages WHERE event_time <= arrived_at + INTERVAL 1 HOUR
        ) GROUP BY ALL
    """
    counts = {row[:-1]: row[-1] for row in collect_rows(result_df)}
    for *group_key, is_required, on_time_count, total_count in fetch_sql_rows(
        data_dir, bounds_sql
    ):
        assert (
            on_time_count
            <= counts.pop(tuple(group_key), -1 if is_required else 0)
            <= total_count
        )
    assert not counts
