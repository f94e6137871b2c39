"""Tests for the streaming counter jobs across micro-batches."""

from datetime import UTC, datetime, timedelta

import pytest

from adtally.functions.times import shift_day
from adtally.operators.counts import (
    ALL_TARGETS,
    APK,
    CP,
    GS,
    LINK,
    CounterTables,
    count_by_day,
)
from adtally.sources.dataset import Dataset
from adtally.streaming.counters import start_counters
from adtally.streaming.progress import get_trigger_metrics
from tests.support import assert_same_rows, clock, make_log_df, collect_rows


def event(**fields):
    return {"imei": "u", "ad_id": "a", "event": "100", "server_time": clock()} | fields


def read_stored_counters(workspace, *columns):
    return collect_rows(workspace.store.table(CP.layout).read().select(*columns))


def test_routes_fresh_events_with_known_codes_to_matching_tables(work, feed):
    messages = [
        event(
            ad_id="stale",
            server_time="2024-03-08 23:59:59",
            ad_type="apk",
            data_source="gs",
        ),
        event(
            ad_id="yesterday",
            server_time="2024-03-09 00:00:00",
            ad_type="apk",
            data_source="gs",
        ),
        event(ad_id="link", event="804", ad_type="link", data_source="GS"),
        event(
            ad_id="future", server_time="2031-05-17", ad_type="APK", data_source="gs"
        ),
        event(ad_id="unknown code", event="999", ad_type="apk"),
        event(ad_id="no code", event=None, ad_type="apk"),
        event(ad_id="no time", server_time="soon", ad_type="apk"),
    ]
    feed(start_counters, messages, targets=ALL_TARGETS, today="2024-03-10")
    expected_ads = {
        CP: ["yesterday", "link", "future"],
        APK: ["yesterday"],
        LINK: ["link"],
        GS: ["yesterday", "future"],
    }
    actual = collect_rows(CounterTables(work.store).read().select("target", "ad_id"))
    assert_same_rows(
        actual,
        [(target.name, ad) for target in expected_ads for ad in expected_ads[target]],
    )


def test_counter_is_null_until_written_and_zero_without_users(work, feed):
    messages = [
        event(ad_id=None),
        event(ad_id="null"),
        event(ad_id=None, event="101", imei=None),
    ]
    feed(start_counters, messages, targets=[CP], today="2024-03-10")
    assert read_stored_counters(work, "ad_id", "event100", "event101", "event102") == [
        ("null", 2, 0, None)
    ]


def test_trigger_upserts_only_changed_rows(work, feed):
    feed(
        start_counters,
        [event(ad_id="a"), event(ad_id="b")],
        targets=[CP],
        today="2024-03-10",
    )
    feed(start_counters, [event(ad_id="b")], targets=[CP], today="2024-03-10")
    assert collect_rows(
        work.store.table(CP.layout).last_upsert().select("ad_id", "event100")
    ) == [("b", 2)]
    assert read_stored_counters(work, "ad_id", "event100") == [("a", 1), ("b", 2)]


def test_state_eviction_follows_current_date_and_ignores_future_timestamps(work, feed):
    days = [shift_day("2024-03-10", offset) for offset in range(5)]
    for today in days:
        messages = [
            event(server_time=day)
            for day in (shift_day(today, -1), today, "2031-05-17")
        ]
        query = feed(start_counters, messages, targets=[CP], today=today)
    expected = [
        ("2024-03-09", 1),
        *((day, 2) for day in days[:-1]),
        (days[-1], 1),
        ("2031-05-17", len(days)),
    ]
    assert read_stored_counters(work, "pt", "event100") == expected
    assert get_trigger_metrics(query.lastProgress)["state_rows"] == 4


def test_freshness_filter_defaults_to_system_clock(work, feed):
    now = datetime.now(UTC).replace(tzinfo=None)
    messages = [
        event(ad_id="now", server_time=str(now)),
        event(ad_id="old", server_time=str(now - timedelta(days=2))),
    ]
    feed(start_counters, messages, targets=[CP])
    feed(start_counters, messages, targets=[CP])
    assert read_stored_counters(work, "ad_id", "event100") == [("now", 2)]


def test_recovery_counts_growing_archive_only_once(spark, work, feed):
    archived = [event(), event(), event(server_time="2024-03-01")]
    feed(
        start_counters,
        [event()],
        targets=[CP],
        today="2024-03-10",
        history=make_log_df(spark, archived),
    )
    feed(
        start_counters,
        [event()],
        targets=[CP],
        today="2024-03-10",
        history=make_log_df(spark, [*archived, event()]),
    )
    assert read_stored_counters(work, "pt", "event100") == [("2024-03-10", 4)]


def test_grouping_keys_must_be_log_fields(spark):
    log_df = make_log_df(
        spark, [event(packagename="p"), event(packagename="p", imei=None)]
    )
    assert collect_rows(count_by_day(log_df, ["packageName"])) == [
        ("p", 1, "2024-03-10")
    ]
    assert collect_rows(count_by_day(log_df, [])) == [(1, "2024-03-10")]
    with pytest.raises(ValueError, match="not a log field: colour, pt"):
        count_by_day(log_df, ["ad_id", "colour", "pt"])
