"""Late-arriving messages correct the results stored by the streaming monitors."""

from datetime import timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from adtally.functions.times import DAY
from adtally.streaming.app_sessions import read_current_sessions, start_app_sessions
from adtally.streaming.click_bursts import CLICK_BURSTS, start_click_bursts
from adtally.streaming.click_matching import CLICK_MATCHES, start_click_matching
from adtally.streaming.downloads import read_current_downloads, start_downloads
from adtally.streaming.live_users import LIVE_USERS, start_live_users
from adtally.streaming.spend import AD_SPEND, start_ad_spend
from tests.support import NOON, clock, make_log_df, collect_rows


def event(seconds, code="100", **fields):
    return {
        "imei": "u",
        "app_id": "app",
        "ad_id": "a",
        "event": code,
        "server_time": clock(seconds),
    } | fields


def at(seconds):
    return NOON + timedelta(seconds=seconds)


def read_stored_values(workspace, layout):
    return collect_rows(workspace.store.table(layout).read().select(*layout.values))


def test_late_event_merges_two_sessions(work, feed):
    feed(start_app_sessions, [event(0), event(3600, "101"), event(5401)])
    assert read_current_sessions(work.store).count() == 3
    feed(start_app_sessions, [event(1800), event(-1800)])
    sessions = collect_rows(read_current_sessions(work.store).drop("imei", "app_id"))
    assert sessions == [(at(-1800), at(3600), 4, 1), (at(5401), at(5401), 1, 0)]


def test_multi_day_session_is_extended_across_batches(work, feed):
    feed(start_app_sessions, [event(seconds) for seconds in range(0, DAY + 1, 1800)])
    feed(
        start_app_sessions,
        [event(seconds) for seconds in range(DAY + 1800, 4 * DAY, 1800)],
    )
    feed(start_app_sessions, [event(4 * DAY)])
    assert collect_rows(read_current_sessions(work.store)) == [
        ("u", "app", at(0), at(4 * DAY), 4 * 48 + 1, 0)
    ]


def test_click_is_rematched_when_closer_impression_arrives(work, feed):
    batches = [
        ([event(0, "101"), event(-1801), event(1)], None),
        ([event(-1800)], at(-1800)),
        ([event(-5)], at(-5)),
    ]
    for messages, impression_time in batches:
        feed(start_click_matching, messages)
        assert read_stored_values(work, CLICK_MATCHES) == [(at(0), impression_time)]


def test_download_stalls_after_timeout_and_late_messages_correct_status(work, feed):
    batches = [
        (event(0, "801"), 1800, (at(0), None, "running")),
        (None, 1801, (at(0), None, "stalled")),
        (event(60, "802"), 1802, (at(0), at(60), "done")),
        (event(-1800, "801"), 1803, (at(-1800), at(60), "slow")),
    ]
    for message, arrival_seconds, expected in batches:
        feed(start_downloads, [message], at(arrival_seconds))
        assert collect_rows(read_current_downloads(work.store)) == [
            ("u", "a", *expected)
        ]


def test_late_message_moves_new_user_to_earlier_day(spark, work, feed):
    history_df = make_log_df(spark, [event(-30 * DAY, imei="known")])
    feed(start_live_users, [event(0), event(0, imei="known")], history=history_df)
    assert read_stored_values(work, LIVE_USERS) == [(1, 2)]
    feed(start_live_users, [event(-DAY), event(0)], history=history_df)
    assert collect_rows(work.store.table(LIVE_USERS).read()) == [
        ("app", "2024-03-09", 1, 1),
        ("app", "2024-03-10", 0, 2),
    ]


def test_click_burst_alert_fires_on_fourth_distinct_ad_then_updates(work, feed):
    for ad_ids, expected_alerts in [("abcc", []), ("d", [(4, 5)]), ("a", [(4, 6)])]:
        feed(start_click_bursts, [event(59, "101", ad_id=ad_id) for ad_id in ad_ids])
        assert read_stored_values(work, CLICK_BURSTS) == expected_alerts


def test_spend_deduplicates_events_across_batches(work, feed):
    for seconds in (0, 600):
        feed(
            start_ad_spend,
            [
                event(seconds, uuid="e1", value="1.25"),
                event(seconds, uuid="0-0", value="0.0001"),
            ],
        )
    assert read_stored_values(work, AD_SPEND) == [(3, Decimal("1.2502"))]


def test_events_without_id_share_one_state_row_and_refunds_reduce_spend(work, feed):
    feed(start_ad_spend, [event(second, value="2") for second in range(50)])
    query = feed(
        start_ad_spend, [event(0, value="-0.0001"), event(0, uuid="e1", value="-1")]
    )
    assert read_stored_values(work, AD_SPEND) == [(52, Decimal("98.9999"))]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2


@pytest.mark.parametrize(
    "start", [start_app_sessions, start_click_matching, start_downloads]
)
def test_trigger_skips_unrelated_row_groups(feed, tmp_path, start):
    def make_funnel_events(seconds, imei):
        return [
            event(seconds + step, code, imei=imei)
            for step, code in enumerate(["100", "101", "801", "802"])
        ]

    feed(start, make_funnel_events(-8 * 3600, "early"))
    files = list(tmp_path.glob("work/**/revision-*/*.parquet"))
    for file in files:
        # Deliberately corrupt the data pages so that only the footer and its statistics remain readable.
        data = file.read_bytes()
        footer_size = pq.read_metadata(file).serialized_size + 8
        file.write_bytes(
            data[:4] + bytes(len(data) - footer_size - 4) + data[-footer_size:]
        )
        file.with_name(f".{file.name}.crc").unlink()
    assert (
        files
        and feed(start, make_funnel_events(0, "late")).lastProgress.numInputRows == 4
    )
