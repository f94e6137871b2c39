from decimal import Decimal

import pyarrow as pa

from adtally.functions.times import DAY, day_range
from tests.by_hand.rows import (
    TODAY,
    at,
    event,
    bigint_types,
    make_impression,
    string_types,
)
from tests.support import make_topic_table


def test_funnel_allows_equal_timestamps_and_stops_at_missing_stage(check):
    log = [event(0, code) for code in ("801", "101", "100")] + [
        event(-1, "802"),
        event(1, "803"),
    ]
    log += [
        event(day * DAY, code, imei="v")
        for day, code in enumerate(["100", "101", "801", "802", "803", "804"])
    ]
    log = [row | {"ad_type": "apk"} for row in [*log, event(0, "101", ad_id="b")]] + [
        event(imei="w", ad_type="APK")
    ]
    check("install_funnel", f"string {bigint_types(6)}", [("a", 2, 2, 2, 1, 1, 1)], log)


def test_frequency_cap_excludes_impression_exactly_one_day_old(check, any_hot_keys):
    log = [event(0), *[event(DAY)] * 5, *[event(DAY + 1)] * 2, *[event(imei="v")] * 5]
    check(
        "frequency_cap_breaches",
        f"string string {bigint_types(3)} timestamp",
        [("u", "a", 8, 2, 7, at(DAY + 1))],
        log,
    )


def test_frequency_cap_handles_duplicates_empty_ids_microseconds_and_invalid_rows(
    check, any_hot_keys
):
    log = [
        event(imei=None),
        event(ad_id=None),
        event(code=None),
        event(code="101"),
        event(server_time="soon"),
        {},
    ]
    log = [*log, event(imei="", ad_id="")] * 6
    log += [event(0.5), event(0.500001), *[event(DAY + 0.5)] * 5, event(3 * DAY)]
    expected = [("", "", 6, 6, 6, at(0)), ("u", "a", 8, 5, 6, at(DAY + 0.5))]
    check(
        "frequency_cap_breaches",
        f"string string {bigint_types(3)} timestamp",
        expected,
        log,
    )


def test_duplicate_event_is_billed_once_on_earliest_day(check):
    log = [
        make_impression(day, uuid="e1", value="1.25") for day in ("02-29", "03-01")
    ] + [make_impression("03-01", event="102", value="9")]
    log += [make_impression("03-01", uuid="0-0", value="-0.5")] * 2 + [
        make_impression("03-01", None, event="101", value="1.23456")
    ]
    expected_monthly = [
        ("2024-02", None, "0", 1, 0, Decimal("1.25")),
        ("2024-03", None, "0", 2, 1, Decimal(-1)),
    ]
    check(
        "provider_settlement",
        f"{string_types(3)} bigint bigint decimal(38,4)",
        expected_monthly,
        log,
    )
    expected_daily = [
        ("0", None, "2024-02-29", 1, 0, 0, Decimal("1.25"), 1250.0),
        ("0", None, "2024-03-01", 2, 1, 0, -1, -500.0),
    ]
    check(
        "zone_yield_report",
        f"{string_types(3)} {bigint_types(3)} decimal(38,4) double",
        expected_daily,
        log,
    )


def test_top_ads_break_ties_by_fewer_impressions_and_then_by_id(check):
    log = [event(0, "101", ad_id=ad) for ad in "abcdeff"] + [
        event(ad_id="a"),
        event(ad_id="g"),
    ]
    expected = [("0", TODAY, 1, "f", 0, 2, 2 / 7)]
    expected += [
        ("0", TODAY, rank, ad, 0, 1, 1 / 7) for rank, ad in enumerate("bcde", 2)
    ]
    check(
        "top_ads_per_app",
        "string string int string bigint bigint double",
        expected,
        log,
    )


def test_reach_counts_returning_user_once(check):
    log = [
        make_impression("03-01"),
        make_impression("03-01"),
        make_impression("03-05"),
        make_impression("03-05", "v"),
        make_impression("03-05", "w"),
        make_impression("03-06", None),
    ]
    expected = [("a", "2024-03-01", 2, 1, 1, 2.0), ("a", "2024-03-05", 3, 3, 3, 5 / 3)]
    check(
        "ad_reach_frequency", f"string string {bigint_types(3)} double", expected, log
    )


def test_last_click_attribution_window_is_seven_days_inclusive(check):
    log = [
        event(0, "101", app_id=app, location_id=location)
        for app, location in [(None, "1"), ("x", None), ("x", "2")]
    ]
    log += [event(7 * DAY, "803"), event(7 * DAY, "803"), event(7 * DAY + 1, "803")]
    expected = [
        ("u", "a", at(7 * DAY), at(0), "x", "2"),
        ("u", "a", at(7 * DAY + 1), None, None, None),
    ]
    check(
        "install_last_click_attribution",
        "string string timestamp timestamp string string",
        expected,
        log,
    )


def test_click_to_install_time_truncates_timestamps_to_seconds(check):
    times_by_user = {
        "1": (0.9, 10),
        "2": (0, 9.9),
        "3": (5.5, 5.1),
        "4": (0, 500),
        "5": (9, 1),
    }
    log = [
        event(t, code, imei=user)
        for user, times in times_by_user.items()
        for t, code in zip(times, ["101", "803"])
    ]
    check(
        "click_to_install_times",
        f"string {bigint_types(5)}",
        [("0", 4, 2, 0, 9, 500)],
        log,
    )


def test_traffic_at_exactly_three_times_median_is_not_anomalous(check):
    counts = dict.fromkeys(day_range("2024-01-29", "2024-03-03"), 12)
    counts |= {"2024-02-10": 36, "2024-02-11": 37, "2024-02-20": 4, "2024-02-21": 3}
    log = [
        event(provider="p", pt=day)
        for day, count in counts.items()
        for _ in range(count)
    ]
    anomalies = {"2024-02-11": "spike", "2024-02-21": "drop"}
    days = day_range("2024-02-05", "2024-03-03")
    expected = [
        ("p", day, counts[day], 12, anomalies.get(day, "normal")) for day in days
    ]
    expected += [("q", day, 0, 0, "too_small") for day in days]
    check(
        "provider_traffic_anomalies",
        "string string bigint bigint string",
        expected,
        [*log, event(provider="q")],
    )


def test_cohort_counts_each_user_once_with_immediate_delayed_or_no_revenue(check):
    log = [
        make_impression("03-02", "late"),
        make_impression("03-03", "late", value="4"),
        make_impression("03-02", "never"),
        make_impression("03-03", "never"),
    ]
    log += [make_impression("03-03", "prompt", value="3")]
    expected = [
        ("0", "2024-03-02", 0, 2, Decimal(0), 0.0),
        ("0", "2024-03-02", 1, 2, Decimal(4), 2.0),
    ]
    expected += [("0", "2024-03-03", 0, 1, Decimal(3), 3.0)]
    check(
        "cohort_lifetime_value",
        "string string int bigint decimal(38,4) double",
        expected,
        log,
    )


def test_lifetime_value_and_fatigue_exclude_imei_shared_by_many_devices(check):
    log = [
        make_impression("03-02", value="1", model="m"),
        make_impression("03-03", value="2", model="M"),
        make_impression("03-03", event="101"),
    ]
    log += [
        make_impression("03-02", "unknown", value="50", model=model) for model in "abc"
    ] + [make_impression("03-02", "000", value="70")]
    expected_ltv = [
        ("0", "2024-03-02", 0, 1, Decimal(1), 1.0),
        ("0", "2024-03-02", 1, 1, Decimal(3), 3.0),
    ]
    check(
        "cohort_lifetime_value",
        "string string int bigint decimal(38,4) double",
        expected_ltv,
        log,
    )
    check(
        "ad_fatigue_curve",
        "string int bigint bigint double",
        [("a", 1, 1, 0, 0.0), ("a", 2, 1, 1, 1.0)],
        log,
    )


def test_mix_and_rate_effects_sum_to_click_rate_change(check):
    traffic = [
        ("02-25", "a", 4, 1),
        ("02-19", "b", 4, 1),
        ("02-26", "a", 4, 2),
        ("02-18", "c", 1, 1),
    ]
    log = [
        make_impression(day, ad_id=ad, event=code)
        for day, ad, impressions, clicks in traffic
        for code in ["100"] * impressions + ["101"] * clicks
    ]
    expected = [
        ("ad_id", "a", 4, 1, 4, 2, 0.1875, 0.1875),
        ("ad_id", "b", 4, 1, 0, 0, -0.125, 0.0),
    ]
    other_dimensions = ("location_id", "app_id", "provider", "ad_type", "data_source")
    expected += [(name, None, 8, 2, 4, 2, 0.0, 0.25) for name in other_dimensions]
    check(
        "click_rate_change_drivers",
        f"string string {bigint_types(4)} double double",
        expected,
        log,
    )


def test_budget_alert_fires_only_above_budget_and_persists_after_refund(check):
    charges = [("e1", "5"), ("e1", "5"), (None, "0.0001"), ("e2", "-4")]
    messages = [
        [event(ad_id=ad, uuid=uuid, value=price) for ad in "abc"]
        for uuid, price in charges
    ]
    topic = pa.concat_tables(
        make_topic_table(messages[day], 10 * day, at(day * DAY)) for day in (3, 1, 0, 2)
    )
    budgets = [
        {"ad_id": "a", "pt": TODAY, "budget": Decimal(5)},
        {"ad_id": "b", "pt": TODAY},
    ]
    expected = [
        ("a", TODAY, Decimal(5), at(2 * DAY), Decimal("5.0001"), Decimal("1.0001"))
    ]
    expected_types = "string string decimal(18,4) timestamp decimal(38,4) decimal(38,4)"
    check(
        "ad_budget_alerts_stream",
        expected_types,
        expected,
        topic=topic,
        ad_budgets=budgets,
    )


def test_message_falls_in_four_end_exclusive_sliding_windows(check):
    expected = [
        (None, at(-2700), 1, 0, 0.0),
        *((None, at(start), 1, 2, 2.0) for start in (-1800, -900, 0)),
    ]
    expected += [(None, at(900), 0, 2, None)]
    topic = [event(899), event(900, "101"), event(900, "101"), event(imei=None)]
    check(
        "sliding_click_rate_stream",
        "string timestamp bigint bigint double",
        expected,
        topic=topic,
    )
