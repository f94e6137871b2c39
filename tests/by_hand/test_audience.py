from tests.by_hand.rows import (
    TODAY,
    at,
    event,
    bigint_types,
    make_impression,
    string_types,
)


def test_session_ends_only_when_gap_exceeds_30_minutes(check):
    log = [
        event(0),
        event(0),
        event(1800, "101", app_id="0"),
        event(3600.5, app_id=""),
        event(9, imei=None),
    ]
    expected = [
        ("u", 1, at(0), at(1800), 3, 2, 1, 1),
        ("u", 2, at(3600.5), at(3600.5), 1, 1, 0, 1),
    ]
    check(
        "user_sessions",
        f"string bigint timestamp timestamp {bigint_types(4)}",
        expected,
        log,
    )


def test_rolling_active_users_use_7_and_30_day_windows(check):
    log = [
        make_impression("02-01", "a"),
        make_impression("02-07", "b", app_id="x"),
        make_impression("02-08", "b", app_id="x"),
        make_impression("03-02", "c", app_id="x"),
    ]
    expected = [
        ("all", None, "2024-02-01", 1, 1, 1, 1.0),
        ("all", None, "2024-02-07", 1, 2, 2, 0.5),
        ("all", None, "2024-02-08", 1, 1, 2, 0.5),
        ("all", None, "2024-03-02", 1, 1, 2, 0.5),
        ("app", "0", "2024-02-01", 1, 1, 1, 1.0),
        ("app", "0", "2024-02-07", 0, 1, 1, 0.0),
        ("app", "0", "2024-02-08", 0, 0, 1, 0.0),
        ("app", "x", "2024-02-07", 1, 1, 1, 1.0),
        ("app", "x", "2024-02-08", 1, 1, 1, 1.0),
        ("app", "x", "2024-03-02", 1, 1, 2, 0.5),
    ]
    check(
        "rolling_active_users",
        f"{string_types(3)} {bigint_types(3)} double",
        expected,
        [*log, make_impression("02-30"), make_impression("02-02", None)],
    )


def test_retention_counts_exact_day_activity_up_to_report_date(check):
    log = [
        make_impression("02-29", "a"),
        make_impression("02-29", "b"),
        make_impression("03-01", "a"),
        make_impression("03-01", "a"),
        make_impression("03-02", "b"),
        make_impression("03-04", "c"),
    ]
    expected = [("0", "2024-02-29", 1, 2, 1, 0.5), ("0", "2024-02-29", 3, 2, 0, 0.0)]
    check("retention_cohorts", "string string int bigint bigint double", expected, log)


def test_growth_accounting_tracks_churned_and_returning_users_in_weeks_starting_monday(
    check,
):
    log = [
        make_impression("02-11", "a"),
        make_impression("02-12", "a"),
        make_impression("02-18", "b"),
        make_impression("03-03", "a"),
        make_impression("03-04", "b"),
    ]
    expected = [
        ("0", "2024-02-05", 1, 1, 0, 0, 0),
        ("0", "2024-02-12", 2, 1, 1, 0, 0),
        ("0", "2024-02-19", 0, 0, 0, 0, 2),
        ("0", "2024-02-26", 1, 0, 0, 1, 0),
    ]
    check("weekly_growth_accounting", f"string string {bigint_types(5)}", expected, log)


def test_cube_counts_distinct_users_and_separates_nulls_from_subtotals(check):
    log = [
        make_impression("03-01", channel="c", brand="b"),
        make_impression("03-01", brand="b"),
    ]
    groups = [(level, channel, "b") for level in (0, 1) for channel in ("c", None)]
    groups += [(level, channel, None) for level in (2, 3) for channel in ("c", None)]
    groups += [(4, None, "b"), (5, None, "b"), (6, None, None), (7, None, None)]
    expected = [("2024-03-01", *group, None, 1, 1) for group in groups]
    check(
        "active_users_cube",
        f"string int {string_types(3)} bigint bigint",
        expected,
        log,
    )


def test_cube_counts_single_and_multi_channel_users_with_duplicates_and_nulls(check):
    log = [
        make_impression("03-01", "old"),
        make_impression("03-02", "old"),
        make_impression("03-02", "old", channel=""),
    ]
    log += [
        make_impression("03-02", "new"),
        make_impression("03-02", "new", channel=""),
        make_impression("03-02", "", channel=""),
        make_impression("03-02", channel=""),
    ]
    log += [make_impression("03-02", None), make_impression("03-01", pt=None), {}]
    expected = [("2024-03-01", level, None, None, None, 1, 1) for level in range(8)]
    expected += [("2024-03-02", level, None, None, None, 1, 2) for level in range(4)]
    expected += [("2024-03-02", level, "", None, None, 3, 4) for level in range(4)]
    expected += [("2024-03-02", level, None, None, None, 3, 4) for level in range(4, 8)]
    check(
        "active_users_cube",
        f"string int {string_types(3)} bigint bigint",
        expected,
        log * 2,
    )


def test_bundles_require_three_users_and_overlaps_require_two(check):
    baskets = {"1": "xyz", "2": "xyzz", "3": "xy", "4": "w", None: "xyz", "5": [None]}
    log = [
        event(imei=user, app_id=app) for user, apps in baskets.items() for app in apps
    ]
    check(
        "frequent_app_bundles",
        "array<string> int bigint double",
        [(["x", "y"], 2, 3, 0.75)],
        log,
    )
    overlaps = [
        ("x", "y", 3, 3, 3, 1.0),
        ("x", "z", 3, 2, 2, 2 / 3),
        ("y", "z", 3, 2, 2, 2 / 3),
    ]
    check(
        "app_audience_overlap", f"string string {bigint_types(3)} double", overlaps, log
    )


def test_profile_uses_latest_non_empty_value_per_field(check):
    log = [
        event(0, brand="old", model="m"),
        event(5, "101", brand="B", model=""),
        event(5, "803", brand="a"),
    ]
    expected = [("u", at(0), at(43_200), "a", "m", None, None, None, 2, 1, 2, 1, 1)]
    check(
        "user_profile_latest",
        f"string timestamp timestamp {string_types(5)} {bigint_types(5)}",
        expected,
        [*log, event(43_200)],
    )


def test_reverting_to_earlier_version_starts_new_period(check, any_hot_keys):
    versions = [(0, "9"), (1, "9"), (1, "10"), (2, "10"), (3, None), (4, "9")]
    log = [event(second, sdk_version=version) for second, version in versions]
    expected = [
        ("u", "0", 1, "9", at(0), at(2)),
        ("u", "0", 2, "10", at(2), at(4)),
        ("u", "0", 3, "9", at(4), None),
    ]
    check(
        "sdk_version_history",
        "string string bigint string timestamp timestamp",
        expected,
        log,
    )


def test_version_history_drops_duplicate_and_invalid_rows_but_keeps_empty_strings(
    check, any_hot_keys
):
    log = [
        event(second, sdk_version=version)
        for second, version in [(0, "1"), (59.5, ""), (60, ""), (61, "1")]
    ]
    log += [
        event(imei="", app_id="", sdk_version="1"),
        event(imei=None, sdk_version="2"),
    ]
    log += [
        event(61, app_id="0", sdk_version="2"),
        event(server_time="soon", sdk_version="3"),
        {},
    ]
    expected = [
        ("u", "0", 1, "1", at(0), at(59.5)),
        ("u", "0", 2, "", at(59.5), at(61)),
    ]
    expected += [("u", "0", 3, "2", at(61), None), ("", "", 1, "1", at(0), None)]
    check(
        "sdk_version_history",
        "string string bigint string timestamp timestamp",
        expected,
        log * 2,
    )


def test_user_is_attributed_to_first_channel_and_tracked_for_7_days(check):
    log = [
        make_impression("03-01", channel=channel) for channel in (None, "b", "a")
    ] + [make_impression("03-08", event="803", channel="z")]
    log += [make_impression("03-01", "v"), make_impression("03-09", "v", event="803")]
    expected = [("a", "2024-03-01", 1, 1, 1), (None, "2024-03-01", 1, 0, 0)]
    check(
        "channel_acquisition_quality", f"string string {bigint_types(3)}", expected, log
    )


def test_new_user_app_pairs_use_null_safe_equality(check):
    pairs = [("u", "0"), ("u", ""), (None, None), (None, "x"), ("v", "x")]
    log = [
        make_impression("03-02"),
        make_impression("03-02", None),
        make_impression("03-04", "v"),
        *(make_impression("03-03", user, app_id=app) for user, app in pairs),
    ]
    check(
        "new_user_list",
        "string string boolean",
        [("u", "", False), (None, "x", False), ("v", "x", True)],
        log,
    )


def test_late_message_restates_first_seen_date(check):
    expected = [("0", "2024-03-01", 0, 1, 0, 1), ("0", "2024-03-03", 2, 1, 2, 2)]
    topic = [
        make_impression("03-01"),
        make_impression("03-03", "v"),
        make_impression("03-04", "w"),
        b"{",
    ]
    check(
        "user_report_restatement",
        f"string string {bigint_types(4)}",
        expected,
        [make_impression("03-03"), make_impression("03-03", "v")],
        topic,
    )


def test_reconciles_stored_user_counts_with_recomputed_counts(check):
    stored_row = {"pt": "2024-03-03", "new_user_count": None, "active_user_count": 2}
    expected = [
        ("all", None, "2024-03-03", "active_user_count", 2, 1, "high"),
        ("all", None, "2024-03-03", "new_user_count", None, 1, "missing"),
    ]
    correct_row = stored_row | {
        "app_id": "0",
        "new_user_count": 1,
        "active_user_count": 1,
    }
    tables = {
        "prior_day_user_counts": [stored_row],
        "prior_app_user_counts": [correct_row],
    }
    check(
        "user_report_reconcile",
        f"{string_types(4)} bigint bigint string",
        expected,
        [make_impression("03-03")],
        **tables,
    )


def test_changed_imei_counts_as_new_user_but_not_new_device(check):
    log = [
        make_impression("03-01", mid="m1", mac="x"),
        make_impression("03-02", "v", mid="m2", mac="x"),
    ]
    check(
        "device_user_report",
        f"string {bigint_types(4)}",
        [("2024-03-01", 1, 1, 1, 1), ("2024-03-02", 1, 1, 0, 1)],
        log,
    )


def test_local_day_starts_at_1600_utc(check):
    log = [
        event(4 * 3600 - 0.5),
        event(0),
        event(4 * 3600, imei=None),
        event(server_time="soon"),
    ]
    check(
        "local_day_report",
        "string string bigint bigint",
        [("0", TODAY, 2, 1), ("0", "2024-03-11", 0, 0)],
        log,
    )
