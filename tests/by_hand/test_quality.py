import pyarrow as pa

from adtally.schema import LOG_FIELDS
from tests.by_hand.rows import TODAY, at, event, bigint_types, make_impression
from tests.support import NOON, make_topic_table

NOON_MILLIS = 1_710_072_000_000


def test_profile_counts_code_points_and_breaks_ties_by_smallest_value(check):
    log = [
        {"brand": brand} for brand in ("b", "b", "B", "B", "", None, "\U0001f600" * 3)
    ]
    expected = [
        (None, name.lower(), 7, 7, 0, 0, None, None, None)
        for name in LOG_FIELDS
        if name != "brand"
    ]
    expected += [(None, "brand", 7, 1, 1, 4, 3, "B", 2)]
    check(
        "archive_field_profile",
        f"string string {bigint_types(4)} int string bigint",
        expected,
        log,
    )


def test_clock_skew_tolerates_5_minutes_and_uses_lower_median(check):
    log = [
        event(time=str(NOON_MILLIS + skew))
        for skew in (-300_001, -300_000, 300_000, 300_001)
    ]
    log += [event(time="9" * 16), event(time="5", server_time="", brand="b")]
    expected = [(None, None, 5, 4, 1, 1, -300_000), (None, "b", 1, 0, 0, 0, None)]
    check("client_clock_skew", f"string string {bigint_types(5)}", expected, log)


def test_empty_ids_do_not_flag_imei_as_shared(check):
    log = [
        make_impression("03-01", android_id="1"),
        make_impression("03-02", android_id="2"),
    ]
    log += [
        make_impression("03-01", "v", model="m"),
        make_impression("03-01", "v", model=""),
    ]
    log += [
        make_impression("03-01", user, model=model)
        for user in ("", None)
        for model in "ab"
    ]
    check(
        "shared_imei_audit",
        f"string {bigint_types(4)} double",
        [("u", 2, 0, 1, 2, 0.25), ("", 0, 2, 0, 2, 0.25)],
        log,
    )


def test_detects_offset_gaps_regardless_of_arrival_order(check):
    batches = [
        make_topic_table([None], 70_000),
        make_topic_table([{}, b"x"], 5, at(9)),
        make_topic_table([{}], 8, at(3)),
    ]
    topic = pa.concat_tables(batches)
    expected = [(0, 7, 7, 1, at(9), at(3)), (0, 9, 69_999, 69_991, at(3), NOON)]
    check(
        "topic_offset_gaps",
        f"{bigint_types(4)} timestamp timestamp",
        expected,
        topic=topic,
    )


def test_profiles_top_level_json_fields_case_sensitively(check):
    first_batch = make_topic_table(
        [{"imei": "1", "IMEI": 1, "net": {"imei": True}}, b'[{"a": 1}]']
    )
    topic = pa.concat_tables(
        [first_batch, make_topic_table([{"imei": "", "reportTag": None}], 2, at(5))]
    )
    expected = [
        ("imei", "string", True, 2, NOON, at(5)),
        ("IMEI", "number", False, 1, NOON, NOON),
    ]
    expected += [
        ("net", "object", False, 1, NOON, NOON),
        ("reportTag", "null", True, 1, at(5), at(5)),
    ]
    check(
        "json_field_census",
        "string string boolean bigint timestamp timestamp",
        expected,
        topic=topic,
    )


def test_quarantine_reports_first_matching_reason(check):
    topic = [None, b"", b"[]", b"{}", b'{"server_time":17}', make_impression("12-31")]
    reasons = [
        ("no_value", None),
        ("no_value", 0),
        ("malformed", 2),
        ("missing_time", 2),
        ("bad_time", 18),
    ]
    expected = [(0, offset, NOON, *reason) for offset, reason in enumerate(reasons)]
    check(
        "log_quarantine_stream",
        "bigint bigint timestamp string bigint",
        expected,
        topic=topic,
    )


def test_detects_duplicate_events_across_midnight_and_against_archive(check):
    before_midnight = make_topic_table(
        [event(uuid="e1"), event(uuid="archived")], 0, at(12 * 3600 - 60)
    )
    after_midnight = make_topic_table(
        [event(uuid="e1"), event(uuid="0"), event(uuid="0"), {}, b"{"],
        2,
        at(12 * 3600 + 60),
    )
    expected = [
        (None, TODAY, 2, 0, 0, 0, 0, 0, 1),
        (None, "2024-03-11", 4, 1, 1, 3, 1, 0, 1),
    ]
    topic = pa.concat_tables([after_midnight, before_midnight])
    check(
        "sdk_release_health",
        f"string string {bigint_types(7)}",
        expected,
        [make_impression("03-01", uuid="archived")],
        topic,
    )
