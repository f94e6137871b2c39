import pyarrow as pa

from adtally.functions.times import DAY
from adtally.schema import DIMENSIONS
from tests.by_hand.rows import (
    TODAY,
    at,
    event,
    bigint_types,
    make_impression,
    string_types,
)
from tests.support import make_topic_table

STORED_KEY = ("null", "null", "null", "a", "null", "null")


def make_counter_row(target="cp", **fields):
    return (
        dict(zip(DIMENSIONS, STORED_KEY))
        | {"target": f"data_{target}_mid_count", "pt": "2024-03-03"}
        | fields
    )


def test_reconciliation_distinguishes_null_from_zero(check):
    log = [
        make_impression("03-03"),
        make_impression("03-03", app_id="null"),
        make_impression("03-04"),
        make_impression("03-03", None, event="101"),
    ]
    log += [
        make_impression("03-03", event="103"),
        make_impression("03-03", event="801"),
    ]
    stored_rows = [
        make_counter_row(event100=1, event102=0, event103=1, event801=2),
        make_counter_row("gs", event100=7),
    ]
    mismatches = [("100", 1, 2, "low"), ("101", None, 0, "missing")]
    mismatches += [("102", 0, None, "unbacked"), ("801", 2, 1, "high")]
    expected = [(*STORED_KEY, "2024-03-03", *mismatch) for mismatch in mismatches]
    check(
        "counts_reconcile",
        f"{string_types(8)} bigint bigint string",
        expected,
        log,
        prior_mid_counts=stored_rows,
    )


def test_late_message_is_written_only_until_end_of_next_day(check):
    on_time = make_topic_table([event()], 0, at(1.5 * DAY - 1))
    late = make_topic_table([event(), event(0, "101")], 1, at(1.5 * DAY))
    expected = [(*STORED_KEY, "100", TODAY, 2, 1), (*STORED_KEY, "101", TODAY, 1, None)]
    check(
        "counts_moving_day_stream",
        f"{string_types(8)} bigint bigint",
        expected,
        topic=pa.concat_tables([on_time, late]),
    )


def test_deduplicates_per_day_on_valid_uuids_only(check):
    topic = [event(uuid=uuid) for uuid in ("e", "e", "00-0", "00-0", None)] + [
        event(DAY, uuid="e")
    ]
    expected = [("a", "100", TODAY, 5, 4), ("a", "100", "2024-03-11", 1, 1)]
    check(
        "deduplicated_counts_stream",
        f"{string_types(3)} bigint bigint",
        expected,
        topic=topic,
    )


def test_audit_assigns_first_matching_outcome_to_each_message(check):
    topic = [
        b"[]",
        {},
        event(0, None),
        event(-2 * DAY, ad_type="apk"),
        event(-DAY, data_source="gs"),
        event(imei=None),
    ]
    expected = [
        (job, reason, 1)
        for job in ("cp", "apk_link", "gs")
        for reason in ("malformed", "no_time", "other_event")
    ]
    expected += [
        ("cp", "stale", 1),
        ("cp", "counted", 1),
        ("cp", "no_user", 1),
        ("apk_link", "stale", 1),
    ]
    expected += [
        ("apk_link", "other_job", 2),
        ("gs", "other_job", 2),
        ("gs", "counted", 1),
    ]
    check("counts_gate_audit", "string string bigint", expected, topic=topic)


def test_cp_row_is_compared_with_both_target_tables(check):
    multi_target_fields = {"ad_type": "apk", "data_source": "gs"}
    stored_rows = [
        make_counter_row(**multi_target_fields),
        make_counter_row("apk", **multi_target_fields),
        make_counter_row("gs", **multi_target_fields, event100=0),
    ]
    stored_rows += [
        make_counter_row(ad_type="link"),
        make_counter_row("link", ad_type="link "),
    ]
    counts_by_target = {"apk": (1, 0, 0, 0), "gs": (0, 1, 0, 0), "link": (0, 0, 1, 1)}
    expected = [
        (f"data_{target}_mid_count", "2024-03-03", *counts)
        for target, counts in counts_by_target.items()
    ]
    check(
        "counts_cross_table_check",
        f"string string {bigint_types(4)}",
        expected,
        prior_mid_counts=stored_rows,
    )


def test_rollup_rate_is_null_when_denominator_is_zero(check):
    stored_rows = [
        make_counter_row(event100=4, event803=3),
        make_counter_row(ad_type="apk", event101=2),
    ]
    stored_rows += [make_counter_row("gs", event100=9)]
    day, totals = "2024-03-03", (4, 2, 0, 3, 0.5, 1.5)
    expected = [
        (3, day, "null", "null", 4, 0, 0, 3, 0.0, None),
        (3, day, "null", "apk", 0, 2, 0, 0, None, 0.0),
    ]
    expected += [
        (2, day, "null", None, *totals),
        (1, day, None, None, *totals),
        (0, None, None, None, *totals),
    ]
    check(
        "counts_rollup_report",
        f"int {string_types(3)} {bigint_types(4)} double double",
        expected,
        prior_mid_counts=stored_rows,
    )


def test_most_frequent_spelling_is_canonical(check):
    log = [event(ad_type="apk")] * 2 + [
        event(ad_type="APK ", sdk_version="3"),
        event(ad_type="link"),
    ]
    check(
        "counts_spelling_audit",
        f"{string_types(4)} bigint",
        [("ad_type", "APK ", "apk", "3", 1)],
        log,
    )
