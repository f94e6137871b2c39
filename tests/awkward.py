"""A small data folder full of edge cases. All ids, texts and corrupted messages are made up for the tests.

A third of the journeys belong to one user, app and ad. Events fall exactly on and just beside the limits that
the jobs use, and keys differ only in case, padding, null against ``null``, or Unicode plane.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from functools import cache
from itertools import cycle
from pathlib import Path
from random import Random

import pyarrow as pa

from adtally.functions.times import DAY, day_range
from adtally.operators.counts import ALL_TARGETS, COUNTER_KEYS, COUNTERS
from adtally.schema import DIMENSIONS, LOG_FIELDS
from tests.support import LOG_SCHEMA, TOPIC_SCHEMA, append_table_file

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_STRINGS = [None, "", "null", "0", "a", "A", "a ", "q\"'`", "～", "\U0001f600"]
FIELD_CHOICES = {
    "imei": [*EDGE_CASE_STRINGS, "000000000000000", *(f"user{n}" for n in range(30))],
    "app_id": EDGE_CASE_STRINGS,
    "ad_id": EDGE_CASE_STRINGS,
    "provider": [None, "null", "p", "P", "～", "\U0001f600"],
    "location_id": [None, "", "1", "2", "10"],
    "ad_type": ["apk", "apk", "apk", "link", "link ", "APK", None],
    "data_source": ["gs", "gs", "GS", "cp", None],
    "mid": [None, "", *(f"m{n}" for n in range(300))],
    "android_id": [None, "", *(f"id{n}" for n in range(900))],
    "gaid": [None] * 900 + ["default"] * 200 + [f"id{n}" for n in range(300)],
    "zone_id": [None, "", "7", "z"],
    **dict.fromkeys(
        ("brand", "model", "channel", "os_version", "language", "oper", "packagename"),
        EDGE_CASE_STRINGS,
    ),
}
SINGLE_DEVICE_USERS = {
    "hot",
    *EDGE_CASE_STRINGS[4:],
    *(f"user{n}" for n in range(10, 30)),
}
HOT_KEY_FIELDS = {
    "imei": "hot",
    "app_id": "a",
    "ad_id": "a",
    "provider": "p",
    "ad_type": "apk",
}
EVENT_CODES = [
    "100",
    "100",
    "100",
    "101",
    "102",
    "801",
    "802",
    "803",
    "804",
    "103",
    "999",
    None,
]
EVENT_GAPS_SECONDS = [
    0,
    0,
    0,
    0.25,
    1,
    9,
    9.75,
    10,
    59,
    60,
    1799,
    1800,
    1800,
    1800.001,
    1801,
    -1,
    -1800,
    DAY - 1,
    DAY,
    7 * DAY,
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "now",
    "1709",
    "1709510400",
    "1709510400000000000",
    "2024-02-30 10:00:00",
]
EDGE_CASE_PARTITIONS = [
    None,
    "",
    "garbage",
    "2024-02-30",
    "2024-2-27",
    "2024-02-27 ",
    "2024-02/a=b%20:c",
    "1969-12-31",
]
PRICES = [
    None,
    "",
    "0.0008",
    "12",
    "-3.5",
    "999999999999.9999",
    "1234567890123",
    "1.23456",
    "1e3",
    "1\n",
    "٣",
]
MALFORMED_MESSAGES = [
    None,
    b"",
    b" ",
    b"null",
    b"7",
    b'"text"',
    b"{}",
    b"[]",
    b"not json",
    b"\xff\xfe\x00",
    b'{"imei": "a',
]


@cache
def awkward_tables() -> dict[str, pa.Table]:
    rng = Random(7)
    archive_events = _generate_events(rng, datetime(2024, 1, 29), days=36, journeys=330)
    topic_events = _generate_events(rng, datetime(2024, 3, 7), days=4, journeys=170)
    topic_events += _generate_events(
        rng, datetime(2024, 2, 1), days=35, journeys=30
    ) + rng.sample(archive_events, 60)
    log = [_make_archive_row(rng, event) for event in archive_events]
    rng.shuffle(log)
    apps = [app for app in EDGE_CASE_STRINGS if app is not None]
    days = day_range("2024-02-25", "2024-03-04")
    metric_cols = ("new_user_count", "active_user_count")
    counter_keys = {
        (
            target.name,
            *("null" if event[name] is None else event[name] for name in DIMENSIONS),
            event["pt"],
        )
        for event in archive_events + topic_events
        for target in ALL_TARGETS
        if event["pt"] and rng.random() < 0.2
    }
    return {
        "ad_log_archive": pa.Table.from_pylist(log, LOG_SCHEMA),
        "ad_log_topic": _make_topic_table(rng, topic_events),
        "prior_mid_counts": _make_metrics_table(
            rng, ("target", *COUNTER_KEYS), sorted(counter_keys), tuple(COUNTERS)
        ),
        "prior_app_user_counts": _make_metrics_table(
            rng, ("app_id", "pt"), [(a, d) for a in apps for d in days[1:]], metric_cols
        ),
        "prior_day_user_counts": _make_metrics_table(
            rng, ("pt",), [(day,) for day in days], metric_cols
        ),
        "erasure_requests": _make_requests_table(
            [
                None,
                "",
                "unknown",
                "000",
                "0",
                "a ",
                "user7",
                "user7",
                "user8 ",
                "nobody",
            ]
        ),
        "ad_budgets": _make_budgets_table(apps, day_range("2024-03-06", "2024-03-11")),
    }


def write_incremental_batches(data_dir: Path, num_batches: int) -> Iterator[int]:
    """Write the edge-case tables to ``data_dir``, yielding the batch index after each batch of topic messages."""
    tables = dict(awkward_tables())
    topic = tables.pop("ad_log_topic")
    for name, table in tables.items():
        append_table_file(data_dir, name, table)
    for i in range(num_batches):
        append_table_file(
            data_dir,
            "ad_log_topic",
            topic[i * len(topic) // num_batches : (i + 1) * len(topic) // num_batches],
        )
        yield i


def _generate_events(
    rng: Random, start: datetime, days: int, journeys: int
) -> list[dict]:
    events = []
    for journey in range(journeys):
        fields = {
            name: rng.choice(values) for name, values in FIELD_CHOICES.items()
        } | (HOT_KEY_FIELDS if journey % 3 == 0 else {})
        if fields["imei"] in SINGLE_DEVICE_USERS:
            fields["model"] = fields["model"] and "one model"
        event_time = start + timedelta(
            days=rng.randrange(days),
            minutes=rng.choice([0, 570, 600, 959, 960, 1410, 1439]),
        )
        if journey % 40 == 39:
            event_time = rng.choice(
                [datetime(1969, 12, 31, 23, 59), datetime(2031, 5, 17)]
            )
        for code in EVENT_CODES:
            if rng.random() < 0.75:
                event_time += timedelta(
                    seconds=rng.choice(
                        EVENT_GAPS_SECONDS if journey % 2 else EVENT_GAPS_SECONDS[:-3]
                    )
                )
                events.append(_make_event(rng, fields | {"event": code}, event_time))
    # Click rings (users who click the same ads together): a clique, a chain of pairs and an isolated pair.
    for ring_index, ring in enumerate(["abcd", "ef", "fg", "gh", "xy"]):
        for member in ring:
            for ad_index in range(3 + ring_index % 2):
                fields = dict.fromkeys(FIELD_CHOICES) | {
                    "imei": f"ring-{member}",
                    "ad_id": f"bait{ad_index}",
                    "event": "101",
                }
                events.append(
                    _make_event(
                        rng,
                        fields,
                        start + timedelta(hours=ring_index, seconds=ad_index),
                        readable=True,
                    )
                )
    for event in rng.sample(events, len(events) // 10):
        resent_event = _make_event(
            rng, event, event["at"] + timedelta(seconds=rng.choice([1, DAY, 30 * DAY]))
        )
        events.append(
            rng.choice(
                [event, resent_event | {"uuid": event["uuid"], "value": event["value"]}]
            )
        )
    return events


def _make_event(
    rng: Random, fields: dict, event_time: datetime, readable: bool = False
) -> dict:
    readable = readable or rng.random() > 0.04
    epoch_ms = int(event_time.replace(tzinfo=UTC).timestamp() * 1000) + rng.choice(
        [0, 7, 300_000, 300_001, -300_001, 10**12]
    )
    return fields | {
        "at": event_time,
        "pt": event_time.date().isoformat() if readable else None,
        "server_time": (
            _format_timestamp(rng, event_time)
            if readable
            else rng.choice(INVALID_TIMESTAMPS)
        ),
        "create_time": rng.choice(
            [_format_timestamp(rng, event_time - timedelta(seconds=1))] * 5
            + INVALID_TIMESTAMPS[:3]
        ),
        "time": rng.choice([str(epoch_ms)] * 6 + [None, "soon", "9" * 15, "9" * 20]),
        "intever": rng.choice(["30", "2147483648", "-5", "x", None]),
        "sdk_version": rng.choice(["3.0"] * 6 + ["3.1", "10.0", "", None]),
        "value": rng.choice(PRICES),
        "description": rng.choice(
            [None, "", 'say "event":"101"\n\\', "\U0001f600" * 3, "é"]
        ),
        "uuid": rng.choice(
            [f"{rng.getrandbits(64):x}"] * 12 + [None, "", "0000-00", "-", "0 "]
        ),
    }


def _format_timestamp(rng: Random, timestamp: datetime) -> str:
    variants = [
        f"{timestamp.isoformat()}Z",
        f" {timestamp} ",
        f"{timestamp + timedelta(hours=8)}+08:00",
        f"{(timestamp - timedelta(hours=3, minutes=30)).isoformat()}-03:30",
        str(timestamp).removesuffix(" 00:00:00"),
    ]
    return rng.choice([str(timestamp)] * 5 + variants)


def _make_archive_row(rng: Random, event: dict) -> dict:
    return (
        event | {"pt": rng.choice(EDGE_CASE_PARTITIONS)}
        if rng.random() < 0.03
        else event
    )


def _encode_message(rng: Random, event: dict) -> bytes | None:
    payload = {name: event.get(name.lower()) for name in (*LOG_FIELDS, "create_time")}
    payload = {
        name: value
        for name, value in payload.items()
        if value is not None or rng.random() < 0.3
    }
    for name in ("event", "location_id", "time", "intever"):
        if (payload.get(name) or "").lstrip("-").isdigit() and rng.random() < 0.3:
            payload[name] = int(payload[name])
    payload |= rng.choice(
        [{}] * 5
        + [{"IMEI": "x"}, {"net": {"event": "101"}}, {"vendor": True}, {"apn": [1]}]
    )
    text = json.dumps(
        payload,
        ensure_ascii=rng.random() < 0.5,
        separators=rng.choice([",:", (" ,\n", "\t: ")]),
    )
    if rng.random() < 0.1:
        token = rng.choice(["event", "gs", "101", "801"])
        text = text.replace(f'"{token}"', f'"\\u{ord(token[0]):04x}{token[1:]}"')
    if rng.random() < 0.05:
        return rng.choice(
            [
                *MALFORMED_MESSAGES,
                text[:-1].encode(),
                text[:200].encode(),
                f"[{text}]".encode(),
            ]
        )
    return text.encode()


def _make_topic_table(rng: Random, events: list[dict]) -> pa.Table:
    """Build a table of topic messages in arrival order, shuffled to simulate out-of-order events."""
    offsets, rows = [0, 65_500, 2**40], []
    for i, event in enumerate(rng.sample(events, len(events))):
        partition = rng.randrange(len(offsets))
        offsets[partition] += rng.choice([1] * 40 + [2, 3, 200_000])
        arrived_at = datetime(2024, 3, 7, tzinfo=UTC) + timedelta(hours=82.5) * i / (
            len(events) - 1
        )
        rows.append(
            dict(
                zip(
                    TOPIC_SCHEMA.names,
                    (
                        offsets[partition],
                        partition,
                        arrived_at,
                        _encode_message(rng, event),
                    ),
                )
            )
        )
    return pa.Table.from_pylist(rows, TOPIC_SCHEMA)


def _make_metrics_table(
    rng: Random, key_cols: tuple, keys: list[tuple], metric_cols: tuple
) -> pa.Table:
    column_types = dict.fromkeys(key_cols, pa.string()) | dict.fromkeys(
        metric_cols, pa.int64()
    )
    rows = [
        dict(zip(key_cols, key))
        | {name: rng.choice([None, 0, 1, 2]) for name in metric_cols[:2]}
        for key in keys
    ]
    return pa.Table.from_pylist(rows, pa.schema(column_types))


def _make_requests_table(users: list[str | None]) -> pa.Table:
    requested_at = pa.array(
        [datetime(2024, 2, 20, tzinfo=UTC)] * len(users),
        TOPIC_SCHEMA.field("arrived_at").type,
    )
    return pa.table(
        {"request_id": range(len(users)), "imei": users, "requested_at": requested_at}
    )


def _make_budgets_table(ads: list[str], days: list[str]) -> pa.Table:
    budgets = cycle(
        [Decimal(0), None, Decimal(12), Decimal("0.0008"), Decimal("999999999999.9999")]
    )
    rows = [
        {"ad_id": ad, "pt": day, "budget": next(budgets)} for ad in ads for day in days
    ]
    return pa.Table.from_pylist(
        rows,
        pa.schema({"ad_id": "string", "pt": "string", "budget": pa.decimal128(18, 4)}),
    )
