"""How raw messages become rows. All messages here, the corrupted ones too, are made up for the tests."""

from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from adtally.functions.times import (
    day_range,
    local_day,
    parse_day,
    parse_day_column,
    read_time,
    utc_day,
)
from adtally.schema import FULL_LOG, LogSchema, enforce_schema, create_local_dataframe
from adtally.sources.messages import (
    to_archive_rows,
    may_be_later_than,
    may_contain,
    parse_fields,
    parse_messages,
)
from tests.support import collect_rows, make_topic_table


def collect_in_offset_order(df, *columns):
    return [row[1:] for row in collect_rows(df.select("msg_offset", *columns))]


def collect_parsed_values(spark, texts, parse_expr):
    df = create_local_dataframe(spark, [(text,) for text in texts], {"text": "string"})
    return dict(collect_rows(df.select("text", parse_expr.alias("reading"))))


def test_json_fields_are_parsed_as_strings_with_case_sensitive_keys(spark):
    cases = {
        b'{"imei": "a\\"b\\u00e9"}': 'a"bé',
        b'{"\\u0069mei": " a "}': " a ",
        b'{"imei": 7}': "7",
        b'{"imei": true}': "true",
        b'{"imei":{"x":1}}': '{"x":1}',
        b'{"imei": ""}': "",
        b'{"imei": null}': None,
        b'{"IMEI": "a"}': None,
        b'{"net": {"imei": "a"}}': None,
        b"{}": None,
    }
    parsed_df = parse_fields(spark.createDataFrame(make_topic_table(cases)), "imei")
    assert collect_in_offset_order(parsed_df, "imei", "well_formed") == [
        (imei, True) for imei in cases.values()
    ]


def test_malformed_message_yields_all_null_row(spark):
    payloads = [
        None,
        b"",
        b"  ",
        b"null",
        b"not json",
        b"\xff\xfe",
        b'[{"imei": "a"}]',
        b'{"imei": "a", "event": "10',
    ]
    topic_df = spark.createDataFrame(make_topic_table(payloads))
    assert collect_rows(to_archive_rows(topic_df)) == [(None,) * 36] * len(payloads)
    assert collect_rows(parse_fields(topic_df).select("well_formed")) == [
        (False,)
    ] * len(payloads)


def test_typed_field_accepts_only_unquoted_in_range_integers(spark):
    cases = {
        '"time": 1709475962000, "intever": -30': (1709475962000, -30),
        '"time" :\n5, "intever": "30"': (5, None),
        '"time": "5", "intever": 2147483648': (None, None),
        '"time": 9223372036854775808, "intever": 2147483647': (None, 2147483647),
        '"time": 5.0, "intever": 3e1': (None, None),
        '"time": true, "intever": [3]': (None, None),
        '"net": {"time": 1, "intever": "2"}, "time": "3", "intever": 4': (None, 4),
        '"t\\u0069me": 6, "\\u0069ntever": "7"': (6, None),
    }
    topic_df = spark.createDataFrame(
        make_topic_table(f'{{{fields}, "imei": "a"}}'.encode() for fields in cases)
    )
    parsed_df = parse_messages(topic_df, LogSchema.with_types(("time",), ("intever",)))
    assert collect_in_offset_order(parsed_df, "time", "intever", "imei") == [
        (*values, "a") for values in cases.values()
    ]


def test_field_prefilter_has_no_false_negatives(spark):
    matching = [
        b'{"event":"101"}',
        b'{"event" :\t101}',
        b'{"event":"\\u003101"}',
        b'{"\\u0065vent":"101"}',
    ]
    topic_df = spark.createDataFrame(
        make_topic_table([*matching, b'{"event":"100","ad_id":"101"}', None])
    )
    assert collect_in_offset_order(
        topic_df.filter(may_contain("event", "101")), "value"
    ) == [(value,) for value in matching]


def test_time_prefilter_keeps_messages_that_may_be_after_cutoff(spark):
    after_cutoff = [
        b'{"server_time": "2024-03-09 00:00:00"}',
        b'{"server_time": "2024-03-08 23:00:00-02:00"}',
        b'{"server_time": " 2024-03-09"}',
        b'{"net": {"server_time": "2024-03-01 00:00:00"}, "server_time": "2024-03-09T00:00:00"}',
        b'{"server\\u005ftime": "2024-03-09 00:00:00"}',
    ]
    topic_df = spark.createDataFrame(
        make_topic_table(
            [*after_cutoff, b'{"server_time":"2024-03-08 23:59:59"}', b"{}", None]
        )
    )
    filtered_df = topic_df.filter(may_be_later_than(lit(parse_day("2024-03-08"))))
    assert collect_in_offset_order(filtered_df, "value") == [
        (value,) for value in after_cutoff
    ]


def test_parses_timestamps_as_utc_and_invalid_values_as_null(spark):
    valid_cases = {
        "2024-03-10": datetime(2024, 3, 10),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        " 2024-03-10T02:30:00.25Z ": datetime(2024, 3, 10, 2, 30, 0, 250_000),
        "2024-03-10 02:30:00+08:00": datetime(2024, 3, 9, 18, 30),
        "1969-12-31 23:59:59.5": datetime(1969, 12, 31, 23, 59, 59, 500_000),
    }
    invalid_cases = dict.fromkeys(
        [None, "", "now", "1709", "1709510400", "10:00:00", "2023-02-29 10:00:00"]
    )
    expected = valid_cases | invalid_cases
    assert collect_parsed_values(spark, expected, read_time("text")) == expected
    expected_days = {
        text: timestamp and timestamp.date().isoformat()
        for text, timestamp in expected.items()
    }
    assert (
        collect_parsed_values(spark, expected, utc_day(read_time("text")))
        == expected_days
    )


def test_local_day_uses_given_time_zone(spark):
    expected = {
        "2024-03-09 15:59:59": "2024-03-09",
        "2024-03-09 16:00:00": "2024-03-10",
    }
    assert (
        collect_parsed_values(spark, expected, local_day(read_time("text"), "+08:00"))
        == expected
    )


def test_day_key_requires_canonical_date_format(spark):
    invalid_days = ["2024-2-29", "20240229", "2024-02-29 ", "2023-02-29", ""]
    expected = {"2024-02-29": parse_day("2024-02-29"), **dict.fromkeys(invalid_days)}
    assert collect_parsed_values(spark, expected, parse_day_column("text")) == expected
    for text in invalid_days:
        with pytest.raises(ValueError):
            parse_day(text)
    with pytest.raises(ValueError, match="before the first day"):
        day_range("2024-03-02", "2024-03-01")


def test_schema_orders_columns_by_type_and_can_be_inferred_from_archive_columns():
    schema = LogSchema(
        ("reportTag", "create_time"), ("time",), ("intever",), "create_time"
    )
    assert list(schema.archive_columns) == [
        "time",
        "reporttag",
        "create_time",
        "intever",
        "pt",
    ]
    assert LogSchema.of_archive(schema.archive_columns, "create_time") == schema
    assert LogSchema.of_archive(FULL_LOG.archive_columns) == FULL_LOG


@pytest.mark.parametrize(
    "fields",
    [("server_time", "imei", "IMEI"), ("server_time", "pt"), ("imei",)],
    ids=["case", "day key", "no time"],
)
def test_rejects_invalid_schema(fields):
    with pytest.raises(ValueError):
        LogSchema(fields)


def test_enforce_schema_rejects_type_mismatches_and_missing_columns(spark):
    with pytest.raises(
        TypeError,
        match="id should be string but is bigint; pt should be string but is absent",
    ):
        enforce_schema(spark.range(1), {"id": "string", "pt": "string"})
