"""Parse raw topic messages into log rows. Supports both streaming and batch DataFrames."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_max,
    col,
    from_json,
    lit,
    regexp_extract_all,
    when,
)

from adtally.functions.fields import is_event
from adtally.functions.times import read_time, utc_day
from adtally.operators.columns import with_event_time, with_column_once
from adtally.schema import FULL_LOG, LogSchema, enforce_schema, to_ddl

# This escape is the only alternative JSON encoding of ASCII words, so prefilters must keep messages containing it.
_ASCII_ESCAPE = "\\u00"
_UNPARSED = "_unparsed"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_messages(topic: DataFrame, schema: LogSchema = FULL_LOG) -> DataFrame:
    """Parse each message into a row with the schema's JSON fields as columns. Bad input never fails the job.

    Preserves the topic columns, renaming ``value`` to ``raw_value``. Adds ``well_formed`` (the value is a single
    JSON object), ``event_time`` and its UTC day ``pt``. All parsed fields are null for malformed messages.
    """
    payload = col("raw_value").cast("string")
    string_schema = to_ddl(dict.fromkeys((*schema.members, _UNPARSED), "string"))
    df = with_column_once(
        topic.withColumnRenamed("value", "raw_value"),
        "_text",
        from_json(
            payload,
            string_schema,
            {**_STRICT_JSON, "columnNameOfCorruptRecord": _UNPARSED},
        ),
    )
    is_well_formed = f"_text IS NOT NULL AND _text.{_UNPARSED} IS NULL"
    field_exprs = [
        f"IF({is_well_formed}, _text.`{name}`, NULL) `{name.lower()}`"
        for name in schema.members
    ]
    df = df.selectExpr("*", f"{is_well_formed} AS well_formed", *field_exprs).drop(
        "_text"
    )
    for name in (*schema.long_fields, *schema.int_fields):
        df = df.withColumn(
            name.lower(), _parse_integer(payload, name, schema.members[name])
        )
    df = with_column_once(df, "event_time", read_time(schema.time_field.lower()))
    return df.withColumn("pt", utc_day("event_time"))


def _parse_integer(payload: Column, field: str, dtype: str) -> Column:
    """Cast a field parsed as a string to ``dtype`` if its JSON value is an unquoted, in-range integer.

    With a numeric schema, a type mismatch would mark the whole message as corrupt. The parsed string does not show
    whether it was quoted, but a regex on the payload nearly always does; only ambiguous messages are parsed again.
    """
    number = col(field.lower()).try_cast(dtype)
    return (
        when(number.isNull() | ~_may_match_field(payload, field, r"[-\d]"), None)
        .when(~_may_match_field(payload, field, '"'), number)
        .otherwise(from_json(payload, to_ddl({field: dtype}))[field])
    )


def parse_fields(
    topic: DataFrame, *fields: str, time_field: str = "server_time"
) -> DataFrame:
    """Like ``parse_messages``, but parse only the given string fields and the time field."""
    return parse_messages(
        topic, LogSchema((*fields, time_field), time_field=time_field)
    )


def parse_events(
    topic: DataFrame, event_codes: Sequence[str], *fields: str
) -> DataFrame:
    """Like ``parse_fields``, but keep only messages with a matching event code, an ``imei`` and a valid timestamp."""
    candidates_df = topic.filter(may_contain("event", *event_codes))
    return with_event_time(
        parse_fields(candidates_df, "imei", "event", *fields), "imei"
    ).filter(is_event(*event_codes))


def to_archive_rows(topic: DataFrame, schema: LogSchema = FULL_LOG) -> DataFrame:
    """Convert messages to the archive schema: the declared fields, unchanged, plus the day key."""
    return enforce_schema(parse_messages(topic, schema), schema.archive_columns)


def may_contain(field: str, *values: str) -> Column:
    """Build a raw-message prefilter for ``field`` in ``values``, with rare false positives and no false negatives.

    Searching a message costs a tenth as much as parsing it, so selective jobs filter first (Palkar et al., 2018).
    """
    if not _are_ascii_words(values):
        return lit(True)
    return _may_match_field(
        col("value").cast("string"), field, f'"?(?:{"|".join(values)})'
    )


def may_be_later_than(day: Column) -> Column:
    """Like ``may_contain``, for a ``server_time`` after a UTC date. Only standard-format timestamps are excluded."""
    payload = col("value").cast("string")
    dates = regexp_extract_all(
        payload, lit(r'"server_time"\s*:\s*(?:"(\d{4}-\d\d-\d\d) \d\d:\d\d:\d\d")?')
    )
    return (
        (array_max(dates) > day.cast("string"))
        | array_contains(dates, "")
        | payload.contains(_ASCII_ESCAPE)
    )


def _may_match_field(payload: Column, field: str, value_pattern: str) -> Column:
    if not _are_ascii_words([field]):
        return lit(True)
    return payload.rlike(rf'"{field}"\s*:\s*{value_pattern}') | payload.contains(
        _ASCII_ESCAPE
    )


def _are_ascii_words(words: Sequence[str]) -> bool:
    return all(re.fullmatch(r"\w+", word, re.ASCII) for word in words)
