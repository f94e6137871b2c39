"""Message delivery quality per ad SDK release, used to decide whether a rollout can continue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnull

from adtally.folders import materialize
from adtally.functions.fields import valid_uuid_or_null
from adtally.functions.times import utc_date, utc_day
from adtally.operators.counts import is_counted_event, is_in_write_window
from adtally.operators.repeats import deduplicate_by_uuid, get_existing_uuids
from adtally.sources.dataset import Dataset
from adtally.sources.messages import parse_fields
from adtally.sources.topic import POSITION_COLUMNS

_RELEASE_DAY_KEYS = ("sdk_version", "arrival_day")


def compute_release_health(topic: DataFrame, archived: DataFrame) -> DataFrame:
    """Count well-formed messages, and how many fail each quality check, per SDK version and arrival day.

    A message can fail several checks. It counts as ``resent`` if its uuid was seen earlier: on any day in the topic,
    from any version, or in the ``archived`` rows that precede the topic.
    """
    failure_conditions = {
        "without_user": isnull("imei"),
        "without_time": isnull("event_time"),
        "without_id": isnull("uuid"),
        "other_events": ~is_counted_event(),
        "stale": ~is_in_write_window(utc_date("arrived_at")),
    }
    flags = [condition.alias(name) for name, condition in failure_conditions.items()]
    messages = parse_fields(topic, "sdk_version", "imei", "event", "uuid").filter(
        "well_formed"
    )
    messages = messages.withColumns(
        {"uuid": valid_uuid_or_null(), "arrival_day": utc_day("arrived_at")}
    )
    messages = materialize(
        messages.select(
            *_RELEASE_DAY_KEYS, "uuid", "arrived_at", *POSITION_COLUMNS, *flags
        ),
        "messages",
    )

    deduplicated = materialize(
        deduplicate_by_uuid(messages, "arrived_at", *POSITION_COLUMNS).select(
            *_RELEASE_DAY_KEYS, "uuid"
        ),
        "firsts",
    )
    originals = deduplicated.join(
        get_existing_uuids(archived, deduplicated), "uuid", "left_anti"
    ).withColumnRenamed("uuid", "original")
    return (
        messages.unionByName(originals, allowMissingColumns=True)
        .groupBy(*_RELEASE_DAY_KEYS)
        .agg(
            count("arrived_at").alias("messages"),
            *(count_if(name).alias(name) for name in failure_conditions),
            (count("uuid") - count("original")).alias("resent"),
        )
    )


def sdk_release_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of incomplete, stale and resent messages per SDK version."""
    dataset = Dataset(spark, data_dir)
    return compute_release_health(dataset.topic(), dataset.log())
