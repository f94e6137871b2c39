"""Data quality checks on the topic: lost messages and schema drift in client payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lower,
    schema_of_variant,
    shiftright,
    substring_index,
    try_parse_json,
    when,
)

from adtally.operators.running import SlicedWindow, with_previous
from adtally.schema import LOG_FIELDS
from adtally.sources.dataset import Dataset

_OFFSET_SLICE_BITS = 16


def find_offset_gaps(topic_df: DataFrame) -> DataFrame:
    """Return each range of missing offsets, with the arrival times of the messages before and after it."""
    offset_window = SlicedWindow(
        ["partition_no"], ["msg_offset"], shiftright("msg_offset", _OFFSET_SLICE_BITS)
    )
    lagged_df = with_previous(
        topic_df.drop("value"), "lower", offset_window, "arrived_at"
    )
    return lagged_df.selectExpr(
        "partition_no",
        "lower.msg_offset + 1 AS first_missing",
        "msg_offset - 1 AS last_missing",
        "msg_offset - lower.msg_offset - 1 AS missing",
        "lower.arrived_at AS before_at",
        "arrived_at AS after_at",
    ).filter("missing > 0")


def profile_json_fields(topic_df: DataFrame) -> DataFrame:
    """Count messages per top-level JSON field and type, with first and last arrival and whether it is archived."""
    json_fields = try_parse_json(col("value").cast("string")).try_cast(
        "map<string, variant>"
    )
    spark_type = col("spark_type")
    json_type = (
        when(spark_type.isin("STRING", "BOOLEAN", "ARRAY", "OBJECT"), lower(spark_type))
        .when(spark_type == "VOID", "null")
        .otherwise("number")
    )
    return (
        topic_df.select(
            "arrived_at", explode(json_fields).alias("field_name", "member")
        )
        .withColumn("spark_type", substring_index(schema_of_variant("member"), "<", 1))
        .groupBy("field_name", json_type.alias("json_type"))
        .agg(
            col("field_name").isin(*LOG_FIELDS).alias("declared"),
            count("*").alias("messages"),
            F.min("arrived_at").alias("first_arrived"),
            F.max("arrived_at").alias("last_arrived"),
        )
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the offset ranges silently skipped by a consumer that tolerates data loss."""
    return find_offset_gaps(Dataset(spark, data_dir).topic())


def json_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types that clients send, when each first appeared, and which are not archived."""
    return profile_json_fields(Dataset(spark, data_dir).topic())
