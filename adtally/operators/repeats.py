"""Event deduplication by uuid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, row_number

from adtally.functions.fields import valid_uuid_or_null
from adtally.operators.joins import fits_broadcast


def deduplicate_by_uuid(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Return the first row for each valid uuid, ordered by ``order_by``.

    Spark also applies the one-row limit before the shuffle, so even a heavily duplicated event shuffles at most
    one row per input partition.
    """
    row_num = row_number().over(Window.partitionBy("uuid").orderBy(*order_by))
    return (
        df.filter(valid_uuid_or_null().isNotNull())
        .withColumn("_place", row_num)
        .filter("_place = 1")
        .drop("_place")
    )


def filter_missing_uuid(df: DataFrame) -> DataFrame:
    """Return the rows without a valid uuid, which cannot be deduplicated."""
    return df.filter(valid_uuid_or_null().isNull())


def get_existing_uuids(log_df: DataFrame, events: DataFrame) -> DataFrame:
    """Return the log's distinct uuids for deduplicating the materialized ``events``.

    If the replay is small enough to broadcast, uuids not in ``events`` are filtered out before the shuffle.
    """
    existing_uuids = log_df.select("uuid")
    incoming_uuids = events.select("uuid")
    if fits_broadcast(incoming_uuids):
        existing_uuids = existing_uuids.join(
            broadcast(incoming_uuids), "uuid", "left_semi"
        )
    return existing_uuids.distinct()
