"""Column expressions that parse, validate and aggregate log fields."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    hll_sketch_agg,
    isnotnull,
    lit,
    when,
    xxhash64,
)

DEFAULT_APP_ID = "0"

# 2^14 registers: a standard error of 0.8% in at most 16 KB.
_HLL_LG_CONFIG_K = 14


def app_id_or_default() -> Column:
    """Return ``app_id`` for reporting: null defaults to ``0``, while empty strings are preserved."""
    return coalesce("app_id", lit(DEFAULT_APP_ID)).alias("app_id")


def all_not_null(*col_names: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this predicate is pushed down to the Parquet reader."""
    return reduce(and_, map(isnotnull, col_names))


def null_if_empty(col_name: str) -> Column:
    """Replace empty strings in a column with null."""
    return when(col(col_name) != "", col(col_name))


def has_valid_imei() -> Column:
    """Check that ``imei`` can identify a device: it is not null, empty or all zeros."""
    return col("imei").rlike("[^0]")


def valid_uuid_or_null() -> Column:
    """Return the event ID, or null if it is empty or contains only zeros and hyphens."""
    return when(col("uuid").rlike("[^0-]"), col("uuid"))


def price() -> Column:
    """Parse ``value`` as an exact amount; null unless it is a plain decimal with at most four decimal places."""
    value = col("value")
    return when(
        value.rlike(r"^-?\d{1,12}(?:\.\d{1,4})?\z"), value.try_cast("decimal(16,4)")
    )


def device_time_millis() -> Column:
    """Return the device timestamp in epoch milliseconds; null unless ``time`` is 1 to 15 digits."""
    return when(col("time").rlike(r"^\d{1,15}\z"), col("time").try_cast("bigint"))


def is_event(*codes: str) -> Column:
    return col("event").isin(*codes)


def count_event(code: str) -> Column:
    """Return an aggregate expression that counts rows with the given event code."""
    return count_if(is_event(code))


def user_sketch() -> Column:
    """Aggregate non-null ``imei`` into a HyperLogLog sketch, hashing first because the sketch skips empty strings."""
    return hll_sketch_agg(xxhash64("imei"), _HLL_LG_CONFIG_K)


def nulls_last_sort_fields(col_name: str) -> list[Column]:
    """Return struct fields that sort a column ascending with nulls last; structs sort nulls first by default."""
    return [col(col_name).isNull().alias(f"no_{col_name}"), col(col_name)]
