"""Join helpers for null-safe keys, data skew and high fan-out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    to_json,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from adtally.folders import materialize

MAX_BROADCAST_BYTES = 16 << 20
_ROW_BYTES = 32
# Keys with more than this fraction of the rows are salted, so there are at most 1 / fraction salted keys.
_HOT_KEY_FRACTION = 1 / 2000
_MIN_HOT_KEY_ROWS = 500


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions before a high fan-out step.

    Otherwise, Spark would coalesce the partitions based on that step's small input size.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join. The join keys appear once in the result."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's uncompressed size is within ``MAX_BROADCAST_BYTES``. Triggers a table scan."""
    row_size = sum(
        (_estimate_bytes(table[field.name], field.dataType) for field in table.schema),
        lit(_ROW_BYTES),
    )
    return (table.agg(F.sum(row_size)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it passes ``fits_broadcast``."""
    return broadcast(table) if fits_broadcast(table) else table


def join_lookup(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    how: str = "inner",
) -> DataFrame:
    """Null-safe join a possibly skewed DataFrame to a lookup table with few rows per key.

    Broadcasts the table to avoid a shuffle if it passes ``fits_broadcast``, and otherwise uses ``salted_join``.
    Both sides are read more than once, so they should be materialized tables or cheap views over them.
    """
    if fits_broadcast(table):
        return join_null_safe(df, broadcast(table), keys, how)
    return salted_join(df, table, keys, salt_col, how)


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    how: str = "inner",
) -> DataFrame:
    """Run the shuffle variant of ``join_lookup``. Rows with a hot key are salted by a hash of ``salt_col``, and the
    matching lookup rows are replicated once per salt.
    """
    hot_keys = broadcast(_find_hot_keys(df, keys))
    num_salts = coalesce("_salts", lit(1))
    salted = join_null_safe(df, hot_keys, keys, "left").withColumn(
        "_salt", pmod(xxhash64(salt_col), num_salts)
    )
    replicated = join_null_safe(table, hot_keys, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return join_null_safe(
        salted.drop("_salts"), replicated.drop("_salts"), [*keys, "_salt"], how
    ).drop("_salt")


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys with too many rows for one task, along with the number of ``_salts`` each needs."""
    rows_per_salt = max(_MIN_HOT_KEY_ROWS, df.count() * _HOT_KEY_FRACTION)
    salt_counts = df.groupBy(*keys).agg(
        ceil(count("*") / rows_per_salt).alias("_salts")
    )
    return materialize(salt_counts.filter("_salts > 1"), "hot-keys")


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        return 8 * (coalesce(array_size(value).cast("long"), lit(0)) + 1)
    if isinstance(kind, ArrayType | MapType | StructType):
        value = to_json(value)
    elif not isinstance(kind, StringType | BinaryType):
        return lit(8)
    return coalesce(octet_length(value).cast("long"), lit(0)) + 8
