"""Helpers for reading corpus tables and for deduplicating and filtering rows by ID."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, desc, lit, row_number, struct, to_json

from adtally.folders import materialize
from adtally.operators.joins import broadcast_if_small
from adtally.sources.dataset import Dataset


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``benchmark`` table from a data directory."""
    return Dataset(spark, data_dir).table(name)


def as_utf8_bytes(column: str) -> Column:
    """Cast a text column to binary, keeping its name and replacing nulls with empty bytes."""
    return coalesce(col(column).cast("binary"), lit(b"")).alias(column)


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per ID, as required by operators that compare rows with each other.

    Among duplicates, the row with the greatest ``content_col`` value is kept. Rows with a null ID are dropped
    because they cannot be referenced. Only the IDs are shuffled unless there are duplicates.
    """
    df = df.filter(col(key).isNotNull())
    duplicate_ids = df.select(key).groupBy(key).count().filter("count > 1").select(key)
    if duplicate_ids.isEmpty():
        return df
    duplicate_ids = materialize(duplicate_ids, "repeated-ids")
    rank_col = unique_column_name(df, "place")
    dedup_window = Window.partitionBy(key).orderBy(
        desc(content_col), to_json(struct("*"))
    )
    ranked = filter_by_ids(df, duplicate_ids).withColumn(
        rank_col, row_number().over(dedup_window)
    )
    return exclude_ids(df, duplicate_ids).union(
        ranked.filter(col(rank_col) == 1).drop(rank_col)
    )


def filter_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep rows whose ID is in ``ids``, a materialized single-column DataFrame."""
    return _join_on_ids(df, ids, "left_semi")


def exclude_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop rows whose ID is in ``ids``, a materialized single-column DataFrame."""
    return _join_on_ids(df, ids, "left_anti")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _join_on_ids(df: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    (left_key,), right_key = ids.columns, unique_column_name(df, "listed_id")
    return df.join(
        broadcast_if_small(ids.toDF(right_key)), col(left_key) == col(right_key), how
    )
