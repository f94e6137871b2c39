"""Migrate an all-string archive to a schema with long and int columns, so a typed archive job can append to it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from adtally.operators.joins import join_null_safe
from adtally.schema import LogSchema
from adtally.sinks.archive import Archive, needs_rebalance
from adtally.sources.dataset import Dataset
from adtally.workspace import Workspace

_MIGRATION_CHANGE_ID = "migration"
_REJECTED_DIR = "_migration/rejected"


def migrate(source: Archive, target: Archive) -> None:
    """Idempotently copy all rows from ``source`` to ``target``, casting them to the target schema.

    The archives use separate folders, so readers never see mixed schemas. A string that is not a plain integer
    of its target type becomes null, and the original value is saved for ``read_rejected_values``.
    """
    if target.holds(_MIGRATION_CHANGE_ID):
        return
    log = source.read()
    casts = _parse_numeric_columns(target.schema)
    staged = target.stage(
        log.withColumns(casts),
        rebalance=not source.day_folders() and needs_rebalance(log),
    )
    row_deltas = log.select("pt", lit(1).alias("rows")).union(
        target.read_staged(staged).select("pt", lit(-1))
    )
    if (
        mismatch := row_deltas.groupBy("pt")
        .agg(F.sum("rows").alias("lost"))
        .filter("lost != 0")
        .first()
    ):
        raise RuntimeError(
            f"the migration would lose {mismatch.lost} rows of {mismatch.pt}; nothing was published"
        )

    failed_casts = [
        when(parsed.isNull() & col(name).isNotNull(), _build_field_struct(name))
        for name, parsed in casts.items()
    ]
    rejected = log.select(
        inline(array_compact(array(*failed_casts))), struct("*").alias("original")
    )
    temp_dir = target.folder.new_name("_migration/draft-")
    rejected.write.parquet(target.folder / temp_dir)
    # The move is a no-op if an interrupted run already saved the same rejected values.
    target.folder.move(temp_dir, _REJECTED_DIR)
    target.folder.discard(temp_dir)
    target.commit(_MIGRATION_CHANGE_ID, staged)


def read_rejected_values(archive: Archive) -> DataFrame:
    """Read the ``field_name``, ``content`` and ``original`` row of each value that the migration rejected."""
    return archive.spark.read.parquet(archive.folder / _REJECTED_DIR)


def build_migration_report(archive: Archive) -> DataFrame:
    """Return total, converted and rejected counts, plus the min, max and sum, per day and migrated field."""
    fields = inline(
        array(*map(_build_field_struct, _parse_numeric_columns(archive.schema)))
    )
    stats = archive.read().select("pt", fields).groupBy("pt", "field_name")
    stats = stats.agg(
        count("*").alias("row_count"),
        count("content").alias("converted"),
        F.min("content").cast("bigint").alias("min_value"),
        F.max("content").cast("bigint").alias("max_value"),
        F.sum(col("content").cast("decimal(38,0)")).alias("value_sum"),
    )
    rejected_counts = (
        read_rejected_values(archive).groupBy("original.pt", "field_name").count()
    )
    joined = join_null_safe(stats, rejected_counts, ["pt", "field_name"], "left")
    return joined.select(
        *stats.columns[:4],
        coalesce("count", lit(0)).alias("rejected"),
        *stats.columns[4:],
    )


def archive_schema_migration(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    long_fields: tuple[str, ...] = ("time",),
    int_fields: tuple[str, ...] = ("intever",),
) -> DataFrame:
    """Migrate the archive to a schema with long and int columns and return the daily conversion report."""
    if not long_fields + int_fields:
        raise ValueError("name at least one long or int field")
    typed_archive = Workspace(spark, work_dir).archive(
        LogSchema.with_types(long_fields, int_fields)
    )
    migrate(Dataset(spark, data_dir).archive(), typed_archive)
    return build_migration_report(typed_archive)


def _parse_numeric_columns(schema: LogSchema) -> dict[str, Column]:
    """Build a strict cast for each numeric column. ``try_cast`` alone would also accept padding and a plus sign."""
    return {
        name: when(col(name).rlike(r"^-?[0-9]+\z"), col(name).try_cast(data_type))
        for name, data_type in schema.archive_columns.items()
        if data_type != "string"
    }


def _build_field_struct(field: str) -> Column:
    return struct(lit(field).alias("field_name"), col(field).alias("content"))
