"""Create a deduplicated copy of the archive, dropping events that clients resent."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    expr,
    get,
    getbit,
    lit,
    sort_array,
    struct,
    when,
)

from adtally.folders import materialize
from adtally.functions.fields import valid_uuid_or_null
from adtally.functions.times import read_time
from adtally.operators.joins import fits_broadcast, join_null_safe
from adtally.operators.repeats import deduplicate_by_uuid
from adtally.sinks.archive import Archive, needs_rebalance
from adtally.sources.dataset import Dataset
from adtally.workspace import Workspace

# A block is this many consecutive rows of one file, enough to produce a reasonably sized output file.
_BLOCK_ROWS = 1 << 20
_BLOCK_KEYS = ["_file", "_block"]


def build_duplicate_bitmaps(log: DataFrame) -> DataFrame:
    """Materialize a bitmap for each block with duplicates, marking all but the earliest row of each valid UUID.

    ``log`` must be read directly from Parquet files. Only three of its columns are scanned.
    """
    indexed = _with_bitmap_positions(log)
    word_keys = [*_BLOCK_KEYS, "_word"]
    bit_mask = expr("shiftleft(1L, _bit)")
    uuid_bits = indexed.select(
        *word_keys,
        when(valid_uuid_or_null().isNotNull(), bit_mask).otherwise(0).alias("bits"),
    )
    earliest = deduplicate_by_uuid(
        indexed, asc_nulls_last("pt"), read_time("server_time").asc_nulls_last()
    )
    words = (
        uuid_bits.union(earliest.select(*word_keys, bit_mask))
        .groupBy(word_keys)
        .agg(bit_xor("bits").alias("bits"))
    )
    bitmaps = words.groupBy(_BLOCK_KEYS).agg(
        sort_array(collect_list(struct("_word", "bits"))).bits.alias("_marks")
    )
    return materialize(
        bitmaps.filter(exists("_marks", lambda bits: bits != 0)), "resent-rows"
    )


def drop_marked_duplicates(log: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Drop the rows marked by ``build_duplicate_bitmaps``. Joining on the block avoids skew from hot UUIDs."""
    is_duplicate = getbit(get("_marks", "_word"), "_bit").eqNullSafe(1)
    return (
        _with_bitmap_positions(log)
        .join(bitmaps, _BLOCK_KEYS, "left")
        .filter(~is_duplicate)
        .select(log.columns)
    )


def stage_deduplicated(log: DataFrame, target: Archive) -> str:
    """Stage the earliest row of each valid UUID and all rows without one. Full rows are shuffled at most once.

    Small bitmaps are broadcast. Otherwise a shuffle hash join partitions the rows by block, so no rebalance is needed.
    """
    bitmaps = build_duplicate_bitmaps(log)
    if fits_broadcast(bitmaps):
        return target.stage(
            drop_marked_duplicates(log, broadcast(bitmaps)), needs_rebalance(log)
        )
    return target.stage(
        drop_marked_duplicates(log, bitmaps.hint("shuffle_hash")), rebalance=False
    )


def _with_bitmap_positions(log: DataFrame) -> DataFrame:
    return log.selectExpr(
        "*",
        "xxhash64(_metadata.file_path) AS _file",
        f"_metadata.row_index DIV {_BLOCK_ROWS} AS _block",
        f"int(_metadata.row_index % {_BLOCK_ROWS} DIV 64) AS _word",
        "int(_metadata.row_index % 64) AS _bit",
    )


def copy_deduplicated(log: DataFrame, target: Archive) -> DataFrame:
    """Overwrite ``target`` with the deduplicated log and return daily row counts before and after deduplication."""
    staged = stage_deduplicated(log, target)
    target.commit(
        f"copy-{uuid.uuid4().hex}", staged, retire=target.day_folders().values()
    )

    input_counts = log.groupBy("pt").agg(
        count("*").alias("rows_in"),
        count_if(valid_uuid_or_null().isNull()).alias("rows_without_id"),
    )
    rows_out = coalesce("count", lit(0))
    return join_null_safe(
        input_counts, target.read().groupBy("pt").count(), ["pt"], "left"
    ).select(
        "pt",
        "rows_in",
        rows_out.alias("rows_kept"),
        (col("rows_in") - rows_out).alias("rows_removed"),
        "rows_without_id",
    )


def archive_resend_removal(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Copy the archive without resent events and report the number of duplicates removed per day."""
    return copy_deduplicated(
        Dataset(spark, data_dir).log(), Workspace(spark, work_dir).archive()
    )
