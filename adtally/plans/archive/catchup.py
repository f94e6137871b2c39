"""Merge a replayed range of topic offsets into the archive."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, bit_or, col, expr, get, getbit, lit, when

from adtally.folders import materialize
from adtally.operators.joins import fits_broadcast
from adtally.operators.repeats import (
    deduplicate_by_uuid,
    get_existing_uuids,
    filter_missing_uuid,
)
from adtally.sinks.archive import Archive, needs_rebalance
from adtally.sources.dataset import Dataset
from adtally.sources.messages import to_archive_rows, parse_fields
from adtally.sources.topic import POSITION_COLUMNS
from adtally.workspace import Workspace

_MERGED_OFFSETS_DIR = "_merged_positions"
# A block is a range of offsets in one partition, stored as a bitmap of this many 64-bit words, one bit per offset.
_BLOCK_WORDS = 16
_BLOCK_KEYS = ["partition_no", "_first_offset"]


def filter_messages_by_offsets(topic: DataFrame, offsets: DataFrame) -> DataFrame:
    """Filter messages to the given partition offsets by joining to one bitmap per offset block.

    Bitmaps for about 90 million consecutive offsets fit in a broadcast, which avoids shuffling the messages.
    Larger inputs use a shuffle hash join, which still avoids a sort.
    """
    bit_mask = expr("shiftleft(1L, _bit)")
    words = [
        bit_or(when(col("_word") == word_index, bit_mask).otherwise(0))
        for word_index in range(_BLOCK_WORDS)
    ]
    bitmaps = materialize(
        _with_bitmap_positions(offsets)
        .groupBy(_BLOCK_KEYS)
        .agg(array(words).alias("_marks")),
        "chosen",
    )
    bitmaps = bitmaps.hint("broadcast" if fits_broadcast(bitmaps) else "shuffle_hash")
    is_bit_set = getbit(get("_marks", "_word"), "_bit") == 1
    return (
        _with_bitmap_positions(topic)
        .join(bitmaps, _BLOCK_KEYS)
        .filter(is_bit_set)
        .select(topic.columns)
    )


def _with_bitmap_positions(messages: DataFrame) -> DataFrame:
    offset_in_block = f"pmod(msg_offset, {64 * _BLOCK_WORDS})"
    return messages.selectExpr(
        "*",
        f"msg_offset - {offset_in_block} AS _first_offset",
        f"int({offset_in_block} DIV 64) AS _word",
        f"int({offset_in_block} % 64) AS _bit",
    )


def merge_messages(topic: DataFrame, archive: Archive) -> DataFrame:
    """Insert events that are not yet in the archive and return merge statistics per day.

    Events are deduplicated by uuid. Messages without one are deduplicated by partition and offset, using an offset
    log whose entries take effect once their merge commits, so reruns and overlapping replays are idempotent.
    Deduplication needs only a few columns; only the messages to be inserted are fully parsed.
    """
    commit_id = f"catchup-{uuid.uuid4().hex}"
    existing = archive.read()
    incoming = parse_fields(topic, "uuid", time_field=archive.schema.time_field)
    incoming = materialize(
        incoming.select(*POSITION_COLUMNS, "arrived_at", "uuid", "pt"), "offered"
    )

    events = deduplicate_by_uuid(incoming, "arrived_at", *POSITION_COLUMNS)
    new_events = events.join(
        get_existing_uuids(existing, incoming), "uuid", "left_anti"
    )
    without_uuid = filter_missing_uuid(incoming)
    if committed_merges := [
        name
        for name in archive.folder.names(_MERGED_OFFSETS_DIR)
        if archive.holds(name)
    ]:
        merged_offsets = archive.spark.read.parquet(
            *(
                archive.folder / f"{_MERGED_OFFSETS_DIR}/{name}"
                for name in committed_merges
            )
        )
        without_uuid = without_uuid.join(
            merged_offsets, list(POSITION_COLUMNS), "left_anti"
        )
    without_uuid.select(*POSITION_COLUMNS).write.parquet(
        archive.folder / f"{_MERGED_OFFSETS_DIR}/{commit_id}"
    )

    inserts = to_archive_rows(
        filter_messages_by_offsets(topic, new_events.unionByName(without_uuid)),
        archive.schema,
    )
    staged = archive.stage(inserts, needs_rebalance(topic))
    pre_commit_counts = _count_rows_per_day(
        rows_before=existing, offered=incoming, inserted=archive.read_staged(staged)
    )
    pre_commit_counts = materialize(pre_commit_counts, "planned")
    archive.commit(commit_id, staged)

    row_counts = pre_commit_counts.unionByName(
        _count_rows_per_day(rows_after=archive.read())
    )
    return (
        row_counts.groupBy("pt")
        .pivot("figure", ["rows_before", "offered", "inserted", "rows_after"])
        .sum("count")
        .fillna(0)
        .selectExpr(
            "pt",
            "rows_before",
            "inserted",
            "offered - inserted AS skipped",
            "rows_after",
        )
    )


def _count_rows_per_day(**dfs_by_metric: DataFrame) -> DataFrame:
    labeled_dfs = [
        df.select("pt", lit(metric).alias("figure"))
        for metric, df in dfs_by_metric.items()
    ]
    return reduce(DataFrame.union, labeled_dfs).groupBy("pt", "figure").count()


def archive_catchup_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge the topic into a copy of the archive and report rows inserted and skipped per day."""
    dataset = Dataset(spark, data_dir)
    return merge_messages(
        dataset.topic(), Workspace(spark, work_dir).archive_copy(dataset)
    )
