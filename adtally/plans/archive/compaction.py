"""Compact the small files that streaming writes leave in the archive's closed day partitions."""

from __future__ import annotations

import math
import uuid
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_distinct, count_if, lit

from adtally.folders import materialize
from adtally.functions.times import parse_day
from adtally.operators.joins import join_null_safe
from adtally.session import run_concurrently
from adtally.sinks.archive import Archive

TARGET_FILE_BYTES = 128 << 20


def compact_archive(
    archive: Archive, last_closed_day: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the small files in each closed partition and return post-compaction statistics for all partitions.

    Files of at least half the target size are skipped, so a few late messages do not trigger a full partition
    rewrite. Spark finds the partitions with multiple small files; each is then listed, rewritten and committed
    independently, so an interrupted run keeps its progress. Only the listed files are replaced, so the archive job
    can keep appending. Once the row counts are verified, one commit publishes the new files and retires the old ones.
    """
    is_closed = coalesce(
        col("pt") <= parse_day(last_closed_day).isoformat(), lit(False)
    )
    files = (
        archive.read()
        .select("pt", "_metadata.file_name", "_metadata.file_size")
        .distinct()
    )
    small_count = count_if(col("file_size") < target_file_bytes / 2).alias(
        "small_files"
    )
    stats_before = materialize(
        files.groupBy("pt").agg(count("*").alias("files_before"), small_count), "files"
    )
    folders = archive.day_folders()
    commit_lock = Lock()

    def compact_partition(day: str) -> None:
        sizes = {
            name: size
            for name, size in archive.files_of(folders[day]).items()
            if size < target_file_bytes / 2
        }
        num_output_files = max(1, math.ceil(sum(sizes.values()) / target_file_bytes))
        if num_output_files < len(sizes):
            source_df = archive.read_files(sizes)
            staged = archive.stage_day(
                folders[day], source_df.coalesce(num_output_files)
            )
            if missing_count := source_df.count() - archive.read_staged(staged).count():
                raise RuntimeError(
                    f"compaction would lose {missing_count} rows of {day}, which is left as it was"
                )
            with commit_lock:
                archive.commit(f"compaction-{uuid.uuid4().hex}", staged, retire=sizes)

    fragmented_partitions = stats_before.filter(is_closed & (col("small_files") > 1))
    run_concurrently(
        archive.spark,
        compact_partition,
        [row.pt for row in fragmented_partitions.collect()],
    )

    stats_after = archive.read().groupBy("pt")
    stats_after = stats_after.agg(
        count("*").alias("row_count"), count_distinct("imei").alias("users")
    )
    files_after = (
        archive.read()
        .groupBy("pt")
        .agg(count_distinct("_metadata.file_name").alias("files_after"))
    )
    stats = join_null_safe(
        stats_after.withColumn("closed", is_closed),
        stats_before.drop("small_files"),
        ["pt"],
        "left",
    )
    return join_null_safe(stats, files_after, ["pt"])
