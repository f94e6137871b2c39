"""Streaming sources for the message topic: live Kafka or Parquet replay, both with the same schema."""

from __future__ import annotations

import json
import time
from dataclasses import dataclass
from math import ceil
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from adtally.folders import HadoopDirectory
from adtally.functions.times import utc_date
from adtally.schema import to_ddl

TOPIC_COLUMNS = {
    "msg_offset": "bigint",
    "partition_no": "bigint",
    "arrived_at": "timestamp",
    "value": "binary",
}

# Columns that uniquely identify a message.
POSITION_COLUMNS = ("partition_no", "msg_offset")
ARRIVAL_ORDER = ("arrived_at", *POSITION_COLUMNS)

_REPLAY_BYTES_PER_CORE = 256 << 20
_COPY_METADATA_FILE = "_copy.json"


@dataclass(frozen=True)
class KafkaTopic:
    """A live Kafka topic. By default, a new job starts at the latest offsets and does not fail on data loss."""

    brokers: str
    name: str
    starting_offsets: str = "latest"
    fail_on_data_loss: bool = False
    min_partitions: int | None = None
    max_messages_per_trigger: int | None = None
    poll_timeout_ms: int = 512

    def options(self) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets,
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
            "minPartitions": self.min_partitions,
            "maxOffsetsPerTrigger": self.max_messages_per_trigger,
            "kafkaConsumer.pollTimeoutMs": self.poll_timeout_ms,
        }
        return {
            name: str(value) for name, value in options.items() if value is not None
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic. Requires Spark's Kafka connector (``spark-sql-kafka-0-10``) on the classpath."""
        return from_kafka_records(
            spark.readStream.format("kafka").options(**self.options()).load()
        )


def from_kafka_records(kafka_df: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the ``TOPIC_COLUMNS`` schema."""
    return kafka_df.select(
        col("offset").alias("msg_offset"),
        col("partition").cast("bigint").alias("partition_no"),
        col("timestamp").alias("arrived_at"),
        "value",
    )


@dataclass(frozen=True)
class StoredTopic:
    """A topic exported to a Parquet file, or to a directory that may still be receiving files.

    A backlog is processed in micro-batches sized to the cluster. Files may not be in arrival order, so
    order-dependent jobs should use ``stream_in_order``.
    """

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(to_ddl(TOPIC_COLUMNS)).parquet(self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(to_ddl(TOPIC_COLUMNS)).option(
            "maxBytesPerTrigger", _get_batch_bytes(spark)
        )
        source = HadoopDirectory(spark, self.path)
        if not source.is_file():
            return reader.parquet(source.path)
        # The file source requires a directory or a glob, so pass a single file as a glob matching only itself.
        parent, _, name = source.path.rpartition("/")
        return reader.parquet(f"{parent}/{{{name}}}")

    def stream_in_order(self, spark: SparkSession, staging_dir: str) -> DataFrame:
        """Stream messages in arrival order, about one day per trigger, capped by cluster capacity.

        Source files not yet staged are first sorted and copied into ``staging_dir``.
        """
        folder = HadoopDirectory(spark, staging_dir)
        copy_metadata = [
            json.loads(folder.read(f"{name}/{_COPY_METADATA_FILE}"))
            for name in folder.names()
        ]
        copied_files = {
            file for metadata in copy_metadata for file in metadata["sources"]
        }
        if new_files := sorted(set(self.read(spark).inputFiles()) - copied_files):
            copy_metadata.append(
                _write_sorted_copy(
                    spark, new_files, folder, f"copy-{len(copy_metadata):06d}"
                )
            )
        reader = spark.readStream.schema(to_ddl(TOPIC_COLUMNS))
        files_per_trigger = min(
            (metadata["files_per_trigger"] for metadata in copy_metadata), default=1
        )
        return reader.option("maxFilesPerTrigger", files_per_trigger).parquet(
            folder / "copy-*"
        )


def _get_batch_bytes(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism * _REPLAY_BYTES_PER_CORE


def _write_sorted_copy(
    spark: SparkSession, files: list[str], folder: HadoopDirectory, name: str
) -> dict:
    """Write a copy range-partitioned by arrival. Files get increasing mtimes, since Spark streams the oldest first."""
    messages_df = spark.read.schema(to_ddl(TOPIC_COLUMNS)).parquet(*map(unquote, files))
    file_sizes_df = messages_df.select(
        "_metadata.file_path", "_metadata.file_size"
    ).distinct()
    total_bytes = file_sizes_df.agg(F.sum("file_size")).first()[0] or 1
    num_triggers = max(
        messages_df.select(utc_date("arrived_at")).distinct().count(),
        ceil(total_bytes / _get_batch_bytes(spark)),
    )
    metadata = {
        "sources": files,
        "files_per_trigger": ceil(total_bytes / num_triggers / _REPLAY_BYTES_PER_CORE),
    }

    temp_dir = folder.new_name("_draft-")
    messages_df.repartitionByRange(
        num_triggers * metadata["files_per_trigger"], *ARRIVAL_ORDER
    ).write.parquet(folder / temp_dir)
    for mtime_ms, file in enumerate(
        folder.names(temp_dir), time.time_ns() // 1_000_000
    ):
        folder.stamp(f"{temp_dir}/{file}", mtime_ms)
    if not (
        folder.create(f"{temp_dir}/{_COPY_METADATA_FILE}", json.dumps(metadata))
        and folder.move(temp_dir, name)
    ):
        raise OSError(f"cannot publish {folder / name}")
    return metadata
