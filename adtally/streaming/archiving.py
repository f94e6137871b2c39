"""Archive job: flatten each message and write it exactly once to its day partition, or print it to the console."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adtally.folders import HadoopDirectory
from adtally.schema import FULL_LOG, LogSchema, to_ddl
from adtally.sinks.archive import Archive
from adtally.sinks.console import CONSOLE_ROWS, show_batch
from adtally.sources.dataset import Dataset
from adtally.sources.messages import to_archive_rows
from adtally.streaming.runner import StreamSettings, run_with_retries, start_stream
from adtally.workspace import Workspace


class BatchOutputLog:
    """Append-only log of a stream's output, one directory per batch. Rows are immutable, so reads are plain scans."""

    def __init__(
        self, spark: SparkSession, path: str, schema: LogSchema = FULL_LOG
    ) -> None:
        self._spark = spark
        self._folder = HadoopDirectory(spark, path)
        self._columns = to_ddl(schema.archive_columns)

    def add(self, df: DataFrame, batch_id: str) -> DataFrame:
        """Write a batch unless it already exists, and return its stored rows."""
        if not self._folder.exists(batch_id):
            staging_name = self._folder.new_name("_draft-")
            df.write.parquet(self._folder / staging_name)
            if not self._folder.move(staging_name, batch_id):
                raise OSError(f"cannot publish {self._folder / batch_id}")
        return self._read([batch_id])

    def read(self) -> DataFrame:
        return self._read(self._folder.names())

    def _read(self, batch_ids: list[str]) -> DataFrame:
        return self._spark.read.schema(self._columns).parquet(
            *(self._folder / batch_id for batch_id in batch_ids)
        )


def start_archive(
    topic: DataFrame, archive: Archive, settings: StreamSettings
) -> StreamingQuery:
    """Append one row per message using the archive's schema. Messages without a day go to the null partition."""
    return start_stream(
        to_archive_rows(topic, archive.schema), archive.append, settings
    )


def start_console(
    topic: DataFrame,
    settings: StreamSettings,
    schema: LogSchema = FULL_LOG,
    max_rows: int = CONSOLE_ROWS,
    transcript: BatchOutputLog | None = None,
) -> StreamingQuery:
    """Print each micro-batch in the archive's row format, without writing an archive.

    At most ``max_rows`` rows are printed per batch. If ``transcript`` is given, all rows are written to it.
    """

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        show_batch(
            transcript.add(batch_df, batch_id) if transcript else batch_df,
            batch_id,
            max_rows,
        )

    return start_stream(to_archive_rows(topic, schema), write_batch, settings)


def log_archive_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the topic to a new archive and return its contents."""
    return _replay_archive(
        Dataset(spark, data_dir), Workspace(spark, work_dir), FULL_LOG
    )


def typed_log_archive_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    long_fields: tuple[str, ...] = ("time",),
    text_fields: tuple[str, ...] = (),
    int_fields: tuple[str, ...] = ("intever",),
    time_field: str = "server_time",
) -> DataFrame:
    """Return a new archive of the topic with long and int fields. Text fields default to all other log fields."""
    schema = LogSchema.with_types(long_fields, int_fields, time_field, text_fields)
    return _replay_archive(Dataset(spark, data_dir), Workspace(spark, work_dir), schema)


def _replay_archive(
    dataset: Dataset, workspace: Workspace, schema: LogSchema
) -> DataFrame:
    archive = workspace.archive(schema)
    start_archive(dataset.topic_stream(), archive, workspace.replay).awaitTermination()
    return archive.read()


def log_console_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the archive job on the topic in console mode and return every emitted row."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    output_log = BatchOutputLog(spark, workspace / "transcript")
    run_with_retries(
        lambda: start_console(
            dataset.topic_stream(), workspace.replay, transcript=output_log
        ),
        attempts=3,
    )
    return output_log.read()
