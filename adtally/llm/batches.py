"""Helpers for applying Python functions to small Arrow batches on executors, and shared array utilities."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from adtally.folders import HadoopDirectory, get_shared_dir

# Intermediate arrays are tens of times larger than the input text. This size keeps them close to the CPU cache size.
BATCH_BYTES = 1 << 20

Columns = Sequence[Sequence | np.ndarray | pa.Array]

_shipped_app_ids: set[str] = set()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition. It must yield lists of columns in ``schema`` order.

    ``func`` receives the partition in batches of about ``BATCH_BYTES`` of text. Oversized rows are never split.
    """
    _ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(
            chunk for batch in batches for chunk in _split_batch(batch)
        ):
            if len(columns) and len(columns[0]):
                yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Like ``map_partitions``, but apply ``func`` to one batch at a time."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``func`` with the values of each row and return the tuples it yields as a DataFrame."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return rows_to_batches(
            result for row in iter_rows(batches) for result in func(*row)
        )

    return map_partitions(df, process_partition, schema)


def map_values(
    spark: SparkSession, column: Column, func: Callable, result_type: str
) -> Column:
    """Apply ``func`` to each non-null value using an Arrow UDF. The row's other columns stay in the JVM."""
    _ship_library(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [func(value.as_py()) if value.is_valid else None for value in batch],
            arrow_type,
        )

    return arrow_udf(process_batch, result_type)(column)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def rows_to_batches(rows: Iterable[tuple]) -> Iterator[Columns]:
    """Buffer row tuples into columnar batches of about ``BATCH_BYTES``."""
    buffered_rows, estimated_bytes = [], 0
    for row in rows:
        buffered_rows.append(row)
        estimated_bytes += sum(
            len(value) if isinstance(value, str | bytes) else 16 for value in row
        )
        if estimated_bytes >= BATCH_BYTES:
            yield list(zip(*buffered_rows))
            buffered_rows, estimated_bytes = [], 0
    yield list(zip(*buffered_rows))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def get_binary_buffers(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a binary array's bytes, and its value offsets. The array must not contain nulls."""
    _, offset_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(array) + 1, 4 * array.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``data`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    row_sizes = np.zeros(batch.num_rows, np.int64)
    for column in batch.columns:
        if column.type in (pa.binary(), pa.string()):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    chunk_starts = np.flatnonzero(
        np.diff(lengths_to_offsets(row_sizes)[:-1] // BATCH_BYTES, prepend=-1)
    )
    for start, end in pairwise([*chunk_starts, batch.num_rows]):
        yield batch.slice(start, end - start)


def _ship_library(spark: SparkSession) -> None:
    """Distribute the package source to executors once per application, so they do not need it installed."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    if package_dir.is_dir():
        with zipfile.ZipFile(
            zip_buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as zip_file:
            for source_file in package_dir.rglob("*.py"):
                zip_file.write(source_file, source_file.relative_to(package_dir.parent))
        shared_dir = HadoopDirectory(spark, get_shared_dir(spark))
        zip_name = shared_dir.new_name(f"{package_dir.name}-") + ".zip"
        shared_dir.create(zip_name, zip_buffer.getvalue())
        sc.addPyFile(shared_dir / zip_name)
    _shipped_app_ids.add(sc.applicationId)
