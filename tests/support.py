"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type

from adtally.folders import HadoopDirectory
from adtally.schema import FULL_LOG
from adtally.sql import expand_shared_views

TOPIC_SCHEMA = pa.schema(
    {
        "msg_offset": pa.int64(),
        "partition_no": pa.int64(),
        "arrived_at": pa.timestamp("us", "UTC"),
        "value": pa.binary(),
    }
)
LOG_SCHEMA = pa.schema(dict.fromkeys(FULL_LOG.archive_columns, pa.string()))

NOON = datetime(2024, 3, 10, 12)


def clock(seconds: float = 0, start: datetime = NOON) -> str:
    """Return ``start`` plus ``seconds``, formatted as a ``server_time`` string."""
    return (start + timedelta(seconds=seconds)).isoformat(" ")


def make_log_table(rows: Iterable[Mapping]) -> pa.Table:
    """Build a log archive table from partial rows; ``pt`` defaults to the date part of ``server_time``."""
    return pa.Table.from_pylist(
        [{"pt": (row.get("server_time") or "")[:10] or None, **row} for row in rows],
        LOG_SCHEMA,
    )


def make_log_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_log_table(rows))


def make_topic_table(
    values: Iterable[Mapping | bytes | None],
    first_offset: int = 0,
    arrived_at: datetime = NOON,
) -> pa.Table:
    """Build a table of topic messages with consecutive offsets. Mappings are serialized as JSON."""
    rows = [
        {
            "msg_offset": offset,
            "partition_no": 0,
            "arrived_at": arrived_at.replace(tzinfo=UTC),
            "value": (
                json.dumps(value).encode() if isinstance(value, Mapping) else value
            ),
        }
        for offset, value in enumerate(values, first_offset)
    ]
    return pa.Table.from_pylist(rows, TOPIC_SCHEMA)


def append_table_file(data_dir: Path, table_name: str, rows: pa.Table) -> None:
    """Append rows to a table in ``data_dir`` as a new Parquet part file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


@contextmanager
def crash_at(operation: str, call: int = 1) -> Iterator[None]:
    """Make a ``HadoopDirectory`` method fail from call number ``call`` onwards, and expect the block to raise that error."""
    original = getattr(HadoopDirectory, operation)
    call_counter = count(1)

    def inject_failure(*args):
        if next(call_counter) >= call:
            raise OSError("crash made up for the test")
        return original(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="made up for the test"
    ):
        patch.setattr(HadoopDirectory, operation, inject_failure)
        yield


def run_sql(data_dir: Path | str, statement: str) -> pa.Table:
    """Run a self-contained SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(statement).arrow())


def fetch_sql_rows(data_dir: Path | str, statement: str) -> list[tuple]:
    return collect_rows(run_sql(data_dir, expand_shared_views(statement)))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, with timestamps converted to timezone-naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        c.cast(pa.timestamp("us")) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    return sort_rows(zip(*(column.to_pylist() for column in columns)))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, ignoring row order and floating-point rounding differences."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        matches = [
            (
                math.isclose(a, b, rel_tol=1e-8)
                if isinstance(a, float) and isinstance(b, float)
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        ]
        assert all(matches), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    assert actual.columns == expected.column_names, (
        actual.columns,
        expected.column_names,
    )
    table = actual.toArrow()
    assert _get_spark_types(table) == _get_spark_types(expected), (
        _get_spark_types(table),
        _get_spark_types(expected),
    )
    assert_same_rows(collect_rows(table), collect_rows(expected))


def _get_spark_types(table: pa.Table) -> list[str]:
    """Return the Spark type of each column. DuckDB timestamps are timezone-naive but represent UTC."""
    return [
        from_arrow_type(arrow_type).simpleString() for arrow_type in table.schema.types
    ]
