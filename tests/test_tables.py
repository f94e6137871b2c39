"""Check that keyed tables behave consistently across the Parquet and SQL stores."""

import json
import sqlite3
from contextlib import closing
from random import Random

import pytest
from py4j.protocol import Py4JJavaError

from adtally.folders import HadoopDirectory
from adtally.schema import create_local_dataframe
from adtally.sinks import parquet_tables
from adtally.sinks.parquet_tables import ParquetStore
from adtally.sinks.sql_tables import MYSQL, POSTGRESQL, SqlStore
from adtally.sinks.tables import TableSpec, long_columns, text
from tests.support import crash_at, sort_rows, collect_rows

CLICKS = TableSpec("clicks", text("ad_id", "pt"), long_columns("shown", "clicked"))
DAY = "2024-03-10"


def upsert(spark, table, *rows, **options):
    table.upsert(create_local_dataframe(spark, rows, CLICKS.columns), **options)


def execute(db_path, statement):
    with closing(sqlite3.connect(db_path)) as connection:
        return sort_rows(connection.execute(statement))


@pytest.fixture
def parquet_table(spark, tmp_path):
    return ParquetStore(spark, str(tmp_path)).table(CLICKS)


@pytest.fixture(params=["parquet", "sqlite"])
def table_and_reader(request, parquet_table, tmp_path):
    if request.param == "parquet":
        return parquet_table, lambda: collect_rows(parquet_table.read())
    db_path = tmp_path / "reports.db"
    return SqlStore.from_url(f"sqlite://{db_path}").table(CLICKS), lambda: execute(
        db_path, "SELECT * FROM clicks"
    )


def test_upsert_applies_only_non_null_values_and_is_idempotent(spark, table_and_reader):
    table, read_rows = table_and_reader
    assert read_rows() == []
    upsert(spark, table, ("a", DAY, 5, 2), ("b", DAY, 7, None))
    for _ in range(2):
        upsert(spark, table, ("a", DAY, None, 0), ("c", DAY, None, 1))
        assert read_rows() == [
            ("a", DAY, 5, 0),
            ("b", DAY, 7, None),
            ("c", DAY, None, 1),
        ]


def test_restated_nulls_persist_after_compaction(spark, table_and_reader, monkeypatch):
    monkeypatch.setattr(parquet_tables, "MAX_REVISIONS", 3)
    table, read_rows = table_and_reader
    other_rows = [(f"ad{n}", DAY, n, n) for n in range(3000)]
    upsert(spark, table, ("a", DAY, 5, 2), *other_rows)
    table.restate(create_local_dataframe(spark, [("a", DAY, None, 3)], CLICKS.columns))
    for clicks in (4, 5):
        upsert(spark, table, ("a", DAY, None, clicks))
        assert read_rows() == sort_rows([("a", DAY, None, clicks), *other_rows])


def test_keys_are_stored_verbatim_and_compared_exactly(spark, table_and_reader):
    table, read_rows = table_and_reader
    # The SQL injection payload is synthetic test data.
    keys = [
        "a",
        "A",
        "a ",
        "",
        'b"q',
        "'); DROP TABLE clicks; --",
        "%s?\\",
        "\U0001f600",
    ]
    rows = [(key, DAY, i, None) for i, key in enumerate(keys)]
    upsert(spark, table, *rows)
    assert read_rows() == sort_rows(rows)


def test_upsert_rejects_mismatched_column_types(spark, table_and_reader):
    table, read_rows = table_and_reader
    with pytest.raises(TypeError, match="shown should be bigint but is string"):
        table.upsert(
            create_local_dataframe(spark, [("a", DAY, "1", "2")], text(*CLICKS.columns))
        )
    assert read_rows() == []


def test_database_error_fails_the_write(spark, tmp_path):
    table = SqlStore.from_url(f"sqlite://{tmp_path}/reports.db").table(CLICKS)
    execute(tmp_path / "reports.db", "ALTER TABLE clicks RENAME TO elsewhere")
    with pytest.raises(Py4JJavaError, match="no such table"):
        upsert(spark, table, ("a", DAY, 1, 1))


def test_rows_rejected_by_database_are_quarantined_and_logged(spark, tmp_path, caplog):
    db_path = tmp_path / "reports.db"
    execute(
        db_path,
        "CREATE TABLE clicks (ad_id CHECK (length(ad_id) < 9), pt, shown, clicked, UNIQUE (ad_id, pt))",
    )
    table = SqlStore.from_url(f"sqlite://{db_path}").table(CLICKS)
    valid_rows = [(f"ad{i}", DAY, 1, 1) for i in range(100)]
    for clicks in (1, 2):
        upsert(spark, table, *valid_rows, ("x" * 300, DAY, 5, clicks))
    ((table_name, content),) = execute(
        db_path, "SELECT table_name, content FROM refused_rows"
    )
    assert execute(db_path, "SELECT * FROM clicks") == sort_rows(valid_rows)
    assert (table_name, json.loads(content)) == (
        "clicks",
        {"ad_id": "x" * 300, "pt": DAY, "shown": 5, "clicked": 2},
    )
    assert "refused 1 rows of clicks" in caplog.text


def test_mysql_and_postgresql_dialects_generate_upsert_sql():
    spec = TableSpec("t", text("pt"), long_columns("n"))
    assert MYSQL.upsert_statement(spec) == (
        "INSERT INTO `t` (`pt`, `n`) VALUES (%s, %s) ON DUPLICATE KEY UPDATE `n` = COALESCE(VALUES(`n`), `t`.`n`)"
    )
    assert POSTGRESQL.upsert_statement(spec) == (
        'INSERT INTO "t" ("pt", "n") VALUES (%s, %s) '
        'ON CONFLICT ("pt") DO UPDATE SET "n" = COALESCE(excluded."n", "t"."n")'
    )
    with pytest.raises(ValueError, match="starts with one of"):
        SqlStore.from_url("reports.db")


def test_compaction_preserves_values_and_limits_file_count(
    spark, parquet_table, tmp_path, monkeypatch
):
    monkeypatch.setattr(parquet_tables, "MAX_REVISIONS", 3)
    rng, expected = Random(1), {}
    for step in range(14):
        rows = [
            (ad_id, DAY, *rng.choices([None, step], k=2))
            for ad_id in rng.sample([None, *"abcde"], 3)
        ]
        upsert(spark, parquet_table, *rows)
        for row in rows:
            expected[row[0]] = [
                old if new is None else new
                for old, new in zip(expected.get(row[0], row), row)
            ]
    assert collect_rows(parquet_table.read()) == sort_rows(expected.values())
    assert len(list(tmp_path.glob("clicks/revision-*"))) <= 6


def test_compaction_retains_files_from_previous_runs(
    spark, parquet_table, tmp_path, monkeypatch
):
    monkeypatch.setattr(parquet_tables, "MAX_REVISIONS", 2)
    upsert(spark, ParquetStore(spark, str(tmp_path)).table(CLICKS), ("a", DAY, 1, 1))
    existing_paths = set(tmp_path.rglob("*"))
    for step in range(5):
        upsert(spark, parquet_table, ("a", DAY, step, None))
    assert existing_paths <= set(tmp_path.rglob("*"))


def test_unmodified_days_are_read_without_reaggregation(
    spark, parquet_table, monkeypatch
):
    upsert(
        spark,
        parquet_table,
        ("a", DAY, 1, 1),
        ("b", DAY, 2, 2),
        ("a", "2024-03-01", 3, 3),
        ("a", None, 4, 4),
    )
    upsert(spark, parquet_table, ("a", DAY, None, 5))
    expected = [
        ("a", None, 4, 4),
        ("a", "2024-03-01", 3, 3),
        ("a", DAY, 1, 5),
        ("b", DAY, 2, 2),
    ]
    assert collect_rows(parquet_table.read()) == expected
    monkeypatch.setattr(parquet_tables, "MIN_SPLIT_BYTES", 0)
    assert collect_rows(parquet_table.read()) == expected
    assert (
        parquet_table.read()._jdf.queryExecution().optimizedPlan().nodeName() == "Union"
    )


def test_rows_and_metadata_are_committed_atomically(spark, parquet_table):
    upsert(spark, parquet_table, ("a", DAY, 1, 1), notes={"batch": "first"})
    with crash_at("move"):
        upsert(spark, parquet_table, ("a", DAY, 2, 2), notes={"batch": "second"})
    assert (parquet_table.note("batch"), collect_rows(parquet_table.read())) == (
        "first",
        [("a", DAY, 1, 1)],
    )


def test_writer_retries_commit_after_concurrent_write(
    spark, parquet_table, tmp_path, monkeypatch
):
    def create_after_concurrent_write(directory, name, content):
        monkeypatch.undo()
        upsert(
            spark,
            ParquetStore(spark, str(tmp_path)).table(CLICKS),
            ("a", DAY, 1, 1),
            ("b", DAY, 1, 1),
        )
        return directory.create(name, content)

    monkeypatch.setattr(HadoopDirectory, "create", create_after_concurrent_write)
    upsert(spark, parquet_table, ("a", DAY, 2, None))
    assert collect_rows(parquet_table.read()) == [("a", DAY, 2, 1), ("b", DAY, 1, 1)]


def test_reading_table_with_mismatched_schema_raises(spark, parquet_table, tmp_path):
    upsert(spark, parquet_table, ("a", DAY, 1, 1))
    with pytest.raises(TypeError, match="another layout"):
        ParquetStore(spark, str(tmp_path)).table(
            TableSpec("clicks", text("ad_id"), CLICKS.values)
        ).read()


def test_lookup_returns_latest_rows_and_supports_null_and_partial_keys(
    spark, parquet_table
):
    upsert(
        spark,
        parquet_table,
        ("a", DAY, 1, 1),
        (None, DAY, 2, 2),
        ("a", None, 3, 3),
        ("a", "2024-03-09", 4, 4),
    )
    upsert(spark, parquet_table, (None, DAY, 5, None))
    keys_df = create_local_dataframe(
        spark, [(None, DAY), (None, DAY), ("a", None), ("z", DAY)], CLICKS.keys
    )
    assert collect_rows(parquet_table.lookup(keys_df)) == [
        (None, DAY, 5, 2),
        ("a", None, 3, 3),
    ]
    assert parquet_table.lookup(keys_df.select("ad_id")).count() == 4
