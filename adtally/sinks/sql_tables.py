"""Keyed tables in a relational database, written by the executors through a DB-API client."""

from __future__ import annotations

import hashlib
import importlib
import json
import logging
from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass, field
from functools import partial
from itertools import islice
from typing import Any
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, Row

from adtally.schema import enforce_schema
from adtally.sinks.tables import TableSpec, text

logger = logging.getLogger(__name__)

# Dead-letter table holding the latest rejected row for each table and key, as JSON.
REJECTED_ROWS = TableSpec(
    "refused_rows", text("table_name", "key_digest"), text("content", "reason")
)


@dataclass(frozen=True)
class Dialect:
    """Database-specific upsert syntax and types. ``text_key`` compares exactly; ``long_text`` fits any string."""

    quote: str
    placeholder: str
    on_conflict: str
    incoming: str
    text_key: str
    long_text: str = "text"

    def name(self, identifier: str) -> str:
        return self.quote + identifier.replace(self.quote, self.quote * 2) + self.quote

    def create_statement(self, layout: TableSpec) -> str:
        key_defs = [
            f"{self.name(name)} {self.text_key if dtype == 'string' else dtype} NOT NULL"
            for name, dtype in layout.keys.items()
        ]
        value_defs = [
            f"{self.name(name)} {self.long_text if dtype == 'string' else dtype}"
            for name, dtype in layout.values.items()
        ]
        primary_key = f"PRIMARY KEY ({', '.join(map(self.name, layout.keys))})"
        return f"CREATE TABLE IF NOT EXISTS {self.name(layout.name)} ({', '.join([*key_defs, *value_defs, primary_key])})"

    def upsert_statement(self, layout: TableSpec, null_replaces: bool = False) -> str:
        table = self.name(layout.name)
        update_template = (
            "{column} = {incoming}"
            if null_replaces
            else "{column} = COALESCE({incoming}, {table}.{column})"
        )
        assignments = ", ".join(
            update_template.format(
                table=table, column=column, incoming=self.incoming.format(column)
            )
            for column in map(self.name, layout.values)
        )
        return (
            f"INSERT INTO {table} ({', '.join(map(self.name, layout.columns))}) "
            f"VALUES ({', '.join(self.placeholder for _ in layout.columns)}) "
            f"{self.on_conflict.format(', '.join(map(self.name, layout.keys)))} {assignments}"
        )


MYSQL = Dialect(
    "`", "%s", "ON DUPLICATE KEY UPDATE", "VALUES({})", "varbinary(255)", "longtext"
)
POSTGRESQL = Dialect('"', "%s", "ON CONFLICT ({}) DO UPDATE SET", "excluded.{}", "text")
SQLITE = Dialect('"', "?", "ON CONFLICT ({}) DO UPDATE SET", "excluded.{}", "text")


@dataclass(frozen=True)
class SqlStore:
    """A database-backed store. ``connect`` is serialized to the executors; ``connections`` caps concurrent writers."""

    connect: Callable[[], Any] = field(repr=False)
    dialect: Dialect
    connections: int = 8
    rows_per_transaction: int = 2000

    @classmethod
    def from_url(cls, url: str, password: str | None = None) -> SqlStore:
        """Open ``mysql://user@host/db`` (requires PyMySQL), ``postgresql://user@host/db`` (requires psycopg) or,
        for a local session only, ``sqlite:///path``.
        """
        url_parts = urlsplit(url)
        database = unquote(url_parts.path)
        login_args = {
            "host": url_parts.hostname,
            "port": url_parts.port,
            "user": url_parts.username,
            "password": password,
        }
        clients = {
            "mysql": (
                "pymysql",
                MYSQL,
                {**login_args, "database": database[1:], "charset": "utf8mb4"},
            ),
            "postgresql": (
                "psycopg",
                POSTGRESQL,
                {**login_args, "dbname": database[1:]},
            ),
            "sqlite": ("sqlite3", SQLITE, {"database": database, "timeout": 120}),
        }
        if url_parts.scheme not in clients:
            raise ValueError(f"a database URL starts with one of {', '.join(clients)}")
        module_name, dialect, arguments = clients[url_parts.scheme]
        try:
            client = importlib.import_module(module_name)
        except ImportError as error:
            raise ValueError(
                f"writing to {url_parts.scheme} needs the Python package {module_name}"
            ) from error
        connect_kwargs = {
            name: value for name, value in arguments.items() if value is not None
        }
        return cls(partial(client.connect, **connect_kwargs), dialect)

    def table(self, layout: TableSpec) -> SqlTable:
        with closing(self.connect()) as connection:
            connection.cursor().execute(self.dialect.create_statement(layout))
            connection.commit()
        return SqlTable(self, layout)


@dataclass(frozen=True)
class SqlTable:
    """A database-backed ``Table``."""

    store: SqlStore
    layout: TableSpec

    def upsert(self, df: DataFrame) -> None:
        self._execute(self.store.dialect.upsert_statement(self.layout), df)

    def restate(self, df: DataFrame) -> None:
        self._execute(
            self.store.dialect.upsert_statement(self.layout, null_replaces=True), df
        )

    def _execute(self, statement: str, df: DataFrame) -> None:
        """Execute a statement for each row. Outages and other errors fail the task so that Spark retries it.

        A row rejected for its values, such as a key that is too long, would fail every replay of its batch.
        Such rows are written to ``REJECTED_ROWS`` instead, and their count is logged. Values are bound as
        parameters, never interpolated into SQL. Rows are partitioned and sorted by key to avoid lock
        contention between connections.
        """
        connect = self.store.connect
        chunk_size = self.store.rows_per_transaction
        table_name = self.layout.name
        keys = list(self.layout.keys)
        dialect = self.store.dialect
        create_rejected_sql = dialect.create_statement(REJECTED_ROWS)
        upsert_rejected_sql = dialect.upsert_statement(REJECTED_ROWS)
        rejected_count = df.sparkSession.sparkContext.accumulator(0)

        def write_or_bisect(connection: Any, chunk: list[Row]) -> None:
            try:
                connection.cursor().executemany(
                    statement, [tuple(row) for row in chunk]
                )
            except (connection.DataError, connection.IntegrityError) as error:
                connection.rollback()
                if midpoint := len(chunk) // 2:
                    write_or_bisect(connection, chunk[:midpoint])
                    write_or_bisect(connection, chunk[midpoint:])
                else:
                    key_digest = hashlib.sha256(
                        ascii(chunk[0][: len(keys)]).encode()
                    ).hexdigest()
                    row_json = json.dumps(chunk[0].asDict(), default=str)
                    connection.cursor().execute(create_rejected_sql)
                    connection.cursor().execute(
                        upsert_rejected_sql,
                        (table_name, key_digest, row_json, ascii(error)),
                    )
                    rejected_count.add(1)
            connection.commit()

        def write_partition(partition: Iterator[Row]) -> None:
            with closing(connect()) as connection:
                while chunk := list(islice(partition, chunk_size)):
                    write_or_bisect(connection, chunk)

        partitioned_df = enforce_schema(df, self.layout.columns).repartition(
            self.store.connections, *keys
        )
        partitioned_df.sortWithinPartitions(*keys).foreachPartition(write_partition)
        if rejected_count.value:
            logger.warning(
                "the database refused %d rows of %s; they are in %s",
                rejected_count.value,
                table_name,
                REJECTED_ROWS.name,
            )
