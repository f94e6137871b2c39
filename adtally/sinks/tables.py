"""Storage-independent interfaces for keyed tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class TableSpec:
    """A table's name, and its key and value columns with their Spark types.

    ``order`` lists the SQL expressions used to sort stored rows, which enables data skipping on lookups.
    """

    name: str
    keys: Mapping[str, str]
    values: Mapping[str, str]
    order: Sequence[str] = field(default=(), compare=False)

    @property
    def columns(self) -> dict[str, str]:
        return {**self.keys, **self.values}


def text(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


def long_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "bigint")


def timestamp_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "timestamp")


class Table(Protocol):
    """A table with one row per key and idempotent batch writes."""

    def upsert(self, df: DataFrame) -> None:
        """Insert or update rows by key. Keys in ``df`` must be unique.

        Non-null values overwrite stored values and nulls leave them unchanged, so the write is idempotent.
        """

    def restate(self, df: DataFrame) -> None:
        """Like ``upsert``, but nulls also overwrite stored values."""


class Store(Protocol):
    """A storage backend for tables: a directory or a database."""

    def table(self, layout: TableSpec) -> Table:
        """Return the table for this spec, which is empty until first written to."""
