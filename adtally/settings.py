"""Source and sink configuration for a deployment's jobs."""

from __future__ import annotations

import os
import re
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from pathlib import Path

from pyspark.sql import SparkSession

from adtally.functions.times import parse_day
from adtally.sinks.parquet_tables import ParquetStore
from adtally.sinks.sql_tables import SqlStore
from adtally.sinks.tables import Store
from adtally.sources.topic import KafkaTopic, StoredTopic
from adtally.streaming.runner import MAX_ATTEMPTS

ENVIRONMENT_PREFIX = "ADTALLY_"
ENDLESS = "endless"


class SettingsError(ValueError):
    """Raised when a setting is missing, unknown or invalid."""


def _setting_field(description: str, secret: bool = False) -> str | None:
    return field(
        default=None,
        repr=not secret,
        metadata={"meaning": description, "secret": secret},
    )


@dataclass(frozen=True)
class Settings:
    """Source and sink settings. Each job requires only the ones it uses."""

    brokers: str | None = _setting_field("Kafka bootstrap servers")
    topic: str | None = _setting_field("name of the Kafka topic")
    starting_offsets: str | None = _setting_field(
        "where a new checkpoint begins: latest (default), earliest or JSON offsets"
    )
    max_messages: str | None = _setting_field(
        "most Kafka messages to take in one trigger; the rest wait for the next"
    )
    replay: str | None = _setting_field(
        "Parquet dump of the topic to read instead of Kafka"
    )
    database: str | None = _setting_field(
        "URL of the database with the counter and user report tables"
    )
    database_password: str | None = _setting_field(
        "password of the database", secret=True
    )
    tables: str | None = _setting_field(
        "folder for Parquet tables; also for those of the database if there is none"
    )
    checkpoints: str | None = _setting_field(
        "folder under which each streaming job keeps its checkpoint"
    )
    attempts: str | None = _setting_field(
        f"failures in a row that end a stream: a number (default {MAX_ATTEMPTS}) or {ENDLESS}"
    )
    today: str | None = _setting_field(
        "the day by which counts are fresh; by default the current UTC day"
    )

    def __post_init__(self) -> None:
        if self.today:
            parse_day(self.today)
        if self.max_messages and not self.max_messages.isdecimal():
            raise SettingsError(
                f"max_messages must be a whole number, not {self.max_messages!r}"
            )
        if self.attempts and not re.fullmatch(f"[1-9][0-9]*|{ENDLESS}", self.attempts):
            raise SettingsError(
                f"attempts must be a number from 1 or the word {ENDLESS}, not {self.attempts!r}"
            )

    @classmethod
    def load(
        cls,
        config_path: str | None = None,
        overrides: Mapping[str, str | None] | None = None,
    ) -> Settings:
        """Load from a TOML file, ``ADTALLY_<NAME>`` environment variables and overrides, in increasing precedence."""
        names = [setting.name for setting in fields(cls)]
        values = tomllib.loads(Path(config_path).read_text()) if config_path else {}
        if unknown_keys := sorted(set(values) - set(names)):
            raise SettingsError(
                f"unknown settings in {config_path}: {', '.join(unknown_keys)}"
            )
        for name in names:
            values[name] = (overrides or {}).get(name) or os.getenv(
                ENVIRONMENT_PREFIX + name.upper(), values.get(name)
            )
        return cls(**{name: str(value) for name, value in values.items() if value})

    def require(self, name: str) -> str:
        if not (value := getattr(self, name)):
            raise SettingsError(
                f"this job needs the setting {name} (--{name} or {ENVIRONMENT_PREFIX}{name.upper()})"
            )
        return value

    def source(self) -> KafkaTopic | StoredTopic:
        if self.replay:
            return StoredTopic(self.replay)
        return KafkaTopic(
            self.require("brokers"),
            self.require("topic"),
            self.starting_offsets or KafkaTopic.starting_offsets,
            max_messages_per_trigger=(
                int(self.max_messages) if self.max_messages else None
            ),
        )

    def report_store(self, spark: SparkSession) -> Store:
        """Return the store for the counter and user report tables: the database if configured, otherwise Parquet."""
        return (
            SqlStore.from_url(self.database, self.database_password)
            if self.database
            else self.parquet_store(spark)
        )

    def parquet_store(self, spark: SparkSession) -> ParquetStore:
        return ParquetStore(spark, self.require("tables"))

    def attempt_limit(self) -> int | None:
        return None if self.attempts == ENDLESS else int(self.attempts or MAX_ATTEMPTS)

    def checkpoint(self, job_name: str) -> str:
        return f"{self.require('checkpoints')}/{job_name}"
