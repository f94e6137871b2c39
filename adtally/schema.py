"""Field names, event codes and schemas of the ad log."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# The JSON fields stored in the archive, in column order.
LOG_FIELDS = tuple("""
    proversion reportTag mac channel ad_type android_id provider model gaid os_version event imei mid
    packageName brand oper location_id modver language resolution sdk_version apn app_id ad_id time
    server_time platform vendor value data_source intever click_effect description zone_id uuid
    """.split())

# The fields that event counts are grouped by.
DIMENSIONS = ("location_id", "app_id", "provider", "ad_id", "ad_type", "data_source")

# The event codes that have a counter.
IMPRESSION = "100"
CLICK = "101"
PAGE_OPENED = "102"
CLOSED = "103"
DOWNLOAD_BEGUN = "801"
DOWNLOAD_DONE = "802"
INSTALL = "803"
LAUNCH = "804"
COUNTED_EVENTS = (
    IMPRESSION,
    CLICK,
    PAGE_OPENED,
    CLOSED,
    DOWNLOAD_BEGUN,
    DOWNLOAD_DONE,
    INSTALL,
    LAUNCH,
)


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to data types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def enforce_schema(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select the declared columns, failing fast if any is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'absent')}"
        for name, dtype in columns.items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise TypeError("rows do not have the declared type: " + "; ".join(mismatches))
    return df.selectExpr(*(f"`{name}`" for name in columns))


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence[Any]], columns: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame from local rows, such as model parameters, using Arrow to avoid Python workers."""
    table = pa.table(
        {name: [row[index] for row in rows] for index, name in enumerate(columns)}
    )
    return spark.createDataFrame(table, to_ddl(columns))


@dataclass(frozen=True)
class LogSchema:
    """The JSON fields that a job reads, their types, and the event time field.

    Field matching is case-sensitive; the resulting column names are lowercase.
    """

    text_fields: tuple[str, ...] = LOG_FIELDS
    long_fields: tuple[str, ...] = ()
    int_fields: tuple[str, ...] = ()
    time_field: str = "server_time"

    def __post_init__(self) -> None:
        names = [
            name.lower()
            for name in (*self.long_fields, *self.text_fields, *self.int_fields, "pt")
        ]
        if duplicates := sorted({name for name in names if names.count(name) > 1}):
            raise ValueError(
                f"more than one field would become column {', '.join(duplicates)}"
            )
        if self.time_field not in self.text_fields:
            raise ValueError(
                f"the time field {self.time_field} must be one of the text fields"
            )

    @classmethod
    def with_types(
        cls,
        long_fields: tuple[str, ...] = (),
        int_fields: tuple[str, ...] = (),
        time_field: str = "server_time",
        text_fields: tuple[str, ...] = (),
    ) -> LogSchema:
        """Create a schema with integer fields. ``text_fields`` defaults to all remaining log fields."""
        remaining = (
            name
            for name in dict.fromkeys((*LOG_FIELDS, time_field))
            if name not in long_fields + int_fields
        )
        return cls(text_fields or tuple(remaining), long_fields, int_fields, time_field)

    @classmethod
    def of_archive(
        cls, columns: Mapping[str, str], time_field: str = "server_time"
    ) -> LogSchema:
        """Infer the schema an archive was written with from its column names and types."""
        field_by_column = {name.lower(): name for name in (*LOG_FIELDS, time_field)}
        field_types = {
            field_by_column.get(name, name): dtype
            for name, dtype in columns.items()
            if name != "pt"
        }
        dtypes = ("string", "bigint", "int")
        if unsupported_fields := [
            name for name, dtype in field_types.items() if dtype not in dtypes
        ]:
            raise ValueError(
                f"not a text, long or int field: {', '.join(unsupported_fields)}"
            )
        return cls(
            *(
                tuple(name for name in field_types if field_types[name] == dtype)
                for dtype in dtypes
            ),
            time_field,
        )

    @property
    def members(self) -> dict[str, str]:
        """Mapping of JSON field name to data type: long fields, then text fields, then int fields."""
        return (
            dict.fromkeys(self.long_fields, "bigint")
            | dict.fromkeys(self.text_fields, "string")
            | dict.fromkeys(self.int_fields, "int")
        )

    @property
    def archive_columns(self) -> dict[str, str]:
        """Mapping of archive column name to data type, with the date partition column ``pt`` last."""
        return {name.lower(): dtype for name, dtype in self.members.items()} | {
            "pt": "string"
        }


FULL_LOG = LogSchema()
