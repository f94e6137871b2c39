"""Daily event counts, their write rules and their target counter tables.

A count is the number of rows with a non-null ``imei``, including duplicates. A group with no such rows counts 0,
which is distinct from a counter that was never written. All transforms support both streaming and batch input.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    date_sub,
    get,
    isnull,
    lit,
    posexplode,
    when,
)

from adtally.functions.times import current_day, parse_day, shift_day, utc_date, utc_day
from adtally.operators.columns import with_event_time
from adtally.schema import COUNTED_EVENTS, DIMENSIONS, LOG_FIELDS
from adtally.sinks.tables import TableSpec, Store, long_columns, text

COUNT_KEYS = (*DIMENSIONS, "event")
COUNTER_KEYS = (*DIMENSIONS, "pt")
COUNTERS = {f"event{code}": code for code in COUNTED_EVENTS}

FRESH_DAYS = 2
NULL_KEY = "null"


def counter_layout(name: str) -> TableSpec:
    return TableSpec(name, text(*COUNTER_KEYS), long_columns(*COUNTERS))


@dataclass(frozen=True)
class CounterTarget:
    """A counter table and its optional ``field = value`` filter. Without a filter, it receives all rows."""

    name: str
    field: str | None = None
    value: str | None = None

    @property
    def layout(self) -> TableSpec:
        return counter_layout(self.name)

    def takes(self) -> Column:
        return col(self.field).eqNullSafe(self.value) if self.field else lit(True)


# Counter tables and the jobs that populate them.
CP = CounterTarget("data_cp_mid_count")
APK = CounterTarget("data_apk_mid_count", "ad_type", "apk")
LINK = CounterTarget("data_link_mid_count", "ad_type", "link")
GS = CounterTarget("data_gs_mid_count", "data_source", "gs")
ALL_TARGETS = (CP, APK, LINK, GS)
COUNTER_JOBS = {"cp": (CP,), "apk_link": (APK, LINK), "gs": (GS,)}


def matches_any_target(targets: Sequence[CounterTarget]) -> Column:
    return reduce(or_, (target.takes() for target in targets))


def is_counted_event() -> Column:
    """Return whether the event code has a counter. A null code yields false rather than null."""
    return col("event").isNotNull() & col("event").isin(*COUNTED_EVENTS)


def resolve_today(today: str | None) -> Column:
    """Return ``today`` as a date column, defaulting to the current UTC date of each batch."""
    return lit(parse_day(today)) if today else utc_date(current_timestamp())


def is_in_write_window(today: Column) -> Column:
    """Return whether ``event_time`` is in the write window: yesterday, today or any later day."""
    return utc_date("event_time") > date_sub(today, FRESH_DAYS)


def get_last_stale_day(today: str | None) -> str:
    """Return the day key of the last day before the write window."""
    return shift_day(today or current_day(), -FRESH_DAYS)


def count_by_day(log_df: DataFrame, keys: Sequence[str] = COUNT_KEYS) -> DataFrame:
    """Compute a ``count`` by the given log fields and the UTC day of ``server_time``, preserving null keys."""
    columns = {
        alias: name.lower() for name in LOG_FIELDS for alias in (name, name.lower())
    }
    if unknown := [key for key in keys if key not in columns]:
        raise ValueError(f"not a log field: {', '.join(unknown)}")
    group_cols = list(dict.fromkeys(columns[key] for key in keys))
    return (
        with_event_time(log_df)
        .groupBy(*group_cols, utc_day("event_time").alias("pt"))
        .agg(F.count("imei").alias("count"))
        .select(*group_cols, "count", "pt")
    )


def build_counter_keys() -> list[Column]:
    """Return the counter key columns. Keys are not nullable, so null dimensions become the string ``null``."""
    return [
        *(coalesce(name, lit(NULL_KEY)).alias(name) for name in DIMENSIONS),
        col("pt"),
    ]


def row_count() -> Column:
    """Return a log row's counter increment: 1 if ``imei`` is non-null, otherwise 0."""
    return col("imei").isNotNull().cast("bigint")


def build_counter_aggregates(count: Column, prefix: str = "") -> list[Column]:
    """Build one aggregate per counter that sums ``count`` for its event code, or is null if there are no counts."""
    return [
        F.sum(when(col("event") == code, count)).alias(prefix + name)
        for name, code in COUNTERS.items()
    ]


def aggregate_wide_counts(log_df: DataFrame) -> DataFrame:
    """Aggregate log rows that have a day key into wide counter rows, using a single aggregation and no pivot."""
    filtered = log_df.filter(is_counted_event() & col("pt").isNotNull())
    return filtered.groupBy(*build_counter_keys()).agg(
        *build_counter_aggregates(row_count())
    )


def align_counter_tables(
    left: DataFrame, right: DataFrame, names: tuple[str, str]
) -> DataFrame:
    """Full outer join two counter tables, returning both counts for each key and ``event`` counted in either."""
    left, right = (
        df.select(*COUNTER_KEYS, array(*COUNTERS).alias(name))
        for df, name in zip((left, right), names)
    )
    return (
        left.join(right, list(COUNTER_KEYS), "full")
        .select("*", posexplode(lit(list(COUNTED_EVENTS))).alias("place", "event"))
        .select(
            *COUNTER_KEYS, "event", *(get(name, "place").alias(name) for name in names)
        )
        .dropna(how="all", subset=list(names))
    )


def classify_discrepancy(stored_col: str, recount_col: str) -> Column:
    """Classify the mismatch between a stored count and its recount. Assumes that they differ."""
    return (
        when(isnull(stored_col), "missing")
        .when(isnull(recount_col), "unbacked")
        .when(col(stored_col) < col(recount_col), "low")
        .otherwise("high")
    )


class CounterTables:
    """A set of counter tables in one store that are written and read together."""

    def __init__(
        self, store: Store, targets: Sequence[CounterTarget] = ALL_TARGETS
    ) -> None:
        self.tables = {target: store.table(target.layout) for target in targets}

    def upsert(self, counters: DataFrame) -> None:
        """Upsert the matching rows into each table. The input is read once per table, so cache or materialize it."""
        for target, table in self.tables.items():
            table.upsert(counters.filter(target.takes()))

    def read(self) -> DataFrame:
        """Union all tables, adding the table name as ``target``. Only Parquet tables can be read."""
        dfs = [
            table.read().select(lit(t.name).alias("target"), "*")
            for t, table in self.tables.items()
        ]
        return reduce(DataFrame.unionByName, dfs)
