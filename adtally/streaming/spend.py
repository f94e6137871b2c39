"""Running daily spend per ad, used to pace or stop an ad before its budget is exhausted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from adtally.functions.fields import all_not_null, is_event, price, valid_uuid_or_null
from adtally.operators.billing import AMOUNT_TYPE, BILLED_EVENTS
from adtally.operators.columns import with_event_time
from adtally.sinks.tables import TableSpec, Store, long_columns, text
from adtally.sources.dataset import Dataset
from adtally.sources.messages import may_contain, parse_fields
from adtally.streaming.distinct import track_groups
from adtally.streaming.runner import StreamSettings, start_stream
from adtally.streaming.state import RunningTotals
from adtally.workspace import Workspace

AD_SPEND = TableSpec(
    "ad_spend",
    text("pt", "provider", "ad_id"),
    long_columns("priced_events") | {"amount": AMOUNT_TYPE},
)

_NO_ID_COLUMNS = long_columns("unnamed_events") | dict.fromkeys(
    ["charges", "refunds"], AMOUNT_TYPE
)
_SPEND_TOTALS = TableSpec(
    "spend_totals",
    AD_SPEND.keys,
    long_columns("named_events") | {"named_amount": AMOUNT_TYPE} | _NO_ID_COLUMNS,
)


def priced_events(topic: DataFrame, *fields: str) -> DataFrame:
    """Return billable events with a valid timestamp and ``price``. Invalid ``uuid`` values are set to null."""
    messages_df = parse_fields(
        topic.filter(may_contain("event", *BILLED_EVENTS)),
        *fields,
        "event",
        "value",
        "uuid",
    )
    priced_df = with_event_time(messages_df).withColumns(
        {"price": price(), "uuid": valid_uuid_or_null()}
    )
    return priced_df.filter(is_event(*BILLED_EVENTS) & all_not_null("price"))


def start_ad_spend(
    topic: DataFrame, store: Store, settings: StreamSettings
) -> StreamingQuery:
    """Start a query that sums billable event prices per day and ad, deduplicating events within each day.

    Only events with a valid UUID get their own state row. The rest share one row per ad and day, which tracks
    charges and refunds separately so that both totals increase monotonically.
    """
    table = store.table(AD_SPEND)
    totals = RunningTotals(
        topic.sparkSession, settings, _SPEND_TOTALS, absolute=_NO_ID_COLUMNS
    )
    has_uuid = all_not_null("uuid")
    amount = col("price")
    events_df = priced_events(topic, "provider", "ad_id")
    events_df = track_groups(
        events_df.withColumn(
            "identity", when(has_uuid, struct("uuid", "event", "price"))
        ),
        [*AD_SPEND.keys, "identity"],
        count_if(~has_uuid).alias("unnamed_events"),
        F.sum(when(~has_uuid & (amount > 0), amount).otherwise(0)).alias("charges"),
        F.sum(when(~has_uuid & (amount < 0), -amount).otherwise(0)).alias("refunds"),
    )

    def write_batch(updates_df: DataFrame, batch_name: str) -> None:
        new_price = when(col("is_new"), col("identity.price"))
        uuid_aggs = count(new_price).alias("named_events"), coalesce(
            F.sum(new_price), lit(0)
        ).alias("named_amount")
        per_ad_df = updates_df.groupBy(*AD_SPEND.keys).agg(
            *uuid_aggs, *(F.max(name).alias(name) for name in _NO_ID_COLUMNS)
        )
        totals_df = totals.add(per_ad_df, batch_name).withColumn(
            "priced_events", expr("named_events + unnamed_events")
        )
        table.upsert(
            totals_df.withColumn(
                "amount", expr("named_amount + charges - refunds").cast(AMOUNT_TYPE)
            )
        )

    return start_stream(events_df, write_batch, settings, "update")


def ad_spend_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the deduplicated count of priced events and the exact spend per ad and day."""
    workspace = Workspace(spark, work_dir)
    start_ad_spend(
        Dataset(spark, data_dir).topic_stream(), workspace.store, workspace.replay
    ).awaitTermination()
    return workspace.store.table(AD_SPEND).read()
