"""Streaming alerts for ads whose spend has exceeded their daily budget."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from adtally.folders import ScratchTables
from adtally.functions.fields import all_not_null
from adtally.operators.billing import AMOUNT_TYPE
from adtally.operators.joins import join_lookup
from adtally.operators.running import SlicedWindow, with_running
from adtally.sinks.tables import TableSpec, Store, timestamp_columns, text
from adtally.sources.dataset import Dataset
from adtally.sources.topic import ARRIVAL_ORDER
from adtally.streaming.distinct import track_groups
from adtally.streaming.runner import StreamSettings, start_stream
from adtally.streaming.spend import priced_events
from adtally.streaming.state import get_state_store
from adtally.workspace import Workspace

_AD_DAY_KEYS = ["ad_id", "pt"]
BUDGET_ALERTS = TableSpec(
    "budget_alerts",
    text(*_AD_DAY_KEYS),
    {"budget": "decimal(18,4)"}
    | timestamp_columns("raised_at")
    | dict.fromkeys(["spend_at_alert", "spend"], AMOUNT_TYPE),
)


def start_budget_alerts(
    topic: DataFrame, budgets: DataFrame, store: Store, settings: StreamSettings
) -> StreamingQuery:
    """Upsert an alert when an ad's spend first exceeds its ``budget``, and keep the alert's spend up to date.

    Alerts persist even if refunds lower the spend. Messages are applied in arrival order, with resends deduplicated.
    """
    alerts_table = store.table(BUDGET_ALERTS)
    # Same schema as the alerts table, but covers every ad with a budget, exceeded or not.
    state_table = get_state_store(topic.sparkSession, settings).table(BUDGET_ALERTS)

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        with ScratchTables(batch_df.sparkSession, "charges") as scratch:
            # Materialize the batch even on replay: Spark's streaming state only advances when it is computed.
            charges = scratch.store(batch_df.filter("is_new").drop("is_new"))
            if state_table.note("batch") != batch_id:
                affected_keys = charges.select(_AD_DAY_KEYS).distinct()
                affected_budgets = (
                    budgets.filter(all_not_null("budget"))
                    .join(affected_keys, _AD_DAY_KEYS, "left_semi")
                    .select(*_AD_DAY_KEYS, "budget")
                )
                previous_state = scratch.store(
                    affected_budgets.join(
                        state_table.lookup(affected_keys).drop("budget"),
                        _AD_DAY_KEYS,
                        "left",
                    )
                )
                state_table.upsert(
                    _apply_charges(previous_state, charges), {"batch": batch_id}
                )
        alerts_table.upsert(state_table.last_upsert().filter(all_not_null("raised_at")))

    return start_stream(_extract_charges(topic), write_batch, settings, "update")


def _extract_charges(topic: DataFrame) -> DataFrame:
    """Return the first arrival of each priced event. Only events with a valid uuid need deduplication state."""
    events = priced_events(topic, "ad_id").filter(all_not_null("ad_id"))
    columns = [*_AD_DAY_KEYS, "price"]
    first_arrival = F.min(struct(*ARRIVAL_ORDER)).alias("first")
    with_uuid = track_groups(
        events.filter(all_not_null("uuid")),
        [*columns, "event", "value", "uuid"],
        first_arrival,
    )
    without_uuid = events.filter(isnull("uuid")).select(
        *columns, *ARRIVAL_ORDER, lit(True)
    )
    return with_uuid.select(*columns, "first.*", "is_new").union(without_uuid)


def _apply_charges(previous_state: DataFrame, charges: DataFrame) -> DataFrame:
    """Return the spend and alert state per ad and day after applying a batch of charges."""
    running_totals = with_running(
        charges,
        "added",
        F.sum,
        col("price"),
        SlicedWindow.by_minute(_AD_DAY_KEYS, *ARRIVAL_ORDER),
    )
    previous_spend = coalesce(col("spend").cast("decimal(37,4)"), lit(0))
    cumulative_spend = (previous_spend + col("added")).cast(AMOUNT_TYPE).alias("spent")
    spend_at_arrival = struct(*ARRIVAL_ORDER, cumulative_spend)
    first_over_budget = F.min(when(cumulative_spend > col("budget"), spend_at_arrival))
    return (
        join_lookup(running_totals, previous_state, _AD_DAY_KEYS, "msg_offset")
        .groupBy(*_AD_DAY_KEYS, "budget")
        .agg(
            coalesce(F.min("raised_at"), first_over_budget["arrived_at"]).alias(
                "raised_at"
            ),
            coalesce(F.min("spend_at_alert"), first_over_budget["spent"]).alias(
                "spend_at_alert"
            ),
            F.max(spend_at_arrival)["spent"].alias("spend"),
        )
    )


def ad_budget_alerts_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return each ad and day that exceeded its budget, with the alert time, spend at that time and final spend."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    topic = dataset.topic_stream_in_order(workspace / "arrivals")
    start_budget_alerts(
        topic, dataset.table("ad_budgets"), workspace.store, workspace.replay
    ).awaitTermination()
    return workspace.store.table(BUDGET_ALERTS).read()
