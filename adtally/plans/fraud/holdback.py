"""Settlement amounts attributed to suspect users and withheld pending review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.folders import materialize
from adtally.operators.handsets import filter_valid_imeis, find_shared_imeis
from adtally.operators.joins import join_lookup
from adtally.plans.ads.providers import compute_monthly_settlement
from adtally.plans.fraud.invalid_traffic import score_entities, warning_signs
from adtally.sources.dataset import Dataset


def compute_withheld_amounts(log: DataFrame, suspects: DataFrame) -> DataFrame:
    """Compute the monthly settlement for only the rows whose ``imei`` is in ``suspects``.

    Default and shared imeis are excluded, since most devices using them are not involved in the suspect activity.
    """
    suspect_imeis = materialize(
        filter_valid_imeis(suspects.select("imei"), find_shared_imeis(log), "imei"),
        "suspects",
    )
    return compute_monthly_settlement(
        join_lookup(log, suspect_imeis, ["imei"], "server_time", "left_semi")
    )


def settlement_holdback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly amounts per provider and app generated by users flagged for invalid traffic."""
    log = Dataset(spark, data_dir).log()
    flagged_users = score_entities(
        warning_signs(log).filter("entity_type = 'user'")
    ).filter("flagged")
    return compute_withheld_amounts(
        log, flagged_users.withColumnRenamed("entity_id", "imei")
    )
