"""Detection and filtering of IMEIs that do not identify a single device."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct

from adtally.folders import materialize
from adtally.functions.fields import has_valid_imei, null_if_empty
from adtally.operators.joins import join_lookup

# A reset changes a device's system ids but never its model. Two models may just be spelling variants of one name.
SHARED_IMEI_MIN_MODELS = 3


def find_shared_imeis(log_df: DataFrame) -> DataFrame:
    """Find and materialize the ``imei`` values, such as ``unknown``, reported by several distinct device models."""
    counts = (
        log_df.filter(has_valid_imei())
        .groupBy("imei")
        .agg(count_distinct(null_if_empty("model")).alias("models"))
    )
    return materialize(
        counts.filter(col("models") >= SHARED_IMEI_MIN_MODELS).select("imei"),
        "shared-imeis",
    )


def filter_valid_imeis(
    df: DataFrame, shared_imeis: DataFrame, salt_col: str = "server_time"
) -> DataFrame:
    """Keep rows whose IMEI identifies a single device: not blank, not all zeros and not in ``shared_imeis``."""
    return join_lookup(
        df.filter(has_valid_imei()), shared_imeis, ["imei"], salt_col, "left_anti"
    )
