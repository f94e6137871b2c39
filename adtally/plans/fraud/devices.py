"""Resolve install ids to devices so that id resets and default ids do not distort user counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    explode,
    row_number,
    size,
)

from adtally.folders import materialize
from adtally.operators.components import connected_components
from adtally.sources.dataset import Dataset

IDENTIFIERS = ("imei", "android_id", "gaid", "mac")
MAX_INSTALLS_PER_IDENTIFIER = 10


def link_devices(
    log: DataFrame, max_installs: int = MAX_INSTALLS_PER_IDENTIFIER
) -> DataFrame:
    """Map each ``mid`` to its device, the connected component of install ids linked by shared identifiers.

    An identifier seen with more than ``max_installs`` install ids is treated as a factory default and ignored.
    Keeping ``max_installs + 1`` rows is enough to detect one. Spark applies this window limit before the shuffle,
    so the millions of installs with a default identifier never end up in a single task.
    """
    install_identifiers = materialize(
        log.filter(col("mid") != "").select("mid", *IDENTIFIERS).distinct(), "sightings"
    )
    identifier_keys = ["kind", "identifier"]
    edges = (
        install_identifiers.unpivot("mid", list(IDENTIFIERS), *identifier_keys)
        .filter(col("identifier") != "")
        .distinct()
        .withColumn(
            "place",
            row_number().over(Window.partitionBy(identifier_keys).orderBy("mid")),
        )
        .filter(col("place") <= max_installs + 1)
        .groupBy(identifier_keys)
        .agg(collect_list("mid").alias("mids"))
        .filter(size("mids").between(2, max_installs))
        .select(array_min("mids").alias("a"), explode("mids").alias("b"))
        .filter("a != b")
    )
    devices = connected_components(edges).withColumnRenamed("node", "mid")
    return (
        install_identifiers.select("mid")
        .distinct()
        .join(devices, "mid", "left")
        .selectExpr(
            "mid",
            "coalesce(component, mid) AS device_id",
            "coalesce(size, 1) AS device_mids",
        )
    )


def device_identity_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each install id to a device using shared hardware and advertising identifiers."""
    return link_devices(Dataset(spark, data_dir).log())
