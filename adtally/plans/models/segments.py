"""Cluster users into segments with similar impression, click and install activity."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count_distinct,
    lit,
    log1p,
    stddev_pop,
)

from adtally.folders import materialize
from adtally.functions.fields import app_id_or_default, count_event, all_not_null
from adtally.schema import CLICK, IMPRESSION, INSTALL, create_local_dataframe
from adtally.session import run_concurrently
from adtally.sinks.parquet_tables import ParquetStore
from adtally.sinks.tables import TableSpec
from adtally.sources.dataset import Dataset
from adtally.workspace import Workspace

NUM_SEGMENTS = 6

_EVENTS = {"impressions": IMPRESSION, "clicks": CLICK, "installs": INSTALL}
MEASURES = (*_EVENTS, "active_days", "apps")
_KMEANS_RUNS = 3

# Each measure x is standardized as (ln(1 + x) - mean) / deviation, or 0 if the standard deviation is 0.
SEGMENT_CENTROIDS = TableSpec(
    "segment_centres",
    {"segment": "int", "measure": "string"},
    dict.fromkeys(("centre", "mean", "deviation"), "double"),
)


def user_activity(log: DataFrame) -> DataFrame:
    """Count impressions, clicks, installs, active days and distinct apps per user."""
    return (
        log.filter(all_not_null("imei"))
        .groupBy("imei", app_id_or_default(), "pt")
        .agg(*(count_event(code).alias(name) for name, code in _EVENTS.items()))
        .groupBy("imei")
        .agg(
            *(F.sum(name).alias(name) for name in _EVENTS),
            count_distinct("pt").alias("active_days"),
            count_distinct("app_id").alias("apps"),
        )
    )


def segment_users(
    log: DataFrame, store: ParquetStore, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Cluster users with the lowest-cost of several k-means runs, and save the centroids and scaling parameters.

    Users with identical measures form one weighted point. Segments are numbered from least to most active.
    """
    users = materialize(user_activity(log), "user-activity")
    log_measures = [log1p(name) for name in MEASURES]
    means, stddevs = users.agg(
        array(*map(avg, log_measures)), array(*map(stddev_pop, log_measures))
    ).first()
    if None in means:
        return users.withColumn("segment", lit(0))

    scaled = [
        (x - mean) / stddev if stddev else lit(0.0)
        for x, mean, stddev in zip(log_measures, means, stddevs)
    ]
    features = array_to_vector(array(*scaled))
    points = materialize(users.groupBy(*MEASURES).count(), "points").withColumn(
        "features", features
    )
    estimators = [
        KMeans(k=num_segments, weightCol="count", maxIter=50, tol=0.01, seed=seed)
        for seed in range(_KMEANS_RUNS)
    ]
    models = run_concurrently(
        log.sparkSession, lambda estimator: estimator.fit(points), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    centroids = best_model.clusterCenters()
    sorted_clusters = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster].sum()
    )
    centroid_rows = [
        (segment, *values)
        for segment, cluster in enumerate(sorted_clusters)
        for values in zip(MEASURES, centroids[cluster].tolist(), means, stddevs)
    ]
    store.table(SEGMENT_CENTROIDS).replace(
        create_local_dataframe(
            log.sparkSession, centroid_rows, SEGMENT_CENTROIDS.columns
        )
    )
    segment = array_position(lit(sorted_clusters), col("prediction")) - 1
    predictions = best_model.transform(users.withColumn("features", features))
    return predictions.select(*users.columns, segment.cast("int").alias("segment"))


def user_segments(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return each user's activity measures and assign them to one of six segments."""
    return segment_users(
        Dataset(spark, data_dir).log(), Workspace(spark, work_dir).store
    )
