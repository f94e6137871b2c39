"""Click prediction: the probability that a shown ad is clicked.

There are too many ids to fit one coefficient per id in a single machine's memory. Instead, each ad, placement, app
and user is target-encoded from its click history, and a small logistic regression combines the four encodings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    pmod,
    when,
    xxhash64,
)

from adtally.folders import materialize
from adtally.functions.fields import count_event, all_not_null, is_event
from adtally.functions.times import between_days, parse_day_column
from adtally.operators.joins import join_lookup
from adtally.plans.models.evaluation import train_and_score
from adtally.schema import CLICK, IMPRESSION
from adtally.sinks.tables import TableSpec, text
from adtally.sources.dataset import FIRST_HELD_OUT_DAY, LAST_ARCHIVED_DAY, Dataset
from adtally.workspace import Workspace

ID_COLUMNS = ("imei", "app_id", "location_id", "ad_id")
CASE = ("pt", *ID_COLUMNS)

# Each id's lift in the log odds of a click: first over all examples, then with each fold excluded in turn.
CLICK_LIFTS = TableSpec("click_lifts", text("field", "id"), {"lifts": "array<double>"})

_FOLDS = 5
# Smooth each id with this many pseudo-observations at the global click rate, keeping rare ids close to that rate.
_PRIOR_SAMPLE_SIZE = 50
_FEATURES = (*(f"{name}_lift" for name in ID_COLUMNS), "exposure")


def click_cases(log: DataFrame) -> DataFrame:
    """Build one example per day, user, app, placement and shown ad, with ``label`` 1 if it was also clicked."""
    return (
        log.filter(all_not_null(*CASE))
        .filter(is_event(IMPRESSION, CLICK) & parse_day_column("pt").isNotNull())
        .groupBy(*CASE)
        .agg(
            F.log(count_event(IMPRESSION)).alias("exposure"),
            bool_or(is_event(CLICK)).cast("double").alias("label"),
        )
        .filter(all_not_null("exposure"))
    )


def compute_id_lifts(train_df: DataFrame) -> DataFrame:
    """Compute the ``CLICK_LIFTS`` rows from training examples with a 1-based ``fold``."""
    base_rate = train_df.agg((F.sum("label") + 1) / (count("*") + 2)).first()[0] or 0.5
    lifts = []
    for excluded_fold in range(_FOLDS + 1):
        label = when(col("fold") != excluded_fold, col("label"))
        clicks = count_if(label == 1) / base_rate
        non_clicks = count_if(label == 0) / (1 - base_rate)
        lifts.append(
            F.log((clicks + _PRIOR_SAMPLE_SIZE) / (non_clicks + _PRIOR_SAMPLE_SIZE))
        )
    by_id = train_df.unpivot(
        ["fold", "label"], list(ID_COLUMNS), "field", "id"
    ).groupBy("field", "id")
    return by_id.agg(array(*lifts).alias("lifts"))


def with_lifts(examples: DataFrame, lifts: DataFrame) -> DataFrame:
    """Add each id's out-of-fold lift. A ``fold`` of 0 uses all folds, and unseen ids get a lift of 0.

    Each field's lifts are sized separately, so the small placement lookup is broadcast even if the user lookup is not.
    """
    examples = examples.withColumn("case_hash", xxhash64(*CASE))
    for name in reversed(ID_COLUMNS):
        field_lifts = lifts.filter(col("field") == name).select(
            col("id").alias(name), "lifts"
        )
        lift = coalesce(get("lifts", "fold"), lit(0.0))
        examples = (
            join_lookup(examples, field_lifts, [name], "case_hash", "left")
            .withColumn(f"{name}_lift", lift)
            .drop("lifts")
        )
    return examples.drop("case_hash")


def predict_clicks(
    log: DataFrame, first_day: str, last_day: str, workspace: Workspace
) -> DataFrame:
    """Train on the days before ``first_day`` and score the examples from ``first_day`` to ``last_day``.

    Training examples use out-of-fold lifts to avoid target leakage. Otherwise the regression would overfit
    to encodings that include each example's own label.
    """
    examples = materialize(
        click_cases(log.filter(col("pt") <= last_day)), "click-cases"
    )
    fold = (pmod(xxhash64("imei", "pt"), lit(_FOLDS)) + 1).cast("int")
    train_df = examples.filter(col("pt") < first_day).withColumn("fold", fold)
    test_df = examples.filter(between_days(first_day, last_day)).withColumn(
        "fold", lit(0)
    )

    table = workspace.store.table(CLICK_LIFTS)
    table.replace(compute_id_lifts(train_df))
    lifts = table.read()
    scored = train_and_score(
        "click_model",
        _FEATURES,
        with_lifts(train_df, lifts),
        with_lifts(test_df, lifts),
        workspace,
    )
    return scored.select(*CASE, (col("label") == 1).alias("clicked"), "probability")


def click_prediction(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    first_day: str = FIRST_HELD_OUT_DAY,
    last_day: str = LAST_ARCHIVED_DAY,
) -> DataFrame:
    """Return the predicted click probability and the actual outcome for every ad shown in a held-out week."""
    return predict_clicks(
        Dataset(spark, data_dir).log(), first_day, last_day, Workspace(spark, work_dir)
    )
