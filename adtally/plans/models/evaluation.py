"""Shared helpers for training, saving and evaluating models."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, least, lit, log, when

from adtally.folders import materialize
from adtally.schema import create_local_dataframe
from adtally.sinks.tables import TableSpec, text
from adtally.workspace import Workspace

logger = logging.getLogger(__name__)

MODEL_METRICS = TableSpec("model_metrics", text("model", "metric"), {"value": "double"})

_MIN_PROBABILITY = 1e-6
_REG_PARAM = 0.01


def train_and_score(
    name: str,
    features: Sequence[str],
    train_df: DataFrame,
    test_df: DataFrame,
    workspace: Workspace,
) -> DataFrame:
    """Fit and save a logistic regression on ``label``, then add ``probability`` to ``test_df`` using the saved model.

    Features must correlate positively with the label: coefficients are constrained to be non-negative, so an outlier
    day cannot flip their sign. All training rows are used, weighted by ``weight`` if present. Each run saves its
    model to a separate directory under ``models`` and reports log loss and ROC AUC on ``test_df``. Without
    training data, the probability defaults to 0.5.
    """
    weight = F.sum("weight") if "weight" in train_df.columns else count("*")
    aggregated = train_df.groupBy(*features, "label").agg(weight.alias("count"))
    weighted = materialize(aggregated.filter("count > 0"), "training")
    if weighted.isEmpty():
        return test_df.withColumn("probability", lit(0.5))
    regression = LogisticRegression(
        family="binomial", weightCol="count", regParam=_REG_PARAM, maxIter=30, tol=1e-4
    )
    regression.setLowerBoundsOnCoefficients(
        Matrices.dense(1, len(features), [0.0] * len(features))
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol="features"),
            regression,
        ]
    )
    path = workspace / f"models/{name}-{uuid.uuid4().hex}"
    pipeline.fit(weighted).save(path)
    logger.info("%s is stored at %s", name, path)

    raw_probability = vector_to_array("probability")[1]
    probability = least(
        greatest(raw_probability, lit(_MIN_PROBABILITY)), lit(1 - _MIN_PROBABILITY)
    )
    scored = (
        PipelineModel.load(path)
        .transform(test_df)
        .select(*test_df.columns, probability.alias("probability"))
    )
    scored = materialize(scored, "scored")
    report_metrics(name, compute_classifier_metrics(scored), workspace)
    return scored


def compute_classifier_metrics(scored: DataFrame) -> dict[str, float | None]:
    """Compute log loss, ROC AUC and the share of positive labels. AUC is ``None`` unless both classes are present."""
    likelihood = when(col("label") == 1, col("probability")).otherwise(
        1 - col("probability")
    )
    log_loss, positive_share = scored.agg(-avg(log(likelihood)), avg("label")).first()
    has_both_classes = positive_share is not None and 0 < positive_share < 1
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", numBins=0)
    auc = evaluator.evaluate(scored) if has_both_classes else None
    return {
        "log_loss": log_loss,
        "area_under_roc": auc,
        "positive_share": positive_share,
    }


def report_metrics(
    name: str, metrics: Mapping[str, float | None], workspace: Workspace
) -> None:
    """Log a model's held-out metrics and upsert them into the workspace's metrics table."""
    logger.info("%s on held-out days: %s", name, dict(metrics))
    rows = [(name, metric, value) for metric, value in metrics.items()]
    workspace.store.table(MODEL_METRICS).upsert(
        create_local_dataframe(workspace.spark, rows, MODEL_METRICS.columns)
    )
