"""Removal effects in a first-order Markov chain of converting and non-converting journeys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from adtally.folders import ScratchTables

# Convergence threshold: probability mass below this is lost to floating-point precision when added to the sums.
_NEGLIGIBLE_PROBABILITY = 1e-17
# Relative tolerance within which a difference between two probabilities is treated as rounding error.
_ROUNDING_TOLERANCE = 1e-12


def compute_removal_effects(transition_counts: DataFrame) -> DataFrame:
    """For each ``state``, compute the probabilities of converting from the start without and with a visit to it.

    ``transition_counts`` has a ``count`` per ``source`` (null for the start state), ``target`` and ``converted``
    flag. A journey ends in the state that it enters and does not leave. All effects are derived from one matrix of
    expected visits: a state's hitting probability is its visits from the start divided by its visits from itself.
    """
    with ScratchTables(transition_counts.sparkSession, "chain") as scratch:
        probs = scratch.store(_compute_transition_probabilities(transition_counts))
        visits = _compute_expected_visits(probs, scratch)
        conversions = probs.filter("is_success").select(
            col("source").alias("target"), col("chance").alias("wins")
        )
        states = visits.join(conversions, "target", "left").groupBy(
            col("source").alias("state")
        )
        states = states.agg(
            coalesce(F.sum(col("visits") * col("wins")), lit(0.0)).alias("success"),
            F.sum(when(col("source") == col("target"), col("visits"))).alias(
                "own_visits"
            ),
        )
        p_total = states.filter("state IS NULL").agg(F.max("success")).first()[0] or 0.0
        visits_from_start = visits.filter("source IS NULL").select(
            col("target").alias("state"), "visits"
        )

        p_through = col("visits") / col("own_visits") * col("success")
        p_without = when(
            p_total - p_through > _ROUNDING_TOLERANCE * p_total, p_total - p_through
        ).otherwise(0.0)
        effects = states.join(visits_from_start, "state")
        return scratch.keep(
            effects.select(
                "state",
                p_without.alias("success_without"),
                p_through.alias("success_through"),
            )
        )


def _compute_transition_probabilities(transition_counts: DataFrame) -> DataFrame:
    # A null target is the absorbing state. The number of journeys ending in a state is its inflow minus its outflow.
    flows_expr = """
        stack(3, source, target, false, count,
                 target, NULL, converted, count,
                 source, NULL, converted, -count) AS (source, target, is_success, count)
    """
    return (
        transition_counts.selectExpr(flows_expr)
        .filter(col("source").isNotNull() | col("target").isNotNull())
        .groupBy("source", "target", "is_success")
        .agg(F.sum("count").alias("count"))
        .filter("count > 0")
        .withColumn(
            "chance", col("count") / F.sum("count").over(Window.partitionBy("source"))
        )
    )


def _compute_expected_visits(probs: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Compute expected ``visits`` from ``source`` to ``target`` by repeatedly squaring the transition matrix.

    The matrix holds the expected visits within the first n steps and the n-step transition probability (``chance``).
    Each self-join doubles n, so journeys with thousands of steps need about a dozen iterations.
    """
    transient = probs.filter("target IS NOT NULL").select(
        "source", "target", lit(0.0).alias("visits"), "chance"
    )
    matrix = transient.union(
        probs.select("source").distinct().selectExpr("source", "source", "1d", "0d")
    )
    while (matrix.agg(F.sum("chance")).first()[0] or 0) > _NEGLIGIBLE_PROBABILITY:
        left = matrix.filter("chance > 0").selectExpr(
            "source", "target AS middle", "chance AS reached"
        )
        joined = left.join(matrix.withColumnRenamed("source", "middle"), "middle")
        products = joined.selectExpr(
            "source",
            "target",
            "reached * visits AS visits",
            "reached * chance AS chance",
        )
        grouped = products.union(matrix.withColumn("chance", lit(0.0))).groupBy(
            "source", "target"
        )
        previous_matrix = matrix
        matrix = scratch.store(
            grouped.agg(
                F.sum("visits").alias("visits"), F.sum("chance").alias("chance")
            )
        )
        scratch.drop(previous_matrix)
    return matrix
