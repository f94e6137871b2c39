"""Evaluate document quality by detecting outliers within each language and source.

No fixed threshold suits both German and Chinese word lengths, or both a programming forum and a newspaper. Each
signal therefore gets a quantile sketch per language and source, and a document fails if it falls far outside its
peer group's interquartile range (IQR). Unlike a percentile cutoff, this drops nothing from a source whose documents
are all of good quality.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    size,
    struct,
    try_divide,
    when,
)

from adtally.folders import materialize
from adtally.llm.corpus import read_table
from adtally.llm.quality.sketches import merge, estimate_quantiles, sketch
from adtally.llm.quality.statistics import text_statistics
from adtally.operators.joins import join_null_safe, join_lookup

PEER_GROUP_KEYS = ("lang", "source")
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
_TAIL_QUANTILE = 0.99


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two text statistics, checked for high outliers and, if ``two_sided``, for low outliers too.

    Most texts have no symbols or duplicate lines, so both quartiles are often 0. ``min_spread`` sets a floor on the
    IQR so that a single ampersand does not create an outlier. Such quartiles say nothing about how much repetition
    is normal, so ``by_tail`` signals also use a high quantile to set their threshold.
    """

    name: str
    numerator: str
    denominator: str
    min_spread: float
    two_sided: bool = False
    by_tail: bool = False

    @property
    def value(self) -> Column:
        return try_divide(self.numerator, self.denominator)


SIGNALS = (
    QualitySignal(
        "word_length", "word_chars", "n_words", min_spread=0.4, two_sided=True
    ),
    QualitySignal("symbols", "n_symbols", "n_words", min_spread=0.025),
    QualitySignal("capitals", "n_capitals", "word_chars", min_spread=0.05),
    QualitySignal(
        "duplicate_lines", "n_dup_lines", "n_lines", min_spread=0.125, by_tail=True
    ),
    QualitySignal(
        "repeated_words", "n_repeat_words", "n_words", min_spread=0.125, by_tail=True
    ),
)


def judge_quality(
    docs: DataFrame, reach: float = 4.0, min_peers: int = 200
) -> DataFrame:
    """Return each row's ``doc_id`` and ``text_statistics``, plus ``base_failed``, ``outliers`` and ``kept``.

    ``base_failed`` is true if a text has fewer than 50 words (including null and empty texts) or more than half of
    its words are in repeated trigrams. ``outliers`` lists the signals outside the bounds from ``learn_thresholds``;
    a value equal to a threshold passes. ``kept`` is true if both checks pass. A null language or source forms its
    own group. Duplicate rows are each counted and evaluated, with or without an ID, and other columns are ignored.
    """
    statistics = materialize(
        text_statistics(docs, "doc_id", *PEER_GROUP_KEYS), "text-statistics"
    )
    thresholds = learn_thresholds(
        materialize(build_signal_sketches(statistics), "sketches"), reach, min_peers
    )
    return apply_thresholds(statistics, thresholds)


def build_signal_sketches(statistics: DataFrame) -> DataFrame:
    """Build a quantile sketch per language, source and signal. Sketches from different crawls can be merged.

    ``by_tail`` signals exclude rows that fail the base rule, since those rows would dominate the tail. Other
    signals include all rows.
    """

    def get_sketch_value(signal: QualitySignal) -> Column:
        return (
            when(~_fails_base_rule(), signal.value) if signal.by_tail else signal.value
        )

    values = create_map(
        *(
            part
            for signal in SIGNALS
            for part in (lit(signal.name), get_sketch_value(signal))
        )
    )
    return sketch(
        statistics.select(*PEER_GROUP_KEYS, explode(values).alias("signal", "value")),
        [*PEER_GROUP_KEYS, "signal"],
        "value",
    )


def learn_thresholds(
    sketches: DataFrame, reach: float = 4.0, min_peers: int = 200
) -> DataFrame:
    """Compute ``low`` and ``high`` thresholds per language, source and signal, ``reach`` IQRs beyond the quartiles.

    For ``by_tail`` signals, ``high`` is capped at the 99th percentile plus half that margin.
    A source with fewer than ``min_peers`` documents in a language falls back to that language's merged sketch, and
    a language with too few falls back to the corpus sketch. ``low`` is null for one-sided signals.
    """
    signal_names = array(*(lit(signal.name) for signal in SIGNALS))
    groups = (
        sketches.select(*PEER_GROUP_KEYS)
        .distinct()
        .withColumn("signal", explode(signal_names))
    )
    fallback_levels = {
        "of_source": PEER_GROUP_KEYS,
        "of_language": PEER_GROUP_KEYS[:1],
        "of_corpus": (),
    }
    for level, keys in fallback_levels.items():
        quartiles = _compute_quartiles(
            sketches, [*keys, "signal"], min_peers if keys else 0
        )
        groups = join_null_safe(
            groups,
            quartiles.withColumnRenamed("quartiles", level),
            [*keys, "signal"],
            "left",
        )
    quartiles = coalesce(*fallback_levels)
    min_spread = coalesce(
        *(when(col("signal") == signal.name, signal.min_spread) for signal in SIGNALS)
    )
    margin = reach * greatest(quartiles.upper - quartiles.lower, min_spread)
    is_two_sided = col("signal").isin(
        [signal.name for signal in SIGNALS if signal.two_sided]
    )
    uses_tail = col("signal").isin(
        [signal.name for signal in SIGNALS if signal.by_tail]
    )
    low = when(is_two_sided, quartiles.lower - margin)
    high = least(quartiles.upper + margin, when(uses_tail, quartiles.tail + margin / 2))
    return groups.select(
        *PEER_GROUP_KEYS, "signal", low.alias("low"), high.alias("high")
    )


def apply_thresholds(statistics: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add the quality check results to stored ``text_statistics``. Groups without thresholds have no outliers."""
    threshold_map = map_from_entries(
        collect_list(struct("signal", struct("low", "high")))
    ).alias("thresholds")
    group_thresholds = materialize(
        thresholds.groupBy(*PEER_GROUP_KEYS).agg(threshold_map), "thresholds"
    )
    joined = join_lookup(
        statistics, group_thresholds, PEER_GROUP_KEYS, "doc_id", "left"
    )
    base_failed = _fails_base_rule()
    outliers = array_compact(
        array(*(when(_is_outlier(signal), signal.name) for signal in SIGNALS))
    )
    result_columns = {
        "base_failed": base_failed,
        "outliers": outliers,
        "kept": ~base_failed & (size(outliers) == 0),
    }
    return joined.withColumns(result_columns).drop("thresholds")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statistics, quality check results and outlier signals for each document."""
    return judge_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("outliers", ",").alias("outliers"),
    )


def _compute_quartiles(
    sketches: DataFrame, keys: Sequence[str], min_count: int
) -> DataFrame:
    probabilities = {"lower": 0.25, "upper": 0.75, "tail": _TAIL_QUANTILE}
    quantiles = estimate_quantiles(merge(sketches, keys), keys, probabilities).filter(
        col("values") >= min_count
    )
    return quantiles.select(*keys, struct(*probabilities).alias("quartiles"))


def _fails_base_rule() -> Column:
    word_count = col("n_words")
    return (word_count < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * word_count
    )


def _is_outlier(signal: QualitySignal) -> Column:
    thresholds = col("thresholds")[signal.name]
    return (signal.value < thresholds.low) | (signal.value > thresholds.high)
