"""Gradient-boosted trees that score a URL using only lexical features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    greatest,
    length,
    lit,
    log2,
    make_valid_utf8,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    xxhash64,
)

from adtally.folders import HadoopDirectory, materialize
from adtally.llm.urls.rules import extract_host, extract_path
from adtally.operators.columns import with_column_once
from adtally.operators.joins import join_lookup

# Pseudo-count for smoothing each suffix's block rate towards the overall rate. A suffix with fewer observations than
# this gets no rate of its own, since that would mostly leak their labels to the model.
_MIN_SUFFIX_SUPPORT = 20
_SUFFIXES = {
    "top_level": ("host", r"\.([^.:]*)(:\d*)?\z"),
    "extension": ("path", r"\.(\w{1,8})\z"),
}


@dataclass(frozen=True)
class UrlModel:
    """A GBT model with per-suffix and overall block rates. ``trees`` is None unless trained on both classes."""

    trees: GBTClassificationModel | None
    suffix_rates: DataFrame
    block_rate: float

    def score(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return ``passthrough_cols``, the ``host`` and ``path`` of each ``url``, and a ``block_score`` in [0, 1]."""
        if self.trees is None:
            scored = _extract_url_parts(df, *passthrough_cols)
            score = lit(self.block_rate)
        else:
            scored = self.trees.transform(
                _assemble_features(
                    _extract_url_parts(df, *passthrough_cols),
                    self.suffix_rates,
                    self.block_rate,
                )
            )
            score = vector_to_array(col("probability"))[1]
        return scored.select(
            *passthrough_cols, "host", "path", score.alias("block_score")
        )

    def save(self, path: str) -> None:
        folder = HadoopDirectory(self.suffix_rates.sparkSession, path)
        self.suffix_rates.write.parquet(folder / "suffix_rates")
        if self.trees is not None:
            self.trees.save(folder / "trees")
        folder.create("block_rate", repr(self.block_rate))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> UrlModel:
        folder = HadoopDirectory(spark, path)
        trees = (
            GBTClassificationModel.load(folder / "trees")
            if folder.exists("trees")
            else None
        )
        return cls(
            trees,
            spark.read.parquet(folder / "suffix_rates"),
            float(folder.read("block_rate")),
        )


def train_url_model(
    labelled_urls: DataFrame,
    num_trees: int = 12,
    max_depth: int = 3,
    max_rows: int = 1_000_000,
) -> UrlModel:
    """Train a model on the ``url`` and ``blocked`` columns. Rows with a null label are ignored.

    Suffix rates are computed over all labelled rows. If there are more than ``max_rows``, the trees are fitted to
    about that many, sampled by URL hash. Rows with the same features and label are aggregated into one weighted row.
    """
    url_parts = _extract_url_parts(
        labelled_urls.filter(col("blocked").isNotNull()), "blocked"
    )
    url_parts = url_parts.withColumn("label", col("blocked").cast("double"))
    total_rows, block_rate = url_parts.agg(
        count("*"), coalesce(avg("label"), lit(0.0))
    ).first()
    suffix_rates = materialize(
        _compute_suffix_rates(url_parts, block_rate), "suffix-rates"
    )

    sampled = url_parts.filter(
        pmod(xxhash64("url"), lit(max(total_rows, 1))) < max_rows
    )
    examples = (
        _assemble_features(sampled, suffix_rates, block_rate)
        .groupBy("features", "label")
        .count()
    )
    examples = materialize(examples, "url-examples")
    if examples.select("label").distinct().count() < 2:
        return UrlModel(None, suffix_rates, block_rate)
    classifier = GBTClassifier(
        weightCol="count", maxIter=num_trees, maxDepth=max_depth, stepSize=0.3, seed=0
    )
    return UrlModel(classifier.fit(examples), suffix_rates, block_rate)


def lexical_features() -> dict[str, Column]:
    """Return the feature expressions over ``url``, ``host`` and ``path``. Suffix features are added separately."""

    def count_matches(column: str, pattern: str) -> Column:
        return regexp_count(column, lit(pattern))

    def match_ratio(column: str, pattern: str) -> Column:
        return count_matches(column, pattern) / greatest(length(column), lit(1))

    return {
        "length": length("url"),
        "host_length": length("host"),
        "host_labels": count_matches("host", r"[^.]+"),
        "host_hyphens": count_matches("host", "-"),
        "depth": count_matches("path", "[^/]+"),
        "digit_ratio": match_ratio("url", "[0-9]"),
        "host_digit_ratio": match_ratio("host", "[0-9]"),
        "entropy": entropy(col("url")),
        "host_entropy": entropy(col("host")),
        "parameters": regexp_count(
            regexp_extract("url", r"\A[^?#]*\?([^#]*)", 1), lit("[^&;]+")
        ),
        "escapes": count_matches("url", "[%@]"),
    }


def entropy(text: Column) -> Column:
    """Compute the Shannon entropy of ``text`` in bits per character; 0 for an empty string."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - length(replace(text, character)) / length(text)
        return acc - probability * log2(probability)

    return aggregate(
        array_distinct(regexp_extract_all(text, lit("(?s)."), 0)),
        lit(0.0),
        add_entropy_term,
    )


def _extract_url_parts(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    df = df.select(
        *passthrough_cols, coalesce(make_valid_utf8("url"), lit("")).alias("url")
    )
    df = with_column_once(
        with_column_once(df, "host", extract_host("url")), "path", extract_path("url")
    )
    return df.withColumns(
        {kind: regexp_extract(*regex_args, 1) for kind, regex_args in _SUFFIXES.items()}
    )


def _compute_suffix_rates(url_parts: DataFrame, block_rate: float) -> DataFrame:
    smoothed_rate = (F.sum("label") + _MIN_SUFFIX_SUPPORT * block_rate) / (
        count("*") + _MIN_SUFFIX_SUPPORT
    )
    suffixes = url_parts.unpivot("label", list(_SUFFIXES), "kind", "suffix").groupBy(
        "kind", "suffix"
    )
    return suffixes.agg(smoothed_rate.alias("rate"), count("*").alias("uses")).filter(
        col("uses") >= _MIN_SUFFIX_SUPPORT
    )


def _assemble_features(
    url_parts: DataFrame, suffix_rates: DataFrame, block_rate: float
) -> DataFrame:
    features = list(lexical_features().values())
    for kind in _SUFFIXES:
        rate_lookup = (
            suffix_rates.filter(col("kind") == kind)
            .drop("kind")
            .toDF(kind, f"{kind}_rate", f"{kind}_uses")
        )
        url_parts = join_lookup(url_parts, rate_lookup, [kind], "url", "left")
        features += [
            length(kind),
            coalesce(f"{kind}_rate", lit(block_rate)),
            coalesce(f"{kind}_uses", lit(0)),
        ]
    return url_parts.withColumn(
        "features",
        array_to_vector(array(*(feature.cast("double") for feature in features))),
    )
