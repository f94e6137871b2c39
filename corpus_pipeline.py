"""Build training sequences from raw documents: filter, deduplicate, decontaminate, pseudonymise and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and all but the last preserve the
input columns. The filtering stages deduplicate on ``doc_id`` and drop rows without an ID. Empty input produces
empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.folders import ScratchTables, materialize
from adtally.llm.corpus import deduplicate_by_id, read_table, exclude_ids
from adtally.llm.decontamination import find_contamination
from adtally.llm.near_duplicates.classes import near_duplicate_classes
from adtally.llm.packing.sequences import packing_layout
from adtally.llm.pii.pseudonyms import get_pseudonym_key, pseudonymise
from adtally.llm.quality.rules import judge_quality


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules for their language and source, including null and empty texts."""
    docs = deduplicate_by_id(docs)
    return _drop_rejected(docs, judge_quality(docs).filter("NOT kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Texts without words never count as duplicates."""
    docs = deduplicate_by_id(docs)
    return _drop_rejected(
        docs,
        near_duplicate_classes(docs, shingle_words=5, min_percent=80).filter(
            "NOT kept"
        ),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with the ``benchmark`` table. Null and empty texts are kept."""
    docs = deduplicate_by_id(docs)
    return _drop_rejected(
        docs,
        find_contamination(docs, read_table(spark, sf_dir, "benchmark")).filter(
            "size(hits) > 0"
        ),
    )


def pseudonymise_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymise PII with the configured key, keeping all rows. Null texts and texts without PII are unchanged."""
    return pseudonymise(docs, get_pseudonym_key())


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk in packed 2,048-token sequences. Null text is treated as empty."""
    return packing_layout(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii", pseudonymise_personal_data),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared scratch directory for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with ScratchTables(spark, "pipeline") as scratch:
        for _, stage in upstream_stages:
            previous_docs, docs = docs, scratch.store(stage(spark, docs, sf_dir))
            scratch.drop(previous_docs)
        return scratch.keep(final_stage(spark, docs, sf_dir))


def _drop_rejected(docs: DataFrame, rejected_docs: DataFrame) -> DataFrame:
    return exclude_ids(docs, materialize(rejected_docs.select("doc_id"), "rejected"))
