"""Cluster documents into the connected components of the near-duplicate graph."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    size,
)
from xxhash import xxh3_128_digest

from adtally.folders import ScratchTables
from adtally.llm.batches import Columns, map_batches, lengths_to_offsets
from adtally.llm.corpus import (
    deduplicate_by_id,
    read_table,
    as_utf8_bytes,
    filter_by_ids,
)
from adtally.llm.near_duplicates.candidates import (
    find_bucket_members,
    prune_prefix_index,
    pairs_with_centres,
    build_prefix_index,
    remaining_pairs,
    find_unresolved_documents,
)
from adtally.llm.near_duplicates.signatures import (
    CirculantMinHash,
    compute_shingle_sets,
)
from adtally.operators.components import connected_components
from adtally.operators.joins import broadcast_if_small, join_lookup, salted_join


def near_duplicate_classes(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    minhash: CirculantMinHash = CirculantMinHash(),
) -> DataFrame:
    """Return each document's ``n_shingles``, ``component_id`` (the smallest id in its cluster) and ``kept`` flag.

    Two documents are linked if the Jaccard similarity of their shingle sets (see ``compute_shingle_sets``) is at
    least ``min_percent``. The LSH bands of ``minhash`` generate candidate pairs, which are verified on the full
    sets; a lower ``min_percent`` needs fewer rows per band. Texts that are null or have no words are never linked.
    Duplicate and null ids are handled by ``deduplicate_by_id``, and other columns are ignored.
    """
    texts = deduplicate_by_id(docs.select("doc_id", "text")).select(
        col("doc_id").cast("long"), as_utf8_bytes("text")
    )
    with ScratchTables(docs.sparkSession, "near-duplicates") as scratch:
        signatures = scratch.store(_compute_signatures(texts, shingle_words, minhash))
        # Deduplicate identical shingle sets: only the smallest doc_id takes part in candidate generation.
        digest_groups = signatures.groupBy("digest").agg(
            F.min("doc_id").alias("first"), count("digest").alias("copies")
        )
        signatures = join_lookup(
            signatures,
            scratch.store(digest_groups.filter("copies > 1")),
            ["digest"],
            "doc_id",
            "left",
        )
        signatures = signatures.withColumn("first", coalesce("first", "doc_id"))

        members = scratch.store(
            find_bucket_members(
                signatures.filter("doc_id = first AND n_shingles > 0"), scratch
            )
        )
        candidate_ids = scratch.store(
            members.select(explode(array("doc_id", "pivot")).alias("doc_id")).distinct()
        )
        shingle_sets = scratch.store(
            _sets(filter_by_ids(texts, candidate_ids), shingle_words)
        )
        clusters = _DuplicateClusters(shingle_sets, min_percent, scratch)
        clusters.join_if_similar(members)

        unresolved = scratch.store(
            find_unresolved_documents(members, clusters.table, scratch).join(
                clusters.table, "doc_id"
            )
        )
        index = scratch.store(
            build_prefix_index(
                shingle_sets.join(broadcast_if_small(unresolved), "doc_id"),
                min_percent,
                scratch,
            )
        )
        for generate_pairs in (pairs_with_centres, remaining_pairs):
            entries = scratch.store(prune_prefix_index(index, clusters.table, scratch))
            if not entries.count():
                break
            clusters.join_if_similar(generate_pairs(entries, scratch))

        labelled = join_lookup(
            signatures,
            clusters.table.withColumnRenamed("doc_id", "first"),
            ["first"],
            "doc_id",
            "left",
        )
        component = coalesce("component", "first")
        is_kept = (component == col("doc_id")).alias("kept")
        return scratch.keep(
            labelled.select(
                "doc_id", "n_shingles", component.alias("component_id"), is_kept
            )
        )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all documents using four-word shingles and a Jaccard similarity threshold of 0.8."""
    return near_duplicate_classes(
        read_table(spark, data_dir, "documents"), shingle_words=4
    )


class _DuplicateClusters:
    """Tracks the ``component`` of each candidate ``doc_id``, based on the pairs verified so far."""

    def __init__(
        self, shingle_sets: DataFrame, min_percent: int, scratch: ScratchTables
    ) -> None:
        self._sets = shingle_sets
        self._min_percent = min_percent
        self._scratch = scratch
        self.table = shingle_sets.select("doc_id", col("doc_id").alias("component"))

    def join_if_similar(self, pairs: DataFrame) -> None:
        """Verify ``(doc_id, pivot)`` pairs by exact Jaccard similarity and merge the clusters of matching pairs."""
        pairs = self._scratch.store(pairs.select("doc_id", "pivot").distinct())
        if not pairs.count():
            return
        with_sets = salted_join(
            pairs, self._sets.toDF("pivot", "others"), ["pivot"], "doc_id"
        )
        with_sets = with_sets.join(self._sets, "doc_id")
        intersection_size = size(array_intersect("shingles", "others")).cast("long")
        total_size = size("shingles").cast("long") + size("others")
        similar_pairs = with_sets.filter(
            (100 + self._min_percent) * intersection_size
            >= self._min_percent * total_size
        )
        verified_pairs = self._scratch.store(similar_pairs.select("doc_id", "pivot"))
        if verified_pairs.count():
            self._merge(verified_pairs)

    def _merge(self, verified_pairs: DataFrame) -> None:
        edges = join_lookup(
            verified_pairs, self.table.toDF("pivot", "b"), ["pivot"], "doc_id"
        )
        merged = connected_components(
            edges.join(self.table.toDF("doc_id", "a"), "doc_id")
        )
        merged = merged.select(
            col("node").alias("component"), col("component").alias("merged")
        )
        remapped = join_lookup(self.table, merged, ["component"], "doc_id", "left")
        self.table = self._scratch.store(
            remapped.select(
                "doc_id", coalesce("merged", "component").alias("component")
            )
        )


def _compute_signatures(
    texts: DataFrame, shingle_words: int, minhash: CirculantMinHash
) -> DataFrame:
    def hash_batch(batch: pa.RecordBatch) -> Columns:
        shingle_sets = compute_shingle_sets(batch["text"], shingle_words)
        digests = [
            xxh3_128_digest(shingles) if len(shingles) else None
            for shingles in shingle_sets
        ]
        buckets = pa.ListArray.from_arrays(
            np.arange(len(shingle_sets) + 1) * minhash.bands,
            minhash.buckets(shingle_sets).ravel(),
        )
        return [
            batch["doc_id"],
            [len(shingles) for shingles in shingle_sets],
            digests,
            buckets,
        ]

    return map_batches(
        texts,
        hash_batch,
        "doc_id long, n_shingles long, digest binary, buckets array<long>",
    )


def _sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        shingle_sets = compute_shingle_sets(batch["text"], shingle_words)
        offsets = lengths_to_offsets([len(shingles) for shingles in shingle_sets])
        return [
            batch["doc_id"],
            pa.ListArray.from_arrays(offsets, np.concatenate(shingle_sets)),
        ]

    return map_batches(texts, shingle_batch, "doc_id long, shingles array<long>")
