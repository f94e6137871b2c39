"""Generate candidate pairs for verification without enumerating all pairs in an LSH bucket.

Each bucket member is first compared with a single *pivot*. This resolves a bucket of duplicates regardless of its
size. Buckets that still span multiple clusters, such as texts that only share a passage, need a further search so
that no match is missed. Their documents are indexed by the rarest shingles that could still link two clusters, and
the length and positional filters of PPJoin (Xiao, Wang, Lin and Yu, 2008) prune pairs without false negatives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    max_by,
    row_number,
    size,
    struct,
)

from adtally.folders import ScratchTables
from adtally.operators.joins import join_lookup, salted_join


def find_bucket_members(signatures: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Pair each ``doc_id`` with the smallest id in its ``bucket`` as ``pivot``, excluding self-pairs."""
    doc_buckets = signatures.select("doc_id", explode("buckets").alias("bucket"))
    pivots = doc_buckets.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), count("*").alias("members")
    )
    shared_buckets = scratch.store(pivots.filter("members > 1").drop("members"))
    return salted_join(doc_buckets, shared_buckets, ["bucket"], "doc_id").filter(
        col("doc_id") != col("pivot")
    )


def find_unresolved_documents(
    members: DataFrame, clusters: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Return the members of buckets that still span multiple clusters, not counting the pivot."""
    unresolved_buckets = _find_multi_cluster_keys(
        join_lookup(members, clusters, ["doc_id"], "bucket"), "bucket"
    ).select("bucket")
    return (
        join_lookup(members, scratch.store(unresolved_buckets), ["bucket"], "doc_id")
        .select("doc_id")
        .distinct()
    )


def build_prefix_index(
    shingle_sets: DataFrame, min_percent: int, scratch: ScratchTables
) -> DataFrame:
    """Build a prefix-filter index from shingle sets labelled with their ``component``.

    Similar sets in different clusters share at least one indexed shingle. Shingles unique to one cluster sort
    first, followed by the rest in ascending frequency. ``reach`` is the largest set size that could meet the
    similarity threshold if this ``shingle`` were the first one the two sets have in common.
    """
    doc_shingles = shingle_sets.select(
        "doc_id",
        "component",
        size("shingles").alias("size"),
        explode("shingles").alias("shingle"),
    )
    shared_shingles = salted_join(
        doc_shingles,
        scratch.store(_find_multi_cluster_keys(doc_shingles, "shingle")),
        ["shingle"],
        "doc_id",
    )
    suffix_length = (
        row_number()
        .over(Window.partitionBy("doc_id").orderBy(desc("uses"), "shingle"))
        .cast("long")
    )
    return (
        shared_shingles.withColumn("remaining", suffix_length)
        .filter(100 * col("remaining") >= min_percent * col("size").cast("long"))
        .selectExpr(
            "shingle",
            "doc_id",
            "size",
            f"remaining * {100 + min_percent} DIV {min_percent} - size AS reach",
        )
    )


def prune_prefix_index(
    index: DataFrame, clusters: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Join current clusters to the index, dropping single-cluster shingles and entries outside the size bounds."""
    entries = join_lookup(index, clusters, ["doc_id"], "shingle")
    bounds = _find_multi_cluster_keys(
        entries,
        "shingle",
        F.min("size").alias("min_size"),
        F.max("reach").alias("max_reach"),
    )
    with_bounds = join_lookup(entries, scratch.store(bounds), ["shingle"], "doc_id")
    return with_bounds.filter("size <= max_reach AND reach >= min_size").select(
        *entries.columns
    )


def pairs_with_centres(entries: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Pair each index entry with its shingle's centre: the document with the smallest share of rarer shingles."""
    centrality = struct(col("reach") / col("size"), "doc_id")
    centres = entries.groupBy("shingle").agg(
        max_by(_index_entry_struct(), centrality).alias("other")
    )
    return _find_pairs_within_bounds(entries, scratch.store(centres))


def remaining_pairs(entries: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Return all pairs that could still link two clusters, avoiding a self-join of each shingle's largest cluster."""
    cluster_sizes = entries.groupBy("shingle", "component").count()
    largest_clusters = cluster_sizes.groupBy("shingle").agg(
        F.max(struct("count", "component"))["component"].alias("component")
    )
    other_entries = join_lookup(
        entries,
        scratch.store(largest_clusters),
        ["shingle", "component"],
        "doc_id",
        "left_anti",
    )
    return _find_pairs_within_bounds(
        entries,
        scratch.store(
            other_entries.select("shingle", _index_entry_struct().alias("other"))
        ),
    )


def _find_multi_cluster_keys(df: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
    is_mixed = (F.min("component") < F.max("component")).alias("is_mixed")
    return (
        df.groupBy(key)
        .agg(is_mixed, count("*").alias("uses"), *extra_aggs)
        .filter("is_mixed")
        .drop("is_mixed")
    )


def _index_entry_struct() -> Column:
    return struct("doc_id", "component", "size", "reach")


def _find_pairs_within_bounds(
    entries: DataFrame, other_entries: DataFrame
) -> DataFrame:
    joined = join_lookup(entries, other_entries, ["shingle"], "doc_id")
    candidates = joined.filter(
        "component != other.component AND size <= other.reach AND other.size <= reach"
    )
    return candidates.select("doc_id", col("other.doc_id").alias("pivot"))
