"""Connected components for graphs of any size and diameter."""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from adtally.folders import ScratchTables
from adtally.operators.joins import fits_broadcast, join_lookup, salted_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in edges ``(a, b)`` with its ``component`` (the smallest node) and component ``size``.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020). Each iteration merges a node into the
    neighbour with the smallest hash, and the edges between the resulting groups form the next, smaller graph.
    The number of iterations is logarithmic in the graph size and independent of its diameter. The first
    iteration orders by node id instead of hash, which immediately resolves the common case of a star centred on
    its smallest node. Every iteration is materialized, so losing an executor costs at most one iteration.
    """
    with ScratchTables(edges.sparkSession, "components") as scratch:
        mappings, is_small = [], False
        edges = scratch.store(edges.select("a", "b"))
        for seed in count():
            mapping_df = scratch.store(_choose_representatives(edges, seed))
            # The node set never grows, so skip the size check once a mapping is small enough to broadcast.
            is_small = is_small or fits_broadcast(mapping_df)
            mappings.append(mapping := _Representatives(mapping_df, is_small))
            relabelled = mapping.relabel(mapping.relabel(edges, "a"), "b").filter(
                "a != b"
            )
            contracted = relabelled.select(
                least("a", "b").alias("a"), greatest("a", "b").alias("b")
            ).distinct()
            previous_edges, edges = edges, scratch.store(contracted)
            scratch.drop(previous_edges)
            # This count reads only the file footers.
            if not edges.count():
                break

        # Compose the mappings in reverse so that the smaller tables are joined first.
        for previous in reversed(mappings[:-1]):
            joined = mapping.relabel(previous.table, "leader")
            mapping = _Representatives(
                joined if previous.is_small else scratch.store(joined),
                previous.is_small,
            )
        roots = scratch.store(mapping.table) if mapping.is_small else mapping.table
        components = roots.groupBy("leader").agg(
            F.min("node").alias("component"), F.count("*").alias("size")
        )
        return scratch.keep(
            join_lookup(roots, scratch.store(components), ["leader"], "node").drop(
                "leader"
            )
        )


class _Representatives(NamedTuple):
    """A mapping from each ``node`` to its representative (``leader``), and whether it is known to be broadcastable."""

    table: DataFrame
    is_small: bool

    def relabel(self, pairs: DataFrame, column: str) -> DataFrame:
        """Map one column of a two-column DataFrame to its representatives, leaving unmapped nodes unchanged."""
        lookup_df = self.table.select(
            col("node").alias(column), col("leader").alias("_next")
        )
        if self.is_small:
            joined = pairs.join(broadcast(lookup_df), column, "left")
        else:
            (salt_col,) = set(pairs.columns) - {column}
            joined = salted_join(pairs, lookup_df, [column], salt_col, "left")
        return joined.withColumn(column, coalesce("_next", column)).drop("_next")


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    nodes = array("a", "b")
    candidates = edges.select(
        explode(nodes).alias("node"),
        least(*(_random_priority(c, seed) for c in "ab")).alias("lot"),
    )
    return candidates.groupBy("node").agg(F.min("lot")["node"].alias("leader"))


def _random_priority(node_col: str, seed: int) -> Column:
    priority = xxhash64(lit(seed), node_col) if seed else lit(0)
    return struct(priority.alias("hash"), col(node_col).alias("node"))
