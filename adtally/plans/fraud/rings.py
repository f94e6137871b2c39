"""Detect click rings: groups of users who click the same ads at the same time, as devices in a click farm do."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    xxhash64,
)

from adtally.folders import materialize
from adtally.functions.fields import has_valid_imei, is_event
from adtally.functions.times import MINUTE, time_bucket
from adtally.operators.columns import with_event_time
from adtally.operators.components import connected_components
from adtally.operators.joins import join_lookup
from adtally.operators.overlap import (
    find_known_cliques,
    find_overlapping_pairs,
    shared_memberships,
)
from adtally.schema import CLICK
from adtally.sources.dataset import Dataset

MIN_SHARED_ADS = 3
MIN_RING_SIZE = 3


def find_rings(
    log: DataFrame, min_shared_ads: int = MIN_SHARED_ADS, min_size: int = MIN_RING_SIZE
) -> DataFrame:
    """Return each ring member with the ring's id (its smallest imei), its size and the member's partner count.

    Two users are partners if they share (ad, minute) click buckets for at least ``min_shared_ads`` distinct ads.
    A ring is a connected component of the partner graph. Users with identical buckets are collapsed into one
    ``team``, and teams with enough buckets in common into one ``clique``. Pairs within a clique are counted, never
    enumerated, so a farm of a million devices does not produce half a trillion pairs, whatever else they click.
    """
    ad_minute = struct("ad_id", time_bucket("event_time", MINUTE).alias("minute"))
    clicks = with_event_time(log.filter(is_event(CLICK) & has_valid_imei()), "ad_id")
    memberships = clicks.select(
        col("imei").alias("member"), ad_minute.alias("group")
    ).distinct()
    shared = shared_memberships(materialize(memberships, "moments"))

    users = materialize(_with_fingerprint(shared, min_shared_ads), "fingerprints")
    teams = users.groupBy("fingerprint").agg(
        F.min("member").alias("team"), count("*").alias("members")
    )
    teams = materialize(teams, "teams")
    representatives = shared.join(
        teams.select(col("team").alias("member")), "member", "left_semi"
    )
    ad_id = col("group.id.ad_id")
    cliques = find_known_cliques(representatives, min_shared_ads, ad_id)
    teams = materialize(
        teams.join(cliques.withColumnRenamed("member", "team"), "team"), "teams"
    )

    pairs = find_overlapping_pairs(
        representatives, min_shared_ads, ad_id, large_groups=True, cliques=cliques
    )
    neighbours = teams.selectExpr(
        "team AS neighbour", "clique AS other_clique", "members AS other_members"
    )
    cross_clique_pairs = (
        pairs.selectExpr("stack(2, a, b, b, a) AS (team, neighbour)")
        .join(teams.select("team", "clique"), "team")
        .join(neighbours, "neighbour")
        .filter("clique != other_clique")
    )
    cross_clique_pairs = materialize(cross_clique_pairs, "links")
    external_counts = cross_clique_pairs.groupBy("team").agg(
        F.sum("other_members").alias("outside")
    )

    edges = cross_clique_pairs.selectExpr("clique AS a", "other_clique AS b").distinct()
    components = connected_components(edges).selectExpr("node AS clique", "component")
    cliques = (
        teams.groupBy("clique")
        .agg(F.sum("members").alias("clique_size"))
        .join(components, "clique", "left")
    )
    cliques = materialize(
        cliques.withColumn("ring_id", coalesce("component", "clique")), "ring-cliques"
    )
    rings = cliques.groupBy("ring_id").agg(F.sum("clique_size").alias("ring_size"))
    cliques = join_lookup(
        cliques,
        materialize(rings.filter(col("ring_size") >= min_size), "rings"),
        ["ring_id"],
        "clique",
    )

    partner_count = (col("clique_size") - 1 + coalesce("outside", lit(0))).alias(
        "partners"
    )
    ring_teams = join_lookup(teams, cliques, ["clique"], "team").join(
        external_counts, "team", "left"
    )
    ring_teams = materialize(
        ring_teams.select("fingerprint", "ring_id", "ring_size", partner_count),
        "ring-teams",
    )
    return (
        join_lookup(users, ring_teams, ["fingerprint"], "member")
        .drop("fingerprint")
        .withColumnRenamed("member", "imei")
    )


def _with_fingerprint(memberships: DataFrame, min_shared_ads: int) -> DataFrame:
    """Return the users who share click buckets for enough ads, each with a 128-bit hash of their bucket set."""
    hashes = [bit_xor(xxhash64(lit(seed), "group")) for seed in range(2)]
    return (
        memberships.groupBy("member")
        .agg(
            array(*hashes).alias("fingerprint"),
            count_distinct("group.id.ad_id").alias("ads"),
        )
        .filter(col("ads") >= min_shared_ads)
        .drop("ads")
    )


def click_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users who click the same ads in the same minutes into rings."""
    return find_rings(Dataset(spark, data_dir).log())
