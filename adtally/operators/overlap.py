"""Set overlap join: find pairs of members that have several groups in common.

Enumerating all pairs within each group is quadratic in the group size. Two filters avoid this while keeping the
result exact.

- Prefix filtering handles a few groups that contain nearly all members, such as a default id. Two members with
  ``t`` common groups still match after each drops its ``t - 1`` largest groups (Chaudhuri, Ganti and Kaushik, 2006).
  The remaining groups form the member's prefix and generate candidates; the others are probed only to verify them.
- Two-group signatures handle the case where all groups become large as the data grows. Members with few groups
  but many neighbours are matched on two groups at once, which rarely co-occur by chance
  (Wang, Li and Feng, 2012).
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from adtally.folders import materialize
from adtally.operators.joins import join_lookup, spread

TILE_SIDE = 1000
# A member is high-degree (``is_crowded``) if it has more neighbours than group pairs, subject to these limits.
MIN_HIGH_DEGREE_NEIGHBOURS = 100
MAX_CROWDED_GROUPS = 1000
# A member's clique is still detected if up to this many of its other groups are larger than the clique's groups.
_EXTRA_PREFIX_GROUPS = 2


def shared_memberships(memberships: DataFrame) -> DataFrame:
    """Filter distinct ``(member, group)`` rows to groups with multiple members and materialize the result.

    ``group`` becomes a struct of the group's ``size`` and ``id``, so groups sort by ascending size.
    The input is read twice, so materialize it first.
    """
    sizes = (
        memberships.groupBy("group").agg(count("*").alias("size")).filter("size > 1")
    )
    with_sizes = memberships.join(materialize(sizes, "group-sizes"), "group")
    result = with_sizes.select(
        "member", struct("size", col("group").alias("id")).alias("group")
    )
    return materialize(result, "shared-memberships")


def find_overlapping_pairs(
    memberships: DataFrame,
    min_overlap: int,
    label: Column | None = None,
    large_groups: bool = False,
    cliques: DataFrame | None = None,
) -> DataFrame:
    """Find pairs ``a`` < ``b`` in ``shared_memberships`` output whose exact ``overlap`` is at least ``min_overlap``.

    The overlap is the number of common groups. If ``label`` (an expression over ``group``) is given, common groups
    with the same label count once. Set ``large_groups`` if typical groups grow with the data; it affects only
    performance. When it is set, pairs of high-degree members in the same clique of ``cliques`` are usually omitted.
    """
    members = materialize(
        _compute_prefix_cutoffs(memberships, min_overlap, label), "cutoffs"
    ).withColumn("is_crowded", lit(False))
    if large_groups and min_overlap > 1:
        members = materialize(
            _flag_high_degree_members(memberships.join(members, "member")), "crowding"
        )
    annotated = memberships.join(members, "member")
    pairs = _match_on_one_group(annotated, memberships, label)
    if not members.filter("is_crowded").isEmpty():
        high_degree = annotated.filter("is_crowded").withColumn(
            "label", col("group.id") if label is None else label
        )
        pairs = pairs.unionByName(
            _match_on_two_groups(high_degree, min_overlap, cliques)
        )
    return pairs.filter(col("overlap") >= min_overlap)


def find_known_cliques(
    memberships: DataFrame, min_overlap: int, label: Column
) -> DataFrame:
    """Assign each ``member`` with enough groups to one ``clique`` whose members all share ``min_overlap`` groups.

    Clique members overlap pairwise, so their pairs can be counted without enumeration. Any assignment is correct;
    each member uses the most frequent combination of its largest groups. The clique id is its smallest member.
    """
    largest_per_label = memberships.groupBy("member", label).agg(
        F.max("group").alias("group")
    )
    size_rank = row_number().over(Window.partitionBy("member").orderBy(desc("group")))
    max_rank = min_overlap + _EXTRA_PREFIX_GROUPS
    group_combinations = [
        when(size("groups") > indices[-1], array(*(get("groups", i) for i in indices)))
        for indices in combinations(range(max_rank), min_overlap)
    ]
    candidates = (
        largest_per_label.withColumn("place", size_rank)
        .filter(col("place") <= max_rank)
        .groupBy("member")
        .agg(sort_array(collect_list("group")).alias("groups"))
        .select(
            "member", explode(array_compact(array(*group_combinations))).alias("choice")
        )
        .withColumn("choice", unhex(sha2(to_json("choice"), 256)))
    )
    candidates = materialize(candidates, "clique-offers")
    scored = join_lookup(
        candidates,
        materialize(candidates.groupBy("choice").count(), "popularity"),
        ["choice"],
        "member",
    )
    assignments = scored.groupBy("member").agg(
        F.max(struct("count", "choice"))["choice"].alias("choice")
    )
    assignments = materialize(assignments, "clique-choices")
    clique_ids = materialize(
        assignments.groupBy("choice").agg(F.min("member").alias("clique")),
        "clique-names",
    )
    return materialize(
        join_lookup(assignments, clique_ids, ["choice"], "member").drop("choice"),
        "cliques",
    )


def _compute_prefix_cutoffs(
    memberships: DataFrame, min_overlap: int, label: Column | None
) -> DataFrame:
    """Return the ``cutoff`` (the last group in the prefix) for each member with enough groups."""
    groups = (
        memberships
        if label is None
        else memberships.groupBy("member", label).agg(F.max("group").alias("group"))
    )
    size_rank = row_number().over(Window.partitionBy("member").orderBy(desc("group")))
    return (
        groups.withColumn("place", size_rank)
        .filter(col("place") == min_overlap)
        .select("member", col("group").alias("cutoff"))
    )


def _flag_high_degree_members(annotated: DataFrame) -> DataFrame:
    num_groups = count("*")
    degree = F.sum(when(_in_prefix(), col("group.size")))
    is_high_degree = (num_groups <= MAX_CROWDED_GROUPS) & (
        degree > greatest(num_groups**2, lit(MIN_HIGH_DEGREE_NEIGHBOURS))
    )
    return annotated.groupBy("member", "cutoff").agg(is_high_degree.alias("is_crowded"))


def _in_prefix() -> Column:
    return col("group") <= col("cutoff")


def _tiles_per_side() -> Column:
    return ceil(col("group.size") / TILE_SIDE)


def _match_on_one_group(
    annotated: DataFrame, memberships: DataFrame, label: Column | None
) -> DataFrame:
    """Compute the overlap of pairs whose prefixes intersect, skipping pairs where both members are high-degree."""
    # In each candidate pair, ``a`` has the lower cutoff, so all uncounted common groups are outside its prefix.
    prefixes = annotated.filter(_in_prefix()).withColumn(
        "member", struct("cutoff", "member")
    )
    matches = tiled_self_join(
        prefixes, _tiles_per_side(), unless_both=col("is_crowded")
    )
    label_cols = [] if label is None else [label.alias("label")]
    candidates = matches.groupBy(
        col("a.member").alias("a"), col("b.member").alias("b"), *label_cols
    ).count()
    candidates = materialize(candidates, "candidates")
    suffix_matches = (
        candidates.select("a", "b")
        .join(
            annotated.filter(~_in_prefix()).select(col("member").alias("a"), "group"),
            "a",
        )
        .join(memberships.withColumnRenamed("member", "b"), ["b", "group"], "left_semi")
        .select("a", "b", *label_cols, lit(1).alias("count"))
    )
    overlap = F.sum("count") if label is None else count_distinct("label")
    pair_cols = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return (
        candidates.unionByName(suffix_matches)
        .groupBy(*pair_cols)
        .agg(overlap.alias("overlap"))
    )


def _match_on_two_groups(
    high_degree: DataFrame, min_overlap: int, cliques: DataFrame | None
) -> DataFrame:
    """Compute the overlap of high-degree pairs that share a prefix group and a larger group with a different label.

    The second group must be followed by at least ``min_overlap - 2`` larger groups for a pair to reach the threshold.
    """
    high_degree = materialize(high_degree, "crowded")
    pos = col("place")
    second_groups = F.slice(
        "groups", pos + 2, greatest(size("groups") - pos - (min_overlap - 1), lit(0))
    )
    signatures = (
        spread(high_degree, "member")
        .groupBy("member", "cutoff")
        .agg(sort_array(collect_list(struct("group", "label"))).alias("groups"))
        .select("*", posexplode("groups").alias("place", "first"))
        .filter("first.group <= cutoff")
        .select("member", "first", explode(second_groups).alias("second"))
        .filter("first.label != second.label")
        .select("member", xxhash64("first.group", "second.group").alias("group"))
    )
    signatures = shared_memberships(materialize(signatures, "signatures"))
    if cliques is None:
        matches = tiled_self_join(signatures, _tiles_per_side())
    else:
        matches = tiled_self_join(
            _flag_largest_clique(signatures, cliques),
            _tiles_per_side(),
            unless_both=col("in_majority"),
        )
    return (
        spread(matches.select("a", "b"), "a", "b")
        .distinct()
        .join(high_degree.selectExpr("member AS a", "group", "label"), "a")
        .join(
            high_degree.selectExpr("member AS b", "group"), ["b", "group"], "left_semi"
        )
        .groupBy("a", "b")
        .agg(count_distinct("label").alias("overlap"))
    )


def _flag_largest_clique(memberships: DataFrame, cliques: DataFrame) -> DataFrame:
    """Flag the members of each group's largest clique as ``in_majority``."""
    labelled = materialize(memberships.join(cliques, "member"), "clique-memberships")
    sizes = labelled.groupBy("group", "clique").count()
    largest = materialize(
        sizes.groupBy("group").agg(F.max(struct("count", "clique")).alias("largest")),
        "majorities",
    )
    return join_lookup(labelled, largest, ["group"], "member").withColumn(
        "in_majority", expr("clique = largest.clique")
    )


def tiled_self_join(
    members: DataFrame, tiles_per_side: Column, unless_both: Column | None = None
) -> DataFrame:
    """Self-join on ``group`` to produce member pairs ``a`` < ``b``, splitting large groups into square tiles.

    The tile is part of the join key, so a group can be processed by as many tasks as it has tiles. Pairs in which
    both members satisfy ``unless_both`` are never generated.
    """
    members = members.withColumn(
        "waits", lit(False) if unless_both is None else unless_both
    )
    tile_index = pmod(xxhash64("member"), tiles_per_side)
    all_tile_indices = explode(sequence(lit(0).cast("bigint"), tiles_per_side - 1))
    tile_keys = ["group", "tile_row", "tile_column"]
    left = (
        members.filter("NOT waits")
        .select("group", tile_index, all_tile_indices, "member")
        .toDF(*tile_keys, "a")
    )
    right = members.select(
        "group", tile_index.alias("tile_column"), col("member").alias("b"), "waits"
    )
    right = right.join(left.select(tile_keys).distinct(), ["group", "tile_column"])
    pairs = spread(left, *tile_keys).join(right, tile_keys).filter("a < b OR waits")
    return pairs.select(
        "group", least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
