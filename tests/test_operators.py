"""Compare the distributed operators with naive reference implementations on small random inputs."""

import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, timestamp_seconds, unix_seconds, when

from adtally.operators import joins, overlap
from adtally.operators.bloom import bloom_word_count, build_bloom, with_bloom_match
from adtally.operators.components import connected_components
from adtally.operators.periods import build_validity_periods
from adtally.operators.quantiles import compute_exact_quantiles
from adtally.operators.ranges import build_range_filter
from adtally.operators.running import (
    MIN_HOT_ROWS,
    SlicedWindow,
    asof_join,
    split_hot_keys,
    with_running,
)
from adtally.schema import create_local_dataframe
from adtally.sinks.tables import long_columns, text
from tests.support import assert_same_rows, collect_rows


def moments(seed, keys=("hot", "hot", "rare", None)):
    """Return distinct (key, epoch seconds) pairs near the Unix epoch, many on or next to an hour boundary."""
    rng = Random(seed)
    rows = (
        (rng.choice(keys), rng.randint(-9, 9) * 1800 + rng.choice([-1, 0, 1, 700]))
        for _ in range(90)
    )
    return list(dict.fromkeys(rows))


def make_timestamped_df(spark, rows, ts_col, **extra_cols):
    return create_local_dataframe(
        spark, rows, text("key") | long_columns(ts_col) | extra_cols
    ).withColumn(ts_col, timestamp_seconds(ts_col))


@pytest.mark.parametrize("include_current", [True, False])
@pytest.mark.parametrize(
    ("aggregate", "plain"), [(F.sum, sum), (F.min, min)], ids=["sum", "min"]
)
def test_running_aggregate_carries_across_slices(
    spark, aggregate, plain, include_current
):
    rows = [(key, ts, ts % 11 or None) for key, ts in moments(1)]
    window = SlicedWindow(["key"], ["at"], floor(col("at") / 2000))
    df = create_local_dataframe(spark, rows, text("key") | long_columns("at", "value"))

    def compute_running_value(key, ts):
        values = [
            v
            for k, t, v in rows
            if k == key and t < ts + include_current and v is not None
        ]
        return plain(values) if values else None

    result_df = with_running(
        df, "so_far", aggregate, col("value"), window, include_current
    )
    assert_same_rows(
        collect_rows(result_df),
        [(*row, compute_running_value(*row[:2])) for row in rows],
    )


@pytest.mark.parametrize(
    ("forward", "within"), [(False, None), (False, 1800), (True, None), (True, 1)]
)
def test_asof_join_finds_nearest_row(spark, forward, within):
    left_rows, right_rows = moments(2), moments(3)

    def find_nearest(key, left_ts):
        ts_by_distance = {
            (ts - left_ts if forward else left_ts - ts): ts
            for k, ts in right_rows
            if k == key
        }
        return ts_by_distance.get(
            min(
                (d for d in ts_by_distance if 0 <= d <= (within or math.inf)),
                default=None,
            )
        )

    left_df = make_timestamped_df(spark, left_rows, "asked")
    right_df = make_timestamped_df(spark, right_rows, "at")
    result_df = asof_join(left_df, right_df, ["key"], "asked", "at", within, forward)
    result_df = result_df.select("key", unix_seconds("asked"), unix_seconds("at"))
    assert_same_rows(
        collect_rows(result_df), [(*row, find_nearest(*row)) for row in left_rows]
    )


@pytest.mark.parametrize("hot_key", [-1, None])
def test_split_isolates_hot_key_without_losing_rows(spark, hot_key):
    total = 5 * MIN_HOT_ROWS + 5
    df = spark.range(total).select(
        when(col("id") % 5 > 0, col("id")).otherwise(hot_key).alias("key")
    )
    regular_df, hot_df = split_hot_keys(df, ["key"])
    assert hot_df.filter(col("key").eqNullSafe(hot_key)).count() == total // 5
    assert total - regular_df.count() == hot_df.count() < total // 4


def test_large_uniform_input_has_no_hot_keys(spark):
    assert split_hot_keys(spark.range(200 * MIN_HOT_ROWS), ["id"])[1].isEmpty()


def test_validity_periods_drop_null_keys_and_timestamps(spark, any_hot_keys):
    df = make_timestamped_df(
        spark, [(None, 1, "a"), ("x", None, "a"), ("x", 2, "b")], "at", value="string"
    )
    result_df = build_validity_periods(df, ["key"], "at", "value").withColumn(
        "valid_from", unix_seconds("valid_from")
    )
    assert collect_rows(result_df) == [("x", 1, "b", 2, None)]


def test_validity_periods_merge_consecutive_equal_values(spark, any_hot_keys):
    rng = Random(4)
    rows = [
        (*key_and_ts, rng.choice("aaab"))
        for key_and_ts in moments(4, "xy") + moments(5, "xy")
    ]
    expected = []
    for key in "xy":
        max_value_by_ts = {ts: value for k, ts, value in sorted(rows) if k == key}
        runs = [
            (value, min(timestamps))
            for value, timestamps in groupby(max_value_by_ts, max_value_by_ts.get)
        ]
        for period_number, ((value, start), (_, end)) in enumerate(
            pairwise([*runs, (None, None)]), 1
        ):
            expected.append((key, period_number, value, start, end))
    result_df = build_validity_periods(
        make_timestamped_df(spark, rows, "at", value="string"), ["key"], "at", "value"
    )
    epoch_columns = {name: unix_seconds(name) for name in ("valid_from", "valid_to")}
    assert_same_rows(collect_rows(result_df.withColumns(epoch_columns)), expected)


@pytest.mark.parametrize("value_bits", [20, 64])
def test_quantiles_are_exact_for_any_value_range(spark, value_bits):
    rng = Random(6)
    groups = {
        "wide": [rng.randint(-(2**63), 2**63 - 1) for _ in range(101)],
        "tied": rng.choices([-1, 0, 2**18 - 1, 2**18], k=70),
        None: [5],
    }
    quantiles = {
        "least": Fraction(0),
        "p10": Fraction(1, 10),
        "median": Fraction(1, 2),
        "most": Fraction(1),
    }
    counts = [
        (key, *value_count)
        for key, values in groups.items()
        for value_count in Counter([*values, None]).items()
    ]
    histogram_df = create_local_dataframe(
        spark,
        [*counts, ("only null", None, 3)],
        text("key") | long_columns("value", "count"),
    )
    expected = [
        (
            key,
            *(
                sorted(values)[max(1, math.ceil(quantile * len(values))) - 1]
                for quantile in quantiles.values()
            ),
        )
        for key, values in groups.items()
    ]
    assert_same_rows(
        collect_rows(
            compute_exact_quantiles(
                histogram_df, ["key"], "value", quantiles, value_bits
            )
        ),
        expected,
    )


def test_connected_components_of_chain_star_and_random_graph(spark, monkeypatch):
    # With this threshold, the first iterations are too large to broadcast but the last ones fit.
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 5000)
    rng = Random(7)
    edges = [
        *pairwise(rng.sample(range(400), 400)),
        *((1000, leaf) for leaf in range(900, 1100)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(110)
    ] * 2
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    result_df = connected_components(
        create_local_dataframe(spark, edges, long_columns("a", "b"))
    )
    assert_same_rows(
        collect_rows(result_df),
        [(node, min(nodes), len(nodes)) for node, nodes in components.items()],
    )


@pytest.mark.parametrize(("at_least", "labels"), [(1, None), (3, None), (3, 5)])
def test_overlapping_pairs_are_exact_when_one_group_contains_all_members(
    spark, monkeypatch, at_least, labels
):
    monkeypatch.setattr(overlap, "TILE_SIDE", 4)
    rng, groups = Random(8), defaultdict(lambda: {0})
    for _ in range(130):
        groups[rng.randrange(25)].add(rng.randrange(20))
    assert_exact_overlaps(spark, groups, at_least, labels)


@pytest.mark.parametrize(("at_least", "labels"), [(2, None), (4, None), (3, 5)])
def test_overlapping_pairs_are_exact_for_members_of_many_large_groups(
    spark, monkeypatch, at_least, labels
):
    monkeypatch.setattr(overlap, "TILE_SIDE", 30)
    monkeypatch.setattr(overlap, "MAX_CROWDED_GROUPS", 7)
    rng = Random(9)
    groups = {
        member: set(rng.sample(range(16), rng.randint(1, 9))) for member in range(300)
    }
    assert_exact_overlaps(spark, groups, at_least, labels, large_groups=True)


def assert_exact_overlaps(spark, groups, min_overlap, num_labels, **options):
    memberships_df = create_local_dataframe(
        spark,
        [(m, group) for m in groups for group in groups[m]],
        long_columns("member", "group"),
    )

    def count_shared(a, b):
        return len(
            {
                group % num_labels if num_labels else group
                for group in groups[a] & groups[b]
            }
        )

    label = col("group.id") % num_labels if num_labels else None
    result_df = overlap.find_overlapping_pairs(
        overlap.shared_memberships(memberships_df), min_overlap, label, **options
    )
    expected = [
        (a, b, count_shared(a, b))
        for a, b in combinations(sorted(groups), 2)
        if count_shared(a, b) >= min_overlap
    ]
    assert expected
    assert_same_rows(collect_rows(result_df), expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = build_bloom(spark.range(50_000), ["id"], bloom_word_count(50_000))
    matches_df = with_bloom_match(spark.range(100_000), "known", ["id"], bloom).filter(
        "known"
    )
    assert matches_df.filter("id < 50000").count() == 50_000
    assert matches_df.filter("id >= 50000").count() < 50


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_above_broadcast_threshold_is_salted_and_matches_unsalted_join(
    spark, monkeypatch, how
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    df = spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN -1 ELSE id END AS key"
    )
    lookup_df = create_local_dataframe(
        spark,
        [(None, 1), (-1, 2), (-1, 3), (5, 4), (6, 5)],
        long_columns("key", "value"),
    )
    result_df = joins.join_lookup(df, lookup_df, ["key"], "id", how)
    assert "_salt" in result_df._jdf.queryExecution().optimizedPlan().toString()
    assert collect_rows(result_df) == collect_rows(
        joins.join_null_safe(df, lookup_df, ["key"], how)
    )


def test_range_filter_covers_all_intervals_with_few_false_positives(spark):
    numbers_df = spark.range(-50_000, 50_000)
    intervals_df = create_local_dataframe(
        spark, [(-7, -5), (-6, -6), (3, 3), (4, 4)], long_columns("low", "high")
    )
    assert collect_rows(numbers_df.filter(build_range_filter(intervals_df, "id"))) == [
        (-7,),
        (-6,),
        (-5,),
        (3,),
        (4,),
    ]
    assert numbers_df.filter(build_range_filter(intervals_df.limit(0), "id")).isEmpty()
    points_df = numbers_df.filter("id % 3 = 0 AND abs(id) > 20000")
    covered_df = numbers_df.filter(build_range_filter(points_df, "id"))
    assert points_df.subtract(covered_df).isEmpty() and covered_df.count() < 61_000
