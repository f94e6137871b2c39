"""Test that sketch estimates stay close to exact results, even when cardinality far exceeds the sketch size."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from adtally.plans.sketches.audiences import (
    estimate_active_users_by_period,
    approx_active_users_rollup,
    approx_provider_overlap,
    build_daily_user_sketches,
    estimate_provider_overlap,
)
from adtally.plans.sketches.new_users import approx_new_users
from adtally.plans.sketches.traffic import (
    approx_arrival_delay_quantiles,
    approx_heavy_hitters,
    find_heavy_hitters,
)
from adtally.streaming.ad_monitors import approx_ad_reach_stream
from tests.awkward import write_incremental_batches
from tests.support import collect_rows, fetch_sql_rows


@pytest.fixture(params=["awkward_dir", "large_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_key(rows):
    return {row[:-1]: row[-1] for row in rows}


def assert_close_counts(actual, expected):
    assert len(actual) == len(expected)
    assert index_by_key(actual) == pytest.approx(
        index_by_key(expected), rel=0.03, abs=1
    )


def test_active_users_per_period(spark, data_dir):
    exact_sql = """
        SELECT CASE WHEN app IS NULL THEN 'all' ELSE 'app' END, app, grain, start, count(DISTINCT imei)
        FROM (
            SELECT imei, coalesce(app_id, '0') AS app, grain, date_trunc(grain, pt::DATE)::DATE::VARCHAR AS start
            FROM ad_log_archive, (VALUES ('day'), ('week'), ('month')) grains(grain)
            WHERE imei IS NOT NULL AND try_cast(pt AS DATE)::VARCHAR = pt
        )
        GROUP BY grain, start, ROLLUP (app)
    """
    assert_close_counts(
        collect_rows(approx_active_users_rollup(spark, data_dir)),
        fetch_sql_rows(data_dir, exact_sql),
    )


def test_ad_reach_across_restarts(spark, tmp_path):
    for _ in write_incremental_batches(tmp_path / "data", 3):
        reach_df = approx_ad_reach_stream(
            spark, str(tmp_path / "data"), str(tmp_path / "work")
        )
    exact_sql = """
        SELECT ad_id, pt, count(*), count(DISTINCT imei) FROM messages
        WHERE event = '100' AND imei IS NOT NULL AND pt IS NOT NULL GROUP BY ALL
    """
    assert_close_counts(
        collect_rows(reach_df), fetch_sql_rows(tmp_path / "data", exact_sql)
    )


def test_provider_overlap(spark, data_dir):
    query = "SELECT provider, list(DISTINCT imei) FROM ad_log_archive WHERE event = '100' AND imei || provider NOTNULL"
    users = {
        provider: set(imeis)
        for provider, imeis in fetch_sql_rows(data_dir, f"{query} GROUP BY ALL")
    }
    actual = collect_rows(approx_provider_overlap(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (a, b) for a in users for b in users if a < b
    ]
    for a, b, union_size, intersection_size in actual:
        exact = len(users[a] | users[b]), len(users[a] & users[b])
        assert (union_size, intersection_size) == pytest.approx(
            exact, abs=0.03 * exact[0]
        )


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    log_df = spark.range(600_000).selectExpr(
        "string(id % 400000) AS imei",
        "'app' AS app_id",
        "'100' AS event",
        "IF(id < 300000, 'p', 'q') AS provider",
        "IF(id < 300000, '2024-03-01', '2024-03-02') AS pt",
    )
    sketches_df = build_daily_user_sketches(log_df)
    assert sketches_df.agg(F.max(length("sketch"))).first()[0] < 17_000
    monthly_row = (
        estimate_active_users_by_period(sketches_df).filter("grain = 'month'").first()
    )
    assert monthly_row.active_users == pytest.approx(400_000, rel=0.03)
    assert estimate_provider_overlap(log_df).first()[2:] == pytest.approx(
        (400_000, 200_000), abs=12_000
    )


def test_new_users_are_never_overestimated(spark, data_dir):
    exact_sql = """
        SELECT app, count(*) FILTER (since = '2024-03-03'), count(*)
        FROM (
            SELECT imei, coalesce(app_id, '0') AS app, min(pt) AS since FROM ad_log_archive
            WHERE imei IS NOT NULL AND pt <= '2024-03-03' GROUP BY ALL HAVING max(pt) = '2024-03-03'
        )
        GROUP BY app
    """
    actual = collect_rows(approx_new_users(spark, data_dir))
    expected = fetch_sql_rows(data_dir, exact_sql)
    assert [(app, active) for app, _, active in actual] == [
        (app, active) for app, _, active in expected
    ]
    undercounts = [exact[1] - estimate[1] for estimate, exact in zip(actual, expected)]
    assert min(undercounts) >= 0 and sum(undercounts) <= 2


def test_heavy_hitters(spark, data_dir):
    exact_sql = """
        SELECT field, item, [count(*), sum(count(*)) OVER (PARTITION BY field)::BIGINT]
        FROM (UNPIVOT ad_log_archive ON imei, app_id, ad_id, zone_id INTO NAME field VALUE item) GROUP BY field, item
    """
    actual = index_by_key(collect_rows(approx_heavy_hitters(spark, data_dir)))
    counts = index_by_key(fetch_sql_rows(data_dir, exact_sql))
    assert {
        key for key, (count, total) in counts.items() if count > total / 100
    } <= set(actual)
    for key, estimate in actual.items():
        count, total = counts[key]
        assert count >= total / 200 and abs(estimate - count) <= math.ceil(total / 200)


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    imei_expr = "CASE WHEN id % 99 = 0 THEN 'spread' WHEN id < 3200 THEN 'early' WHEN id % 201 = 1 THEN 'light'"
    log_df = spark.range(0, 300_000, numPartitions=6).selectExpr(
        f"{imei_expr} ELSE string(id) END AS imei"
    )
    actual = index_by_key(collect_rows(find_heavy_hitters(log_df, ["imei"])))
    assert actual == pytest.approx(
        {("imei", "spread"): 3031, ("imei", "early"): 3167}, abs=600
    )


def test_arrival_delay_quantiles(spark, data_dir):
    exact_sql = """
        SELECT arrived_at::DATE::VARCHAR, count(*), count(*) FILTER (event_time::DATE <= arrived_at::DATE - 2),
            list_sort(list((floor(epoch_us(arrived_at) / 1000) - floor(epoch_us(event_time) / 1000))::BIGINT))
        FROM messages WHERE pt IS NOT NULL GROUP BY 1
    """
    actual = collect_rows(approx_arrival_delay_quantiles(spark, data_dir))
    for row, (*totals, delays) in zip(
        actual, fetch_sql_rows(data_dir, exact_sql), strict=True
    ):
        assert list(row[:3]) == totals
        tolerance = len(delays) / 1000 + 1
        for quantile, delay in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = bisect_left(delays, delay) + 1
            max_rank = bisect_right(delays, delay)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(delays)
                <= max_rank + tolerance
            )
