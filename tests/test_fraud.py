"""Offenders that are planted among ordinary users are found. All users and their traffic are made up for the tests."""

from random import Random

from adtally.plans.ads.providers import provider_settlement
from adtally.plans.fraud.devices import link_devices
from adtally.plans.fraud.holdback import settlement_holdback, compute_withheld_amounts
from adtally.plans.fraud.invalid_traffic import (
    invalid_traffic_scores,
    score_entities,
    warning_signs,
)
from adtally.plans.fraud.rings import find_rings
from adtally.schema import create_local_dataframe
from adtally.sources.dataset import Dataset
from adtally.sql import get_sql_definition
from tests.support import (
    assert_same_rows,
    clock,
    make_log_df,
    collect_rows,
    fetch_sql_rows,
)


def make_journey(imei, app_id, ad, *steps, start=None):
    """Build events for one ad from (event code, offset in seconds) pairs. By default, ads start one hour apart."""
    start = ad * 3600 if start is None else start
    ids = {"imei": imei, "app_id": app_id, "ad_id": f"ad{ad}"}
    return [
        ids | {"event": code, "server_time": clock(start + seconds)}
        for code, seconds in steps
    ]


def test_flags_only_fraudulent_users_with_expected_reasons(spark):
    rng, rows = Random(1), []
    impression, click = ("100", 0), ("101", 5)
    fraud_reason_by_user = {
        "clicker": "high_click_rate",
        "ghost": "clicks_without_impression",
        "burster": "click_bursts",
        "injector": "instant_installs",
    }
    for user in [*(f"user{n}" for n in range(80)), *fraud_reason_by_user]:
        for ad in range(60):
            funnel_depth = rng.choices([1, 2, 3], [80, 15, 5])[0]
            rows += make_journey(
                user,
                f"app{ad % 8}",
                ad,
                *[impression, click, ("803", 300)][:funnel_depth],
            )
    for ad in range(100, 200):
        rows += make_journey("clicker", f"app{ad % 8}", ad, impression, click)
    for ad in range(100, 110):
        rows += make_journey("ghost", "shady", ad, click)
        rows += make_journey("burster", "shady", ad, impression, click, start=-600)
        rows += make_journey("injector", "shady", ad, impression, click, ("803", 6))

    scores = (
        score_entities(warning_signs(make_log_df(spark, rows)))
        .orderBy("score", ascending=False)
        .collect()
    )
    user_scores = [row for row in scores if row.entity_type == "user"]
    assert {
        row.entity_id: row.reasons[0] for row in user_scores if row.flagged
    } == fraud_reason_by_user
    assert {row.entity_id for row in user_scores[:4]} == set(fraud_reason_by_user)
    assert [
        row.entity_id for row in scores if row.flagged and row.entity_type == "app"
    ] == ["shady"]
    assert all(
        row.evidence.startswith(f"{row.reasons[0]}: ") for row in scores if row.flagged
    )


def test_every_user_and_app_has_one_finite_score(spark, awkward_dir):
    entities_sql = """
        SELECT 'user', imei FROM ad_log_archive WHERE imei IS NOT NULL
        UNION SELECT 'app', coalesce(app_id, '0') FROM ad_log_archive
    """
    scores_df = invalid_traffic_scores(spark, awkward_dir).filter(
        "score BETWEEN 0 AND 1000"
    )
    assert_same_rows(
        collect_rows(scores_df.select("entity_type", "entity_id")),
        fetch_sql_rows(awkward_dir, entities_sql),
    )


def test_clicks_without_impression_match_reference_sql(spark, awkward_dir):
    reference_sql = """
        SELECT imei, count(*) FILTER (NOT EXISTS (
            FROM log_rows shown WHERE shown.event = '100' AND shown.imei = click.imei AND shown.ad_id = click.ad_id
                AND shown.event_time BETWEEN click.event_time - INTERVAL 30 MINUTE AND click.event_time
        )), count(*)
        FROM log_rows click WHERE event = '101' AND imei || ad_id IS NOT NULL AND event_time IS NOT NULL GROUP BY imei
    """
    signals_df = warning_signs(Dataset(spark, awkward_dir).log())
    actual_df = signals_df.filter(
        "entity_type = 'user' AND sign = 'clicks_without_impression'"
    ).drop("entity_type", "sign")
    assert_same_rows(
        collect_rows(actual_df), fetch_sql_rows(awkward_dir, reference_sql)
    )


def compute_expected_settlement(data_dir, imeis):
    from_clause = f"FROM (FROM ad_log_archive WHERE list_contains({imeis}, imei))"
    return fetch_sql_rows(
        data_dir,
        get_sql_definition(provider_settlement).replace(
            "FROM ad_log_archive", from_clause
        ),
    )


def test_holdback_equals_settlement_for_flagged_users(spark, sample_dir):
    flagged_df = invalid_traffic_scores(spark, sample_dir).filter(
        "flagged AND entity_type = 'user'"
    )
    expected = compute_expected_settlement(
        sample_dir, [row.entity_id for row in flagged_df.collect()]
    )
    assert expected
    assert_same_rows(collect_rows(settlement_holdback(spark, sample_dir)), expected)


def test_holdback_ignores_placeholder_imeis_and_deduplicates_suspects(
    spark, awkward_dir
):
    suspects_df = create_local_dataframe(
        spark,
        [(imei,) for imei in ("hot", "hot", "a ", "", "0" * 15, None)],
        {"imei": "string"},
    )
    withheld_df = compute_withheld_amounts(
        Dataset(spark, awkward_dir).log(), suspects_df
    )
    assert_same_rows(
        collect_rows(withheld_df),
        compute_expected_settlement(awkward_dir, ["hot", "a "]),
    )


def test_synchronized_click_farm_forms_one_ring_without_enumerating_pairs(spark):
    num_devices = 30_000
    log_df = spark.range(3 * num_devices).selectExpr(
        "concat('h', id div 3) AS imei",
        "string(id % 3) AS ad_id",
        "'101' AS event",
        f"'{clock()}' AS server_time",
    )
    rings_df = find_rings(log_df).groupBy("ring_id", "ring_size", "partners").count()
    assert collect_rows(rings_df) == [("h0", num_devices, num_devices - 1, num_devices)]


def test_click_farm_with_extra_shared_clicks_forms_one_ring_without_enumerating_pairs(
    spark,
):
    num_devices = 30_000
    click_exprs = f"'101' AS event, '{clock()}' AS server_time".split(", ")
    ad_id_expr = "IF(id % 4 < 3, string(id % 4), concat('x', id div 8)) AS ad_id"
    farm_df = spark.range(4 * num_devices).selectExpr(
        "concat('h', id div 4) AS imei", ad_id_expr, *click_exprs
    )
    visitor_df = spark.range(1).selectExpr(
        "'visitor' AS imei", "explode(array('0', '1', 'x0')) AS ad_id", *click_exprs
    )
    rings_df = (
        find_rings(farm_df.union(visitor_df))
        .groupBy("ring_id", "ring_size", "partners")
        .count()
    )
    degree_distribution = [(2, 1), (num_devices - 1, num_devices - 2), (num_devices, 2)]
    assert collect_rows(rings_df) == [
        ("h0", num_devices + 1, *counts) for counts in degree_distribution
    ]


def test_identifier_links_ten_installs_but_not_eleven(spark):
    rows = [
        {"mid": f"{mac}{n:02d}", "mac": mac}
        for mac, installs in (("a", 10), ("b", 11))
        for n in range(installs)
    ]
    rows += [
        {"mid": "a09", "gaid": "g"},
        {"mid": "c", "gaid": "g"},
        {"mid": "d", "imei": "g"},
    ]
    devices_df = link_devices(make_log_df(spark, rows)).filter("device_mids > 1")
    assert collect_rows(devices_df) == [
        (mid, "a00", 11) for mid in (*(f"a{n:02d}" for n in range(10)), "c")
    ]
