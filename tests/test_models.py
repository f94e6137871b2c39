"""Evaluate the models on held-out days against simple baselines."""

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from adtally.functions.times import day_range
from adtally.plans.models.churn import user_churn_prediction
from adtally.plans.models.clicks import CASE, click_prediction
from adtally.plans.models.evaluation import MODEL_METRICS
from adtally.plans.models.forecast import active_users_forecast, forecast_next_week
from adtally.plans.models.recommendations import ad_recommendations
from adtally.plans.models.segments import MEASURES, SEGMENT_CENTROIDS, user_segments
from adtally.workspace import Workspace
from tests.support import (
    append_table_file,
    assert_same_rows,
    collect_rows,
    run_sql,
    fetch_sql_rows,
)

pytestmark = pytest.mark.slow

DATA_DIR_FIXTURES = ["awkward_dir", "sample_dir", "large_sample_dir"]

VALID_EVENTS_SQL = "(FROM ad_log_archive WHERE imei IS NOT NULL AND try_cast(pt AS DATE)::VARCHAR = pt)"
LABELLED_EXAMPLES_SQL = f"""(
    SELECT pt, imei, app_id, location_id, ad_id, bool_or(event = '101') AS clicked
    FROM {VALID_EVENTS_SQL} WHERE app_id || location_id || ad_id IS NOT NULL GROUP BY ALL HAVING bool_or(event = '100')
)"""


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def log_loss(probabilities, labels: pd.Series) -> float:
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def read_model_metrics(spark, work_dir: Path) -> dict[str, float]:
    return dict(
        Workspace(spark, str(work_dir))
        .store.table(MODEL_METRICS)
        .read()
        .drop("model")
        .collect()
    )


def copy_filtered_dataset(
    data_dir: str, exclude: pc.Expression, target_dir: Path
) -> str:
    append_table_file(
        target_dir,
        "ad_log_archive",
        pq.read_table(f"{data_dir}/ad_log_archive.parquet").filter(~exclude),
    )
    return str(target_dir)


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_click_model_outperforms_ctr_baselines(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    result_df = click_prediction(spark, data_dir, str(tmp_path))
    held_out = fetch_sql_rows(
        data_dir,
        f"FROM {LABELLED_EXAMPLES_SQL} WHERE pt BETWEEN '2024-02-26' AND '2024-03-03'",
    )
    assert_same_rows(collect_rows(result_df.drop("probability")), held_out)
    predictions = result_df.toPandas()
    assert predictions.probability.between(0, 1, "neither").all()

    metrics = read_model_metrics(spark, tmp_path)
    assert metrics["log_loss"] == pytest.approx(
        log_loss(predictions.probability, predictions.clicked)
    )
    assert metrics["area_under_roc"] == pytest.approx(
        area_under_roc(predictions.probability, predictions.clicked)
    )
    assert PipelineModel.load(str(next((tmp_path / "models").iterdir()))).stages

    if folder != "awkward_dir":
        training = run_sql(
            data_dir, f"FROM {LABELLED_EXAMPLES_SQL} WHERE pt < '2024-02-26'"
        ).to_pandas()
        overall_ctr = training.clicked.mean()
        ad_ctr = predictions.ad_id.map(training.groupby("ad_id").clicked.mean()).fillna(
            overall_ctr
        )
        assert metrics["log_loss"] < log_loss(overall_ctr, predictions.clicked)
        assert metrics["area_under_roc"] > area_under_roc(ad_ctr, predictions.clicked)


def test_click_model_does_not_leak_held_out_clicks(spark, sample_dir, tmp_path):
    filtered_dir = copy_filtered_dataset(
        sample_dir,
        (pc.field("pt") >= "2024-02-26") & (pc.field("event") != "100"),
        tmp_path,
    )
    scores = [
        collect_rows(click_prediction(spark, d).select(*CASE, "probability"))
        for d in (sample_dir, filtered_dir)
    ]
    assert_same_rows(*scores)


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_churn_model_is_calibrated_and_comparable_to_recency_baseline(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    result_df = user_churn_prediction(spark, data_dir)
    expected_sql = f"""
        SELECT imei, DATE '2024-02-25' - max(pt::DATE) FILTER (pt <= '2024-02-25') AS idle, max(pt) <= '2024-02-25'
        FROM {VALID_EVENTS_SQL} WHERE pt BETWEEN '2024-02-12' AND '2024-03-03' GROUP BY imei HAVING idle IS NOT NULL
    """
    assert_same_rows(
        collect_rows(result_df.drop("probability")),
        fetch_sql_rows(data_dir, expected_sql),
    )
    users = result_df.toPandas()
    assert users.probability.between(0, 1).all()
    if folder != "awkward_dir":
        baseline_auc = area_under_roc(users.idle_days, users.churned)
        assert area_under_roc(users.probability, users.churned) > baseline_auc - 0.02
        assert users.probability.mean() == pytest.approx(users.churned.mean(), abs=0.1)


@pytest.mark.parametrize("day", ["2024-02-17", "2024-02-20"])
def test_churn_model_is_robust_to_skewed_day(spark, large_sample_dir, tmp_path, day):
    query = f"SELECT imei, CASE WHEN hash(uuid, server_time) % 3 = 0 THEN '{day}' ELSE pt END AS pt FROM ad_log_archive"
    append_table_file(tmp_path, "ad_log_archive", run_sql(large_sample_dir, query))
    users = user_churn_prediction(spark, str(tmp_path)).toPandas()
    assert (
        area_under_roc(users.probability, users.churned)
        > area_under_roc(users.idle_days, users.churned) - 0.05
    )
    assert users.probability.mean() == pytest.approx(users.churned.mean(), abs=0.15)


def test_churn_model_does_not_leak_data_after_cutoff(spark, sample_dir, tmp_path):
    filtered_dir = copy_filtered_dataset(
        sample_dir, pc.field("pt") > "2024-02-25", tmp_path
    )
    assert_same_rows(
        *(
            collect_rows(user_churn_prediction(spark, d).drop("churned"))
            for d in (sample_dir, filtered_dir)
        )
    )


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_segments_are_compact_and_match_stored_centroids(
    spark, request, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)
    result_df = user_segments(spark, data_dir, str(tmp_path))
    expected_sql = """
        SELECT imei, count(*) FILTER (event = '100'), count(*) FILTER (event = '101'), count(*) FILTER (event = '803'),
            count(DISTINCT pt), count(DISTINCT coalesce(app_id, '0'))
        FROM ad_log_archive WHERE imei IS NOT NULL GROUP BY imei
    """
    assert_same_rows(
        collect_rows(result_df.drop("segment")), fetch_sql_rows(data_dir, expected_sql)
    )

    users = result_df.toPandas()
    log_features = np.log1p(users[list(MEASURES)])
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)

    def assign_segments(centroids: pd.DataFrame) -> np.ndarray:
        return (
            ((points.values[:, None] - centroids[list(MEASURES)].values) ** 2)
            .sum(axis=2)
            .argmin(axis=1)
        )

    stored = (
        Workspace(spark, str(tmp_path)).store.table(SEGMENT_CENTROIDS).read().toPandas()
    )
    assert (
        assign_segments(
            stored.pivot(index="segment", columns="measure", values="centre")
        )
        == users.segment
    ).all()
    if folder != "awkward_dir":
        means = points.groupby(users.segment).mean()
        unexplained_variance = (
            (points.values - means.values[users.segment]) ** 2
        ).sum() / (points.values**2).sum()
        assert list(means.index) == list(range(6))
        assert (assign_segments(means) == users.segment).mean() > 0.97
        assert unexplained_variance < 0.3


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_recommendations_exclude_clicked_ads_and_approach_popularity_baseline(
    spark, request, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)
    recommendations = (
        ad_recommendations(spark, data_dir, str(tmp_path))
        .toPandas()
        .sort_values("ad_rank")
    )
    query = f"SELECT DISTINCT imei, ad_id, pt < '2024-02-26' AS seen FROM {VALID_EVENTS_SQL} WHERE event = '101'"
    clicks = run_sql(data_dir, query).to_pandas().dropna()
    train_ads, test_ads = (
        clicks[clicks.seen == seen].groupby("imei").ad_id.agg(set)
        for seen in (True, False)
    )
    clicker_counts = clicks[clicks.seen].ad_id.value_counts()
    ads_by_popularity = sorted(
        clicker_counts.index, key=lambda ad: (-clicker_counts[ad], ad)
    )

    assert set(recommendations.imei) == set(train_ads.index)
    hits = []
    for user, ads in recommendations.groupby("imei"):
        candidates = [ad for ad in ads_by_popularity if ad not in train_ads[user]]
        assert list(ads.ad_rank) == list(range(1, min(5, len(candidates)) + 1))
        assert ads.ad_id.is_unique and set(ads.ad_id) <= set(candidates)
        assert ads.score.is_monotonic_decreasing and np.isfinite(ads.score).all()
        if relevant_ads := test_ads.get(user, set()) & set(candidates):
            hits.append(
                (
                    bool(relevant_ads & set(ads.ad_id)),
                    bool(relevant_ads & set(candidates[:5])),
                )
            )

    hit_rate, baseline = np.mean(hits, axis=0)
    assert read_model_metrics(spark, tmp_path) == pytest.approx(
        {"hit_rate": hit_rate, "popularity_hit_rate": baseline}
    )
    if folder == "large_sample_dir":
        assert hit_rate > 0.9 * baseline


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_forecast_outperforms_seasonal_naive_baseline(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    predictions = active_users_forecast(spark, data_dir, str(tmp_path)).toPandas()
    daily_users_sql = "SELECT coalesce(app_id, '0'), pt, count(DISTINCT imei) FROM ad_log_archive GROUP BY ALL"
    user_counts = {
        (app, day): count
        for app, day, count in fetch_sql_rows(data_dir, daily_users_sql)
        if count
    }
    train_days = day_range("2024-01-29", "2024-02-25")
    test_days = day_range("2024-02-26", "2024-03-03")
    apps = {app for app, day in user_counts if day in train_days}

    expected = [
        (app, day, user_counts.get((app, day), 0)) for app in apps for day in test_days
    ]
    assert_same_rows(predictions[["app_id", "pt", "actual"]].values, expected)
    assert (predictions.forecast >= 0).all() and np.isfinite(predictions.forecast).all()

    mae = (predictions.forecast - predictions.actual).abs().mean()
    week_before = dict(zip(test_days, train_days[-7:]))
    naive_mae = np.mean(
        [
            abs(actual - user_counts.get((app, week_before[day]), 0))
            for app, day, actual in expected
        ]
    )
    expected_metrics = {
        "mean_absolute_error": mae,
        "mean_absolute_error_of_last_week": naive_mae,
    }
    assert read_model_metrics(spark, tmp_path) == pytest.approx(expected_metrics)
    if folder == "large_sample_dir":
        assert mae < naive_mae


def test_forecast_does_not_leak_held_out_week(spark, sample_dir, tmp_path):
    filtered_dir = copy_filtered_dataset(
        sample_dir, pc.field("pt") > "2024-02-25", tmp_path
    )
    assert_same_rows(
        *(
            collect_rows(active_users_forecast(spark, d).drop("actual"))
            for d in (sample_dir, filtered_dir)
        )
    )


def test_forecast_preserves_weekly_seasonality_and_ignores_outage():
    week = np.array([100.0, 100, 100, 100, 120, 200, 180])
    totals = np.tile(week, 4)
    totals[-3] = 0
    assert forecast_next_week(totals) == pytest.approx(week)
