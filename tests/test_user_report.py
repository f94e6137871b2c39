"""Check new and active user counts against a worked example and a set-difference reference implementation."""

import os
import time

import pytest
from pyspark.sql.functions import col, count_distinct, lit

from adtally.functions.times import HOUR
from adtally.operators.users import count_users_between, visits
from adtally.plans.archive.compaction import compact_archive
from adtally.plans.archive.expiry import expire_days
from adtally.plans.users.registry import FirstSeenRegistry
from adtally.plans.users.report import (
    APP_REPORT,
    backfill_report,
    read_report,
    report_users,
)
from adtally.schema import create_local_dataframe
from adtally.sources.dataset import Dataset
from adtally.workspace import Workspace
from tests.support import assert_same_rows, crash_at, make_log_df, collect_rows

FIRST = "2024-03-01"
SECOND = "2024-03-02"
THIRD = "2024-03-03"
VISITS = [
    ("u1", "A", FIRST),
    ("u1", "A", SECOND),
    ("u1", "B", SECOND),
    ("u2", None, SECOND),
    ("u2", None, SECOND),
    (None, "C", SECOND),
    ("u3", "A", None),
    ("u2", "A", "2031-05-17"),
]
EXPECTED_SECOND_DAY_ROWS = [
    ("all", None, SECOND, 1, 2),
    ("app", "0", SECOND, 1, 1),
    ("app", "A", SECOND, None, 1),
    ("app", "B", SECOND, 1, 1),
    ("app", "C", SECOND, 0, 0),
]


@pytest.fixture
def work(spark, work):
    work.archive().append(
        make_log_df(
            spark, (dict(zip(("imei", "app_id", "pt"), row)) for row in VISITS)
        ),
        "visits",
    )
    return work


def test_returning_user_is_new_to_an_app_but_not_overall(work):
    assert report_users(work.archive(), work.store, SECOND)
    assert collect_rows(read_report(work.store)) == EXPECTED_SECOND_DAY_ROWS


def test_empty_day_reports_only_overall_zero_counts(work):
    report_users(work.archive(), work.store, THIRD)
    assert collect_rows(read_report(work.store)) == [("all", None, THIRD, 0, 0)]


def test_app_without_new_users_keeps_stored_new_user_count(spark, work):
    work.store.seed(
        APP_REPORT,
        create_local_dataframe(
            spark, [("A", SECOND, 9, 9), ("B", SECOND, 9, 9)], APP_REPORT.columns
        ),
    )
    report_users(work.archive(), work.store, SECOND)
    assert {("A", SECOND, 9, 1), ("B", SECOND, 1, 1)} <= set(
        collect_rows(work.store.table(APP_REPORT).read())
    )


def test_report_is_noop_when_archive_is_missing(spark, tmp_path):
    work = Workspace(spark, str(tmp_path))
    assert not report_users(work.archive(), work.store, SECOND)
    assert not any(tmp_path.iterdir())


def test_rerun_after_crash_completes_both_tables(work):
    with crash_at("create", 2):
        report_users(work.archive(), work.store, SECOND)
    assert collect_rows(read_report(work.store)) == EXPECTED_SECOND_DAY_ROWS[1:]
    report_users(work.archive(), work.store, SECOND)
    assert collect_rows(read_report(work.store)) == EXPECTED_SECOND_DAY_ROWS


def test_backfill_matches_nightly_runs_with_registry_and_is_idempotent(spark, work):
    for day in (FIRST, SECOND, "2031-05-17", SECOND):
        report_users(
            work.archive(), work.store, day, registry=FirstSeenRegistry(work.store)
        )
    backfill_store = Workspace(spark).store
    for _ in range(2):
        backfill_report(work.archive(), backfill_store)
        assert collect_rows(read_report(backfill_store)) == collect_rows(
            read_report(work.store)
        )


def test_nightly_run_ingests_late_files_and_skips_processed_files(
    spark, work, tmp_path
):
    registry = FirstSeenRegistry(work.store)
    report_users(work.archive(), work.store, SECOND, registry)
    for file in tmp_path.glob(f"work/archive/pt={FIRST}/*.parquet"):
        # Deliberately corrupt the file so that any attempt to reread it fails.
        file.write_bytes(b"not parquet")
    late_rows = [{"imei": "u4", "app_id": "A", "pt": day} for day in (FIRST, THIRD)]
    work.archive().append(make_log_df(spark, late_rows), "late")
    report_users(work.archive(), work.store, THIRD, registry)
    assert ("all", None, THIRD, 0, 1) in collect_rows(read_report(work.store))


def test_registry_ingests_late_file_regardless_of_staging_duration(
    spark, work, tmp_path
):
    archive = work.archive()
    registry = FirstSeenRegistry(work.store)
    staged = archive.stage(
        make_log_df(
            spark, [{"imei": "u4", "app_id": "A", "pt": pt} for pt in (FIRST, THIRD)]
        ),
        False,
    )
    for file in tmp_path.glob("work/archive/_staging/**/*.parquet"):
        os.utime(file, (time.time() - 7 * HOUR,) * 2)
    report_users(archive, work.store, SECOND, registry)
    archive.commit("slow", staged)
    compact_archive(archive, FIRST)
    report_users(archive, work.store, THIRD, registry)
    assert ("all", None, THIRD, 0, 1) in collect_rows(read_report(work.store))


def test_reports_after_partition_expiry_require_registry_and_are_unchanged(spark, work):
    archive = work.archive()
    registry = FirstSeenRegistry(work.store)
    backfill_report(archive, work.store)
    rows_before = collect_rows(read_report(work.store))
    expire_days(archive, registry, SECOND)
    archive.append(
        make_log_df(spark, [{"imei": None, "app_id": "A", "pt": FIRST}]), "late"
    )
    backfill_report(archive, work.store, registry)
    report_users(archive, work.store, SECOND, registry)
    for report_fn, args in [
        (backfill_report, ()),
        (report_users, (SECOND,)),
        (report_users, (FIRST, registry)),
    ]:
        with pytest.raises(ValueError, match="expired"):
            report_fn(archive, work.store, *args)
    assert collect_rows(read_report(work.store)) == rows_before


def test_malformed_partition_date_in_range_counts_as_history_but_is_not_reported(spark):
    log_df = make_log_df(
        spark,
        [{"imei": "u1", "app_id": "A", "pt": day} for day in (f"{FIRST} ", SECOND)],
    )
    user_counts = collect_rows(count_users_between(visits(log_df), FIRST, SECOND))
    assert user_counts == [
        (None, FIRST, 0, 0),
        (None, SECOND, 0, 1),
        ("A", SECOND, None, 1),
    ]


def test_incremental_merges_match_single_merge(spark):
    def make_visits(users, day):
        return [{"imei": user, "app_id": "A", "pt": day} for user in users.split()]

    batch1 = make_visits("new early", FIRST) + make_visits("both", THIRD)
    batch2 = make_visits("new early late", THIRD) + make_visits("both", FIRST)
    for batches in ([batch1, batch2], [batch1 + batch2]):
        registry = FirstSeenRegistry(Workspace(spark).store)
        for rows in (make_visits("early late both same", SECOND), *batches):
            registry.merge(make_log_df(spark, rows))
        assert collect_rows(registry.table.read().drop("app_id")) == [
            ("both", FIRST, THIRD, "backdated"),
            ("early", FIRST, THIRD, "backdated"),
            ("late", SECOND, THIRD, "extended"),
            ("new", FIRST, THIRD, "inserted"),
            ("same", SECOND, SECOND, "unchanged"),
        ]


def test_interrupted_merge_leaves_registry_unchanged(spark, work):
    registry = FirstSeenRegistry(work.store)
    registry.merge(work.archive().read())
    rows_before = collect_rows(registry.table.read())
    late_df = make_log_df(spark, [{"imei": "u1", "app_id": "B", "pt": FIRST}])
    with crash_at("create"):
        registry.merge(late_df)
    assert collect_rows(registry.table.read()) == rows_before
    for _ in range(2):
        registry.merge(late_df)
        assert set(collect_rows(registry.table.read())) - set(rows_before) == {
            ("u1", "B", FIRST, SECOND, "backdated")
        }


@pytest.mark.parametrize("day", ["2024-01-29", "2024-02-14", "2024-03-03"])
def test_single_pass_counts_match_set_difference(spark, awkward_dir, day):
    visits_df = visits(Dataset(spark, awkward_dir).log())
    expected = []
    for df in (visits_df, visits_df.withColumn("app_id", lit(None).cast("string"))):
        day_df, history_df = (
            df.filter(predicate).drop("pt")
            for predicate in (col("pt") == day, col("pt") < day)
        )
        new_counts, active_counts = (
            dict(collect_rows(users_df.groupBy("app_id").agg(count_distinct("imei"))))
            for users_df in (day_df.subtract(history_df), day_df)
        )
        expected += [
            (app_id, day, ({None: 0} | new_counts).get(app_id), count)
            for app_id, count in active_counts.items()
        ]
    assert_same_rows(collect_rows(count_users_between(visits_df, day, day)), expected)
