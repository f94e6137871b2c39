"""Test the plan properties that drive cost on a large archive: file pruning, column pruning and shuffles."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import count, count_distinct, lit

from adtally.folders import materialize
from adtally.functions.fields import valid_uuid_or_null
from adtally.functions.times import between_days
from adtally.operators import joins
from adtally.operators.counts import aggregate_wide_counts
from adtally.operators.repeats import get_existing_uuids
from adtally.operators.users import count_users_between, visits
from adtally.plans.ads.delivery import find_frequency_cap_breaches
from adtally.plans.ads.installs import (
    compute_install_funnel,
    attribute_installs_to_last_click,
)
from adtally.plans.archive.resends import stage_deduplicated
from adtally.plans.audience.activity import build_users_cube
from adtally.plans.audience.lifetime_value import compute_cohort_revenue
from adtally.plans.audience.profiles import build_version_history
from adtally.session import setting
from adtally.sinks.archive import Archive
from adtally.sources.dataset import Dataset
from adtally.sources.messages import to_archive_rows, parse_events
from adtally.streaming.archiving import BatchOutputLog
from tests.support import make_log_df


@pytest.fixture(scope="module")
def log(spark, samples, tmp_path_factory):
    archive = Archive(spark, str(tmp_path_factory.mktemp("archive")))
    archive.append(Dataset(spark, str(samples / "sf0.001")).log(), "history")
    return archive.read()


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def final_plan_of(capsys):
    """Return a function that captures the executed plan, after adaptive query execution has pruned empty branches."""

    def capture_plan(df):
        assert df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return capture_plan


def extract_shuffle_keys(plan):
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*)\)", plan)
    ]


def count_shuffled_rows(df):
    """Run the query and return the total number of shuffle records written."""

    def count_written(node):
        if node.nodeName().endswith("QueryStage"):
            return count_written(node.plan())
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_records + sum(
            count_written(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return count_written(df._jdf.queryExecution().executedPlan().executedPlan())


def steps(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def extract_scanned_columns(plan):
    return [
        set(re.findall(r"(\w+):", columns))
        for columns in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def test_user_report_scans_two_columns_once_and_prunes_later_partitions(log, plan_of):
    plan = plan_of(count_users_between(visits(log), "2024-02-20", "2024-02-20"))
    assert extract_scanned_columns(plan) == [{"imei", "app_id"}]
    assert re.search(r"PartitionFilters: .*<= 2024-02-20", plan)
    assert "Join" not in plan


def test_recount_prunes_partitions_pushes_down_event_filter_and_shuffles_once(
    log, plan_of
):
    plan = plan_of(
        aggregate_wide_counts(log.filter(between_days("2024-02-20", "2024-02-21")))
    )
    assert re.search(r"PartitionFilters: .*>= 2024-02-20.*<= 2024-02-21", plan)
    assert re.search(r"PushedFilters: .*In\(event", plan)
    assert steps(plan, "Exchange") == 1 and "partial_sum" in plan


def test_message_is_parsed_once_with_pruned_schema(spark, sample_dir, plan_of):
    plan = plan_of(
        parse_events(Dataset(spark, sample_dir).topic(), ["101"], "ad_id").filter(
            "ad_id = 'a'"
        )
    )
    assert plan.count("from_json") == 1
    assert "description" not in plan


def test_archiving_uses_no_shuffle_or_python_udf(spark, sample_dir, plan_of):
    plan = plan_of(to_archive_rows(Dataset(spark, sample_dir).topic()))
    assert steps(plan, "Exchange") == 0 and "Python" not in plan


def test_funnel_pushes_down_filters(log, plan_of):
    assert re.search(
        r"PushedFilters: .*EqualTo\(ad_type,apk\).*In\(event",
        plan_of(compute_install_funnel(log)),
    )


def test_last_click_attribution_uses_no_join(log, plan_of):
    assert "Join" not in plan_of(attribute_installs_to_last_click(log))


def test_lifetime_value_shuffles_one_cohort_date_per_user_without_reaggregating(
    log, plan_of
):
    plan = plan_of(compute_cohort_revenue(log, "2024-03-03"))
    assert not re.search(r"hashpartitioning\(.*\bpt#", plan)
    assert (
        re.findall(r"^\(\d+\) (\w+)", plan[plan.index(") Union") :], re.MULTILINE)[0]
        == "Exchange"
    )


def test_version_history_repartitions_hot_users_by_minute_without_broadcast(
    log, final_plan_of, monkeypatch
):
    monkeypatch.setattr("adtally.operators.running.MIN_HOT_ROWS", 0)
    plan = final_plan_of(build_version_history(log.withColumn("imei", lit("0"))))
    assert (
        re.search(r"hashpartitioning\(.*_minute#.*REPARTITION_BY_NUM", plan)
        and "Broadcast" not in plan
    )


def test_version_history_shuffles_and_sorts_once_without_skew(log, final_plan_of):
    plan = final_plan_of(build_version_history(log))
    assert (
        extract_shuffle_keys(plan) == [["imei", "app_id"]] and plan.count("Sort [") == 1
    )
    assert "server_time" in plan and "Join" not in plan and "coalesced" not in plan


def test_cap_breaches_repartition_hot_users_by_minute(log, final_plan_of, monkeypatch):
    monkeypatch.setattr("adtally.operators.running.MIN_HOT_ROWS", 0)
    plan = final_plan_of(
        find_frequency_cap_breaches(log.withColumn("imei", lit("0")), cap=1)
    )
    assert re.search(r"hashpartitioning\(.*minute#.*REPARTITION_BY_NUM", plan)


def test_cap_breaches_shuffle_and_sort_once_without_skew(log, final_plan_of):
    plan = final_plan_of(find_frequency_cap_breaches(log, cap=1))
    assert extract_shuffle_keys(plan) == [["imei", "ad_id"]]
    assert plan.count("Sort [") == plan.count("Window [") == 1
    assert "Join" not in plan and "inline" not in plan


def test_cube_does_not_shuffle_each_user_per_grouping_set(spark):
    num_users = 500
    df = make_log_df(
        spark,
        [
            {"imei": str(user), "pt": "2024-03-01", "brand": str(user % 2)}
            for user in range(num_users)
        ],
    )
    assert (
        0
        < count_shuffled_rows(build_users_cube(df, ["channel", "brand", "os_version"]))
        < 4 * num_users
    )


@pytest.fixture
def no_broadcasts(spark):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_deduplication_scans_and_shuffles_full_rows_once(
    log, plan_of, no_broadcasts, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr("adtally.sinks.archive.MAX_DIRECT_WRITERS", 0)
    deduped_df, is_rebalanced = stage_deduplicated(
        log, SimpleNamespace(stage=lambda df, rebalance: (df, rebalance))
    )
    plan = plan_of(deduped_df)
    log_columns, marker_columns = extract_scanned_columns(plan)
    assert log_columns >= set(log.columns) - {"pt"} and marker_columns == {
        "_file",
        "_block",
        "_marks",
    }
    assert (
        len(re.findall(r"\) Exchange\nInput .*description", plan)) + is_rebalanced == 1
    )
    assert (
        deduped_df.count()
        == log.count()
        - log.agg(
            count(valid_uuid_or_null()) - count_distinct(valid_uuid_or_null())
        ).first()[0]
    )


def test_small_replay_filters_archive_uuids_before_shuffle(log, plan_of, no_broadcasts):
    plan = plan_of(get_existing_uuids(log, materialize(log.limit(5), "replay")))
    assert steps(plan, "Exchange") == 1 and plan.index(
        ") BroadcastHashJoin"
    ) < plan.index(") Exchange")


def test_batch_output_log_reads_multiple_batches_without_shuffle(
    spark, log, plan_of, tmp_path
):
    output_log = BatchOutputLog(spark, str(tmp_path))
    for batch_name in ("first", "second", "second"):
        output_log.add(log.limit(2), batch_name)
    assert (
        steps(plan_of(output_log.read()), "Exchange") == 0
        and output_log.read().count() == 4
    )
