"""Archive changes are applied exactly once, even when interrupted by a crash."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2

from adtally.folders import HadoopDirectory
from adtally.operators import joins
from adtally.plans.archive.catchup import merge_messages
from adtally.plans.archive.compaction import compact_archive
from adtally.plans.archive.expiry import count_new_users_per_day, expire_days
from adtally.plans.archive.resends import copy_deduplicated
from adtally.plans.users.registry import FirstSeenRegistry
from adtally.schema import LogSchema
from adtally.session import setting
from adtally.sinks import archive as archive_module
from adtally.sinks.archive import Archive
from adtally.sources.dataset import Dataset
from adtally.sources.messages import to_archive_rows
from adtally.workspace import Workspace
from tests.support import crash_at, make_log_df, collect_rows, make_topic_table

OLD = "2024-03-01"
CLOSED = "2024-03-02"
OPEN = "2024-03-03"
ROWS = [
    {"imei": f"u{n}", "uuid": f"e{n}-{day}", "pt": day}
    for day in (OLD, CLOSED, OPEN, None)
    for n in range(3)
]


@pytest.fixture
def archive(spark, tmp_path):
    """Create an archive with four day partitions (one null), each holding three single-row files."""
    archive = Archive(spark, str(tmp_path / "archive"))
    for part in range(3):
        archive.append(make_log_df(spark, ROWS[part::3]), f"part-{part}")
    return archive


@pytest.fixture
def all_rows(spark):
    return collect_rows(make_log_df(spark, ROWS))


def list_files_by_day(archive):
    return {
        day: archive.files_of(partition_dir)
        for day, partition_dir in archive.day_folders().items()
    }


def count_files_by_day(archive):
    return {day: len(files) for day, files in list_files_by_day(archive).items()}


def test_partition_values_round_trip(spark, awkward_dir, tmp_path):
    log_df = Dataset(spark, awkward_dir).log()
    archive = Archive(spark, str(tmp_path / "with space"))
    archive.append(log_df, "all")
    assert collect_rows(archive.read()) == collect_rows(log_df)
    assert set(archive.day_folders()) == {
        day for (day,) in collect_rows(log_df.select("pt"))
    }


def test_append_is_idempotent_by_change_name(spark, archive, all_rows):
    archive.append(make_log_df(spark, ROWS), "part-0")
    assert collect_rows(archive.read()) == all_rows
    assert spark.read.parquet(archive.folder.path).count() == len(ROWS)


def test_append_with_many_tasks_writes_one_file_per_partition(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(archive_module, "MAX_DIRECT_WRITERS", 2)
    archive = Archive(spark, str(tmp_path))
    archive.append(make_log_df(spark, ROWS).repartition(6, "uuid"), "all")
    assert set(count_files_by_day(archive).values()) == {1}


def test_partitioned_write_avoids_sort(spark, tmp_path, all_rows, monkeypatch):
    spark.sql(
        "CREATE TABLE IF NOT EXISTS by_day (id long, pt string) USING parquet PARTITIONED BY (pt)"
    )
    original_parquet = DataFrameWriter.parquet
    sort_flags = []

    def write_plan_has_sort():
        return (
            "Sort"
            in spark.sql(
                "EXPLAIN INSERT INTO by_day SELECT id, string(id) FROM range(9)"
            )
            .first()
            .plan
        )

    def parquet_spy(writer, path):
        sort_flags.append(write_plan_has_sort())
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    archive = Archive(spark, str(tmp_path))
    archive.append(make_log_df(spark, ROWS), "all")
    assert sort_flags == [False] and write_plan_has_sort()
    assert collect_rows(archive.read()) == all_rows


def test_writes_all_partitions_when_open_file_limit_is_exceeded(
    spark, tmp_path, all_rows, monkeypatch
):
    monkeypatch.setattr(archive_module, "MAX_OPEN_DAYS", 2)
    archive = Archive(spark, str(tmp_path))
    archive.append(
        make_log_df(spark, sorted(ROWS, key=lambda row: row["imei"])).coalesce(1), "all"
    )
    assert collect_rows(archive.read()) == all_rows


@pytest.mark.parametrize("renames", [1, 3, 6])
def test_interrupted_append_is_atomic_and_retryable(spark, tmp_path, all_rows, renames):
    log_df = make_log_df(spark, ROWS).coalesce(1)
    with crash_at("move", renames):
        Archive(spark, str(tmp_path)).append(log_df, "all")
    archive = Archive(spark, str(tmp_path))
    assert collect_rows(archive.read()) in ([], all_rows)
    archive.append(log_df, "all")
    assert collect_rows(archive.read()) == all_rows


def test_concurrent_jobs_can_recover_same_change(
    spark, tmp_path, all_rows, monkeypatch
):
    with crash_at("move", 2):
        Archive(spark, str(tmp_path)).append(make_log_df(spark, ROWS), "all")

    def read_after_concurrent_recovery(directory, name):
        monkeypatch.undo()
        Archive(spark, str(tmp_path)).read()
        return directory.read(name)

    monkeypatch.setattr(HadoopDirectory, "read", read_after_concurrent_recovery)
    assert collect_rows(Archive(spark, str(tmp_path)).read()) == all_rows


def test_compaction_merges_only_closed_partitions_and_is_idempotent(archive, all_rows):
    files_before = list_files_by_day(archive)
    assert collect_rows(compact_archive(archive, CLOSED)) == [
        (None, 3, 3, False, 3, 3),
        (OLD, 3, 3, True, 3, 1),
        (CLOSED, 3, 3, True, 3, 1),
        (OPEN, 3, 3, False, 3, 3),
    ]
    files_after = list_files_by_day(archive)
    assert (files_after[OPEN], files_after[None]) == (
        files_before[OPEN],
        files_before[None],
    )
    assert collect_rows(archive.read()) == all_rows
    compact_archive(archive, CLOSED)
    assert list_files_by_day(archive) == files_after


def test_compaction_skips_large_files(spark, archive):
    bulk_df = make_log_df(spark, [{"pt": OLD, "uuid": str(n)} for n in range(5000)])
    archive.append(
        bulk_df.withColumn("description", sha2("uuid", 512)).coalesce(1), "bulk"
    )
    largest_file, size = max(
        list_files_by_day(archive)[OLD].items(), key=lambda item: item[1]
    )
    compact_archive(archive, OLD, target_file_bytes=size)
    assert (
        largest_file in list_files_by_day(archive)[OLD]
        and count_files_by_day(archive)[OLD] == 2
    )


def test_compaction_aborts_without_changes_on_row_loss(archive, monkeypatch):
    files_before = list_files_by_day(archive)
    stage_day = archive.stage_day
    monkeypatch.setattr(
        archive,
        "stage_day",
        lambda day_dir, df: stage_day(day_dir, df.filter("imei != 'u0'")),
    )
    with pytest.raises(RuntimeError, match="would lose 1 rows"):
        compact_archive(archive, CLOSED)
    assert list_files_by_day(archive) == files_before


@pytest.mark.parametrize("renames", [1, 4, 9])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    archive, all_rows, renames
):
    with crash_at("move", renames):
        compact_archive(archive, CLOSED)
    assert collect_rows(archive.read()) == all_rows
    compact_archive(archive, CLOSED)
    assert count_files_by_day(archive) == {OLD: 1, CLOSED: 1, OPEN: 3, None: 3}


def test_compaction_preserves_declared_types_and_extra_fields(spark, tmp_path):
    schema = LogSchema.with_types(("time",), ("intever",), "create_time")
    df = to_archive_rows(
        spark.createDataFrame(
            make_topic_table([{"time": 5, "intever": 3, "create_time": OLD}])
        ),
        schema,
    )
    for change_name in ("first", "second"):
        Archive(spark, str(tmp_path), schema).append(df, change_name)
    archive = Archive.as_stored(spark, str(tmp_path))
    compact_archive(archive, OLD)
    assert count_files_by_day(archive) == {OLD: 1}
    assert (
        archive.read().dtypes == df.dtypes
        and collect_rows(archive.read()) == collect_rows(df) * 2
    )


@pytest.mark.parametrize(
    "renames",
    [1, 2, 3],
    ids=["before the registry", "before the change", "within the change"],
)
def test_users_from_expired_partitions_are_not_counted_as_new(
    spark, archive, tmp_path, renames
):
    registry = FirstSeenRegistry(Workspace(spark).store)
    files_before = list_files_by_day(archive)
    with crash_at("move", renames):
        expire_days(archive, registry, CLOSED)
    for _ in range(2):
        expire_days(archive, registry, CLOSED)
    assert list_files_by_day(archive) == {
        day: files for day, files in files_before.items() if day != OLD
    }
    assert collect_rows(count_new_users_per_day(archive.read(), registry)) == [
        (day, 3, 0, 0) for day in (None, CLOSED, OPEN)
    ]
    assert len(list(tmp_path.glob("archive/_retired/*/*/*.parquet"))) == 3


@pytest.mark.parametrize(
    "renames", [1, 2], ids=["before the change", "within the change"]
)
def test_catchup_does_not_insert_duplicates(spark, archive, renames):
    uuids = [f"e0-{OLD}", "new", "new", None, None, "0-0", "later"]
    topic_df = spark.createDataFrame(
        make_topic_table(
            {"uuid": uuid, "server_time": OPEN, "ad_id": "a"} for uuid in uuids
        )
    )
    files_before = list_files_by_day(archive)
    with crash_at("move", renames):
        merge_messages(topic_df.filter("msg_offset < 4"), archive)
    merge_messages(topic_df, archive)
    assert collect_rows(
        merge_messages(topic_df, archive).filter(col("pt") == OPEN)
    ) == [(OPEN, 8, 0, 7, 8)]
    inserted = collect_rows(archive.read().filter("ad_id = 'a'").select("uuid"))
    assert inserted == [(None,), (None,), ("0-0",), ("later",), ("new",)]
    assert {
        day
        for day, files in list_files_by_day(archive).items()
        if files != files_before[day]
    } == {OPEN}


@pytest.mark.parametrize(
    "broadcast_bytes, shuffles", [(joins.MAX_BROADCAST_BYTES, 0), (0, 2)]
)
def test_catchup_avoids_sort_and_shuffles_only_above_broadcast_threshold(
    spark, archive, monkeypatch, capsys, broadcast_bytes, shuffles
):
    offsets = [0, 1, 63, 64, 1023, 1024, 2**40 + 63, 2**63 - 1]
    original_stage = archive.stage
    new_uuids = {
        (part, offset): f"new-{part}-{offset}"
        for part in (0, 1)
        for offset in offsets[part::2]
    }
    messages = [
        (part, offset, new_uuids.get((part, offset), f"e0-{OLD}"))
        for part in (0, 1)
        for offset in offsets
    ]
    topic_df = spark.createDataFrame(
        messages, "partition_no long, msg_offset long, id string"
    ).selectExpr(
        "partition_no",
        "msg_offset",
        "now() arrived_at",
        "binary(to_json(struct(id AS uuid, 'a' AS ad_id))) value",
    )

    def explain_and_stage(df, rebalance):
        df.explain()
        return original_stage(df, rebalance)

    monkeypatch.setattr(archive, "stage", explain_and_stage)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        merge_messages(topic_df, archive)
    plan = capsys.readouterr().out
    assert (
        "Join" in plan
        and "Sort" not in plan
        and plan.count("Exchange hashpartitioning") == shuffles
    )
    assert sorted(
        row.uuid for row in archive.read().filter("ad_id = 'a'").collect()
    ) == sorted(new_uuids.values())


def test_deduplicated_copy_preserves_whole_rows_and_is_overwritten_on_rerun(
    spark, awkward_dir
):
    log_df = Dataset(spark, awkward_dir).log()
    target = Workspace(spark).archive()
    reports = [collect_rows(copy_deduplicated(log_df, target)) for _ in range(2)]
    assert reports[0] == reports[1]
    assert set(collect_rows(target.read())) < set(collect_rows(log_df))
    second_pass_df = copy_deduplicated(target.read(), Workspace(spark).archive())
    assert collect_rows(
        second_pass_df.agg(F.sum("rows_removed"), F.sum("rows_kept"))
    ) == [(0, target.read().count())]
