"""Scratch files are written to the shared directory, and cleanup never deletes other files."""

from types import SimpleNamespace

import pytest

from adtally.folders import (
    HadoopDirectory,
    ScratchTables,
    materialize,
    cleanup_scratch,
    get_shared_dir,
)


def make_fake_cluster_session(settings):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_cluster_requires_configured_shared_dir():
    assert (
        get_shared_dir(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_cluster_session({}))


def test_cleanup_deletes_only_current_run_scratch_files(spark):
    shared_dir = HadoopDirectory(spark, get_shared_dir(spark))
    HadoopDirectory(spark, shared_dir.path).create(
        "adtally-of-another-run/rows", "kept"
    )
    df = materialize(spark.range(5), "numbers")
    files = df.inputFiles()
    assert df.count() == 5 and all(
        HadoopDirectory(spark, file).path.startswith(shared_dir.path) for file in files
    )

    cleanup_scratch(spark)
    assert not any(HadoopDirectory(spark, file).exists() for file in files)
    assert shared_dir.read("adtally-of-another-run/rows") == "kept"


def test_preexisting_files_are_not_overwritten_or_deleted(spark, tmp_path):
    (tmp_path / "theirs").write_text("kept")
    directory = HadoopDirectory(spark, str(tmp_path))
    assert directory.create("mine", "new")
    assert not directory.create("theirs", "new") and not directory.move(
        "mine", "theirs"
    )
    directory.discard("theirs")
    directory.discard("mine")
    assert directory.names() == ["theirs"] and directory.read("theirs") == "kept"


def test_scratch_deletes_intermediate_tables_and_preserves_inputs_and_results(spark):
    def files_exist(df):
        return all(HadoopDirectory(spark, file).exists() for file in df.inputFiles())

    input_df = materialize(spark.range(5), "numbers")
    with ScratchTables(spark, "steps") as scratch:
        first_df = scratch.store(input_df)
        second_df = scratch.store(input_df)
        scratch.drop(first_df, input_df)
        assert (files_exist(first_df), files_exist(second_df)) == (False, True)
        result_df = scratch.keep(second_df.distinct())
    assert (files_exist(second_df), files_exist(input_df), result_df.count()) == (
        False,
        True,
        5,
    )
