"""Test the output and crash recovery of erasure, provider exports and schema migration. Users and secrets are fake."""

import hashlib
import hmac
from decimal import Decimal

import pytest

from adtally.plans.ads.exports import (
    ProviderExportStore,
    provider_log_export,
    user_token,
)
from adtally.plans.archive.erasure import archive_user_erasure
from adtally.plans.archive.migration import (
    archive_schema_migration,
    read_rejected_values,
)
from adtally.schema import LogSchema
from adtally.sources.dataset import Dataset
from adtally.sql import get_sql_definition
from adtally.streaming.archiving import start_archive
from tests.support import (
    append_table_file,
    assert_same_table,
    crash_at,
    make_log_table,
    collect_rows,
    run_sql,
    fetch_sql_rows,
    make_topic_table,
)

DAY = "2024-03-01"


@pytest.mark.slow
def test_erasure_resumes_after_crash_and_rewrites_only_affected_files(
    spark, awkward_dir, work, caplog
):
    archive = work.archive_copy(Dataset(spark, awkward_dir), 3)
    is_erased = "imei IN ('a ', 'user7')"
    file_flags = (
        archive.read()
        .selectExpr("_metadata.file_path", f"({is_erased}) IS TRUE")
        .collect()
    )
    unaffected_files = {path for path, _ in file_flags} - {
        path for path, erased in file_flags if erased
    }

    with crash_at("move", 12):
        archive_user_erasure(spark, awkward_dir, work.path)
    result_df = archive_user_erasure(spark, awkward_dir, work.path)
    assert_same_table(
        result_df, run_sql(awkward_dir, get_sql_definition(archive_user_erasure))
    )
    assert collect_rows(archive.read()) == fetch_sql_rows(
        awkward_dir, f"FROM ad_log_archive WHERE ({is_erased}) IS NOT TRUE"
    )
    remaining_files = {
        path for (path,) in archive.read().select("_metadata.file_path").collect()
    }
    assert remaining_files & {path for path, _ in file_flags} == unaffected_files
    assert "request 2 is ignored" in caplog.text and "_retired/erasure-" in caplog.text


def test_resumed_migration_records_rejected_values_once_and_allows_typed_appends(
    spark, tmp_path, work
):
    raw_values = [
        ("007", "-0"),
        (" 1", "2147483648"),
        ("9223372036854775807", "+1"),
        ("9223372036854775807", None),
    ]
    append_table_file(
        tmp_path,
        "ad_log_archive",
        make_log_table({"time": a, "intever": b, "pt": DAY} for a, b in raw_values),
    )
    with crash_at("create"):
        archive_schema_migration(spark, str(tmp_path), work.path)
    for _ in range(2):
        assert collect_rows(
            archive_schema_migration(spark, str(tmp_path), work.path)
        ) == [
            (DAY, "intever", 4, 1, 2, 0, 0, Decimal(0)),
            (DAY, "time", 4, 3, 1, 7, 2**63 - 1, Decimal(2**64 + 5)),
        ]
    typed_archive = work.archive(LogSchema.with_types(("time",), ("intever",)))
    rejected = collect_rows(
        read_rejected_values(typed_archive).select(
            "field_name", "content", "original.time"
        )
    )
    assert rejected == [
        ("intever", "+1", raw_values[2][0]),
        ("intever", "2147483648", " 1"),
        ("time", " 1", " 1"),
    ]

    append_table_file(
        tmp_path, "ad_log_topic", make_topic_table([{"time": 5, "server_time": DAY}])
    )
    start_archive(
        Dataset(spark, str(tmp_path)).topic_stream(), typed_archive, work.replay
    ).awaitTermination()
    assert collect_rows(typed_archive.read().filter("time < 10").select("time")) == [
        (5,),
        (7,),
    ]


def test_export_delivers_rows_exactly_once_with_provider_specific_tokens(
    spark, awkward_dir, work
):
    with crash_at("move"):
        provider_log_export(spark, awkward_dir, work.path, "secret")
    provider_log_export(spark, awkward_dir, work.path, "secret")
    exported_df = provider_log_export(spark, awkward_dir, work.path, "secret")

    def make_token(provider, imei):
        message = hashlib.sha256(provider.encode()).hexdigest() + imei
        return hmac.new(
            hashlib.sha256(b"secret").digest(), message.encode(), "sha256"
        ).hexdigest()

    query = """
        SELECT provider, pt, server_time, uuid, event, ad_id, app_id, location_id, value, imei FROM ad_log_archive
        WHERE event SIMILAR TO '10[0-3]|80[1-4]' AND provider <> '' AND try_cast(pt AS DATE)::VARCHAR = pt
    """
    expected = [
        (*row, None if imei is None else make_token(row[0], imei))
        for *row, imei in fetch_sql_rows(awkward_dir, query)
    ]
    assert sorted(collect_rows(exported_df), key=str) == sorted(expected, key=str)

    paths_df = exported_df.selectExpr(
        "provider", "pt", "regexp_replace(_metadata.file_path, '/[^/]*$', '') AS place"
    )
    expected_manifest_df = (
        paths_df.groupBy(*paths_df.columns)
        .count()
        .select("provider", "pt", "count", "place")
    )
    manifest = collect_rows(ProviderExportStore(spark, work / "deliveries").manifest())
    assert manifest == collect_rows(expected_manifest_df) and len(
        {row[-1] for row in manifest}
    ) == len(manifest)


def test_query_plan_does_not_leak_token_key(spark, awkward_dir, capsys):
    Dataset(spark, awkward_dir).log().select(user_token(spark, "secret")).explain(
        extended=True
    )
    plan = capsys.readouterr().out.lower()
    key = hashlib.sha256(b"secret").digest()
    assert (
        "secret" not in plan
        and bytes(byte ^ 0x36 for byte in key[:4]).hex() not in plan
    )
