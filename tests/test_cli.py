"""End-to-end tests of the CLI commands against a topic dump."""

import sqlite3
from contextlib import closing

import pytest

from adtally import cli, commands
from adtally.catalog import JOBS
from adtally.plans.users.report import read_report
from adtally.settings import Settings, SettingsError
from adtally.sinks.archive import Archive
from adtally.sinks.parquet_tables import ParquetStore
from adtally.sources.dataset import Dataset
from adtally.sources.messages import to_archive_rows
from tests.support import append_table_file, sort_rows, collect_rows, make_topic_table

EVENT = {
    "app_id": "7",
    "ad_id": 'a"1',
    "ad_type": "apk",
    "data_source": "gs",
    "event": "100",
    "reportTag": "1",
}
MESSAGES = [
    EVENT
    | {"imei": "u1", "uuid": "e1", "server_time": "2024-03-01 08:00:00", "time": 5},
    EVENT
    | {
        "imei": "u1",
        "uuid": "e2",
        "server_time": "2024-03-10 08:00:00",
        "value": "0.5",
    },
    EVENT | {"imei": "u2", "uuid": "e2", "server_time": "2024-03-10 09:00:00"},
    {"zone_id": "lobby", "create_time": "2024-03-09 08:00:00"},
]


@pytest.fixture
def adtally(spark, tmp_path, monkeypatch):
    """Return a CLI runner that uses the test Spark session and expands @ to the test's temp directory."""
    append_table_file(tmp_path, "ad_log_topic", make_topic_table(MESSAGES))
    for name, subdir in {
        "REPLAY": "ad_log_topic.parquet",
        "TABLES": "tables",
        "CHECKPOINTS": "checkpoints",
    }.items():
        monkeypatch.setenv(f"ADTALLY_{name}", str(tmp_path / subdir))
    monkeypatch.setenv("ADTALLY_TODAY", "2024-03-10")
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda line: cli.main(
        [arg.replace("@", f"{tmp_path}/") for arg in line.split()]
    )


def query_sqlite(db_path, statement):
    with closing(sqlite3.connect(db_path)) as connection:
        return sort_rows(connection.execute(statement))


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("counts cp 1.5 minutes", "whole number"),
        ("counts cp 15 weeks", "trigger unit"),
        ("counts cp 15", "required: unit"),
        ("counts cp 15 seconds --today 10.3.2024", "10.3.2024"),
        ("counts cp 15 seconds --settings absent.toml", "absent.toml"),
        ("archive 15 seconds out", "OUTPUT CHECKPOINT"),
        ("archive soon seconds out checkpoint", "whole number"),
        ("counts cp 15 seconds --attempts 0", "attempts must be"),
        ("tally mine app_id,colour 15 seconds", "unlike 'colour'"),
        ("stream fanout 1 hours", "needs --archive"),
        ("users archive 2024-3-1", "invalid day"),
        ("run top_ads_per_app data --set colour=red", "no parameter colour"),
    ],
)
def test_rejects_invalid_arguments_before_starting_spark(
    monkeypatch, capsys, line, complaint
):
    monkeypatch.setattr(
        cli, "build_session", lambda name: pytest.fail("a session was started")
    )
    with pytest.raises(SystemExit, match="2"):
        cli.main(line.split())
    assert complaint in capsys.readouterr().err


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main(["run", "--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


@pytest.mark.parametrize(
    ("job", "table"), [("cp", "cp"), ("apk_link", "apk"), ("gs", "gs")]
)
def test_counter_job_upserts_into_database_table(adtally, tmp_path, job, table):
    for impressions in (2, 4):
        adtally(f"counts {job} 15 SECONDS --once --database sqlite://@reports.db")
        statement = f"SELECT provider, ad_id, pt, event100, event101 FROM data_{table}_mid_count"
        assert query_sqlite(tmp_path / "reports.db", statement) == [
            ("null", 'a"1', "2024-03-10", impressions, None)
        ]
        append_table_file(
            tmp_path,
            "ad_log_topic",
            make_topic_table(MESSAGES, first_offset=10 * impressions),
        )


def test_user_report_repair_and_backfill_read_from_archive(adtally, tmp_path):
    for _ in range(2):
        adtally("archive 2 Minutes @archive @checkpoint --once")
    adtally("users @archive 2024-03-10 --database sqlite://@reports.db")
    adtally("repair @archive 2024-03-01 2024-03-09 --database sqlite://@reports.db")
    db_path = tmp_path / "reports.db"
    assert query_sqlite(db_path, "SELECT * FROM report_user_count_appId_date") == [
        ("7", "2024-03-10", 1, 2)
    ]
    assert query_sqlite(db_path, "SELECT pt, event100 FROM data_gs_mid_count") == [
        ("2024-03-01", 1)
    ]
    adtally("backfill @archive --database sqlite://@reports.db")
    assert query_sqlite(db_path, "SELECT * FROM report_user_count_date") == [
        ("2024-03-01", 1, 1),
        ("2024-03-10", 1, 2),
    ]


def test_maintenance_commands_support_typed_archive(spark, adtally, tmp_path):
    adtally("archive 1 hours @archive @checkpoint --once --long-field time")
    append_table_file(
        tmp_path,
        "late",
        make_topic_table([MESSAGES[0] | {"uuid": "e3", "time": 6}], first_offset=10),
    )
    adtally("catchup @archive @late.parquet")
    adtally("compact @archive 2024-03-09")
    adtally("deduplicate @archive @copy")
    deduplicated_rows = collect_rows(
        spark.read.parquet(str(tmp_path / "copy")).select("uuid", "time")
    )
    assert deduplicated_rows == [(None, None), ("e1", 5), ("e2", None), ("e3", 6)]

    adtally("register @archive 2024-03-10 2024-03-10")
    adtally("expire @archive 2024-03-10")
    for line in (
        "users @archive 2024-03-10 --registry",
        "users @archive 2024-03-10",
        "backfill @archive",
    ):
        adtally(line)
        assert ("all", None, "2024-03-10", 1, 2) in collect_rows(
            read_report(ParquetStore(spark, str(tmp_path / "tables")))
        )
    with pytest.raises(SystemExit):
        adtally("deduplicate @archive @archive/")


def test_archive_keeps_only_the_declared_fields(spark, adtally, tmp_path):
    adtally(
        "archive 1 hours @archive @checkpoint --once --int-field time --text-field imei --text-field server_time"
    )
    assert spark.read.parquet(str(tmp_path / "archive")).columns == [
        "imei",
        "server_time",
        "time",
        "pt",
    ]


def test_streaming_file_sink_archive_supports_reporting_and_migration(
    spark, adtally, tmp_path
):
    dataset = Dataset(spark, str(tmp_path))
    legacy_path = str(tmp_path / "old")
    writer = (
        to_archive_rows(dataset.topic_stream())
        .withColumnRenamed("reporttag", "reportTag")
        .writeStream.partitionBy("pt")
    )
    writer.trigger(availableNow=True).start(
        legacy_path, checkpointLocation=str(tmp_path / "sink")
    ).awaitTermination()

    adtally("users @old 2024-03-10")
    assert ("all", None, "2024-03-10", 1, 2) in collect_rows(
        read_report(ParquetStore(spark, str(tmp_path / "tables")))
    )
    with pytest.raises(ValueError, match="streaming file sink"):
        adtally("expire @old 2024-03-10")
    for _ in range(2):
        adtally("adopt @old @archive")
    assert collect_rows(
        Archive(spark, str(tmp_path / "archive")).read()
    ) == collect_rows(to_archive_rows(dataset.topic()))


def test_console_commands_print_without_writing_files(adtally, tmp_path, capsys):
    adtally("archive console --once")
    assert "2024-03-10 09:00:00" in capsys.readouterr().out
    adtally("zones --once")
    assert "|lobby|1|2024-03-09|" in capsys.readouterr().out.replace(" ", "")
    assert [path.name for path in tmp_path.iterdir()] == ["ad_log_topic.parquet"]


def test_prints_all_zones_without_truncation(adtally, tmp_path, capsys):
    zones = [f"a-zone-with-a-very-long-name-{i}" for i in range(1500)]
    messages = [
        {"zone_id": zone, "create_time": "2024-03-08"}
        for zone in [*zones, None, "null", "", "lobby "]
    ]
    append_table_file(
        tmp_path, "ad_log_topic", make_topic_table(messages, first_offset=10)
    )
    adtally("zones --once")
    printed_zones = [
        line.split(" | ")[0][2:]
        for line in capsys.readouterr().out.splitlines()
        if "2024-03-08" in line
    ]
    assert sorted(printed_zones) == sorted([*zones, "null", '"null"', '""', '"lobby "'])


def test_counts_by_custom_grouping_keys(spark, adtally, tmp_path):
    adtally("tally by_tag reportTag,imei 1 minutes --once --attempts endless")
    counts_df = (
        ParquetStore(spark, str(tmp_path / "tables")).stored_table("by_tag").read()
    )
    assert collect_rows(counts_df) == [
        ("1", "u1", "2024-03-01", 1),
        ("1", "u1", "2024-03-10", 1),
        ("1", "u2", "2024-03-10", 1),
    ]


@pytest.mark.parametrize("job", [*commands.TABLE_STREAMS, *commands.ARCHIVE_STREAMS])
def test_stream_command_starts_job_and_writes_table(adtally, tmp_path, job):
    (tmp_path / "archive").mkdir()
    adtally(f"stream {job} 1 minutes --once --archive @archive")
    assert any(tmp_path.glob("tables/*/_commits/*.json"))


def test_report_accepts_parameters_and_writes_output(spark, adtally, tmp_path):
    adtally("archive 1 days @ad_log_archive.parquet @checkpoint --once")
    adtally(
        "run event_counts_by_chosen_keys @ --set keys=app_id,event --output @result"
    )
    expected = [("7", "100", 1, "2024-03-01"), ("7", "100", 2, "2024-03-10")]
    assert collect_rows(spark.read.parquet(str(tmp_path / "result"))) == expected


def test_export_writes_current_table_snapshot(spark, adtally, tmp_path):
    for offset in (10, 20):
        adtally("counts gs 15 seconds --once")
        append_table_file(
            tmp_path, "ad_log_topic", make_topic_table(MESSAGES, first_offset=offset)
        )
    adtally("export data_gs_mid_count --output @rows")
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "rows")).select("ad_id", "event100")
    ) == [('a"1', 4)]
    with pytest.raises(FileNotFoundError, match="there are: data_gs_mid_count"):
        adtally("export data_cp_mid_count")


def test_settings_precedence_is_cli_then_env_then_file(tmp_path, monkeypatch):
    # The broker address and password are dummy test values.
    (tmp_path / "site.toml").write_text(
        'brokers = "a:9092"\ntopic = "file"\ntables = "file"\nmax_messages = 500'
    )
    for name, value in {
        "TOPIC": "environment",
        "TABLES": "environment",
        "DATABASE_PASSWORD": "made-up",
    }.items():
        monkeypatch.setenv(f"ADTALLY_{name}", value)
    settings = Settings.load(
        str(tmp_path / "site.toml"), {"tables": "option", "topic": None}
    )
    assert (settings.brokers, settings.topic, settings.tables) == (
        "a:9092",
        "environment",
        "option",
    )
    assert settings.source().options()["maxOffsetsPerTrigger"] == "500"
    assert "made-up" not in repr(settings)


def test_errors_identify_missing_and_unknown_settings(tmp_path):
    with pytest.raises(SettingsError, match="ADTALLY_BROKERS"):
        Settings().source()
    (tmp_path / "site.toml").write_text('topics = "ads"')
    with pytest.raises(SettingsError, match="topics"):
        Settings.load(str(tmp_path / "site.toml"))
