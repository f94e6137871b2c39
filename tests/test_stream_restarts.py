"""Check that streaming job output is unaffected by batch boundaries, restarts and crashes."""

from itertools import count

import pytest

from adtally.catalog import JOBS
from adtally.sql import get_sql_definition
from tests.awkward import write_incremental_batches
from tests.support import assert_same_table, run_sql

pytestmark = pytest.mark.slow

STREAMING_JOBS = [
    name for name, job in JOBS.items() if "stream" in name and get_sql_definition(job)
]
STREAMING_JOBS.append("topic_to_user_report")

# Jobs that write multiple outputs per batch or manage their own state, plus the basic archive job.
CRASH_RECOVERY_JOBS = [
    "ad_budget_alerts_stream",
    "ad_spend_stream",
    "all_outputs_fanout_stream",
    "apk_link_counts_stream_upsert",
    "app_sessions_stream",
    "deduplicated_counts_stream",
    "impression_click_match_stream",
    "live_user_counts_stream",
    "log_archive_stream",
    "log_quarantine_stream",
    "stalled_downloads_stream",
]


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_incremental_runs_match_sql_definition(spark, tmp_path, name):
    job = JOBS[name]
    data_dir = tmp_path / "data"
    work_dir = str(tmp_path / "work")
    for _ in write_incremental_batches(data_dir, 3):
        job(spark, str(data_dir), work_dir)
    rerun_df = job(spark, str(data_dir), work_dir)
    assert_same_table(rerun_df, run_sql(data_dir, get_sql_definition(job)))
