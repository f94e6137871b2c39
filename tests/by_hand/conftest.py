from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import pytest

from adtally.catalog import JOBS
from tests.awkward import awkward_tables
from tests.support import (
    append_table_file,
    assert_same_rows,
    make_log_table,
    collect_rows,
    make_topic_table,
)


@pytest.fixture
def check(spark, tmp_path) -> Callable[..., None]:
    """Return a helper that runs a job on the given log, topic and other tables and asserts its column types and rows."""

    def assert_job_output(
        job, expected_types, expected, log=(), topic=(), **extra_tables
    ):
        tables = {
            name: pa.Table.from_pylist(extra_tables.get(name, []), t.schema)
            for name, t in awkward_tables().items()
        }
        topic_table = topic if isinstance(topic, pa.Table) else make_topic_table(topic)
        for name, table in (
            tables
            | {"ad_log_archive": make_log_table(log), "ad_log_topic": topic_table}
        ).items():
            append_table_file(tmp_path / job, name, table)
        result_df = JOBS[job](spark, str(tmp_path / job))
        assert " ".join(dtype for _, dtype in result_df.dtypes) == expected_types
        assert_same_rows(collect_rows(result_df), expected)

    return assert_job_output
