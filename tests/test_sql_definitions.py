"""Check that every job with an exact result matches its SQL definition."""

import pytest

from adtally.catalog import JOBS
from adtally.sql import get_sql_definition
from tests.support import assert_same_table, run_sql

pytestmark = pytest.mark.slow

EXACT_JOBS = [name for name, job in JOBS.items() if get_sql_definition(job)]


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir", "empty_dir"])
@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_sql_definition(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    job = JOBS[name]
    expected = run_sql(data_dir, get_sql_definition(job))
    assert expected.num_rows or folder == "empty_dir"
    assert_same_table(job(spark, data_dir), expected)


@pytest.mark.parametrize("name", [name for name in JOBS if name not in EXACT_JOBS])
def test_approximate_or_model_job_returns_no_rows_for_empty_input(
    spark, empty_dir, name
):
    assert JOBS[name](spark, empty_dir).collect() == []
