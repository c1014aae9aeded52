"""Each job with a DuckDB statement returns the same rows as the statement."""

import pytest

from tabrisk import jobs
from tabrisk.plans.reference_sql import statements
from tests.compare import assert_same

SQL = statements()


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, sf001, name):
    df = jobs.JOBS[name](spark, sf001)
    assert_same(df, sf001, SQL[name])


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    df = jobs.JOBS[name](spark, odd)
    assert_same(df, odd, SQL[name])
