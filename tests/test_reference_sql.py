"""Every job with reference SQL returns the rows that SQL states, on the
small tables and on the copy with NULLs, repeated rows and repeated keys."""

import os

import pytest

from revlens.plans import jobs
from revlens.sql import reference_sql, reference_sql_names
from tests.oracle import assert_same_rows, duckdb_result

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, name, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = getattr(jobs, name)(spark, base).toPandas()
    expected = duckdb_result(reference_sql(name), base)
    assert_same_rows(got, expected)
