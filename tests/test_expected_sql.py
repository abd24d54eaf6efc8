"""Every job with expected-result SQL returns the same rows as DuckDB running that SQL."""

import os

import pytest

from starmart import jobs
from starmart.plans import expected_sql, expected_sql_names
from tests.compare import diff

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", expected_sql_names())
def test_job_matches_expected_sql(spark, name, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    job = getattr(jobs, name)
    problem = diff(job(spark, folder), folder, expected_sql(name))
    assert problem == "", problem
