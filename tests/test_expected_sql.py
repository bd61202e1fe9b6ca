"""Every job with expected SQL returns exactly what the SQL states."""

import os

import pytest

from tempora.plans import examples, ingest, jobs, reports
from tempora.plans.expected import expected_sql
from tests.compare import assert_same

CASES = sorted(expected_sql())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_job_matches_expected_sql(spark, data_root, name, scale):
    data_dir = os.path.join(data_root, scale)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{data_dir} missing")
    job = next(getattr(m, name) for m in (jobs, ingest, reports, examples) if hasattr(m, name))
    got = job(spark, data_dir)
    assert_same(got, expected_sql()[name], data_dir)
