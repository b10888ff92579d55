"""Each job with reference SQL returns the same rows as that SQL, at two scales."""

from __future__ import annotations

import inspect

import pytest
from table_checks import assert_same_rows, data_dir

from calllists.plans import jobs, reference_sql

JOBS = sorted(
    name.lower()
    for name in dir(reference_sql)
    if name.isupper()
    and isinstance(getattr(reference_sql, name), str)
    and inspect.isfunction(getattr(jobs, name.lower(), None))
)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, name, scale):
    df = getattr(jobs, name)(spark, data_dir(scale))
    assert_same_rows(df, getattr(reference_sql, name.upper()), scale)
