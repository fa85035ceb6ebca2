"""Every job with reference SQL returns the same rows and column names as that SQL."""

from __future__ import annotations

import pytest

from retail_lifecycle.plans import jobs
from retail_lifecycle.sql import reference_queries
from tests.compare import as_bag, diff, run_duck

QUERIES = {name: sql for name, sql in reference_queries().items() if hasattr(jobs, f"{name}_job")}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, data_root, name, folder):
    data_dir = str(data_root / folder)
    job = getattr(jobs, f"{name}_job")
    df = job(spark, data_dir)
    got = df.collect()
    cols, expected = run_duck(data_dir, QUERIES[name])
    assert df.columns == list(cols)
    assert as_bag(got) == as_bag(expected), diff(got, expected)
