"""Every job with reference SQL returns the same multiset of rows as DuckDB does."""

import pytest

from firmlens.plans import catalog, reference_sql
from tests.compare import assert_same_rows

JOBS = sorted(reference_sql.BY_JOB)


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, folders, job, scale):
    folder = folders[scale]
    df = getattr(catalog, job)(spark, folder)
    assert_same_rows(df, folder, reference_sql.BY_JOB[job])
