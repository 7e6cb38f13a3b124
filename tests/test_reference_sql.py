"""Every job with reference SQL returns what the SQL says, on a regular and
on an irregular data set (nulls, repeated rows and keys)."""

import pytest

from conftest import assert_same_rows, data_dir, duck
from tidyrent import jobs
from tidyrent.plans import reference_sql

ORDERED = {"avg_rate_by_year", "avg_duration_by_feature"}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql.BY_QUERY))
def test_job_matches_reference_sql(spark, name, dataset):
    folder = data_dir(dataset)
    actual = getattr(jobs, name)(spark, folder).collect()
    expected = duck(folder).execute(reference_sql.BY_QUERY[name]).fetchall()
    assert_same_rows(actual, expected, ordered=name in ORDERED)
