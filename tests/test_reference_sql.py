"""Every analysis that has reference SQL returns the same rows as that SQL run in DuckDB, on the
regular tables and on the small tables with NULLs, repeated rows and repeated keys."""

import pytest

from tally.jobs import ORDERED, all_jobs
from tally.plans.reference_sql import available, reference_sql

from .compare import assert_same_rows, duckdb_rows, spark_rows

JOBS = all_jobs()
NAMES = [n for n in available() if n in JOBS]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder_name, name):
    folder = request.getfixturevalue(folder_name)
    actual = spark_rows(JOBS[name](spark, folder))
    expected = duckdb_rows(folder, reference_sql(name))
    assert_same_rows(actual, expected, ordered=name in ORDERED and name != "reviews_by_month_stars")
