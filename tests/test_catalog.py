"""Every analysis in the catalog is a documented function of (spark, folder)."""

import inspect

import pytest

from tally.jobs import all_jobs
from tally.plans.reference_sql import available

JOBS = all_jobs()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_signature_and_doc(name):
    job = JOBS[name]
    assert list(inspect.signature(job).parameters)[:2] == ["spark", "folder"]
    assert inspect.getdoc(job)


def test_every_reference_sql_file_names_a_job_or_a_shared_result():
    shared = {"trip_rows_with_birth_year"}
    assert set(available()) - set(JOBS) <= shared
