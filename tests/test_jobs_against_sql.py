"""Test that every job with a reference SQL query returns exactly the same rows as that query."""

import pytest

from tests.comparison import assert_equals_sql
from tests.running import running_ahead
from usagelake.jobs import discover_jobs
from usagelake.plain_sql import get_job_sql

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_job_sql(job)]


class TestOnTheSampleTables:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, spark, request, small_inputs):
        with running_ahead(spark, request, JOBS, small_inputs) as futures:
            yield futures

    @pytest.mark.parametrize("name", JOBS_WITH_SQL)
    def test_job(self, results, small_inputs, name):
        assert_equals_sql(results[name].result(), small_inputs, get_job_sql(JOBS[name]))


class TestOnAwkwardRowsInAnotherTimeZone:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, spark, request, awkward_inputs):
        with running_ahead(
            spark, request, JOBS, awkward_inputs, zone="America/St_Johns"
        ) as futures:
            yield futures

    @pytest.mark.parametrize("name", JOBS_WITH_SQL)
    def test_job(self, results, awkward_inputs, name):
        rows_compared = assert_equals_sql(
            results[name].result(), awkward_inputs, get_job_sql(JOBS[name])
        )
        assert rows_compared > 0


class TestOnEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, spark, request, empty_inputs):
        with running_ahead(spark, request, JOBS, empty_inputs) as futures:
            yield futures

    @pytest.mark.parametrize("name", JOBS)
    def test_job(self, results, empty_inputs, name):
        result = results[name].result()
        if name in JOBS_WITH_SQL:
            assert_equals_sql(result, empty_inputs, get_job_sql(JOBS[name]))
        else:
            result.collect()
