"""Test that every job with a reference SQL statement produces the same result as that statement."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import swipewatch
from swipewatch.jobs import find_jobs
from tests.support import LARGE_DATA_SETTINGS, assert_matches_sql, settings

SQL_STATEMENT_NAMES = {
    path.stem for path in Path(swipewatch.__file__).parent.rglob("*.sql")
}
JOBS = {
    name: job
    for name, job in find_jobs().items()
    if "data_dir" in inspect.signature(job).parameters
}
EXACT_JOBS = sorted(JOBS.keys() & SQL_STATEMENT_NAMES)


def start_jobs(request, spark, data_dir):
    """Submit the job for each selected test in the requesting class and yield the futures, keyed by job name.

    Query planning dominates on data this small, so batch jobs run concurrently. Streaming jobs run one at a time.
    """
    batch_pool = ThreadPoolExecutor(3)
    stream_pool = ThreadPoolExecutor(1)

    def submit_job(job):
        pool = stream_pool if ".streaming." in job.__module__ else batch_pool
        return pool.submit(lambda: job(spark, data_dir).toArrow())

    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    yield {name: submit_job(JOBS[name]) for name in job_names}
    for pool in (batch_pool, stream_pool):
        pool.shutdown(cancel_futures=True)


class TestOnSampleData:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, sample_dir):
        yield from start_jobs(request, spark, sample_dir)

    @pytest.mark.parametrize("name", EXACT_JOBS)
    def test_job(self, results, sample_dir, name):
        assert_matches_sql(results[name].result(), sample_dir, name)


class TestOnAwkwardDataWithSaltedJoinsAndSlicedGroups:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, awkward_dir):
        with settings(spark, LARGE_DATA_SETTINGS):
            yield from start_jobs(request, spark, awkward_dir)

    @pytest.mark.parametrize("name", EXACT_JOBS)
    def test_job(self, results, awkward_dir, name):
        assert results[name].result().num_rows > 0
        assert_matches_sql(results[name].result(), awkward_dir, name)


class TestOnEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, empty_dir):
        yield from start_jobs(request, spark, empty_dir)

    @pytest.mark.parametrize("name", JOBS)
    def test_job(self, results, empty_dir, name):
        if name in SQL_STATEMENT_NAMES:
            assert_matches_sql(results[name].result(), empty_dir, name)
        else:
            assert results[name].result().num_rows == (
                6 if name == "tune_forest" else 0
            )
