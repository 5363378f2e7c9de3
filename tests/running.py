"""Run the jobs for multiple tests concurrently, since a single job on small tables leaves most cores idle."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from usagelake.jobs import Job


@contextmanager
def running_ahead(
    spark: SparkSession,
    request: pytest.FixtureRequest,
    jobs: Mapping[str, Job],
    data_dir: str,
    zone: str = "UTC",
) -> Iterator[dict[str, Future]]:
    """Submit the job for each selected test in the fixture's scope and yield the futures by job name.

    Each test identifies its job through its ``name`` parameter.
    """
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.node in item.listchain()
    ]
    # Streaming jobs share one callback connection to Python, which only one thread at a time may open.
    batch_pool = ThreadPoolExecutor(4)
    streaming_pool = ThreadPoolExecutor(1)
    original_timezone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        pool_by_job = {
            name: streaming_pool if "streaming" in jobs[name].__module__ else batch_pool
            for name in job_names
        }
        yield {
            name: pool.submit(jobs[name], spark, data_dir)
            for name, pool in pool_by_job.items()
        }
    finally:
        for pool in (batch_pool, streaming_pool):
            pool.shutdown(cancel_futures=True)
        spark.conf.set("spark.sql.session.timeZone", original_timezone)
