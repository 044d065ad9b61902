"""Test each built-in job against its SQL statement on the sample export, edge cases and empty input.

Query planning dominates the runtime of small jobs, so each test class runs its jobs concurrently.
"""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pytest

from rubricate.plans.catalog import JOBS
from rubricate.plans.statements import load_statement
from tests.builders import write_tables


def run_selected_jobs(
    request, spark, input_dir: str, spark_conf: dict
) -> Iterator[dict[str, Future]]:
    """Submit the jobs for the requesting class's selected tests in a separate Spark session."""
    session = spark.newSession()
    for key, value in spark_conf.items():
        session.conf.set(key, value)
    tests = [test for test in request.session.items if test.cls is request.cls]
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(lambda job: job(session, input_dir).toArrow(), JOBS[name])
            for name in (test.callspec.params["name"] for test in tests)
        }
        pool.shutdown(cancel_futures=True)


class TestNoRows:
    @pytest.fixture(scope="class")
    @staticmethod
    def results(request, spark, tmp_path_factory):
        input_dir = write_tables(tmp_path_factory.mktemp("empty"))
        yield from run_selected_jobs(request, spark, input_dir, {})

    @pytest.mark.parametrize("name", JOBS)
    def test_returns_no_rows_except_rollup_grand_total(self, results, name):
        assert results[name].result().num_rows == (name == "completion_rollup")
