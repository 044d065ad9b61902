"""How the library's work gets onto the cluster."""

import sys
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 16


def ship_by_value() -> None:
    """Send the library's task functions along with the job, so executors need no copy of it."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])


def concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions side by side, so that each fills the other's idle executors.

    Returns their results in order once all have ended, or raises the first one's error.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
