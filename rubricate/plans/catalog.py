"""Registry of built-in jobs by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rubricate.plans import (
    checks,
    exports,
    feedback,
    flat_tables,
    grading,
    loading,
    participation,
    raters,
    reports,
    rubrics,
    steps,
    streams,
)
from rubricate.sources.tables import Source

Job = Callable[[SparkSession, Source], DataFrame]

_JOB_MODULES = [
    reports,
    exports,
    loading,
    flat_tables,
    checks,
    grading,
    raters,
    rubrics,
    participation,
    feedback,
    streams,
    steps,
]

JOBS: dict[str, Job] = {
    name: member
    for module in _JOB_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
