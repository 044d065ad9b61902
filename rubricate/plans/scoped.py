"""Run predefined jobs on selected courses and assignments."""

import inspect
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rubricate.execution import concurrently
from rubricate.keys import ASSIGNMENT
from rubricate.plans.catalog import JOBS
from rubricate.sources.choices import (
    Choice,
    select_busiest_scopes,
    find_unknown_selections,
)
from rubricate.sources.tables import Source, Tables
from rubricate.storage.csv_files import write_csv
from rubricate.storage.scratch import unique_scratch_path, write_table

UNKNOWN_CHOICES = "unknown_choices.csv"
INSTRUCTOR_JOBS = [
    "report_detail",
    "report_overview",
    "report_given_score",
    "peer_grades",
    "zero_score_reviews",
    "under_reviewed_submissions",
]


def run_jobs(
    spark: SparkSession,
    job_names: Sequence[str],
    source: Source,
    output_folder: str | None,
    selections: Sequence[Choice] | None = None,
    file_format: str = "parquet",
    store_folder: str | None = None,
) -> dict[str, DataFrame]:
    """Run the named jobs on ``selections`` (default: all data) and return results by job name.

    If ``output_folder`` is set, each result is written there under its job name and read back, and
    selections that reference an unknown course or assignment are written alongside the results.
    If ``store_folder`` is set, stateful jobs persist their tables there between runs.
    """
    jobs, tables = {name: JOBS[name] for name in job_names}, Tables.read(
        spark, source, file_format
    )
    if selections is not None:
        tables = tables.for_choices(selections)

    def run_job(name: str) -> DataFrame:
        uses_store = (
            store_folder and "store" in inspect.signature(jobs[name]).parameters
        )
        options = {"store": f"{store_folder}/{name}"} if uses_store else {}
        result = jobs[name](spark, tables, **options)
        return (
            write_table(result, f"{output_folder}/{name}") if output_folder else result
        )

    results = dict(
        zip(jobs, concurrently(spark, [partial(run_job, name) for name in jobs]))
    )
    if selections is not None and output_folder:
        unknown_selections = find_unknown_selections(
            selections, tables.courses, tables.assignments
        )
        write_csv(unknown_selections, f"{output_folder}/{UNKNOWN_CHOICES}")
    return results


def run_for_scope(spark: SparkSession, source: Source) -> DataFrame:
    """Run the instructor jobs on the busiest course plus one assignment and return row counts."""
    selections = select_busiest_scopes(Tables.read(spark, source).peer_reviews)
    results = run_jobs(
        spark,
        INSTRUCTOR_JOBS,
        source,
        unique_scratch_path(spark, "results"),
        selections,
    )
    job_dfs = [
        result.select(F.lit(name).alias("job"), *ASSIGNMENT, "user_id")
        for name, result in results.items()
    ]
    aggregates = [
        F.count("*").alias("row_count"),
        F.count_distinct("user_id").alias("people"),
    ]
    return reduce(DataFrame.union, job_dfs).groupBy("job", *ASSIGNMENT).agg(*aggregates)
