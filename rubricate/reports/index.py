"""Human-readable CSV index of a report run, listing each assignment's outcome by name."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rubricate.execution import concurrently
from rubricate.keys import ASSIGNMENT
from rubricate.operators.ordered import number_rows
from rubricate.operators.skew import lookup
from rubricate.reports.run import REPORTS_FOLDER, ReportRun
from rubricate.storage.csv_files import REPORT, read_csv, write_csv
from rubricate.storage.scratch import ScratchDirectory

MESSAGES = {
    "fetch_failed": "Some pages could not be fetched; fetch them again.",
    "no_assessments_field": "The rubric came without its list of assessments; export it again.",
    "no_reviews": "No peer reviews have been assigned.",
    "no_students": "The course has no students.",
    "unknown_assignment": "The assignment is not in the export.",
    "unknown_course": "The course is not in the export.",
    "invalid_points": "Some reviewers left points empty or invalid; check the empty cells.",
    "no_rubric": "The assignment has no rubric, so its reports show no scores.",
}

_NAME_COLUMNS = ["course_name", "assignment_name"]
_SCHEMA = (
    "course_id BIGINT, assignment_id BIGINT, row_no BIGINT, course_name STRING, "
    "assignment_name STRING, faults STRING, warning STRING, message STRING, label STRING, "
    "folder STRING"
)


def write_index(run: ReportRun) -> None:
    """Add ``index.csv``, ``faults.csv``, ``warnings.csv`` and ``manifest.csv`` to a finished run.

    Each output is a standard Spark directory of part files, sorted across the parts.
    """
    with ScratchDirectory(run.spark) as scratch:
        index = scratch.keep(_number_rows_by_name(scratch.keep(_collect_outcomes(run))))
        faults = index.withColumn("fault", F.explode(F.split("faults", " ")))
        findings = {
            f"{kind}s": df.dropna(subset=kind)
            .orderBy("row_no", kind)
            .select(
                *ASSIGNMENT,
                *_NAME_COLUMNS,
                kind,
                _lookup_message(F.col(kind)).alias("message"),
            )
            for kind, df in (("fault", faults), ("warning", index))
        }
        manifest = run.manifest.read().orderBy(*REPORT, "part")
        tables = {
            "index": index.orderBy("row_no"),
            "manifest": manifest.select("label", "report", "path", "row_count"),
            **findings,
        }
        writes = [
            partial(write_csv, tables[name], f"{run.folder}/{name}.csv")
            for name in tables
        ]
        concurrently(run.spark, writes)


def read_index(run: ReportRun) -> DataFrame:
    """Read the run's index, parsing ``faults`` into an array."""
    faults = F.coalesce(F.split("faults", " "), F.array())
    return read_csv(run.spark, f"{run.folder}/index.csv", _SCHEMA).withColumn(
        "faults", faults
    )


def _collect_outcomes(run: ReportRun) -> DataFrame:
    folder = F.concat(F.lit(f"{REPORTS_FOLDER}/"), "folder").alias("folder")
    exported = run.manifest.read().select(*ASSIGNMENT, "label", folder).distinct()
    exported = exported.join(
        run.warnings.read().select(*ASSIGNMENT, "warning"), ASSIGNMENT, "left"
    )
    faults = F.sort_array(F.collect_set("fault"))
    fault_messages = F.array_join(F.transform(faults, _lookup_message), " ").alias(
        "message"
    )
    fault_codes = F.array_join(faults, " ").alias("faults")
    skipped = run.skipped.read().groupBy(*ASSIGNMENT).agg(fault_codes, fault_messages)
    exported = exported.withColumn("message", _lookup_message(F.col("warning")))
    names = run.names.read()
    outcomes = exported.unionByName(skipped, allowMissingColumns=True)
    outcomes_with_names = outcomes.join(names.drop("course_name"), ASSIGNMENT, "left")
    courses = names.select("course_id", "course_name").distinct()
    return lookup(outcomes_with_names, courses, ["course_id"]).replace(
        "", None, _NAME_COLUMNS
    )


def _number_rows_by_name(outcomes: DataFrame) -> DataFrame:
    sort_keys = [
        key
        for name_col, id_col in zip(_NAME_COLUMNS, ASSIGNMENT)
        for key in (F.isnull(name_col), name_col, id_col)
    ]
    with_sort_key = outcomes.withColumns(
        {"all": F.lit(0), "order": F.struct(*sort_keys)}
    )
    numbered = number_rows(with_sort_key, ["all"], ["order"], "row_no")
    return numbered.select(*(field.split()[0] for field in _SCHEMA.split(", ")))


def _lookup_message(finding: Column) -> Column:
    return F.create_map(*(F.lit(text) for pair in MESSAGES.items() for text in pair))[
        finding
    ]
