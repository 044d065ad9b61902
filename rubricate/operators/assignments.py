"""Assignment attributes used to enrich reviews: rubric, deadline and name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rubricate.keys import ASSIGNMENT, RUBRIC
from rubricate.operators.skew import lookup


def select_assignment_attributes(assignments: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` from each assignment, keyed by course_id and assignment_id."""
    return assignments.select("course_id", F.col("id").alias("assignment_id"), *columns)


def build_assignment_catalog(assignments: DataFrame, courses: DataFrame) -> DataFrame:
    """Return each assignment with its name, course name and referenced rubric id."""
    attributes = assignments.select(
        "course_id",
        F.col("id").alias("assignment_id"),
        F.col("name").alias("assignment_name"),
        F.col("rubric_settings.id").alias("rubric_id"),
    )
    course_names = courses.select(
        F.col("id").alias("course_id"), F.col("name").alias("course_name")
    )
    joined = lookup(attributes, course_names, ["course_id"])
    return joined.select(*ASSIGNMENT, "course_name", "assignment_name", "rubric_id")


def select_rubric_attributes(rubrics: DataFrame) -> DataFrame:
    """Return each rubric's points_possible and ``criteria``, keyed by course_id and rubric_id."""
    return rubrics.withColumnsRenamed({"id": "rubric_id", "data": "criteria"})


def join_assignment_rubrics(assignments: DataFrame, rubrics: DataFrame) -> DataFrame:
    """Inner join assignments to their rubric's attributes.

    Assignments whose rubric reference is null, dangling or in another course are dropped.
    """
    rubric_refs = assignments.select(
        "course_id",
        F.col("id").alias("assignment_id"),
        F.col("rubric_settings.id").alias("rubric_id"),
    )
    return lookup(rubric_refs, select_rubric_attributes(rubrics), RUBRIC, "inner")


def explode_criteria(rubrics: DataFrame) -> DataFrame:
    """Return one row per criterion, with its position in the rubric, description and max_points."""
    exploded = select_rubric_attributes(rubrics).select(
        *RUBRIC, F.posexplode("criteria")
    )
    return exploded.select(
        *RUBRIC,
        F.col("col.id").alias("criterion_id"),
        F.col("pos").cast("long").alias("criterion_pos"),
        "col.description",
        F.col("col.points").alias("max_points"),
    )


def with_deadline(df: DataFrame, assignments: DataFrame) -> DataFrame:
    """Add each row's assignment due_at, or null if the assignment is unknown or has no deadline."""
    return lookup(df, select_assignment_attributes(assignments, "due_at"), ASSIGNMENT)
