"""Course rosters and student name lookups for reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rubricate.keys import ASSIGNMENT, STUDENT
from rubricate.operators.skew import lookup

USER_NOT_FOUND = "User Not Found"


def student_enrollments(course_users: DataFrame) -> DataFrame:
    """Return student enrollments, keyed by roster_seq and user_id. Duplicates are preserved."""
    enrollments = course_users.where(F.col("enrollment_type") == "student").drop(
        "enrollment_type"
    )
    return enrollments.withColumnsRenamed({"seq": "roster_seq", "id": "user_id"})


def distinct_students(course_users: DataFrame, *attributes: str) -> DataFrame:
    """Return one row per course and student, with ``attributes`` from their first enrollment."""
    enrollments = student_enrollments(course_users)
    if not attributes:
        return enrollments.select(*STUDENT).distinct()
    first_values = [F.min_by(name, "roster_seq").alias(name) for name in attributes]
    return enrollments.groupBy(*STUDENT).agg(*first_values)


def with_name(
    df: DataFrame, course_users: DataFrame, id_col: str, name_col: str
) -> DataFrame:
    """Add ``name_col`` with the name of the student whose ID is in ``id_col``.

    IDs that match no student in the row's course get ``User Not Found``. A matched student with a
    null name keeps the null.
    """
    names = distinct_students(course_users, "name").select(
        "course_id", F.col("user_id").alias(id_col), F.struct("name").alias("_student")
    )
    display_name = F.when(F.isnull("_student"), USER_NOT_FOUND).otherwise(
        F.col("_student.name")
    )
    return (
        lookup(df, names, ["course_id", id_col])
        .withColumn(name_col, display_name)
        .drop("_student")
    )


def with_names(reviews: DataFrame, course_users: DataFrame) -> DataFrame:
    """Add the ``assessor`` and ``assessee`` name columns to each review."""
    with_assessor = with_name(reviews, course_users, "assessor_id", "assessor")
    return with_name(with_assessor, course_users, "user_id", "assessee")


def expand_by_assignment(users: DataFrame, assignment_ids: DataFrame) -> DataFrame:
    """Join each user's row to every assignment of their course in ``assignment_ids``."""
    return lookup(users, assignment_ids.select(*ASSIGNMENT), ["course_id"], "inner")
