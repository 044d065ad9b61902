"""Selection of the courses and assignments that a job processes."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rubricate.keys import ASSIGNMENT


class Choice(NamedTuple):
    """A single assignment, or an entire course if ``assignment_id`` is None."""

    course_id: int
    assignment_id: int | None = None


def is_selected(
    selections: Sequence[Choice], course_id: Column, assignment_id: Column | None
) -> Column:
    """Return a predicate for ``selections``, matching on course only if ``assignment_id`` is None."""
    matches_course = course_id.isin([selection.course_id for selection in selections])
    if assignment_id is None:
        return matches_course
    matches_full_course = course_id.isin(
        [course for course, assignment in selections if assignment is None]
    )
    assignment_selections = [
        selection for selection in selections if selection.assignment_id is not None
    ]
    # The composite key filter implies this one, but only this one can be pushed down to the scan.
    matches_assignment = assignment_id.isin(
        [selection.assignment_id for selection in assignment_selections]
    )
    matches_key = F.concat_ws("/", course_id, assignment_id).isin(
        [f"{c}/{a}" for c, a in assignment_selections]
    )
    return matches_course & (matches_full_course | (matches_assignment & matches_key))


def select_busiest_scopes(reviews_df: DataFrame) -> list[Choice]:
    """Return the course with the most reviews and the top assignment among the other courses."""

    def select_top_scope(df: DataFrame, group_keys: list[str]) -> list[Choice]:
        ranked_df = (
            df.groupBy(*group_keys).count().orderBy(F.desc("count"), *group_keys)
        )
        return [Choice(*row[:-1]) for row in ranked_df.take(1)]

    top_course = select_top_scope(reviews_df, ["course_id"])
    other_reviews_df = reviews_df.where(
        ~is_selected(top_course, F.col("course_id"), None)
    )
    return top_course + select_top_scope(other_reviews_df, ASSIGNMENT)


def find_unknown_selections(
    selections: Sequence[Choice], courses_df: DataFrame, assignments_df: DataFrame
) -> DataFrame:
    """Return one row per selection and ``fault``: ``unknown_course`` or ``unknown_assignment``."""
    schema = "course_id BIGINT, assignment_id BIGINT"
    selections_df = courses_df.sparkSession.createDataFrame(
        list(dict.fromkeys(selections)), schema
    )
    unknown_courses_df = selections_df.join(
        courses_df.withColumnRenamed("id", "course_id"), "course_id", "left_anti"
    )
    known_assignments_df = assignments_df.withColumnRenamed("id", "assignment_id")
    unknown_assignments_df = selections_df.dropna().join(
        known_assignments_df, ASSIGNMENT, "left_anti"
    )
    return unknown_courses_df.withColumn("fault", F.lit("unknown_course")).union(
        unknown_assignments_df.withColumn("fault", F.lit("unknown_assignment"))
    )
