"""Release peer grades to the gradebook, holding back those that need instructor review."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rubricate.execution import concurrently
from rubricate.functions.numbers import SLACK, is_finite
from rubricate.functions.rows import in_state
from rubricate.keys import ASSIGNMENT, STUDENT
from rubricate.operators.assessments import invalid_criteria, matchable_assessments
from rubricate.operators.assignments import select_assignment_attributes
from rubricate.operators.reviews import compute_score_shares
from rubricate.operators.roster import distinct_students
from rubricate.operators.skew import lookup
from rubricate.sources.tables import Tables
from rubricate.storage.csv_files import read_csv, read_filed_csv, write_csv
from rubricate.storage.folders import Folder
from rubricate.storage.scratch import ScratchDirectory

RELEASED = "released"


def decide_grade_release(tables: Tables, max_spread: float = 0.3) -> DataFrame:
    """Return each peer-rated submission with its ``status`` and, if released, its ``grade``.

    The grade is the mean score share, excluding self-assessments, scaled to the assignment's
    ``points_possible``. Any status other than ``released`` identifies the first failed check.
    """
    assessments = matchable_assessments(
        tables.assessment_pages_without_comments, items=True
    )
    flagged = assessments.withColumn(
        "lacks_points", F.array_size(invalid_criteria()) > 0
    )
    ratings = compute_score_shares(tables, flagged.drop("items"))
    ratings = ratings.select(
        F.col("asset_id").alias("id"), "assessor_id", "share", "lacks_points"
    )
    is_graded = (in_state("graded") & is_finite("score")).alias("graded")
    submissions = tables.submissions.select("id", *ASSIGNMENT, "user_id", is_graded)
    share = F.col("share")
    points_possible = F.col("points_possible")
    rating_stats = (
        lookup(ratings, submissions, ["id"], "inner")
        .where(F.col("assessor_id") != F.col("user_id"))
        .groupBy(*submissions.columns)
        .agg(
            F.count("*").alias("ratings"),
            F.avg(share).alias("mean_share"),
            F.bool_or(share == 0).alias("zero"),
            F.bool_or(~share.between(0, 1) | F.col("lacks_points")).alias("invalid"),
            (F.max(share) - F.min(share)).alias("spread"),
        )
    )
    students = distinct_students(tables.course_users).withColumn(
        "enrolled", F.lit(True)
    )
    assignment_points = select_assignment_attributes(
        tables.assignments, "points_possible"
    )
    status = (
        F.when(F.isnull("enrolled"), "not_enrolled")
        .when(F.col("graded"), "already_graded")
        .when(~(is_finite(points_possible) & (points_possible > 0)), "no_scale")
        .when(F.col("zero"), "zero_score")
        .when(F.col("invalid"), "invalid_points")
        .when(F.col("spread") > max_spread + SLACK, "inconsistent")
        .otherwise(RELEASED)
    )
    return lookup(
        lookup(rating_stats, students, STUDENT), assignment_points, ASSIGNMENT
    ).select(
        F.col("id").alias("submission_id"),
        *ASSIGNMENT,
        "user_id",
        "ratings",
        status.alias("status"),
        F.when(status == RELEASED, F.col("mean_share") * points_possible).alias(
            "grade"
        ),
    )


def write_release_decisions(decisions: DataFrame, folder: str) -> DataFrame:
    """Write ``released/course_id=<id>/`` and ``held_back/`` CSVs to a new folder; read both back."""
    spark = decisions.sparkSession
    is_released = F.col("status") == RELEASED
    if Folder(spark, folder).names():
        raise FileExistsError(
            f"{folder} is not empty; a release never changes an earlier one"
        )
    released_path = f"{folder}/released"
    held_back_path = f"{folder}/held_back"
    with ScratchDirectory(spark) as scratch:
        staged = scratch.keep(decisions)
        released_by_course = staged.where(is_released).hint("rebalance", "course_id")
        writes = [
            partial(write_csv, released_by_course, released_path, "course_id"),
            partial(
                write_csv,
                staged.where(~is_released).orderBy(*ASSIGNMENT, "user_id"),
                held_back_path,
            ),
        ]
        concurrently(spark, writes)
    released_grades = read_filed_csv(
        spark, released_path, decisions.schema, "course_id"
    )
    return read_csv(spark, held_back_path, decisions.schema).unionByName(
        released_grades
    )
