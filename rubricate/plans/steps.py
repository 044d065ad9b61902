"""Intermediate tables of the reports, for tracing an unexpected value back to its inputs.

Each job runs the report code up to one step, from the table scans to the rendered labels.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rubricate.functions import cells
from rubricate.functions.numbers import nan_to_null
from rubricate.functions.rows import in_state
from rubricate.keys import (
    ASSESSMENT_ORDER,
    ASSIGNMENT,
    CRITERION,
    MATCH_ORDER,
    RUBRIC,
    TASK,
)
from rubricate.operators import assessments, assignments, comments, reviews, roster
from rubricate.operators.ordered import number_rows
from rubricate.operators.skew import lookup
from rubricate.plans.exports import RUN_TIME
from rubricate.reports import given_score, overview, wide
from rubricate.reports.overview import RECIPIENT_KEYS
from rubricate.sources.choices import Choice, select_busiest_scopes
from rubricate.sources.tables import Source, Tables

_ITEM_KEYS = [*ASSESSMENT_ORDER, "item_pos"]


def scan_peer_reviews(spark: SparkSession, source: Source) -> DataFrame:
    """Return the raw peer review tasks."""
    return Tables.read(spark, source).peer_reviews


def scan_users(spark: SparkSession, source: Source) -> DataFrame:
    """Return the raw enrollments for all roles."""
    return Tables.read(spark, source).course_users


def scan_rubrics(spark: SparkSession, source: Source) -> DataFrame:
    """Return each rubric with its nested criteria, once per page of nested assessments."""
    tables = Tables.read(spark, source)
    rubrics = assignments.select_rubric_attributes(tables.rubrics)
    pages = tables.assessment_pages
    rubrics_with_pages = lookup(pages, rubrics, RUBRIC, "inner")
    rubrics_without_pages = rubrics.join(
        pages.select(*RUBRIC).distinct(), RUBRIC, "anti"
    )
    return rubrics_without_pages.unionByName(
        rubrics_with_pages, allowMissingColumns=True
    )


def scan_submissions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the submissions with the submitter name and comment texts as top-level columns."""
    flattened_columns = {
        "name": F.col("submitter.name"),
        "comments": F.col("submission_comments.comment"),
    }
    submissions = Tables.read(spark, source).submissions
    return submissions.withColumns(flattened_columns).drop(
        "submitter", "submission_comments"
    )


def scan_assignments(spark: SparkSession, source: Source) -> DataFrame:
    """Return each assignment with its course name and the rubric id it references."""
    tables = Tables.read(spark, source)
    return assignments.build_assignment_catalog(tables.assignments, tables.courses)


def filter_scope(
    spark: SparkSession, source: Source, choices: Sequence[Choice] | None = None
) -> DataFrame:
    """Filter reviews to the selected courses and assignments (default: the busiest ones)."""
    tables = Tables.read(spark, source)
    if choices is None:
        choices = select_busiest_scopes(tables.peer_reviews)
    return tables.for_choices(choices).peer_reviews


def filter_students(spark: SparkSession, source: Source) -> DataFrame:
    """Return the student enrollments."""
    return roster.student_enrollments(Tables.read(spark, source).course_users)


def filter_completed(spark: SparkSession, source: Source) -> DataFrame:
    """Return the completed reviews."""
    return Tables.read(spark, source).peer_reviews.where(in_state("completed"))


def project_reviews(spark: SparkSession, source: Source) -> DataFrame:
    """Select the review columns that the detail report is built from."""
    state = F.col("workflow_state").alias("state")
    return Tables.read(spark, source).peer_reviews.select(
        "seq", *TASK, "user_id", state
    )


def project_roster(spark: SparkSession, source: Source) -> DataFrame:
    """Return all student enrollments, including duplicates, with the name and SIS user id."""
    enrollments = roster.student_enrollments(Tables.read(spark, source).course_users)
    return enrollments.select(
        "roster_seq", "course_id", "user_id", "name", "sis_user_id"
    )


def project_or_null(spark: SparkSession, source: Source) -> DataFrame:
    """Select the given-score fields of each submission, with null for missing fields."""
    return given_score.given_score_rows(Tables.read(spark, source).submissions)


def project_user_name(spark: SparkSession, source: Source) -> DataFrame:
    """Select each submitter's id and name as recorded on the submission."""
    return project_or_null(spark, source).select("submission_id", "user_id", "name")


def unnest_assessments(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per assessment, with its position in the page."""
    return assessments.explode_assessments(Tables.read(spark, source).assessment_pages)


def unnest_criteria(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per rubric criterion."""
    return assignments.explode_criteria(Tables.read(spark, source).rubrics)


def unnest_items(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per assessment item, with its points and comment."""
    pages = Tables.read(spark, source).assessment_pages
    items = assessments.explode_items(
        assessments.explode_assessments(pages, items=True)
    )
    return items.select(*_ITEM_KEYS, "criterion_id", "points", "comments")


def unnest_comments(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per submission comment, with its submission and submitter."""
    return comments.explode_comments(Tables.read(spark, source).submissions)


def join_review_assessment(spark: SparkSession, source: Source) -> DataFrame:
    """Join each review to the position and score of every matching assessment."""
    return reviews.scored_reviews(Tables.read(spark, source)).select(
        *MATCH_ORDER, *TASK, "score"
    )


def join_review_comments(spark: SparkSession, source: Source) -> DataFrame:
    """Join each review to its assessor's comments on the submission."""
    tables = Tables.read(spark, source)
    reviews_with_comments = comments.with_submission_comments(
        tables.peer_reviews, tables.submissions
    )
    return reviews_with_comments.select("seq", *TASK, "submission_comments")


def join_assessor_name(spark: SparkSession, source: Source) -> DataFrame:
    """Join each review to the assessor's name."""
    return _resolve_review_names(Tables.read(spark, source), "assessor_id", "assessor")


def join_assessee_name(spark: SparkSession, source: Source) -> DataFrame:
    """Join each review to the assessee's name."""
    return _resolve_review_names(Tables.read(spark, source), "user_id", "assessee")


def join_assignment_rubric(spark: SparkSession, source: Source) -> DataFrame:
    """Join each assignment to its rubric, if any, and flag whether the rubric has assessments."""
    tables = Tables.read(spark, source)
    assignment_rubrics = reviews.with_rubric(
        assignments.select_assignment_attributes(tables.assignments), tables
    )
    with_counts = lookup(
        assignment_rubrics,
        assessments.assessment_counts(tables.assessment_pages),
        RUBRIC,
    )
    has_assessments = F.coalesce("assessment_count", F.lit(0)) > 0
    return with_counts.select(
        *ASSIGNMENT, "rubric_id", has_assessments.alias("has_assessments")
    )


def join_criterion_label(spark: SparkSession, source: Source) -> DataFrame:
    """Join each item to its points column header, falling back to the id for unknown criteria."""
    tables = Tables.read(spark, source)
    items = assessments.resolve_item_criteria(
        tables.assessment_pages_without_comments, tables.rubrics
    )
    points_label = cells.points_label(F.col("description"), F.col("max_points"))
    header = F.when(F.isnotnull("criterion_pos"), points_label).otherwise(
        F.col("criterion_id")
    )
    return items.select(*_ITEM_KEYS, "criterion_id", header.alias("header"))


def join_roster_workload(spark: SparkSession, source: Source) -> DataFrame:
    """Return assigned and completed review counts per student and assignment, defaulting to 0."""
    tables = Tables.read(spark, source)
    assignment_ids = assignments.select_assignment_attributes(tables.assignments)
    student_assignments = roster.expand_by_assignment(
        roster.distinct_students(tables.course_users), assignment_ids
    )
    return reviews.with_workload(student_assignments, tables.peer_reviews, ASSIGNMENT)


def join_roster_received(spark: SparkSession, source: Source) -> DataFrame:
    """Return the reviews received by students, with their scores where available."""
    slots = overview.received_slots(Tables.read(spark, source))
    return slots.select(*RECIPIENT_KEYS, *MATCH_ORDER, "score")


def count_assigned(spark: SparkSession, source: Source) -> DataFrame:
    """Count assigned reviews per reviewer and assignment."""
    counts = reviews.compute_workload(
        Tables.read(spark, source).peer_reviews, ASSIGNMENT
    )
    return counts.drop("num_completed")


def count_completed(spark: SparkSession, source: Source) -> DataFrame:
    """Count completed reviews per reviewer and assignment."""
    counts = reviews.compute_workload(
        Tables.read(spark, source).peer_reviews, ASSIGNMENT
    )
    return counts.drop("num_assigned")


def collect_comments(spark: SparkSession, source: Source) -> DataFrame:
    """Collect comments per author and submission, with the keys that join them to a review."""
    return comments.group_comments_by_author(Tables.read(spark, source).submissions)


def number_received_reviews(spark: SparkSession, source: Source) -> DataFrame:
    """Number the overview report's review slots, including unscored ones."""
    slots = overview.numbered_slots(Tables.read(spark, source)).rows()
    return slots.select(*RECIPIENT_KEYS, "slot_no", "assessor_id", "score")


def source_order(spark: SparkSession, source: Source) -> DataFrame:
    """Number each assignment's reviews in source order, which the detail report preserves."""
    review_keys = Tables.read(spark, source).peer_reviews.select("seq", *ASSIGNMENT)
    return number_rows(review_keys, ASSIGNMENT, ["seq"], "row_no")


def pivot_criterion_points(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot each assessment's points by criterion: rubric criteria first, then unknown ones."""
    tables = Tables.read(spark, source)
    pivoted = _collect_field_by_criterion(
        tables.assessment_pages_without_comments, tables, "points"
    )
    return pivoted.withColumn("points", F.transform("points", nan_to_null))


def pivot_criterion_comments(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot each assessment's comments by criterion: rubric criteria first, then unknown ones."""
    tables = Tables.read(spark, source)
    return _collect_field_by_criterion(tables.assessment_pages, tables, "comments")


def pivot_received_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Collect each student's received scores into an array in review slot order."""
    return overview.collect_received_scores(
        overview.received_slots(Tables.read(spark, source))
    )


def clean_points(spark: SparkSession, source: Source) -> DataFrame:
    """Return each item's points as used in the reports: null if missing, non-numeric or NaN."""
    pages = Tables.read(spark, source).assessment_pages_without_comments
    items = assessments.explode_items(
        assessments.explode_assessments(pages, items=True)
    )
    return items.select(*_ITEM_KEYS, "criterion_id", "points")


def label_criterion(spark: SparkSession, source: Source) -> DataFrame:
    """Return the header of each criterion's points column."""
    header = cells.points_label(F.col("description"), F.col("max_points"))
    return unnest_criteria(spark, source).select(*CRITERION, header.alias("header"))


def label_criterion_comment(spark: SparkSession, source: Source) -> DataFrame:
    """Return the header of each criterion's comment column, using the id for unknown criteria."""
    columns = wide.rubric_columns(Tables.read(spark, source)).select(
        *RUBRIC, F.inline("criteria")
    )
    return columns.select(*RUBRIC, "id", "comment_header").toDF(*CRITERION, "header")


def label_total(spark: SparkSession, source: Source) -> DataFrame:
    """Return the header of each rubric's total column."""
    rubrics = assignments.select_rubric_attributes(Tables.read(spark, source).rubrics)
    return rubrics.select(
        *RUBRIC, cells.total_label(F.col("points_possible")).alias("header")
    )


def label_review(spark: SparkSession, source: Source) -> DataFrame:
    """Return each review slot of the overview report with its column header."""
    header = cells.review_label(F.col("slot_no")).alias("header")
    return number_received_reviews(spark, source).select(
        *RECIPIENT_KEYS, header, "score"
    )


def label_run(
    spark: SparkSession, source: Source, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the label used for each assignment's reports in the run manifest."""
    label = cells.run_label(F.col("course_name"), F.col("assignment_name"), run_time)
    return scan_assignments(spark, source).select(*ASSIGNMENT, label.alias("label"))


def render_comment_list(spark: SparkSession, source: Source) -> DataFrame:
    """Each review's ``Submission Comments`` cell."""
    cell = cells.list_cell("submission_comments").alias("cell")
    return join_review_comments(spark, source).select("seq", cell)


def _resolve_review_names(tables: Tables, id_column: str, name: str) -> DataFrame:
    reviews_with_names = roster.with_name(
        tables.peer_reviews, tables.course_users, id_column, name
    )
    return reviews_with_names.select("seq", *ASSIGNMENT, id_column, name)


def _collect_field_by_criterion(
    pages: DataFrame, tables: Tables, field: str
) -> DataFrame:
    assessment_rows = assessments.explode_assessments(pages, items=True)
    criterion_ids = F.coalesce("criteria.id", F.array())
    return lookup(assessment_rows, wide.rubric_columns(tables), RUBRIC).select(
        *ASSESSMENT_ORDER,
        criterion_ids.alias("criterion_ids"),
        assessments.latest_items(criterion_ids)[field].alias(field),
    )
