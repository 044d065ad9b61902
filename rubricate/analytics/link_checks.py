"""Referential integrity and consistency checks for reviews, assessments, users and submissions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rubricate.functions.numbers import finite_or_null
from rubricate.functions.rows import each_finding, in_state, or_zero
from rubricate.keys import ASSIGNMENT, MATCH, REVIEWER, RUBRIC, TASK
from rubricate.operators.assessments import (
    ASSESSMENT_COLUMNS,
    explode_assessments,
    matchable_assessments,
)
from rubricate.operators.assignments import join_assignment_rubrics
from rubricate.operators.reviews import (
    explode_by_role,
    reviews_with_rubric,
    with_assessments,
    with_rubric,
)
from rubricate.operators.roster import distinct_students
from rubricate.operators.skew import lookup
from rubricate.sources.tables import Tables


def state_conflicts(tables: Tables) -> DataFrame:
    """Find reviews with a rubric that are completed but not scored, or scored but not completed."""
    is_scored = F.isnotnull("low_score")
    conflict = (
        F.when(is_scored, "scored_not_completed")
        .when(F.isnull("assessments"), "completed_no_assessment")
        .otherwise("completed_no_score")
    )
    return (
        with_assessments(reviews_with_rubric(tables), _assessments_per_task(tables))
        .where(is_scored != in_state("completed"))
        .select(
            "seq",
            *TASK,
            "workflow_state",
            or_zero("assessments"),
            conflict.alias("conflict"),
        )
    )


def repeated_tasks(tables: Tables) -> DataFrame:
    """Find tasks listed or assessed more than once, and flag conflicting states or scores."""
    # Wrap the state in a struct so that null is compared like any other value.
    state = F.struct("workflow_state")
    tasks = (
        tables.peer_reviews.where(F.isnotnull("assessor_id"))
        .groupBy(*TASK)
        .agg(
            F.count("*").alias("listings"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            (F.min(state) != F.max(state)).alias("states_differ"),
        )
    )
    scores_differ = F.coalesce(F.col("low_score") != F.col("high_score"), F.lit(False))
    return (
        with_assessments(with_rubric(tasks, tables), _assessments_per_task(tables))
        .where((F.col("listings") > 1) | (F.col("assessments") > 1))
        .select(
            *TASK,
            "listings",
            or_zero("assessments"),
            "first_seq",
            "last_seq",
            "states_differ",
            scores_differ.alias("scores_differ"),
        )
    )


def orphans(tables: Tables) -> DataFrame:
    """Find assessments with no matching review, each with the first applicable ``reason``."""
    assessments = explode_assessments(tables.assessment_pages)
    assessments = assessments.withColumn("asset_id", F.col("artifact_id"))
    review_keys = reviews_with_rubric(tables).select(*MATCH).distinct()
    linked_rubrics = (
        join_assignment_rubrics(tables.assignments, tables.rubrics)
        .select(*RUBRIC)
        .distinct()
    )
    students = distinct_students(tables.course_users).toDF(*REVIEWER)

    unmatched = lookup(assessments, review_keys, MATCH, "left_anti")
    unmatched = lookup(
        unmatched, linked_rubrics.withColumn("linked", F.lit(True)), RUBRIC
    )
    unmatched = lookup(
        unmatched, students.withColumn("enrolled", F.lit(True)), REVIEWER
    )
    reason = (
        F.when(F.isnull("assessor_id") | F.isnull("artifact_id"), "null_id")
        .when(F.isnull("linked"), "unlinked_rubric")
        .when(F.isnull("enrolled"), "not_a_student")
        .otherwise("no_review")
    )
    return unmatched.select(*ASSESSMENT_COLUMNS, "score", reason.alias("reason"))


def off_roster(reviews: DataFrame, course_users: DataFrame) -> DataFrame:
    """Find users who give or receive reviews in a course without being enrolled as students."""
    person_keys = ["course_id", "person_id"]
    is_assessor = F.col("direction") == "given"
    participants = (
        explode_by_role(reviews)
        .groupBy(*person_keys)
        .agg(
            F.count_if(is_assessor).alias("as_assessor"),
            F.count_if(~is_assessor).alias("as_assessee"),
            F.count_distinct("assignment_id").alias("assignments"),
        )
    )
    roles = course_users.groupBy("course_id", F.col("id").alias("person_id")).agg(
        F.bool_or(F.col("enrollment_type") == "student").alias("is_student"),
        F.min_by("enrollment_type", "seq").alias("other_role"),
    )
    joined = participants.join(roles, person_keys, "left")
    return joined.where(~F.col("is_student").eqNullSafe(True)).drop("is_student")


def link_faults(reviews: DataFrame, submissions: DataFrame) -> DataFrame:
    """Validate each review's user and submission references, returning one row per ``fault``."""
    submission_struct = F.struct(*ASSIGNMENT, "user_id", "workflow_state").alias(
        "submission"
    )
    submission_lookup = submissions.select(
        F.col("id").alias("asset_id"), submission_struct
    )
    submission = F.col("submission")
    course_mismatch, assignment_mismatch = (
        submission[name] != F.col(name) for name in ASSIGNMENT
    )
    fault = each_finding(
        missing_person=F.isnull("user_id") | F.isnull("assessor_id"),
        self_review=F.col("user_id") == F.col("assessor_id"),
        unknown_submission=submission.isNull(),
        wrong_scope=course_mismatch | assignment_mismatch,
        wrong_owner=submission["user_id"] != F.col("user_id"),
        not_handed_in=submission["workflow_state"] == "unsubmitted",
    )
    id_columns = [*ASSIGNMENT, "user_id", "assessor_id", "asset_id"]
    return lookup(reviews, submission_lookup, ["asset_id"]).select(
        "seq", fault.alias("fault"), *id_columns
    )


def _assessments_per_task(tables: Tables) -> DataFrame:
    """Compute the assessment count and the min and max finite score for each match key."""
    score = finite_or_null("score")
    return (
        matchable_assessments(tables.assessment_pages)
        .groupBy(*MATCH)
        .agg(
            F.count("*").alias("assessments"),
            F.min(score).alias("low_score"),
            F.max(score).alias("high_score"),
        )
    )
