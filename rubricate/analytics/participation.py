"""Who has done their reviews, who needs a reminder, and how evenly the work was shared out."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rubricate.functions.rows import collect_in_order, in_state, or_zero
from rubricate.keys import ASSIGNMENT, REVIEWER, SUBMISSION, TASK
from rubricate.operators.assignments import with_deadline
from rubricate.operators.ordered import OrderedGroups
from rubricate.operators.reviews import explode_by_role, compute_workload
from rubricate.operators.roster import distinct_students
from rubricate.operators.skew import last_per_key, lookup

HANDED_IN = ("submitted", "graded", "pending_review")


def completion_levels(reviews: DataFrame) -> DataFrame:
    """Review completion per assignment, per course and overall, told apart by ``level``.

    Each level is rolled up from the per-reviewer counts of the level below, so that a person counts
    once in every row without a distinct count over all reviews.
    """
    assigned = F.col("assigned")
    completed = F.col("completed")
    totals = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("assigned", "completed")
    ]
    finished = F.when(assigned == completed, F.col("assessor_id"))
    per_reviewer = reviews.withColumns(
        {"assigned": F.lit(1), "completed": in_state("completed").cast("int")}
    )
    levels = []
    for level, scope in (
        ("assignment", ASSIGNMENT),
        ("course", ["course_id"]),
        ("all", []),
    ):
        per_reviewer = per_reviewer.groupBy(*scope, "assessor_id").agg(*totals)
        ids = [
            F.col(name) if name in scope else F.lit(None).alias(name)
            for name in ASSIGNMENT
        ]
        figures = per_reviewer.groupBy(*scope).agg(
            *totals,
            F.try_divide(F.sum(completed), F.sum(assigned)).alias("completion_rate"),
            F.count("assessor_id").alias("reviewers"),
            F.count(finished).alias("finished_reviewers"),
        )
        measures = figures.columns[len(scope) :]
        levels.append(figures.select(F.lit(level).alias("level"), *ids, *measures))
    return reduce(DataFrame.unionByName, levels)


def missed_streaks(
    reviews: DataFrame, assignments: DataFrame, min_length: int = 2
) -> DataFrame:
    """Each reviewer's runs of consecutive assignments in which they completed no review."""
    turns = compute_workload(reviews, ASSIGNMENT).withColumnRenamed(
        "user_id", "assessor_id"
    )
    # The windows see one row per assignment of the course, however many reviews a person has.
    reviewer = Window.partitionBy(*REVIEWER)
    in_order = reviewer.orderBy(F.asc_nulls_last("due_at"), "assignment_id")
    took_part = F.col("num_completed") > 0
    return (
        with_deadline(turns, assignments)
        .withColumns(
            {
                "turn": F.row_number().over(in_order),
                "turns": F.count("*").over(reviewer),
                "streak": F.count_if(took_part).over(in_order),
            }
        )
        .where(~took_part)
        .groupBy(*REVIEWER, "streak")
        .agg(
            F.min_by("assignment_id", "turn").alias("first_assignment_id"),
            F.max_by("assignment_id", "turn").alias("last_assignment_id"),
            F.count("*").alias("assignments"),
            F.sum("num_assigned").alias("reviews_missed"),
            F.bool_or(F.col("turn") == F.col("turns")).alias("ongoing"),
        )
        .where(F.col("assignments") >= min_length)
        .drop("streak")
    )


def reminders(
    reviews: DataFrame, assignments: DataFrame, course_users: DataFrame
) -> DataFrame:
    """Each student's tasks whose last listing is not completed, earliest deadline first."""
    listings = reviews.select(*TASK, "seq", in_state("completed").alias("completed"))
    tasks = last_per_key(listings.where(F.isnotnull("assessor_id")), TASK, ["seq"])
    unfinished = with_deadline(tasks.where(~F.col("completed")), assignments)
    contacts = distinct_students(course_users, "name", "login_id").withColumnRenamed(
        "user_id", "assessor_id"
    )
    in_order = collect_in_order(
        "asset_id", F.isnull("due_at"), "due_at", "assignment_id"
    )
    return (
        lookup(unfinished, contacts, REVIEWER, "inner")
        .groupBy(*REVIEWER, "name", "login_id")
        .agg(
            F.count("*").alias("outstanding"),
            F.min("due_at").alias("earliest_due"),
            in_order.alias("asset_ids"),
        )
    )


def coverage(submissions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Handed-in work, as asset_id, with the number of other people assigned to it and done with it.

    Assignments without any review do not use peer review and are left out.
    """
    handed_in = submissions.where(in_state(*HANDED_IN)).withColumnRenamed(
        "id", "asset_id"
    )
    peer_reviewed = reviews.select(*ASSIGNMENT).distinct()
    examined = lookup(handed_in, peer_reviewed, ASSIGNMENT, "left_semi")
    tasks = reviews.groupBy(*TASK).agg(
        F.bool_or(in_state("completed")).alias("completed")
    )
    counts = (
        lookup(tasks, handed_in.select(*SUBMISSION, "user_id"), SUBMISSION, "inner")
        .where(F.col("assessor_id") != F.col("user_id"))
        .groupBy(*SUBMISSION)
        .agg(
            F.count("*").alias("assigned_reviewers"),
            F.count_if("completed").alias("completed_reviewers"),
        )
    )
    return examined.join(counts, SUBMISSION, "left").select(
        *SUBMISSION,
        "user_id",
        or_zero("assigned_reviewers"),
        or_zero("completed_reviewers"),
    )


def under_reviewed(
    submissions: DataFrame, reviews: DataFrame, wanted: int = 2
) -> DataFrame:
    """Handed-in work with fewer than ``wanted`` completed reviews by other people.

    The ``remedy`` is to ``assign`` more reviewers if it has too few, else to ``remind`` them.
    """
    assigned = F.col("assigned_reviewers")
    completed = F.col("completed_reviewers")
    remedy = F.when(assigned < wanted, "assign").otherwise("remind").alias("remedy")
    ids = [F.col("asset_id").alias("submission_id"), *ASSIGNMENT, "user_id"]
    lacking = coverage(submissions, reviews).where(completed < wanted)
    return lacking.select(*ids, assigned, completed, remedy)


def load_balance(reviews: DataFrame, course_users: DataFrame) -> DataFrame:
    """Per assignment and direction: how many reviews its students give or receive.

    Students without reviews are counted by subtraction from the class size, never listed.
    """
    side = [*ASSIGNMENT, "direction"]
    enrolled = distinct_students(course_users).withColumnRenamed("user_id", "person_id")
    loads = (
        explode_by_role(reviews)
        .groupBy(*side, "person_id")
        .agg(F.count("*").alias("load"))
    )
    load, people = F.col("load"), F.col("count")
    busy = (
        lookup(loads, enrolled, ["course_id", "person_id"], "left_semi")
        .groupBy(*side, load)
        .count()
        .groupBy(*side)
        .agg(
            F.sum(people).alias("busy"),
            F.min(load).alias("lightest"),
            F.max(load).alias("max_load"),
            F.sum(load * people).alias("reviews"),
            F.max_by(load, F.struct(people, -load)).alias("mode"),
            F.max(people).alias("at_mode"),
        )
    )
    class_sizes = enrolled.groupBy("course_id").agg(F.count("*").alias("students"))
    classes = lookup(
        reviews.select(*ASSIGNMENT).distinct(), class_sizes, ["course_id"], "inner"
    )
    idle = F.col("students") - F.col("busy")
    return (
        classes.withColumn("direction", F.explode(F.lit(["given", "received"])))
        .join(busy, side, "left")
        .fillna(0)
        .select(
            *side,
            "students",
            idle.alias("without_reviews"),
            F.when(idle > 0, 0).otherwise(F.col("lightest")).alias("min_load"),
            "max_load",
            (F.col("reviews") / F.col("students")).alias("mean_load"),
            F.when(idle >= F.col("at_mode"), 0)
            .otherwise(F.col("mode"))
            .alias("usual_load"),
        )
    )


def spot_checks(reviews: DataFrame, one_in: int = 20, seed: int = 0) -> DataFrame:
    """A uniform sample of every assignment's completed tasks: one in ``one_in``, rounded up.

    Tasks are drawn in the order of a seeded hash, so the sample depends on nothing but the seed.
    """
    completed = reviews.where(in_state("completed") & F.isnotnull("assessor_id"))
    candidates = completed.select(*TASK, F.xxhash64(F.lit(seed), *TASK).alias("lot"))
    draw_order = ["lot", "assessor_id", "asset_id"]
    return (
        OrderedGroups.of(candidates, ASSIGNMENT, draw_order, distinct=True)
        .number("draw")
        .total("candidates", F.lit(1))
        .rows()
        .withColumn("sample_size", F.ceil(F.col("candidates") / one_in))
        .where(F.col("draw") <= F.col("sample_size"))
        .select(*TASK, "candidates", "sample_size")
    )
