"""Load-balanced allocation of new review tasks for submissions with too few reviewers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rubricate.analytics.participation import coverage
from rubricate.keys import ASSIGNMENT, SUBMISSION, TASK
from rubricate.operators.ordered import OrderedGroups, number_rows
from rubricate.operators.reviews import with_workload, compute_workload
from rubricate.operators.roster import distinct_students
from rubricate.operators.skew import lookup
from rubricate.storage.scratch import ScratchDirectory, materialize


def top_up(
    submissions: DataFrame,
    reviews: DataFrame,
    course_users: DataFrame,
    min_reviewers: int = 2,
) -> DataFrame:
    """Propose tasks so that all submitted work has ``min_reviewers``, where class size allows.

    Tasks go to the students with the lowest workload in the assignment until it matches the next
    lowest. Self-reviews and duplicate tasks are never proposed, so a fallback reviewer may end up
    with a slightly higher workload than the others. ``current_load`` is the assessor's workload
    before any new tasks are added.
    """
    students = distinct_students(course_users)
    task_columns = [*TASK, "user_id"]
    proposed = reviews.select(*task_columns).limit(0)
    # Each iteration adds one reviewer to every submission that is still below the minimum.
    for _ in range(min_reviewers):
        tasks = reviews.unionByName(proposed, allowMissingColumns=True)
        with ScratchDirectory(reviews.sparkSession) as scratch:
            under_reviewed = coverage(submissions, tasks).where(
                F.col("assigned_reviewers") < min_reviewers
            )
            under_reviewed = scratch.keep(under_reviewed.select(*SUBMISSION, "user_id"))
            needed_counts = under_reviewed.groupBy(*ASSIGNMENT).agg(
                F.count("*").alias("needed")
            )
            reviewers = lookup(students, needed_counts, ["course_id"], "inner")
            reviewers = scratch.keep(with_workload(reviewers, tasks, ASSIGNMENT))
            new_tasks = _deal(
                under_reviewed, _queue(reviewers, scratch), tasks, min_reviewers
            )
            proposed = proposed.union(materialize(new_tasks.select(*task_columns)))
    workloads = compute_workload(reviews, ASSIGNMENT).withColumnRenamed(
        "user_id", "assessor_id"
    )
    joined = lookup(proposed, workloads, [*ASSIGNMENT, "assessor_id"])
    return joined.select(
        *task_columns, F.coalesce("num_assigned", F.lit(0)).alias("current_load")
    )


def _queue(reviewers: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Rank each assignment's reviewers by ascending workload, with a zero-based ``place``.

    ``level`` is the target workload that reviewers must be raised to in order to cover the
    ``needed`` tasks.
    """
    load = F.col("num_assigned")
    ordered = OrderedGroups.of(reviewers, ASSIGNMENT, ["num_assigned", "user_id"])
    ranked = scratch.keep(
        ordered.sum_before("place", F.lit(1)).sum_before("owed", load).rows()
    )
    candidate_level = F.ceil(
        (F.col("needed") + F.col("owed") + load) / (F.col("place") + 1)
    )
    levels = ranked.groupBy(*ASSIGNMENT).agg(F.min(candidate_level).alias("level"))
    queue = lookup(
        ranked.select(*ASSIGNMENT, "user_id", "place", load), levels, ASSIGNMENT
    )
    return scratch.keep(
        queue.toDF(*ASSIGNMENT, "assessor_id", "place", "load", "level")
    )


def _deal(
    under_reviewed: DataFrame, queue: DataFrame, tasks: DataFrame, min_reviewers: int
) -> DataFrame:
    """Assign the n-th submission to the n-th free slot, ordered by ascending workload.

    If the slot belongs to the submission's owner or an existing reviewer, fall back to the next
    queue positions. There are too few such conflicts to block ``min_reviewers + 1`` positions, so
    the search is limited to that many.
    """
    load, level = F.col("load"), F.col("level")
    slot_loads = F.explode(F.sequence(load, level - 1)).alias("height")
    free_slots = queue.where(load < level).select(*ASSIGNMENT, "place", slot_loads)
    numbered_slots = number_rows(free_slots, ASSIGNMENT, ["height", "place"], "turn")
    pool_size = F.least(
        F.count("*"), F.greatest(F.count_if(load < level), F.lit(min_reviewers + 1))
    )
    pool_sizes = queue.groupBy(*ASSIGNMENT).agg(pool_size.alias("circle"))
    matched_slots = number_rows(under_reviewed, ASSIGNMENT, ["asset_id"], "turn").join(
        numbered_slots, [*ASSIGNMENT, "turn"]
    )
    candidates = (
        lookup(matched_slots, pool_sizes, ASSIGNMENT)
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(min_reviewers))))
        .withColumn("place", (F.col("place") + F.col("step")) % F.col("circle"))
    )
    eligible = (
        lookup(candidates, queue, [*ASSIGNMENT, "place"], "inner")
        .where(F.col("assessor_id") != F.col("user_id"))
        .join(tasks.select(*TASK).distinct(), TASK, "left_anti")
    )
    best_assessor = F.min_by(
        "assessor_id", F.struct(F.greatest(load, level - 1), "step")
    )
    return eligible.groupBy(*SUBMISSION, "user_id").agg(
        best_assessor.alias("assessor_id")
    )
