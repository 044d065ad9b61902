"""Aggregation of peer ratings into submission and student grades.

The ``ratings`` and ``shares`` arguments are the outputs of ``ratings`` and ``compute_score_shares``
in ``rubricate.operators.reviews``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rubricate.functions.numbers import (
    SLACK,
    clamp,
    nan_to_null,
    share_of,
    snap_to_zero,
)
from rubricate.functions.rows import in_state, or_zero
from rubricate.keys import ASSIGNMENT, REVIEWER, STUDENT, SUBMISSION
from rubricate.operators.assignments import select_assignment_attributes, with_deadline
from rubricate.operators.ordered import OrderedGroups, aggregate_with_median
from rubricate.operators.reviews import compute_workload
from rubricate.operators.roster import distinct_students
from rubricate.operators.skew import lookup
from rubricate.sources.tables import Tables
from rubricate.storage.scratch import materialize

_MIN_RATINGS_TO_TRIM = 4
_MIN_RATINGS_TO_STANDARDIZE = 3
_MIN_DEVIATION_TO_STANDARDIZE = 1e-6
_RANKING_DECIMALS = 6


def grader_shares(submissions: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return graded submissions, keyed by asset_id, with the score as a share of the maximum."""
    graded = submissions.where(in_state("graded")).withColumnRenamed("id", "asset_id")
    return (
        lookup(
            graded,
            select_assignment_attributes(assignments, "points_possible"),
            ASSIGNMENT,
            "inner",
        )
        .select(*SUBMISSION, "user_id", "score", "points_possible")
        .withColumn("grader_share", share_of("score", "points_possible"))
        .where(F.isnotnull("grader_share"))
    )


def submission_grades(ratings: DataFrame, submissions: DataFrame) -> DataFrame:
    """Return each submission's mean, median and trimmed mean rating, along with the grader's score.

    The trimmed mean drops one lowest and one highest score when there are at least four. Scans
    ``ratings`` twice.
    """
    count, mean = F.count("*"), F.avg("score")
    trimmed_sum = F.sum("score") - F.min("score") - F.max("score")
    trimmed_mean = F.when(
        count >= _MIN_RATINGS_TO_TRIM, trimmed_sum / (count - 2)
    ).otherwise(mean)
    agg_exprs = [
        count.alias("ratings"),
        mean.alias("mean_score"),
        trimmed_mean.alias("trimmed_score"),
    ]
    grades = aggregate_with_median(ratings, ["asset_id"], "score", *agg_exprs)
    return submissions.join(grades, F.col("id") == F.col("asset_id"), "left").select(
        F.col("id").alias("submission_id"),
        *ASSIGNMENT,
        "user_id",
        or_zero("ratings"),
        "mean_score",
        F.col("median").alias("median_score"),
        "trimmed_score",
        nan_to_null("score").alias("grader_score"),
    )


def standardized_grades(shares: DataFrame) -> DataFrame:
    """Compute each submission's mean z-score, standardizing ratings per reviewer.

    Reviewers with fewer than three ratings in the course, or near-zero variance, get no z-scores.
    """
    reviewer_stats = (
        shares.groupBy(*REVIEWER)
        .agg(
            F.count("*").alias("n"),
            F.avg("share").alias("mean"),
            F.stddev("share").alias("sd"),
        )
        .where(F.col("n") >= _MIN_RATINGS_TO_STANDARDIZE)
        .where(F.col("sd") >= _MIN_DEVIATION_TO_STANDARDIZE)
    )
    z_score = (F.col("share") - F.col("mean")) / F.col("sd")
    return (
        lookup(shares, reviewer_stats, REVIEWER)
        .groupBy(*SUBMISSION)
        .agg(
            F.count("*").alias("ratings"),
            F.avg("share").alias("mean_share"),
            F.count(z_score).alias("standardized"),
            F.avg(z_score).alias("mean_z"),
        )
        .withColumns({name: snap_to_zero(name) for name in ("mean_share", "mean_z")})
    )


def standings(ratings: DataFrame) -> DataFrame:
    """Compute each rated submission's rank and percentile within its assignment, by mean score.

    Only distinct means are ranked, each weighted by the number of submissions tied at that value.
    """
    means = materialize(
        ratings.groupBy(*SUBMISSION)
        .agg(F.count("*").alias("ratings"), F.avg("score").alias("mean_score"))
        .withColumn("level", F.round("mean_score", _RANKING_DECIMALS))
    )
    num_tied = F.col("count")
    num_lower = F.col("lower")
    class_size = F.col("class_size")
    score_counts = (
        OrderedGroups.of(
            means.groupBy(*ASSIGNMENT, "level").count(), ASSIGNMENT, ["level"]
        )
        .sum_before("lower", num_tied)
        .total("class_size", num_tied)
    )
    return lookup(means, score_counts.rows(), [*ASSIGNMENT, "level"]).select(
        *SUBMISSION,
        "ratings",
        "mean_score",
        class_size,
        (class_size - num_lower - num_tied + 1).alias("place"),
        (100 * (num_lower + num_tied / 2) / class_size).alias("percentile"),
    )


def received_means(shares: DataFrame) -> DataFrame:
    """Compute the mean share received per user and assignment, ignoring null user ids."""
    grouped = shares.where(F.isnotnull("user_id")).groupBy(*STUDENT, "assignment_id")
    return grouped.agg(F.avg("share").alias("mean_share"))


def progress(shares: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compute each user's mean share, its change and its running mean, in deadline order."""
    # Each window partition has one row per rated assignment, regardless of the number of ratings.
    student_window = Window.partitionBy(*STUDENT).orderBy(
        F.asc_nulls_last("due_at"), "assignment_id"
    )
    cumulative_window = student_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    mean = F.col("mean_share")
    return with_deadline(received_means(shares), assignments).select(
        *STUDENT,
        "assignment_id",
        F.row_number().over(student_window).cast("long").alias("step"),
        snap_to_zero(mean).alias("mean_share"),
        snap_to_zero(mean - F.lag(mean).over(student_window)).alias("share_change"),
        snap_to_zero(F.avg(mean).over(cumulative_window)).alias("running_mean"),
    )


def gradebook(tables: Tables, shares: DataFrame) -> DataFrame:
    """Return one row per student and course with review counts, peer share and grader share.

    Assignments are weighted equally in peer_share, and by points possible in grader_share.
    """
    peer_grades = (
        received_means(shares)
        .groupBy(*STUDENT)
        .agg(
            F.count("*").alias("assignments_rated"),
            F.avg("mean_share").alias("peer_share"),
        )
    )
    grader_grades = (
        grader_shares(tables.submissions, tables.assignments)
        .groupBy(*STUDENT)
        .agg((F.sum("score") / F.sum("points_possible")).alias("grader_share"))
    )
    count_columns = map(or_zero, ["num_assigned", "num_completed", "assignments_rated"])
    return (
        distinct_students(tables.course_users, "name")
        .join(compute_workload(tables.peer_reviews, ["course_id"]), STUDENT, "left")
        .join(peer_grades, STUDENT, "left")
        .join(grader_grades, STUDENT, "left")
        .select(*STUDENT, "name", *count_columns, "peer_share", "grader_share")
    )


def histogram(shares: DataFrame, bins: int = 10) -> DataFrame:
    """Count each assignment's ratings in equal-width bins, clamping out-of-range shares."""
    bin_index = F.floor(clamp(F.col("share") * bins + SLACK, 0, bins - 1))
    cumulative_counts = F.array(
        *[F.count_if(F.col("own_bin") <= index) for index in range(bins)]
    )
    totals = (
        shares.withColumn("own_bin", bin_index)
        .groupBy(*ASSIGNMENT)
        .agg(cumulative_counts.alias("up_to"))
    )
    count_below = F.coalesce(F.get("up_to", F.col("pos") - 1), F.lit(0))
    return totals.select("*", F.posexplode("up_to")).select(
        *ASSIGNMENT,
        F.col("pos").cast("long").alias("bin"),
        (F.col("col") - count_below).alias("ratings"),
        (F.col("col") / F.get("up_to", bins - 1)).alias("cumulative_share"),
    )


def quantiles(
    shares: DataFrame,
    percents: Sequence[int] = (10, 25, 50, 75, 90),
    accuracy: int = 2000,
) -> DataFrame:
    """Approximate share percentiles per course and overall, with rank error 1/``accuracy``."""
    fractions = [percent / 100 for percent in percents]
    approx_percentiles = shares.rollup("course_id").agg(
        F.when(F.grouping("course_id") == 1, "all").otherwise("course").alias("level"),
        F.count("*").alias("ratings"),
        F.percentile_approx("share", fractions, accuracy).alias("shares"),
    )
    share_by_percent = F.map_from_arrays(
        F.lit(list(percents)).cast("array<long>"), "shares"
    )
    exploded = approx_percentiles.select(
        "*", F.explode(share_by_percent).alias("percent", "share")
    )
    return exploded.select("level", "course_id", "percent", "ratings", "share")
