"""Scores that an instructor should look at before grading."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rubricate.functions.numbers import SLACK, finite_or_null, is_finite, snap_to_zero
from rubricate.functions.rows import each_finding
from rubricate.keys import (
    ASSESSMENT_ORDER,
    ASSIGNMENT,
    MATCH,
    MATCH_ORDER,
    RUBRIC,
    SUBMISSION,
)
from rubricate.operators.assessments import (
    explode_assessments,
    invalid_criteria,
    matchable_assessments,
    resolve_item_criteria,
    latest_items,
)
from rubricate.operators.assignments import select_rubric_attributes
from rubricate.operators.ordered import aggregate_with_median
from rubricate.operators.reviews import with_assessments
from rubricate.operators.skew import lookup

_ASSESSMENT_IDS = ["rubric_id", "assessor_id", "artifact_id"]


def zero_scores(reviews: DataFrame, pages: DataFrame) -> DataFrame:
    """The matches with a total of 0, each with its likely ``cause``.

    ``reviews`` carry their rubric_id. ``others_mean`` is what the same submission got in its
    matches with a finite, non-zero score.
    """
    points = F.filter("items.points", is_finite)
    cause = (
        F.when(F.exists(points, lambda value: value != 0), "points_given")
        .when(F.size(points) > 0, "all_zero")
        .otherwise("no_points")
    )
    zeros = (
        matchable_assessments(pages, items=True)
        .where(F.col("score") == 0)
        .select(*MATCH, *ASSESSMENT_ORDER, cause.alias("cause"))
    )
    others = (
        matchable_assessments(pages)
        .where(finite_or_null("score") != 0)
        .groupBy(*MATCH)
        .agg(F.sum("score").alias("total"), F.count("*").alias("count"))
    )
    means = (
        with_assessments(reviews, others, "inner")
        .groupBy("asset_id")
        .agg((F.sum("total") / F.sum("count")).alias("others_mean"))
    )
    return lookup(
        with_assessments(reviews, zeros, "inner"), means, ["asset_id"]
    ).select(
        *MATCH_ORDER,
        *ASSIGNMENT,
        "user_id",
        "assessor_id",
        "asset_id",
        "cause",
        "others_mean",
    )


def wide_disagreements(shares: DataFrame, min_spread: float = 0.3) -> DataFrame:
    """The submissions whose highest and lowest shares lie more than ``min_spread`` apart."""
    score = F.col("score")
    return (
        shares.groupBy(*SUBMISSION)
        .agg(
            F.count("*").alias("ratings"),
            (F.max("share") - F.min("share")).alias("spread"),
            F.min(score).alias("low_score"),
            F.max(score).alias("high_score"),
            F.min_by("assessor_id", F.struct(score, "assessor_id")).alias(
                "low_assessor_id"
            ),
            F.min_by("assessor_id", F.struct(-score, "assessor_id")).alias(
                "high_assessor_id"
            ),
        )
        .where(F.col("spread") > min_spread + SLACK)
    )


def outliers(
    shares: DataFrame, min_deviation: float = 0.25, min_ratings: int = 3
) -> DataFrame:
    """The ratings far from their submission's median. ``shares`` is read more than once."""
    consensus = aggregate_with_median(
        shares, SUBMISSION, "share", F.count("*").alias("ratings")
    )
    consensus = consensus.where(F.col("ratings") >= min_ratings)
    return (
        lookup(shares, consensus, SUBMISSION, "inner")
        .select(
            "assessor_id",
            "asset_id",
            *ASSIGNMENT,
            "ratings",
            "share",
            F.col("median").alias("median_share"),
            (F.col("share") - F.col("median")).alias("deviation"),
        )
        .where(F.abs("deviation") > min_deviation + SLACK)
    )


def pivotal(shares: DataFrame, pass_share: float = 0.5) -> DataFrame:
    """The submissions that pass or fail only because of one rating, each with that rating.

    Leaving out the most extreme rating moves a mean the furthest, so no other needs trying. Among
    equal ratings the lowest assessor_id is named.
    """
    share = F.col("share")
    summaries = shares.groupBy(*SUBMISSION).agg(
        F.count("*").alias("ratings"),
        F.avg(share).alias("mean_share"),
        F.min(F.struct(share, "assessor_id")).alias("lowest"),
        F.min_by(F.struct(share, "assessor_id"), F.struct(-share, "assessor_id")).alias(
            "highest"
        ),
    )
    count = F.col("ratings")
    mean = F.col("mean_share")
    passes = mean >= pass_share - SLACK
    extreme = F.when(passes, F.col("highest")).otherwise(F.col("lowest"))
    without = F.try_divide(mean * count - extreme["share"], count - 1)
    return summaries.where(passes != (without >= pass_share - SLACK)).select(
        *SUBMISSION,
        count,
        mean,
        passes.alias("passes"),
        *[extreme[name].alias(name) for name in ("assessor_id", "share")],
        without.alias("mean_without"),
    )


def total_mismatches(pages: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """The assessments whose stored total is not the sum of their standing, finite points."""
    standing = latest_items(F.array_distinct("items.criterion_id"))
    item_sum = F.aggregate("points", F.lit(0.0), lambda total, value: total + value)
    return (
        explode_assessments(pages, items=True)
        .where(is_finite("score"))
        .withColumn("points", F.filter(standing["points"], is_finite))
        .select(
            *ASSESSMENT_ORDER,
            *_ASSESSMENT_IDS,
            "score",
            F.size("points").cast("long").alias("counted_items"),
            item_sum.alias("item_sum"),
        )
        .withColumn("difference", F.col("score") - F.col("item_sum"))
        .where((F.abs("difference") > tolerance) & (F.col("counted_items") > 0))
        .withColumn("item_sum", snap_to_zero("item_sum"))
    )


def out_of_range_points(pages: DataFrame, rubrics: DataFrame) -> DataFrame:
    """The items with points below zero or above their criterion's maximum."""
    item = [*ASSESSMENT_ORDER, "item_pos", *_ASSESSMENT_IDS, "criterion_id"]
    points = F.col("points")
    fault = F.when(points < 0, "negative").when(
        points > F.col("max_points"), "over_maximum"
    )
    return (
        resolve_item_criteria(pages, rubrics)
        .where(is_finite(points))
        .withColumn("max_points", finite_or_null("max_points"))
        .withColumn("fault", fault)
        .where(F.isnotnull("fault"))
        .select(*item, points, "max_points", "fault")
    )


def score_alerts(pages: DataFrame, rubrics: DataFrame) -> DataFrame:
    """One row per assessment and ``alert``. Each is tested alone, so ``pages`` may be a stream."""
    alert = each_finding(
        zero_score=F.col("score") == 0,
        missing_score=F.isnull("score"),
        over_maximum=finite_or_null("score") > finite_or_null("points_possible"),
        invalid_points=F.col("has_invalid_points"),
    )
    assessments = explode_assessments(pages, items=True).withColumn(
        "has_invalid_points", F.size(invalid_criteria()) > 0
    )
    return lookup(assessments, select_rubric_attributes(rubrics), RUBRIC).select(
        *ASSESSMENT_ORDER, alert.alias("alert"), "course_id", *_ASSESSMENT_IDS, "score"
    )
