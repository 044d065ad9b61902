"""Consensus grades that weight each reviewer by their agreement with the consensus.

Grades are initialized to unweighted means. Each iteration weights every reviewer in a course by the
inverse of their mean squared error against the current grades, then recomputes the grades as
weighted means.
"""

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rubricate.keys import REVIEWER, SUBMISSION
from rubricate.models.fitting import fit_by_group, factorize_keys
from rubricate.operators.skew import CachedJoinInput
from rubricate.storage.scratch import IterationCheckpoint

SCHEMA = (
    "course_id BIGINT, assignment_id BIGINT, asset_id BIGINT, ratings BIGINT, mean_share DOUBLE, "
    "weighted_share DOUBLE"
)

# Smooth each reviewer's error with two pseudo-ratings of typical error to keep weights finite.
_PRIOR_RATINGS = 2
_PRIOR_SQUARED_ERROR = 0.04


def compute_weighted_grades(shares: DataFrame, passes: int = 10) -> DataFrame:
    """Return each rated submission's mean_share, and weighted_share after ``passes`` iterations."""
    return fit_by_group(
        shares.select(*SUBMISSION, "assessor_id", "share"),
        ["course_id"],
        partial(_fit_local, passes=passes),
        partial(_on_cluster, passes=passes),
        SCHEMA,
    )


def _fit_local(shares: pd.DataFrame, passes: int) -> pd.DataFrame:
    submission_idx, submissions = factorize_keys(shares, SUBMISSION)
    reviewer_idx, _ = factorize_keys(shares, REVIEWER)
    share = shares["share"].to_numpy()
    rating_counts = np.bincount(submission_idx)
    grade = mean_share = np.bincount(submission_idx, share) / rating_counts
    for _ in range(passes):
        squared_error = (
            np.bincount(reviewer_idx, (share - grade[submission_idx]) ** 2)
            + _PRIOR_SQUARED_ERROR
        )
        weight = ((np.bincount(reviewer_idx) + _PRIOR_RATINGS) / squared_error)[
            reviewer_idx
        ]
        grade = np.bincount(submission_idx, weight * share) / np.bincount(
            submission_idx, weight
        )
    return submissions.assign(
        ratings=rating_counts, mean_share=mean_share, weighted_share=grade
    )


def _on_cluster(shares: DataFrame, passes: int) -> DataFrame:
    def aggregate_grades(ratings: DataFrame, weight: Column) -> DataFrame:
        return ratings.groupBy(*SUBMISSION).agg(
            F.count("*").alias("ratings"),
            F.avg("share").alias("mean_share"),
            (F.sum(weight * F.col("share")) / F.sum(weight)).alias("weighted_share"),
        )

    squared_error = (
        F.sum((F.col("share") - F.col("weighted_share")) ** 2) + _PRIOR_SQUARED_ERROR
    )
    reviewer_weight = (F.count("*") + _PRIOR_RATINGS) / squared_error
    grades = IterationCheckpoint(aggregate_grades(shares, F.lit(1.0)))
    with CachedJoinInput(shares, SUBMISSION) as by_submission, CachedJoinInput(
        shares, REVIEWER
    ) as by_reviewer:
        for _ in range(passes):
            weights = (
                by_submission.lookup(grades.rows)
                .groupBy(*REVIEWER)
                .agg(reviewer_weight.alias("weight"))
            )
            grades.advance(
                aggregate_grades(by_reviewer.lookup(weights), F.col("weight"))
            )
    return grades.rows
