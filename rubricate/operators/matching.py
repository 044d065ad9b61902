"""The core join behind the reports: reviews to their assessments and comment threads.

All three inputs are shuffled once, on assessor and submission. Both joins and the numbering of
repeated assessments then run in a single stage, so no comment is shuffled twice. Keys that are hot
on either side are salted in two dimensions: reviews by ``_row`` and assessments by ``_column``,
with each side replicated across the other's salt values.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rubricate.functions.rows import or_zero
from rubricate.keys import ASSESSMENT_ORDER, ASSIGNMENT, MATCH, RUBRIC
from rubricate.operators.assessments import matchable_assessments
from rubricate.operators.ordered import number_rows
from rubricate.operators.skew import (
    KeyedRows,
    KeyDistribution,
    measure_key_distributions,
    disable_broadcast,
)
from rubricate.sources.tables import Tables

_PAIR_KEYS = ["assessor_id", "asset_id"]


@dataclass(frozen=True)
class SkewAwareMatcher:
    """Joins reviews to assessments, salting (assessor, submission) keys hot on either side."""

    of_reviews: KeyDistribution
    of_assessments: KeyDistribution
    of_others: Sequence[KeyDistribution] = ()

    @staticmethod
    def sides(tables: Tables) -> list[KeyedRows]:
        """Return both join inputs and their keys, so callers can measure more keys in one job."""
        assessments = matchable_assessments(tables.assessment_pages)
        return [(tables.peer_reviews, _PAIR_KEYS), (assessments, _PAIR_KEYS)]

    @classmethod
    def of(cls, tables: Tables, *others: KeyedRows) -> Self:
        """Measure key skew on both sides and, in the same scans, on ``others`` for later joins."""
        review_dist, assessment_dist, *other_dists = measure_key_distributions(
            *cls.sides(tables), *others
        )
        return cls(review_dist, assessment_dist, other_dists)

    def match(
        self,
        reviews: DataFrame,
        assessments: DataFrame,
        threads: DataFrame | None = None,
    ) -> DataFrame:
        """Left join reviews to assessments, returning one row per match or unmatched review.

        ``reviews`` must include the rubric keys. match_no numbers a review's matches from 1 and is
        0 if unmatched. ``threads`` must have at most one row per task and submission owner; its
        columns are added to the result.
        """
        if self.of_assessments.is_even:
            window = Window.partitionBy(*_PAIR_KEYS, *RUBRIC).orderBy(*ASSESSMENT_ORDER)
            match_no = F.row_number().over(window).cast("long")
            assessments = assessments.repartition(*_PAIR_KEYS).withColumn(
                "match_no", match_no
            )
        else:
            assessments = number_rows(assessments, MATCH, ASSESSMENT_ORDER, "match_no")

        join_keys = [*_PAIR_KEYS]
        if not (review_dist := self.of_reviews).is_even:
            join_keys.append("_row")
            reviews = review_dist.deal(reviews, "_row", F.xxhash64("seq"))
            assessments = review_dist.copy(assessments, "_row")
            threads = None if threads is None else review_dist.copy(threads, "_row")
        if not (assessment_dist := self.of_assessments).is_even:
            join_keys.append("_column")
            assessments = assessment_dist.deal(
                assessments, "_column", F.col("match_no") - 1
            )
            reviews = assessment_dist.copy(reviews, "_column")
            threads = (
                None if threads is None else assessment_dist.copy(threads, "_column")
            )

        if threads is not None:
            reviews = _left_join_with_residual_keys(
                reviews, threads, join_keys, [*ASSIGNMENT, "user_id"]
            )
        matches = _left_join_with_residual_keys(reviews, assessments, join_keys, RUBRIC)
        if not assessment_dist.is_even:
            # The first match always has salt 0, so a review is unmatched only if it has none there.
            matches = matches.where(F.isnotnull("match_no") | (F.col("_column") == 0))
        return matches.withColumn("match_no", or_zero("match_no")).drop(
            "_row", "_column"
        )


def _left_join_with_residual_keys(
    left: DataFrame,
    right: DataFrame,
    shuffle_keys: Sequence[str],
    residual_keys: Sequence[str],
) -> DataFrame:
    """Left join on ``shuffle_keys`` and ``residual_keys``, shuffling only on ``shuffle_keys``.

    Spark adds every equality predicate to the shuffle key, so residual keys use range predicates.
    """
    right_names = {name: f"_their_{name}" for name in (*shuffle_keys, *residual_keys)}
    conditions = [F.col(name) == F.col(right_names[name]) for name in shuffle_keys]
    conditions += [
        F.col(name).between(F.col(right_names[name]), F.col(right_names[name]))
        for name in residual_keys
    ]
    joined = left.join(
        disable_broadcast(right.withColumnsRenamed(right_names)), conditions, "left"
    )
    return joined.drop(*right_names.values())
