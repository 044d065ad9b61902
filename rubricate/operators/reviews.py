"""Join reviews to their assessments and derive the ratings used for grading.

A *match* pairs a review with an assessment of its assignment's rubric that has the same assessor
and submission. Both sides may contain duplicate keys. A *rating* is the latest match per assessor
and submission, provided that its score is finite.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rubricate.functions.numbers import is_finite, share_of
from rubricate.functions.rows import in_state, or_zero
from rubricate.keys import ASSESSMENT_ORDER, ASSIGNMENT, MATCH
from rubricate.operators.assessments import matchable_assessments
from rubricate.operators.assignments import join_assignment_rubrics
from rubricate.operators.skew import last_per_key, lookup, disable_broadcast
from rubricate.sources.tables import Tables


def with_rubric(df: DataFrame, tables: Tables, how: str = "left") -> DataFrame:
    """Add the rubric_id, points_possible and criteria of each row's assignment."""
    return lookup(
        df, join_assignment_rubrics(tables.assignments, tables.rubrics), ASSIGNMENT, how
    )


def reviews_with_rubric(tables: Tables) -> DataFrame:
    """Return reviews whose assignment has a rubric; only these can match an assessment."""
    return with_rubric(tables.peer_reviews, tables, "inner")


def assessed_assignments(tables: Tables) -> DataFrame:
    """Return assignments whose rubric has any assessment. Only their reports show scores."""
    non_empty_pages = tables.assessment_pages.where(
        F.array_size("assessments.assessor_id") > 0
    )
    rubric_keys = non_empty_pages.select(
        "course_id", F.col("rubric_id").alias("id")
    ).distinct()
    rubrics = tables.rubrics.join(rubric_keys, rubric_keys.columns, "left_semi")
    return join_assignment_rubrics(tables.assignments, rubrics)


def with_assessments(
    reviews: DataFrame, assessments: DataFrame, how: str = "left"
) -> DataFrame:
    """Join reviews, which must include rubric columns, to assessments or assessment metrics."""
    return lookup(reviews, disable_broadcast(assessments), MATCH, how)


def scored_reviews(tables: Tables) -> DataFrame:
    """Return one row per match with its score, and one row with nulls per unmatched review."""
    reviews = with_rubric(tables.peer_reviews, tables)
    return with_assessments(reviews, matchable_assessments(tables.assessment_pages))


def get_latest_matches(reviews: DataFrame, assessments: DataFrame) -> DataFrame:
    """Return the latest match per assessor and submission, with all columns of ``assessments``.

    ``reviews`` must include rubric columns. Both sides are deduplicated to the latest row per join
    key first, so duplicates cannot cause join fan-out.
    """
    reviews = reviews.where(F.isnotnull("assessor_id"))
    reviews = reviews.select(
        *MATCH, "seq", "assignment_id", "user_id", "points_possible"
    )
    latest_assessments = disable_broadcast(
        last_per_key(assessments, MATCH, ASSESSMENT_ORDER)
    )
    matches = last_per_key(reviews, MATCH, ["seq"]).join(latest_assessments, MATCH)
    return last_per_key(matches, ["assessor_id", "asset_id"], ["seq"])


def ratings(tables: Tables, assessments: DataFrame | None = None) -> DataFrame:
    """Return every rating with its review IDs, ``score`` and the rubric's points_possible.

    Pass ``assessments`` to include assessment columns other than the score.
    """
    if assessments is None:
        assessments = matchable_assessments(tables.assessment_pages)
    return get_latest_matches(reviews_with_rubric(tables), assessments).where(
        is_finite("score")
    )


def compute_score_shares(
    tables: Tables, assessments: DataFrame | None = None
) -> DataFrame:
    """Return ratings with a valid rubric maximum, adding ``share`` (score / maximum)."""
    ratings_df = ratings(tables, assessments).withColumn(
        "share", share_of("score", "points_possible")
    )
    return ratings_df.where(F.isnotnull("share"))


def explode_by_role(reviews: DataFrame) -> DataFrame:
    """Explode each review into a ``given`` and a ``received`` row, dropping null person IDs."""
    roles = F.create_map(F.lit("given"), "assessor_id", F.lit("received"), "user_id")
    exploded_df = reviews.select(
        *ASSIGNMENT, F.explode(roles).alias("direction", "person_id")
    )
    return exploded_df.where(F.isnotnull("person_id"))


def compute_workload(reviews: DataFrame, group_cols: list[str]) -> DataFrame:
    """Count assigned and completed reviews per ``group_cols`` and assessor (as user_id)."""
    return (
        reviews.where(F.isnotnull("assessor_id"))
        .groupBy(*group_cols, F.col("assessor_id").alias("user_id"))
        .agg(
            F.count("*").alias("num_assigned"),
            F.count_if(in_state("completed")).alias("num_completed"),
        )
    )


def with_workload(
    users: DataFrame, reviews: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Add num_assigned and num_completed to each user's row, 0 if they have no assigned reviews."""
    joined_df = lookup(
        users, compute_workload(reviews, group_cols), [*group_cols, "user_id"]
    )
    return joined_df.withColumns(
        {name: or_zero(name) for name in ("num_assigned", "num_completed")}
    )
