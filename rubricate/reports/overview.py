"""The overview report: each student's review workload and the scores they received."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rubricate.functions.rows import collect_in_order, or_zero
from rubricate.keys import ASSIGNMENT, MATCH_ORDER, STUDENT
from rubricate.operators.assessments import matchable_assessments
from rubricate.operators.assignments import select_assignment_attributes
from rubricate.operators.matching import SkewAwareMatcher
from rubricate.operators.ordered import OrderedGroups
from rubricate.operators.reviews import assessed_assignments, compute_workload
from rubricate.operators.roster import student_enrollments, distinct_students
from rubricate.operators.skew import (
    KeyedRows,
    KeyDistribution,
    measure_key_distributions,
)
from rubricate.sources.tables import Tables
from rubricate.storage.scratch import materialize

RECIPIENT_KEYS = [*ASSIGNMENT, "user_id"]

_SLOT_COLUMNS = [*RECIPIENT_KEYS, *MATCH_ORDER, "assessor_id", "score"]


def overview(
    tables: Tables,
    assignments: DataFrame | None = None,
    *,
    skip_unscored: bool = False,
    matches: DataFrame | None = None,
    spreads: Sequence[KeyDistribution] = (),
) -> DataFrame:
    """Return one row per student enrollment and assignment, limited to ``assignments`` if given.

    ``received_scores`` is ordered like the detail report. Unscored reviews keep their slot as a
    null unless ``skip_unscored`` is set. Assignments that cannot show scores have no slots.
    If the detail rows of all other assignments are already materialized, pass them as ``matches``
    to skip the join. Pass precomputed distributions of the ``overview_join_keys`` as ``spreads``.
    """
    if assignments is None:
        assignments = select_assignment_attributes(tables.assignments)
    enrollments = student_enrollments(tables.course_users).select(
        *STUDENT, "roster_seq", "name"
    )
    spreads = spreads or measure_key_distributions(*overview_join_keys(tables, matches))
    by_course, by_student, by_recipient, *review_distributions = spreads
    # The roster join below drops non-students anyway. Filtering them first costs an extra shuffle
    # of all reviews, which is only worthwhile if skew could give one of them a very large array.
    slots = _slots(
        tables,
        matches,
        None if by_recipient.is_even else by_recipient,
        *review_distributions,
    )
    if skip_unscored:
        slots = slots.where(F.isnotnull("score"))
    rows = by_course.join(
        enrollments, assignments.select(*ASSIGNMENT), ["course_id"], "inner"
    )
    for aggregates in (
        compute_workload(tables.peer_reviews, ASSIGNMENT),
        collect_received_scores(slots),
    ):
        rows = by_student.join(rows, aggregates, RECIPIENT_KEYS, "left")
    return rows.select(
        *ASSIGNMENT,
        "roster_seq",
        "user_id",
        "name",
        or_zero("num_assigned"),
        or_zero("num_completed"),
        F.coalesce("received_scores", F.array()).alias("received_scores"),
    )


def overview_join_keys(tables: Tables, matches: DataFrame | None) -> list[KeyedRows]:
    """Return the join keys used by ``overview``, any of which may be skewed."""
    enrollments = student_enrollments(tables.course_users)
    return [
        (enrollments, ["course_id"]),
        (enrollments, STUDENT),
        *_slot_join_keys(tables, matches),
    ]


def received_slots(tables: Tables) -> DataFrame:
    """Return the review slots: detail rows for student recipients in assignments with scores."""
    return _slots(
        tables, None, *measure_key_distributions(*_slot_join_keys(tables, None))
    )


def collect_received_scores(slots: DataFrame) -> DataFrame:
    """Collect an ordered ``received_scores`` array for each student with review slots."""
    scores = collect_in_order("score", *MATCH_ORDER)
    return slots.groupBy(*RECIPIENT_KEYS).agg(scores.alias("received_scores"))


def numbered_slots(tables: Tables) -> OrderedGroups:
    """Return each student's ``received_slots`` with a ``slot_no`` row number."""
    slots = materialize(received_slots(tables))
    return OrderedGroups.of(slots, RECIPIENT_KEYS, MATCH_ORDER).number("slot_no")


def numbered_scores(tables: Tables) -> DataFrame:
    """Return one row per received score; slot_no counts unscored reviews, review_no does not."""
    scores = numbered_slots(tables).where(F.isnotnull("score")).number("review_no")
    return scores.rows().select(
        *RECIPIENT_KEYS, "review_no", "slot_no", "assessor_id", "score"
    )


def _slot_join_keys(tables: Tables, matches: DataFrame | None) -> list[KeyedRows]:
    """Return the join keys used by ``_slots``, any of which may be skewed."""
    if matches is not None:
        return [(matches, STUDENT)]
    reviews = tables.peer_reviews
    return [(reviews, STUDENT), (reviews, ASSIGNMENT), *SkewAwareMatcher.sides(tables)]


def _slots(
    tables: Tables,
    matches: DataFrame | None,
    by_recipient: KeyDistribution | None,
    *others: KeyDistribution,
) -> DataFrame:
    """Build the review slots for students, or for all recipients if ``by_recipient`` is None."""
    rows = tables.peer_reviews.select("seq", *RECIPIENT_KEYS, "assessor_id", "asset_id")
    rows = rows if matches is None else matches.select(*_SLOT_COLUMNS)
    if by_recipient is not None:
        rows = by_recipient.join(
            rows, distinct_students(tables.course_users), STUDENT, "left_semi"
        )
    if matches is None:
        by_assignment, *match_distributions = others
        assignment_rubrics = assessed_assignments(tables).select(
            *ASSIGNMENT, "rubric_id"
        )
        reviews = by_assignment.join(rows, assignment_rubrics, ASSIGNMENT, "inner")
        rows = SkewAwareMatcher(*match_distributions).match(
            reviews, matchable_assessments(tables.assessment_pages)
        )
    return rows.select(*_SLOT_COLUMNS)
