"""Flatten paginated rubric assessments into assessments, items and criterion values.

If an assessment has multiple items for one criterion, the last takes precedence, even if empty.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rubricate.functions.numbers import is_finite, nan_to_null
from rubricate.keys import ASSESSMENT_ORDER, CRITERION, MATCH, RUBRIC
from rubricate.operators.assignments import explode_criteria
from rubricate.operators.skew import lookup

ASSESSMENT_COLUMNS = [*ASSESSMENT_ORDER, *RUBRIC, "assessor_id", "artifact_id"]
# Large pages may be split into slices. This column holds each slice's offset within its page.
FIRST_POSITION = "first_position"


def explode_assessments(pages: DataFrame, *, items: bool = False) -> DataFrame:
    """Return one row per assessment: position, ids, score (NaN as null) and optional ``items``."""
    fields = ["assessor_id", "artifact_id", "score", *(["data"] if items else [])]
    # Zip only the required fields before exploding so that the scan can prune the rest.
    zipped = F.arrays_zip(
        *[F.col(f"assessments.{name}").alias(name) for name in fields]
    )
    offset = F.col(FIRST_POSITION) if FIRST_POSITION in pages.columns else F.lit(0)
    return pages.select(
        "page_id", *RUBRIC, offset.alias("first"), F.posexplode(zipped)
    ).select(
        "page_id",
        (F.col("first") + F.col("pos")).cast("long").alias("assessment_pos"),
        *RUBRIC,
        "col.assessor_id",
        "col.artifact_id",
        nan_to_null("col.score").alias("score"),
        *([F.col("col.data").alias("items")] if items else []),
    )


def matchable_assessments(pages: DataFrame, *, items: bool = False) -> DataFrame:
    """Return assessments with a non-null assessor and submission, using the review join keys."""
    assessments = explode_assessments(pages, items=items)
    return assessments.withColumnRenamed("artifact_id", "asset_id").dropna(subset=MATCH)


def explode_items(assessments: DataFrame) -> DataFrame:
    """Explode ``items``, flagging an item ``superseded`` if a later one has the same criterion."""
    last_index = F.size("_ids") - F.array_position("_ids", F.col("col.criterion_id"))
    return (
        assessments.withColumn("_ids", F.reverse("items.criterion_id"))
        .select("*", F.posexplode("items"))
        .select(
            *[name for name in assessments.columns if name != "items"],
            F.col("pos").cast("long").alias("item_pos"),
            "col.*",
            (F.col("pos") < last_index).alias("superseded"),
        )
        .withColumn("points", nan_to_null("points"))
    )


def latest_criterion_points(assessments: DataFrame) -> DataFrame:
    """Return one row per assessment and criterion whose last item has finite points."""
    return explode_items(assessments).where(~F.col("superseded") & is_finite("points"))


def resolve_item_criteria(pages: DataFrame, rubrics: DataFrame) -> DataFrame:
    """Join each item to its criterion's position, description and max_points (null if unknown)."""
    items = explode_items(explode_assessments(pages, items=True))
    return lookup(items, explode_criteria(rubrics), CRITERION)


def latest_items(criterion_ids: Column) -> Column:
    """Return the last matching element of ``items`` for each distinct id, or null if none."""

    def find_last_item(criterion_id: Column) -> Column:
        matches = F.filter("items", lambda item: item["criterion_id"] == criterion_id)
        return F.try_element_at(matches, F.lit(-1))

    is_aligned = F.col("items.criterion_id") == criterion_ids
    matched_items = F.transform(criterion_ids, find_last_item)
    return F.coalesce(F.when(is_aligned, F.col("items")), matched_items, F.array())


def invalid_criteria() -> Column:
    """Return the criterion ids of ``items`` with null points. NaN counts as a valid number."""
    return F.filter("items", lambda item: item["points"].isNull())["criterion_id"]


def item_count() -> Column:
    """Return the size of the ``items`` array, or 0 if it is null."""
    return F.coalesce(F.array_size("items"), F.lit(0)).cast("long")


def assessment_counts(pages: DataFrame) -> DataFrame:
    """Return ``assessment_count`` for each rubric that has a non-null assessment list."""
    page_size = F.array_size("assessments.assessor_id")
    counts = pages.groupBy(*RUBRIC).agg(F.sum(page_size).alias("assessment_count"))
    return counts.where(F.isnotnull("assessment_count"))
