"""Item analysis of rubric criteria, based on the points awarded for them.

An assessment's *value* for a criterion is the points of its last item with that criterion id,
provided they are finite. All assessments of a rubric are included, even if they match no review.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rubricate.functions.numbers import (
    correlation,
    finite_or_null,
    is_finite,
    snap_to_zero,
)
from rubricate.functions.rows import or_zero
from rubricate.keys import RUBRIC
from rubricate.operators.assessments import latest_items
from rubricate.operators.assignments import explode_criteria, select_rubric_attributes
from rubricate.operators.ordered import aggregate_with_median
from rubricate.operators.skew import last_per_key, lookup
from rubricate.storage.scratch import materialize

_MIN_ASSESSMENTS = 5
_MIN_VARIANCE = 1e-9


def criterion_points(pages: DataFrame, rubrics: DataFrame) -> DataFrame:
    """Return one row per assessment of a known rubric, with ``criteria`` and ``given`` points."""
    assessments = lookup(
        pages, select_rubric_attributes(rubrics), RUBRIC, "inner"
    ).select("rubric_id", "criteria", F.explode("assessments.data").alias("items"))
    awarded_points = latest_items(F.col("criteria.id"))["points"]
    return assessments.select("rubric_id", "criteria", awarded_points.alias("given"))


def criterion_values(assessments: DataFrame) -> DataFrame:
    """Explode ``criterion_points`` to one row per value, with position, criterion_id and points."""
    return (
        assessments.select("*", F.posexplode_outer("given").alias("position", "points"))
        .where(is_finite("points"))
        .withColumn("criterion_id", F.get("criteria", "position")["id"])
    )


def statistics(pages: DataFrame, rubrics: DataFrame) -> DataFrame:
    """Compute summary statistics for each criterion's values, including unscored criteria."""
    key_columns = ["rubric_id", "criterion_id"]
    is_full_marks = F.col("points") >= finite_or_null(
        F.get("criteria", "position")["points"]
    )
    values = criterion_values(criterion_points(pages, rubrics))
    criterion_stats = aggregate_with_median(
        materialize(values.select(*key_columns, "points", is_full_marks.alias("full"))),
        key_columns,
        "points",
        F.count("*").alias("scored"),
        F.avg("points").alias("mean"),
        F.stddev("points").alias("sd"),
        F.count_if("full").alias("full_marks"),
    )
    return (
        explode_criteria(rubrics)
        .join(criterion_stats, key_columns, "left")
        .select(
            *key_columns,
            "description",
            "max_points",
            or_zero("scored"),
            *[
                snap_to_zero(name).alias(f"{name}_points")
                for name in ("mean", "median", "sd")
            ],
            or_zero("full_marks"),
        )
    )


def correlations(pages: DataFrame, rubrics: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each criterion pair scored in at least five assessments.

    Pairs are generated within each assessment's row, so the work per row is bounded by the rubric
    length and only partial aggregates are shuffled.
    """
    next_position = F.col("position") + 1
    subsequent_values = F.posexplode(
        F.slice("given", next_position + 1, F.size("given"))
    ).alias("offset", "other")
    return (
        criterion_values(criterion_points(pages, rubrics))
        .select("*", subsequent_values)
        .where(is_finite("other"))
        .groupBy(
            "rubric_id",
            F.col("criterion_id").alias("criterion_a"),
            F.get("criteria", next_position + F.col("offset"))["id"].alias(
                "criterion_b"
            ),
        )
        .agg(
            F.count("*").alias("assessments"),
            correlation("points", "other", _MIN_VARIANCE).alias("correlation"),
        )
        .where(F.col("assessments") >= _MIN_ASSESSMENTS)
    )


def internal_consistency(pages: DataFrame, rubrics: DataFrame) -> DataFrame:
    """Compute Cronbach's alpha for each rubric over its complete assessments.

    An assessment is complete if it has a value for every criterion in use on the rubric. Variances
    are grouped by value count, so one pass yields both the number of criteria and the variances.
    """
    total = F.aggregate("values", F.lit(0.0), lambda acc, points: acc + points)
    assessments = (
        criterion_points(pages, rubrics)
        .withColumn("values", F.filter("given", is_finite))
        .withColumns({"length": F.size("values"), "total": total})
    )
    stats_by_length = (
        criterion_values(assessments)
        .groupBy("rubric_id", "criterion_id", "length")
        .agg(
            F.count("*").alias("assessments"),
            F.variance("points").alias("own_variance"),
            F.variance("total").alias("total_variance"),
        )
    )
    max_length_stats = last_per_key(
        stats_by_length, ["rubric_id", "criterion_id"], ["length"]
    )
    rubric_stats = max_length_stats.groupBy("rubric_id").agg(
        F.count("*").alias("criteria"),
        F.min("length").alias("length"),
        F.min("assessments").alias("assessments"),
        F.sum("own_variance").alias("own_variances"),
        F.min("total_variance").alias("total_variance"),
    )
    k = F.col("criteria")
    total_variance = F.col("total_variance")
    alpha = k / (k - 1) * (1 - F.col("own_variances") / total_variance)
    return (
        rubric_stats.where((k >= 2) & (F.col("length") == k))
        .where(F.col("assessments") >= _MIN_ASSESSMENTS)
        .withColumn(
            "alpha", snap_to_zero(F.when(total_variance >= _MIN_VARIANCE, alpha))
        )
        .select("rubric_id", k, "assessments", "alpha")
    )
