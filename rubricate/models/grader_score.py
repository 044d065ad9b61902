"""Predicts the grader's score from peer ratings, to suggest grades for ungraded submissions."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rubricate.analytics.agreement import with_gaps
from rubricate.functions.numbers import clamp
from rubricate.keys import ASSIGNMENT, REVIEWER
from rubricate.models.evaluation import EvaluationResult, is_held_out, evaluate_rmse
from rubricate.operators.skew import lookup
from rubricate.storage.scratch import materialize

_FEATURES = [
    "level",
    "leniency",
    "spread",
    "doubt",
    "doubtful_level",
    "doubtful_leniency",
]

# Pseudo-counts that shrink small-sample means toward zero, as if this many extra zeros were observed.
_LENIENCY_PRIOR = 3
_OFFSET_PRIOR = 3
_L2_PENALTY = 1e-4


def suggest_grades(
    shares: DataFrame, submissions: DataFrame, grader_shares: DataFrame
) -> EvaluationResult:
    """Return a ``predicted_share`` for each rated submission, evaluated against two baselines.

    A ridge regression maps the ratings to a grade, then a per-assignment offset corrects for the
    grader's deviation from that regression. Both are fitted on training rows only.
    """
    submission_ids = submissions.select(F.col("id").alias("asset_id"), *ASSIGNMENT)
    examples = materialize(
        submission_ids.join(_build_rating_features(shares), "asset_id")
        .join(grader_shares.select("asset_id", "grader_share"), "asset_id", "left")
        .withColumn("held_out", is_held_out("asset_id"))
        .withColumn(
            "label", F.when(~F.col("held_out"), clamp(F.col("grader_share"), 0, 2))
        )
    )
    mean_label = examples.agg(F.avg("label")).first()[0]
    if mean_label is None:
        scored = examples.withColumn("prediction", F.col("level"))
    else:
        examples = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
            examples
        )
        regression = LinearRegression(regParam=_L2_PENALTY, solver="normal")
        scored = regression.fit(examples.where(F.isnotnull("label"))).transform(
            examples
        )

    residual = F.col("label") - F.col("prediction")
    offset = F.coalesce(F.sum(residual), F.lit(0)) / (F.count(residual) + _OFFSET_PRIOR)
    offsets = scored.groupBy(*ASSIGNMENT).agg(offset.alias("offset"))
    predictions = lookup(scored, offsets, ASSIGNMENT).select(
        F.col("asset_id").alias("submission_id"),
        "peer_share",
        "grader_share",
        "held_out",
        (F.col("prediction") + F.col("offset")).alias("predicted_share"),
    )
    return evaluate_rmse(
        predictions,
        "grader_share",
        model=F.col("predicted_share"),
        peer_share=F.col("peer_share"),
        mean_label=F.lit(mean_label).cast("double"),
    )


def _build_rating_features(shares: DataFrame) -> DataFrame:
    """Return the unadjusted ``peer_share`` and the ``_FEATURES`` columns for each submission.

    A zero is more often a blank rubric than a real rating, so zeros are excluded from the features.
    ``doubt`` increases as fewer ratings remain, which lets the regression down-weight them.
    """
    positive_shares = shares.where(F.col("share") > 0).withColumn(
        "share", F.least("share", F.lit(1.0))
    )
    leniency = F.coalesce(F.sum("gap"), F.lit(0)) / (F.count("gap") + _LENIENCY_PRIOR)
    reviewer_leniency = (
        with_gaps(positive_shares).groupBy(*REVIEWER).agg(leniency.alias("leniency"))
    )
    features = (
        lookup(positive_shares, reviewer_leniency, REVIEWER)
        .groupBy("asset_id")
        .agg(
            F.avg("share").alias("level"),
            F.avg("leniency").alias("leniency"),
            F.stddev_pop("share").alias("spread"),
            (1 / (F.count("*") + 1)).alias("doubt"),
        )
    )
    return (
        shares.groupBy("asset_id")
        .agg(F.avg("share").alias("peer_share"))
        .join(features, "asset_id", "left")
        .fillna({"level": 0.5, "leniency": 0.0, "spread": 0.0, "doubt": 1.0})
        .withColumn("doubtful_level", F.col("doubt") * F.col("level"))
        .withColumn("doubtful_leniency", F.col("doubt") * F.col("leniency"))
    )
