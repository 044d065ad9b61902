"""Predicts which reviews will be completed, so that reminders can be sent early."""

from datetime import timedelta

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rubricate.functions.numbers import clamp
from rubricate.functions.rows import in_state
from rubricate.functions.times import micros, micros_between
from rubricate.keys import ASSIGNMENT
from rubricate.models.evaluation import EvaluationResult, is_held_out
from rubricate.operators.assignments import with_deadline
from rubricate.operators.ordered import OrderedGroups
from rubricate.operators.skew import salted_lookup
from rubricate.storage.scratch import materialize

_FEATURES = [
    "track_record",
    "last_turn",
    "no_record",
    "load",
    "listed_early",
    "days_early",
]
_L2_PENALTY = 1e-3
_MAX_DAYS_EARLY = 14


def predict_completion_probabilities(
    reviews: DataFrame, assignments: DataFrame
) -> EvaluationResult:
    """Predict the completion ``probability`` of each review that has an assessor and a deadline.

    The model is a logistic regression on the reviewer's history at strictly earlier deadlines, their
    workload, and how long before the deadline the listing was fetched. The holdout is split by
    reviewer and no feature uses another reviewer's data, so held-out labels cannot leak into
    training.
    """
    labeled_reviews = materialize(
        with_deadline(reviews, assignments)
        .dropna(subset=["assessor_id", "due_at"])
        .withColumns(
            {"completed": in_state("completed"), "held_out": is_held_out("assessor_id")}
        )
        .withColumn("label", F.col("completed").cast("double"))
    )
    days_early = micros_between("fetched_at", "due_at") / micros(timedelta(days=1))
    examples = materialize(
        salted_lookup(
            labeled_reviews,
            _build_reviewer_history(labeled_reviews),
            ["assessor_id", "due_at"],
        )
        .withColumn("listed_early", (days_early > 0).cast("double"))
        .withColumn("days_early", clamp(days_early, 0, _MAX_DAYS_EARLY))
    )
    scored = _with_probability(examples)
    output_columns = [
        "seq",
        *ASSIGNMENT,
        "assessor_id",
        "completed",
        "held_out",
        "probability",
    ]
    return EvaluationResult(
        scored.select(*output_columns),
        _compute_classification_metrics(scored.where("held_out")),
    )


def _build_reviewer_history(reviews: DataFrame) -> DataFrame:
    """Return the workload and prior completion history for each reviewer and deadline."""
    deadline_stats = reviews.groupBy("assessor_id", "due_at").agg(
        (F.avg("label") - 0.5).alias("merit"), F.log(F.count("*")).alias("load")
    )
    history = (
        OrderedGroups.of(materialize(deadline_stats), ["assessor_id"], ["due_at"])
        .number("turn")
        .sum_before("merits", F.col("merit"))
        .last_before("last_merit", F.col("merit"))
    )
    return history.rows().select(
        "assessor_id",
        "due_at",
        "load",
        (F.col("merits") / F.col("turn")).alias("track_record"),
        F.coalesce("last_merit", F.lit(0.0)).alias("last_turn"),
        (1 / F.col("turn")).alias("no_record"),
    )


def _with_probability(examples: DataFrame) -> DataFrame:
    base_rate = examples.where(~F.col("held_out")).agg(F.avg("label")).first()[0]
    if base_rate in (None, 0.0, 1.0):
        return examples.withColumn(
            "probability", F.lit(0.5 if base_rate is None else base_rate)
        )
    examples = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        examples
    )
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=_L2_PENALTY, tol=1e-3, predictionCol="probability"
    )
    return regression.fit(examples.where(~F.col("held_out"))).transform(examples)


def _compute_classification_metrics(held_out: DataFrame) -> DataFrame:
    """Compute the ROC AUC and Brier score on the held-out rows."""
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        held_out
    )
    return held_out.agg(
        F.count("*").alias("held_out_rows"),
        F.when(F.var_pop("label") > 0, auc).alias("auc"),
        F.avg((F.col("probability") - F.col("label")) ** 2).alias("brier_score"),
    )
