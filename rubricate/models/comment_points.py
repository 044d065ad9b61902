"""Predicts the points implied by a comment, to flag scores that contradict their comment."""

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rubricate.functions.numbers import clamp, share_of
from rubricate.functions.text import has_content, normalize
from rubricate.keys import ASSESSMENT_ORDER
from rubricate.models.evaluation import EvaluationResult, is_held_out, evaluate_rmse
from rubricate.operators.assessments import resolve_item_criteria
from rubricate.storage.scratch import materialize

_NUM_HASHED_FEATURES = 2**16
_L2_PENALTY = 0.002
_TOLERANCE = 1e-3
_MAX_ITERATIONS = 1000

# Matches a run of letters, a run of digits, or any other single non-whitespace character.
_TOKEN_PATTERN = r"[\p{L}\p{M}]+|\p{N}+|\S"


def predict_implied_points(
    pages: DataFrame, rubrics: DataFrame, max_gap: float = 0.4
) -> EvaluationResult:
    """Predict the share from comment text alone, for each commented item with points in range.

    ``contradicts`` is true when the actual share differs from the prediction by more than
    ``max_gap``. The model is a ridge regression on hashed tokens, with a holdout split by submission.
    """
    item_keys = [*ASSESSMENT_ORDER, "item_pos"]
    examples = materialize(
        resolve_item_criteria(pages, rubrics)
        .where(F.isnotnull("artifact_id") & has_content(F.col("comments")))
        .where(F.col("points").between(0, F.col("max_points")))
        .select(
            *item_keys,
            share_of("points", "max_points").alias("share"),
            is_held_out("artifact_id").alias("held_out"),
            F.regexp_extract_all(normalize("comments"), F.lit(_TOKEN_PATTERN), 0).alias(
                "tokens"
            ),
        )
        .where(F.isnotnull("share"))
    )
    mean_label = examples.where(~F.col("held_out")).agg(F.avg("share")).first()[0]
    if mean_label is None:
        scored = examples.withColumn("prediction", F.lit(0.5))
    else:
        scored = _with_prediction(examples)
    predicted_share = clamp(F.col("prediction"), 0.0, 1.0)
    predictions = scored.select(
        *item_keys,
        "share",
        "held_out",
        predicted_share.alias("predicted_share"),
        (F.abs(predicted_share - F.col("share")) > max_gap).alias("contradicts"),
    )
    baseline = F.lit(mean_label).cast("double")
    return evaluate_rmse(
        predictions, "share", model=F.col("predicted_share"), mean_label=baseline
    )


def _with_prediction(examples: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="tokens",
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
        binary=True,
    )
    regression = LinearRegression(
        labelCol="share",
        regParam=_L2_PENALTY,
        tol=_TOLERANCE,
        maxIter=_MAX_ITERATIONS,
        solver="l-bfgs",
    )
    featurized = hashing_tf.transform(examples)
    model = regression.fit(featurized.where(~F.col("held_out")))
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        raise ArithmeticError(f"the fit did not settle within {_MAX_ITERATIONS} steps")
    return model.transform(featurized)
