"""Holdout evaluation shared by the predictive models."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rubricate.storage.scratch import materialize

_NUM_FOLDS = 5


def is_held_out(id_column: str) -> Column:
    """Flag the one in five IDs excluded from training. Held-out rows still get predictions."""
    return F.col(id_column) % _NUM_FOLDS == 0


@dataclass(frozen=True)
class EvaluationResult:
    """A model's predictions for all rows, plus one row of ``metrics`` on the held-out rows."""

    predictions: DataFrame
    metrics: DataFrame

    def record(self, path: str) -> DataFrame:
        """Write the metrics to ``path`` as JSON and return the predictions."""
        self.metrics.write.json(path, ignoreNullFields=False)
        return self.predictions


def evaluate_rmse(
    predictions: DataFrame, label_column: str, **candidates: Column
) -> EvaluationResult:
    """Compute each candidate's root mean squared error on the labeled held-out rows."""
    predictions = materialize(predictions)
    rmse_columns = [
        F.sqrt(F.avg((candidate - F.col(label_column)) ** 2)).alias(f"{name}_rmse")
        for name, candidate in candidates.items()
    ]
    held_out = predictions.where(F.col("held_out") & F.isnotnull(label_column))
    return EvaluationResult(
        predictions, held_out.agg(F.count("*").alias("held_out_rows"), *rmse_columns)
    )
