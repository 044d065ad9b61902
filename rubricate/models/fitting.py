"""Fits one model per course or assignment, for groups ranging from a few people to a million.

Iterating over DataFrames costs several shuffles per iteration. Nearly all groups are small enough
to be shuffled once and fitted in memory within a task, many groups at a time. Only groups larger
than ``spark.rubricate.maxModelRows`` are fitted as distributed DataFrames. Each model therefore
implements its update twice, in NumPy and in Spark, and the tests check that the two agree.
Step sizes and convergence are tracked per group, so a group's result depends neither on the other
groups in its batch nor on which implementation fits it.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rubricate.execution import ship_by_value
from rubricate.functions.numbers import clamp, is_finite
from rubricate.operators.skew import prepare_join_keys, lookup, split_by_group_size
from rubricate.session import max_model_rows, shuffle_partitions
from rubricate.storage.scratch import IterationCheckpoint, materialize

# Extreme scores produce huge estimates, which can only converge to this relative precision.
_RESOLUTION = 1e-11


def fit_by_group(
    df: DataFrame,
    group_keys: Sequence[str],
    fit_local: Callable[[pd.DataFrame], pd.DataFrame],
    fit_distributed: Callable[[DataFrame], DataFrame],
    schema: str,
) -> DataFrame:
    """Fit batches of whole small groups with ``fit_local``, large groups with ``fit_distributed``."""
    spark = df.sparkSession
    ship_by_value()
    df = materialize(df)
    output_columns = StructType.fromDDL(schema).names

    def fit_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        results = map(fit_local, _rebatch_by_group(batches, list(group_keys)))
        return (result[output_columns] for result in results if len(result))

    small_groups, large_groups = split_by_group_size(
        df, group_keys, max_model_rows(spark)
    )
    fitted = (
        small_groups.repartition(shuffle_partitions(spark), *group_keys)
        .sortWithinPartitions(*group_keys, *df.columns)
        .mapInPandas(fit_batches, schema)
    )
    return (
        fitted
        if large_groups is None
        else fitted.unionByName(fit_distributed(materialize(large_groups)))
    )


def _rebatch_by_group(
    batches: Iterator[pd.DataFrame], group_keys: list[str]
) -> Iterator[pd.DataFrame]:
    """Re-split sorted batches at group boundaries. Each batch grows by at most one group."""
    pending = []
    for batch in batches:
        last_key = batch[group_keys].iloc[-1]
        last_group_start = int(
            (batch[group_keys] != last_key).any(axis="columns").sum()
        )
        if last_group_start or (
            pending and not pending[-1][group_keys].iloc[-1].equals(last_key)
        ):
            yield pd.concat([*pending, batch[:last_group_start]], ignore_index=True)
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pd.concat(pending, ignore_index=True)


def factorize_keys(
    pdf: pd.DataFrame, keys: Sequence[str]
) -> tuple[np.ndarray, pd.DataFrame]:
    """Return each row's integer key code and the sorted distinct ``keys``, indexed by code."""
    codes = pdf.groupby(list(keys)).ngroup().to_numpy()
    _, first_row_idx = np.unique(codes, return_index=True)
    return codes, pdf.iloc[first_row_idx][list(keys)].reset_index(drop=True)


@dataclass(frozen=True)
class GradientAscent:
    """Maximizes a concave function by curvature-preconditioned gradient ascent, starting at zero.

    The step size follows Barzilai and Borwein (1988), which needs only two sums per iteration and
    converges about as fast as conjugate gradient. The fit has converged when no gradient exceeds
    ``tolerance + relative_tolerance * curvature``; it raises rather than return unconverged results.
    A group with non-finite gradients has no optimum and stops immediately.
    """

    tolerance: float
    relative_tolerance: float = 0.0
    max_step: float = math.inf
    first_rate: float = 1.0
    max_passes: int = 5_000

    def in_task(
        self,
        group_idx: np.ndarray,
        derivatives_fn: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    ) -> np.ndarray:
        """Fit one estimate per entry of ``group_idx`` in memory.

        ``derivatives_fn`` returns the gradient and curvature at the given estimates.
        """
        estimate = np.zeros(len(group_idx))
        rate = np.full(group_idx.max() + 1, self.first_rate)
        gradient, curvature = derivatives_fn(estimate)
        for _ in range(self.max_passes):
            unconverged = np.abs(gradient) > self._allowance(
                np.abs(estimate), curvature
            )
            is_active = np.bincount(group_idx, unconverged & np.isfinite(gradient)) > 0
            if not is_active.any():
                return estimate
            step = np.clip(
                rate[group_idx] * gradient / curvature, -self.max_step, self.max_step
            )
            step = np.where(is_active[group_idx], step, 0.0)
            estimate = estimate + step
            prev_gradient = gradient
            gradient, curvature = derivatives_fn(estimate)
            gradient_diff = prev_gradient - gradient
            numerator = np.bincount(group_idx, step * gradient_diff)
            denominator = np.bincount(group_idx, gradient_diff**2 / curvature)
            rate.fill(self.first_rate)
            np.divide(
                numerator,
                denominator,
                out=rate,
                where=(numerator > 0) & (denominator > 0),
            )
        raise ArithmeticError(f"the fit did not converge in {self.max_passes} passes")

    def on_cluster(
        self,
        subjects: DataFrame,
        group_keys: Sequence[str],
        derivatives_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Fit an ``estimate`` for each row of ``subjects``, which must contain only key columns.

        ``derivatives_fn`` adds ``gradient`` and ``curvature`` columns to a DataFrame of estimates.
        Each iteration writes one checkpoint; its step is applied when the next iteration reads it.
        """
        keys = subjects.columns
        gradient = F.col("gradient")
        curvature = F.col("curvature")
        gradient_diff = F.col("previous") - gradient
        numerator = F.sum(F.col("step") * gradient_diff)
        denominator = F.sum(gradient_diff * gradient_diff / curvature)
        unconverged = F.abs(gradient) > self._allowance(F.abs("estimate"), curvature)
        rate = F.when(
            (numerator > 0) & (denominator > 0), numerator / denominator
        ).otherwise(self.first_rate)
        rate = F.when(F.bool_or(unconverged & is_finite(gradient)), rate).alias("rate")
        step = clamp(
            F.col("rate") * gradient / curvature, -self.max_step, self.max_step
        )
        step = F.coalesce(step, F.lit(0.0))
        updates = {
            "estimate": F.col("estimate") + step,
            "step": step,
            "previous": gradient,
        }
        checkpoint = IterationCheckpoint(subjects)
        checkpoint.advance(subjects.withColumns(dict.fromkeys(updates, F.lit(0.0))))
        estimates = checkpoint.rows
        for _ in range(self.max_passes):
            checkpoint.advance(
                derivatives_fn(estimates).select(*keys, *updates, gradient, curvature)
            )
            rates = prepare_join_keys(
                checkpoint.rows.groupBy(*group_keys)
                .agg(rate)
                .where(F.isnotnull("rate"))
            )
            if rates is None:
                return checkpoint.rows.select(*keys, "estimate")
            estimates = (
                lookup(checkpoint.rows, rates, group_keys)
                .withColumns(updates)
                .select(*keys, *updates)
            )
        raise ArithmeticError(f"the fit did not converge in {self.max_passes} passes")

    def _allowance(self, magnitude, curvature):
        """Return the gradient convergence threshold. Accepts NumPy arrays or Spark columns."""
        return (
            self.tolerance
            + (self.relative_tolerance + _RESOLUTION * magnitude) * curvature
        )
