"""Expressions for scores and points, which may be null, NaN or infinite."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Thresholds on shares allow this much slack, so floating-point noise never decides a comparison.
SLACK = 1e-9

_NOISE = 1e-6
_MAX_DOUBLE_DIGITS = 17


def is_finite(value: Column | str) -> Column:
    """True for an ordinary number; false for null, NaN and the infinities."""
    # Spark sorts NaN above infinity, so one comparison rules out both.
    return F.coalesce(F.abs(value) < math.inf, F.lit(False))


def finite_or_null(value: Column | str) -> Column:
    """The value if it is finite, else null."""
    return F.when(F.abs(value) < math.inf, _column(value))


def nan_to_null(value: Column | str) -> Column:
    """The value, with NaN as null."""
    return F.nanvl(value, F.lit(None))


def share_of(points: Column | str, maximum: Column | str) -> Column:
    """``points / maximum``; null unless both are finite and the maximum is positive."""
    return F.when(
        finite_or_null(maximum) > 0, finite_or_null(points) / _column(maximum)
    )


def clamp(value: Column, low: float, high: float) -> Column:
    """The value limited to a range. Null stays null."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def snap_to_zero(value: Column | str) -> Column:
    """Zero for a statistic that differs from zero only by floating-point noise."""
    return F.when(F.abs(value) <= _NOISE, 0.0).otherwise(_column(value))


def correlation(x: Column | str, y: Column | str, min_variance: float) -> Column:
    """Aggregate: Pearson's correlation, null when either side hardly varies."""
    var_x, var_y = F.var_pop(x), F.var_pop(y)
    varies = (var_x >= min_variance) & (var_y >= min_variance)
    return snap_to_zero(F.when(varies, F.covar_pop(x, y) / F.sqrt(var_x * var_y)))


def plain_decimal(value: Column | str) -> Column:
    """The shortest decimal text that reads back equal, such as ``35.0``; never an exponent.

    Null and NaN give null, and the infinities ``inf`` and ``-inf``.
    """
    number, size = _column(value), F.abs(value)
    sign = F.when(number < 0, "-").otherwise("")
    cast_is_plain = (size == 0) | ((size >= 1e-3) & (size < 1e7))
    return (
        F.when(cast_is_plain, number.cast("string"))
        .when(size < math.inf, F.concat(sign, _spelt_out(size)))
        .when(size == math.inf, F.concat(sign, F.lit("inf")))
    )


def _spelt_out(size: Column) -> Column:
    """Plain text for a positive number that a cast would print with an exponent."""
    by_precision = F.transform(
        F.sequence(F.lit(0), F.lit(_MAX_DOUBLE_DIGITS - 1)),
        lambda decimals: F.printf(F.format_string("%%.%de", decimals), size),
    )
    exact = F.filter(by_precision, lambda text: text.cast("double") == size)
    return F.get(F.transform(exact, _shift_point), 0)


def _shift_point(scientific: Column) -> Column:
    """Rewrite ``1.25e-05`` as ``0.0000125``."""
    digits = F.translate(F.substring_index(scientific, "e", 1), ".", "")
    exponent = F.substring_index(scientific, "e", -1).cast("int")
    padded = F.concat(F.repeat(F.lit("0"), -exponent), digits)
    whole = F.greatest(exponent, F.lit(0)) + 1
    padded = F.rpad(padded, F.greatest(F.length(padded), whole + 1), "0")
    return F.overlay(padded, F.lit("."), whole + 1, 0)


def _column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
