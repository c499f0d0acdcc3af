"""Null handling, ratios and the four rounding modes used for published metrics."""

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Floating-point summation can leave a mean such as 25.025 slightly above or below the rounding tie.
_TIE_TOLERANCE = 1e-9


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinities, and null for null. Spark sorts NaN above infinity."""
    return F.abs(value) < math.inf


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null so that it does not propagate through aggregations."""
    return F.nanvl(value, F.lit(None).cast("double"))


def round_scaled(value: Column, digits: int) -> Column:
    """Scale, round half to even and unscale, matching NumPy. Used for stored indicators."""
    scale = 10.0**digits
    # Adding zero turns -0.0 into 0.0.
    return F.rint(value * scale) / scale + 0.0


def round_exact(value: Column, digits: int) -> Column:
    """Round the exact binary value half to even, matching Python: 0.15 rounds to 0.1.

    ``bround`` uses the shortest decimal representation instead and would return 0.2.
    """
    return (
        F.replace(F.format_number(value, digits), F.lit(",")).try_cast("double") + 0.0
    )


def round_half_up(value: Column, digits: int) -> Column:
    """Round ties toward positive infinity. Used for chart series."""
    scale = 10.0**digits
    shifted = value * scale + (0.5 + _TIE_TOLERANCE * scale)
    # floor() returns a long; beyond 2**53 a double has no fractional part to round.
    return F.when(F.abs(shifted) < 2.0**53, F.floor(shifted) / scale).otherwise(value)


def round_half_away(value: Column, digits: int) -> Column:
    """Round ties away from zero, matching SQL decimals. Used for serving-layer statistics."""
    return F.signum(value) * round_half_up(F.abs(value), digits) + 0.0


def percent_change(base: Column, target: Column) -> Column:
    """Compute the percent change from ``base`` to ``target``, rounded to one decimal.

    Returns null if ``base`` is null or zero.
    """
    return round_scaled(F.try_divide(target - base, base) * 100, 1)


def row_mean(values: Sequence[Column]) -> Column:
    """Average across columns, summing left to right and skipping nulls; null if all are null."""
    total = reduce(
        operator.add, (F.coalesce(v, F.lit(0.0)) for v in values), F.lit(0.0)
    )
    non_null_count = reduce(
        operator.add, (v.isNotNull().cast("int") for v in values), F.lit(0)
    )
    return F.try_divide(total, non_null_count)


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def widen_integer(value: Column | str) -> Column:
    """Cast an integer to ``decimal(38, 0)`` so that sums of 64-bit values do not overflow."""
    return (F.col(value) if isinstance(value, str) else value).cast("decimal(38, 0)")


def weighted_mean(value: str, weight: str) -> Column:
    """Compute the mean of ``value`` weighted by ``weight``, ignoring null values."""
    effective_weight = F.when(F.col(value).isNotNull(), F.col(weight))
    return F.try_divide(F.sum(F.col(value) * F.col(weight)), F.sum(effective_weight))
