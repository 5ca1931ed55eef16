"""Rounding helpers that reproduce the pipeline's numeric conventions.

* Whole numbers and ratios round half to even (`rint` / `bround`).
* Fantasy points round to a tenth of the exact binary value, exact ties to
  even, like Python's `round(x, 1)`. Java's `DecimalFormat` (behind
  `format_number` with a pattern) rounds the exact binary value half-even, so
  the result matches Python where `round`/`bround` (decimal-text based) do not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column, scale: int = 0) -> Column:
    """Half-to-even rounding of a double to `scale` decimals."""
    if scale == 0:
        return F.rint(col)
    return F.bround(col, scale)


def round_tenth_binary(col: Column) -> Column:
    """Round a double to one decimal on its exact binary value (ties to even)."""
    return F.call_function("format_number", col, F.lit("0.0")).try_cast("double")


def safe_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """numerator / denominator rounded half-even; null when the denominator is 0 or null."""
    return F.bround(F.try_divide(numerator.cast("double"), denominator.cast("double")), scale)
