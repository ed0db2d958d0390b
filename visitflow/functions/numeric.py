"""Numeric helpers: NaN handling, NumPy-style rounding, guarded ratios and a
null-safe Pearson coefficient."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN and null are the same missing value in the source data."""
    col = _c(c)
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def finite(c: Column | str) -> Column:
    """The value, or null where it is NaN or infinite."""
    col = _c(c)
    return F.when(F.abs(col) < float("inf"), col)


DECIMAL_TEXT = r"^\s*[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"


def decimal_text(c: Column | str) -> Column:
    """The text where it is a decimal number, else null. A cast alone would also
    read ``12d``, ``0x1p3``, ``NaN`` and ``Infinity``."""
    col = _c(c)
    return F.when(col.rlike(DECIMAL_TEXT), col)


def round_half_even(c: Column | str, digits: int = 2) -> Column:
    """Round like numpy.round: scale, round half to even with rint, unscale."""
    scale = float(10 ** digits)
    return F.rint(_c(c) * F.lit(scale)) / F.lit(scale)


def guarded_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as double, 0.0 when either side is 0 or null."""
    num, den = _c(numerator), _c(denominator)
    return F.coalesce(
        F.when((num != 0) & (den != 0), F.try_divide(num.cast("double"), den.cast("double"))),
        F.lit(0.0),
    )


def pearson(y: Column | str, x: Column | str) -> Column:
    """Pearson correlation over rows where both values are non-null.

    Null when fewer than two such rows exist or either variable is constant on
    them; clamped to [-1, 1] against rounding. Built from the regr_*
    aggregates, which skip incomplete pairs. Merging partial results leaves a
    tiny variance in a constant, so its extremes tell whether it varies.
    """
    yc, xc = _c(y), _c(x)
    varies = lambda c: F.min(F.when(yc.isNotNull() & xc.isNotNull(), c)) < F.max(F.when(yc.isNotNull() & xc.isNotNull(), c))
    sxy = F.regr_sxy(yc, xc)
    sxx = F.regr_sxx(yc, xc)
    syy = F.regr_syy(yc, xc)
    within = F.least(F.greatest(sxy / F.sqrt(sxx * syy), F.lit(-1.0)), F.lit(1.0))
    return F.when(varies(xc) & varies(yc) & (sxx > 0) & (syy > 0), within)
