"""Numeric helpers that keep the arithmetic JVM-side and null-safe under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rnd(col: Column | str, digits: int) -> Column:
    """Round half-to-even to ``digits`` decimals.

    The value is first fixed to 9 decimals, which removes the binary noise that summation
    order leaves on a mean (so 113.515 computed as 113.51499999999999 still counts as a
    tie), then rounded half-to-even on the exact decimal.  The result therefore does not
    depend on how a sum was split across partitions.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.bround(c.cast("decimal(38,9)"), digits).cast("double")


def denoise(col: Column | str) -> Column:
    """Snap a double to 9 decimals: ``rint(x * 1e9) / 1e9``.

    Means and differences of 2-dp prices carry binary noise that depends on summation
    order (30.000000000000004 instead of 30).  Snapping them before thresholds such as
    ``spread < -30`` makes the comparison, and so the result, independent of partitioning.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.rint(c * F.lit(1e9)) / F.lit(1e9)


def pct(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` with null instead of a division error for a zero whole."""
    return F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0)


def safe_corr(a: Column | str, b: Column | str) -> Column:
    """Pearson correlation over rows where both sides are non-null.

    Null when fewer than two such rows exist or either side is constant (ANSI ``corr``
    would raise on the zero deviation).
    """
    ca = F.col(a) if isinstance(a, str) else a
    cb = F.col(b) if isinstance(b, str) else b
    both = ca.isNotNull() & cb.isNotNull()
    xa = F.when(both, ca.cast("double"))
    xb = F.when(both, cb.cast("double"))
    denom = F.stddev_samp(xa) * F.stddev_samp(xb)
    return F.when(denom > 0, F.try_divide(F.covar_samp(xa, xb), denom))
