"""Null-aware comparisons and ratios used by the per-user aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ratios add this to the denominator, so a zero denominator gives a large but
# finite value instead of an error.
RATIO_EPSILON = 1e-6


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def equals(c: Column | str, value: str) -> Column:
    """Exact text equality that is false, never null, for a null value."""
    return _col(c).eqNullSafe(F.lit(value))


def differs(a: Column | str, b: Column | str) -> Column:
    """True when two values differ or either side (or both) is null."""
    return F.coalesce(_col(a) != _col(b), F.lit(True))


def rate(predicate: Column) -> Column:
    """Share of rows in the group for which a non-null predicate holds."""
    return F.avg(predicate.cast("int"))


def smoothed_ratio(num: Column | str, den: Column | str) -> Column:
    return _col(num) / (_col(den) + F.lit(RATIO_EPSILON))


def nan_to_null(c: Column | str) -> Column:
    """Treat NaN as missing so it neither counts nor poisons aggregates."""
    x = _col(c)
    return F.when(~F.isnan(x), x)
