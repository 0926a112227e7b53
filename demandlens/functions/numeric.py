"""Numeric helpers: exact revenue sums, half-to-even rounding, percent change."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Nearly all amounts have at most four decimals. Summed as whole ten-thousandths
# in a 64-bit integer they are exact, so a total does not depend on how rows were
# split over partitions. What an amount has beyond that is summed beside it.
MONEY_SCALE = 10_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_units(c: str | Column = "sales") -> Column:
    """Amount as a whole number of ten-thousandths of a dollar (null stays null)."""
    return F.rint(_col(c) * MONEY_SCALE).cast("long")


def money_total(c: str | Column = "sales") -> Column:
    """Sum of money in ten-thousandths, with the digits beyond them; null when there is nothing to add."""
    beyond = _col(c) * MONEY_SCALE - money_units(c)
    return F.sum(money_units(c)).cast("double") + F.sum(F.when(F.abs(beyond) > 1e-5, beyond).otherwise(F.lit(0.0)))


def exact_sum(c: str | Column = "sales") -> Column:
    """Sum of money, nulls skipped, null when there is nothing to add."""
    return money_total(c) / F.lit(float(MONEY_SCALE))


def revenue(c: str | Column = "sales") -> Column:
    """Sum of money, nulls skipped; 0 when every value is null or there are no rows."""
    return F.coalesce(exact_sum(c), F.lit(0.0))


def exact_mean(c: str | Column = "sales") -> Column:
    """Mean of the non-null amounts from the exact sum; null when there are none."""
    return F.try_divide(exact_sum(c), F.count(_col(c)).cast("double"))


def round_even(c: str | Column, digits: int = 2) -> Column:
    """Round half to even at ``digits`` decimals, the way NumPy and pandas round doubles."""
    scale = float(10**digits)
    return F.rint(_col(c) * scale) / F.lit(scale)


def pct_change(new: str | Column, old: str | Column) -> Column:
    """``(new - old) / old * 100``; null when ``old`` is 0 or null."""
    n, o = _col(new), _col(old)
    return F.try_divide(n - o, o) * F.lit(100.0)


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null so that every aggregate treats it as missing."""
    x = _col(c)
    return F.when(~F.isnan(x), x)
