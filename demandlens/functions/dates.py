"""Date parsing and calendar fields as JVM-side column expressions.

Everything here returns a ``Column`` so that it stays inside whole-stage code
generation; nothing runs in Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first dates as the order extract writes them: one or two digits for day
# and month, four for the year.
DAY_FIRST_FORMAT = "d/M/yyyy"
DAY_FIRST_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"

# Meteorological seasons by month of year.
SEASONS = {
    "Winter": (12, 1, 2),
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Autumn": (9, 10, 11),
}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_first(c: str | Column, fmt: str = DAY_FIRST_FORMAT, shape: str = DAY_FIRST_SHAPE) -> Column:
    """Text such as ``8/1/2017`` or `` 08/01/2017`` to a DATE; anything else to null.

    Surrounding spaces are removed first. The shape test rejects two-digit years
    and ISO text before the lenient ``try_to_date`` sees them, and ``try_to_date``
    rejects impossible days such as 31/02.
    """
    text = F.trim(_col(c))
    return F.when(text.rlike(shape), F.try_to_date(text, fmt))


def season(month: str | Column) -> Column:
    """Season name of a month number (Dec-Feb Winter ... Sep-Nov Autumn)."""
    m = _col(month)
    expr = None
    for name, months in SEASONS.items():
        expr = F.when(m.isin(*months), F.lit(name)) if expr is None else expr.when(m.isin(*months), F.lit(name))
    return expr


def period_start(d: str | Column, grain: str) -> Column:
    """First day of the month (``grain='month'``) or Monday of the Monday-Sunday week (``'week'``)."""
    if grain not in ("month", "week", "year", "quarter"):
        raise ValueError(f"unknown grain {grain!r}")
    return F.trunc(_col(d), grain)


def ship_lag(order_date: str | Column, ship_date: str | Column) -> Column:
    """Signed whole days from order to shipment; negative lags are kept."""
    return F.datediff(_col(ship_date), _col(order_date))


def calendar_columns(order_date: str | Column = "order_date", ship_date: str | Column = "ship_date") -> dict[str, Column]:
    """Year, month, quarter, ISO week, weekday (Monday 0), season and ship lag.

    ``week`` is the ISO week while ``year`` is the calendar year, so late
    December can be week 1; group by :func:`period_start` instead of the pair.
    """
    d = _col(order_date)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "quarter": F.quarter(d),
        "week": F.weekofyear(d),
        "day_of_week": F.weekday(d),
        "season": season(F.month(d)),
        "ship_lag": ship_lag(d, ship_date),
    }
