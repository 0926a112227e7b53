"""Dashboard text for figures: dollars, grouped counts, percents, month labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandlens.functions.numeric import round_even


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dollars_text(c: str | Column) -> Column:
    """Whole dollars, half to even, with ``$`` and comma thousands: ``$1,234,567``."""
    x = round_even(_col(c), 0)
    return F.when(x < 0, F.concat(F.lit("-$"), F.format_number(-x, 0))).otherwise(F.concat(F.lit("$"), F.format_number(x, 0)))


def grouped_count_text(c: str | Column) -> Column:
    """A count with comma thousands: ``14,743``."""
    return F.format_number(_col(c).cast("double"), 0)


def percent_text(c: str | Column, digits: int = 1) -> Column:
    """A percent, half to even at ``digits`` decimals, with ``%``: ``12.3%``."""
    return F.concat(F.format_number(round_even(_col(c), digits), digits), F.lit("%"))


def millions_text(c: str | Column, digits: int = 2) -> Column:
    """Dollars in millions: ``$3.02M``."""
    return F.concat(F.lit("$"), F.format_number(round_even(_col(c) / F.lit(1e6), digits), digits), F.lit("M"))


def month_label(d: str | Column) -> Column:
    """Month label such as ``Jan 2019``."""
    return F.date_format(_col(d), "MMM yyyy")


def format_metric(c: str | Column, style: str) -> Column:
    """Formats a figure for a dashboard card: ``dollars``, ``millions``, ``count``, ``percent`` or ``month``."""
    styles = {
        "dollars": dollars_text,
        "millions": millions_text,
        "count": grouped_count_text,
        "percent": percent_text,
        "month": month_label,
    }
    if style not in styles:
        raise ValueError(f"unknown style {style!r}")
    return styles[style](c)
