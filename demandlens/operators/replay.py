"""Forecasts as they would have been made in the past, from the lines that had arrived by then."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlens.functions.dates import period_start
from demandlens.functions.numeric import MONEY_SCALE, money_total
from demandlens.operators.forecast import additive_fit
from demandlens.sources.storage import cut_lineage

SEGMENT = ["segment_type", "segment"]


def first_known(order_date: str = "order_date", loaded_at: str = "loaded_at") -> Column:
    """The first month start at which a line counts: ordered before it and loaded before its second day (UTC).

    A line without a load time counts from the month after its order.
    """
    loaded = F.date_from_unix_date((F.floor(F.unix_seconds(F.col(loaded_at).cast("timestamp")) / 86400) - 1).cast("int"))
    return F.greatest(*(F.add_months(F.trunc(d, "month"), 1) for d in (F.col(order_date), loaded)))


def revenue_by_arrival(lines: DataFrame, dimensions: Sequence[str] = ("category", "region")) -> DataFrame:
    """Revenue of all lines and of each member by order month ``ds`` and the month start it became ``known``.

    A few hundred rows per segment however many lines there are. The overall series has a null segment.
    """
    entries = [F.struct(F.lit("overall").alias("segment_type"), F.lit(None).cast("string").alias("segment"))]
    entries += [F.struct(F.lit(d).alias("segment_type"), F.col(d).alias("segment")) for d in dimensions]
    stacked = lines.select(period_start("order_date", "month").alias("ds"), first_known().alias("known"), "sales", F.inline(F.array(*entries)))
    stacked = stacked.where((F.col("segment_type") == "overall") | F.col("segment").isNotNull())
    return stacked.groupBy(*SEGMENT, "ds", "known").agg(F.coalesce(money_total("sales"), F.lit(0.0)).alias("u"))


def replay_forecasts(lines: DataFrame, steps: int = 3, least_months: int = 24) -> DataFrame:
    """``segment_type, segment, origin, step, ds, yhat, last_year, y`` for every past month start and the months from it on.

    The additive model is fitted to what was known at each ``origin`` with at
    least ``least_months`` months. ``last_year`` is the revenue known then of the
    month a year before ``ds``; ``y`` is the final one. Months after the latest
    order are left out. What arrives after an origin never changes its ``yhat``
    or ``last_year``.

    Each line is summed once, by order month and first month known; what was
    known at an origin is then a sum of such sums.
    """
    arrivals = cut_lineage(revenue_by_arrival(lines))
    latest = arrivals.agg(F.max("ds")).first()[0]
    if latest is None:
        latest = "1970-01-01"
    latest = F.lit(latest).cast("date")
    origins = F.explode(F.sequence(F.col("known"), latest, F.expr("INTERVAL 1 MONTH")))
    known = arrivals.where(F.col("known") <= latest).select(*SEGMENT, "ds", origins.alias("origin"), "u")
    known = cut_lineage(known.groupBy(*SEGMENT, "origin", "ds").agg((F.sum("u") / MONEY_SCALE).alias("y")))

    enough = known.groupBy(*SEGMENT, "origin").count().where(F.col("count") >= least_months)
    ahead = enough.select(*SEGMENT, "origin", F.explode(F.transform(F.sequence(F.lit(0), F.lit(steps - 1)), lambda k: F.add_months("origin", k))).alias("ds"))

    def same(left: DataFrame, right: DataFrame) -> Column:  # the overall series has a null segment
        return (left["segment_type"] == right["segment_type"]) & left["segment"].eqNullSafe(right["segment"]) & (left["origin"] == right["origin"])

    series = known.join(enough, same(known, enough), "left_semi").unionByName(ahead.select(*SEGMENT, "origin", "ds", F.lit(None).cast("double").alias("y")))
    fitted = additive_fit(series, [*SEGMENT, "origin"], horizon=0, holdout=steps, min_rows=least_months + steps)
    fitted = fitted.where((F.col("part") == "holdout") & (F.col("ds") <= latest))
    step = F.months_between("ds", "origin").cast("int") + 1

    key = F.struct(*SEGMENT)  # a struct with a null field still equals its like
    a_year_on = known.select(key.alias("k"), "origin", F.add_months("ds", 12).alias("ds"), F.col("y").alias("last_year"))
    final = arrivals.groupBy(*SEGMENT, "ds").agg((F.sum("u") / MONEY_SCALE).alias("y")).select(key.alias("k"), "ds", "y")
    out = fitted.select(key.alias("k"), *SEGMENT, "origin", step.alias("step"), "ds", "yhat")
    out = out.join(a_year_on, ["k", "origin", "ds"], "left").join(final, ["k", "ds"], "left")
    return out.select(*SEGMENT, "origin", "step", "ds", "yhat", "last_year", "y")


def replay_accuracy(replayed: DataFrame) -> DataFrame:
    """Mean absolute error of the forecasts and of last year's revenue, per segment and step."""
    return replayed.groupBy(*SEGMENT, "step").agg(
        F.count("y").alias("months"),
        F.avg(F.abs(F.col("y") - F.col("yhat"))).alias("mae_forecast"),
        F.avg(F.abs(F.col("y") - F.col("last_year"))).alias("mae_last_year"),
    )
