"""Keyed time-series preparation with window functions.

A series frame has ``keys..., ds, y``. Every operator takes ``keys`` and works
on all series at once with ``Window.partitionBy(*keys).orderBy('ds')``; with
``keys=[]`` it is the single-series case. Frames count rows, not calendar
time: periods without sales are absent and are skipped, not filled.

These windows run after aggregation, so a partition holds one series of at
most a few hundred periods however many order lines produced it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys).orderBy("ds")


def whole(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys)


def difference(s: DataFrame, keys: Sequence[str] = (), lag: int = 1) -> DataFrame:
    """``diff = y - y`` of ``lag`` rows before; each series loses its first ``lag`` rows."""
    w = ordered(keys)
    prev = F.lag("y", lag).over(w)
    pos = F.row_number().over(w)
    return (
        s.select(*keys, "ds", (F.col("y") - prev).alias("diff"), pos.alias("__pos"))
        .where(F.col("__pos") > lag)
        .drop("__pos")
    )


def lag_features(s: DataFrame, keys: Sequence[str] = (), lags: int = 3) -> DataFrame:
    """Supervised table: ``lag1..lagN``, their mean ``roll3``, month and quarter.

    The mean covers the previous rows only, never the row itself. Each series
    keeps rows from its ``lags + 1``-th on.
    """
    w = ordered(keys)
    lag_cols = [F.lag("y", i).over(w).alias(f"lag{i}") for i in range(1, lags + 1)]
    pos = F.row_number().over(w).alias("__pos")
    base = s.select(*keys, "ds", "y", *lag_cols, pos)
    mean = sum((F.col(f"lag{i}") for i in range(lags, 0, -1)), F.lit(0.0)) / F.lit(float(lags))
    return base.where(F.col("__pos") > lags).select(
        *keys,
        "ds",
        "y",
        *[f"lag{i}" for i in range(1, lags + 1)],
        mean.alias(f"roll{lags}"),
        F.month("ds").alias("month"),
        F.quarter("ds").alias("quarter"),
    )


def rolling_stats(s: DataFrame, keys: Sequence[str] = (), window: int = 8) -> DataFrame:
    """Trailing mean and sample deviation over the row and up to ``window - 1`` before it."""
    w = ordered(keys).rowsBetween(-(window - 1), 0)
    return s.select(*keys, "ds", "y", F.avg("y").over(w).alias("roll_mean"), F.stddev_samp("y").over(w).alias("roll_std"))


def sequences(s: DataFrame, keys: Sequence[str] = (), window: int = 6) -> DataFrame:
    """Training samples: ``x`` the previous ``window`` values oldest first, ``target`` the row's own y."""
    w = ordered(keys)
    x = F.array(*[F.lag("y", i).over(w) for i in range(window, 0, -1)])
    pos = F.row_number().over(w)
    return (
        s.select(*keys, "ds", x.alias("x"), F.col("y").alias("target"), pos.alias("__pos"))
        .where(F.col("__pos") > window)
        .drop("__pos")
    )


def holdout_split(s: DataFrame, keys: Sequence[str] = (), n: int = 3) -> DataFrame:
    """Marks the last ``n`` rows of each series ``test`` and the rest ``train``."""
    back = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("ds").desc()))
    return s.select(*keys, "ds", "y", F.when(back <= n, "test").otherwise("train").alias("part"))


def edge_periods(s: DataFrame, keys: Sequence[str] = (), n: int = 5) -> DataFrame:
    """First and last ``n`` rows of each series, tagged ``edge``; a row in both appears twice."""
    fwd = F.row_number().over(ordered(keys))
    back = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("ds").desc()))
    tagged = s.select(*keys, "ds", "y", fwd.alias("__f"), back.alias("__b"))
    tags = F.array(
        F.when(F.col("__f") <= n, F.lit("first")),
        F.when(F.col("__b") <= n, F.lit("last")),
    )
    return (
        tagged.select(*keys, "ds", "y", F.explode(tags).alias("edge"))
        .where(F.col("edge").isNotNull())
    )


def future_periods(s: DataFrame, keys: Sequence[str] = (), horizon: int = 3, months: bool = True) -> DataFrame:
    """Observed dates of each series plus the next ``horizon`` month starts after its last one.

    One pass: each series' last row also emits the future months.
    """
    with_last = s.select(*keys, "ds", F.max("ds").over(whole(keys)).alias("__last"))
    observed = F.struct(F.col("ds").alias("ds"), F.lit(False).alias("is_future"))
    ahead = [F.struct(F.add_months("ds", h).alias("ds"), F.lit(True).alias("is_future")) for h in range(1, horizon + 1)]
    rows = F.when(F.col("ds") == F.col("__last"), F.array(observed, *ahead)).otherwise(F.array(observed))
    return with_last.select(*keys, F.inline(rows))


def minmax_scale(s: DataFrame, keys: Sequence[str] = (), column: str = "y") -> DataFrame:
    """Adds ``{column}_scaled`` in [0, 1] by the series' min and max (a constant series maps to 0)."""
    w = whole(keys)
    lo, hi = F.min(column).over(w), F.max(column).over(w)
    scaled = F.coalesce(F.try_divide(F.col(column) - lo, hi - lo), F.lit(0.0))
    return s.withColumn(f"{column}_scaled", F.when(F.col(column).isNotNull(), scaled))


def minmax_inverse(scaled: Column, lo: Column, hi: Column) -> Column:
    """Inverse of :func:`minmax_scale`: ``lo + scaled * (hi - lo)``."""
    return lo + scaled * (hi - lo)


def decompose(s: DataFrame, keys: Sequence[str] = (), period: int = 12) -> DataFrame:
    """Classical additive decomposition into ``trend``, ``seasonal`` and ``resid``.

    The trend is the centred 2x``period`` moving average over rows: the mean of
    the averages over rows ``t-6..t+5`` and ``t-5..t+6`` (for period 12), null
    for the first and last half-period rows. The seasonal part is the mean of
    ``y - trend`` per row position modulo ``period``, shifted to sum to zero.
    A series needs two full periods; shorter ones give a single ``short`` row.
    Series with missing months are still decomposed by row but marked ``gapped``.
    """
    half = period // 2
    w = ordered(keys)
    n = F.count(F.lit(1)).over(whole(keys))
    pos = F.row_number().over(w) - 1
    a = F.avg("y").over(w.rowsBetween(-half, half - 1))
    b = F.avg("y").over(w.rowsBetween(-(half - 1), half))
    base = s.select(*keys, "ds", "y", pos.alias("__pos"), n.alias("__n"))
    with_trend = base.withColumn(
        "trend",
        F.when((F.col("__pos") >= half) & (F.col("__pos") < F.col("__n") - half), (a + b) / F.lit(2.0)),
    )
    phase = F.col("__pos") % period
    by_phase = Window.partitionBy(*keys, phase)
    phase_mean = F.avg(F.col("y") - F.col("trend")).over(by_phase)
    with_phase = with_trend.withColumn("__pm", phase_mean)
    # the mean over the 12 phase values: each phase weighted once, not by its row count
    first_of_phase = F.row_number().over(Window.partitionBy(*keys, phase).orderBy("ds")) == 1
    centre = F.sum(F.when(F.col("__first"), F.col("__pm"))).over(whole(keys)) / F.lit(float(period))
    seasonal = with_phase.withColumn("__first", first_of_phase).withColumn("seasonal", F.col("__pm") - centre)
    span = F.months_between(F.max("ds").over(whole(keys)), F.min("ds").over(whole(keys))) + F.lit(1)
    status = F.when(span.cast("int") == F.col("__n"), "ok").otherwise("gapped")
    # one pass: a series long enough keeps every row; a short one keeps its
    # first row only, emptied and marked short
    long_enough = F.col("__n") >= 2 * period

    def kept(c: Column) -> Column:
        return F.when(long_enough, c)

    return seasonal.where(long_enough | (F.col("__pos") == 0)).select(
        *keys,
        kept(F.col("ds")).alias("ds"),
        kept(F.col("y")).alias("y"),
        kept(F.col("trend")).alias("trend"),
        kept(F.col("seasonal")).alias("seasonal"),
        kept(F.col("y") - F.col("trend") - F.col("seasonal")).alias("resid"),
        F.when(long_enough, status).otherwise(F.lit("short")).alias("status"),
    )
