"""What made a week unusual: each member's revenue in that week against the weeks it is compared with."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandlens.functions.dates import period_start
from demandlens.functions.numeric import MONEY_SCALE, money_total
from demandlens.operators.joins import bounded_broadcast

DIMENSIONS = ("category", "sub_category", "region", "state", "segment", "customer_id")


def compared_weeks(flags: DataFrame, window: int = 8) -> DataFrame:
    """For each unusual week ``ds`` the weeks ``wk`` of its window, their number and how far ``ds`` lies ``above`` their mean.

    ``flags`` has one row per week with lines, so a window skips weeks without any.
    """
    trailing = Window.orderBy("ds").rowsBetween(-(window - 1), 0)  # a row per week: a few hundred
    held = flags.withColumn("weeks", F.collect_list("ds").over(trailing)).where("anomaly_z")
    return held.select("ds", (F.col("y") - F.col("roll_mean")).alias("above"), F.size("weeks").alias("weeks"), F.explode("weeks").alias("wk"))


def week_drivers(lines: DataFrame, flags: DataFrame, window: int = 8, dimensions: Sequence[str] = DIMENSIONS) -> DataFrame:
    """``ds, dimension, member, sales, usual, excess, share`` for every member with lines in the window of an unusual week.

    ``usual`` is a member's mean revenue per week of the window and ``share`` its
    excess in percent of the whole week's. Null is a member of its own. For each
    week and dimension, ``excess`` adds up to the week's distance from its mean.

    Lines outside all windows are left out first. The others are summed per week
    and member of all dimensions in one pass, and only these sums are copied to
    the windows that share a week, so a customer with a large part of all lines
    is one row per week.
    """
    weeks = bounded_broadcast(compared_weeks(flags, window))
    members = F.inline(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("member")) for d in dimensions]))
    within = lines.withColumn("wk", period_start("order_date", "week")).join(weeks.select("wk").distinct(), "wk", "left_semi")
    sums = within.select("wk", "sales", members).groupBy("dimension", "member", "wk").agg(F.coalesce(money_total("sales"), F.lit(0.0)).alias("u"))
    per_window = sums.join(weeks, "wk").groupBy("ds", "dimension", "member").agg(
        (F.coalesce(F.sum(F.when(F.col("wk") == F.col("ds"), F.col("u"))), F.lit(0.0)) / MONEY_SCALE).alias("sales"),
        (F.sum("u") / MONEY_SCALE / F.first("weeks")).alias("usual"),
        F.first("above").alias("above"),
    )
    excess = F.col("sales") - F.col("usual")
    return per_window.select("ds", "dimension", "member", "sales", "usual", excess.alias("excess"), (F.try_divide(excess, F.col("above")) * 100).alias("share"))
