"""Forecasts for the business, its categories, sub-categories and products that add up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlens.functions.dates import period_start
from demandlens.functions.numeric import nan_to_null, revenue
from demandlens.operators.forecast import additive_fit
from demandlens.operators.joins import bounded_broadcast
from demandlens.sources.storage import cut_lineage

LEVELS = ("overall", "category", "sub_category", "product")
MEMBER = ("category", "sub_category", "product_id")


def product_months(lines: DataFrame) -> DataFrame:
    """Monthly revenue per product, each product whole under the category and sub-category that most of its lines name.

    Surrounding spaces do not count, nor do lines where either is null or empty; of equally frequent pairs the
    smallest is taken. A product without any has nulls. The lines are read once.
    """
    names = [F.nullif(F.trim(c), F.lit("")).alias(c) for c in MEMBER[:2]]
    months = lines.select("product_id", period_start("order_date", "month").alias("ds"), F.struct(*names).alias("place"), "sales")
    months = cut_lineage(months.groupBy("product_id", "ds", "place").agg(revenue("sales").alias("y"), F.count("*").alias("lines")))
    named = months.where("place.category IS NOT NULL AND place.sub_category IS NOT NULL")
    named = named.groupBy("product_id", "place").agg((-F.sum("lines")).alias("rarity"))
    places = named.groupBy("product_id").agg(F.min(F.struct("rarity", "place")).alias("first")).select("product_id", "first.place.*")
    return months.groupBy("product_id", "ds").agg(revenue("y").alias("y")).join(places, "product_id", "left").select(*MEMBER, "ds", "y")


def _at_every_level(months: DataFrame) -> DataFrame:
    """Monthly revenue of each member of each level; columns below a row's level are null."""

    def member(depth: int) -> Column:
        kept = [F.col(c) if i < depth else F.lit(None).cast("string").alias(c) for i, c in enumerate(MEMBER)]
        return F.struct(F.lit(LEVELS[depth]).alias("level"), *kept)

    members = months.select(F.inline(F.array(*[member(depth) for depth in range(len(LEVELS))])), "ds", "y")
    return members.groupBy("level", *MEMBER, "ds").agg(revenue("y").alias("y"))


def base_forecasts(series: DataFrame, horizon: int = 3) -> DataFrame:
    """Each member's own forecast (``base``) for the ``horizon`` months after the latest month of all, at least 0.

    It comes from the additive model, or is the mean where a member has fewer than three months.
    """
    keys = ["level", *MEMBER]
    latest = F.lit(series.agg(F.max("ds")).first()[0]).cast("date")
    ahead = F.explode(F.array(*[F.add_months(latest, step).alias("ds") for step in range(1, horizon + 1)]))
    members = series.groupBy(*keys).agg(F.avg("y").alias("mean"), F.count("y").alias("months"))
    asked = cut_lineage(members.withColumn("ds", ahead))
    short = asked.where("months < 3").select(*keys, "ds", F.col("mean").alias("base"))
    long = asked.where("months >= 3").select(*keys, "ds", F.lit(None).cast("double").alias("y"))
    # The months asked for join each series as months to predict, however long ago the member last sold.
    fitted = additive_fit(series.unionByName(long), keys, horizon=0, holdout=horizon, min_rows=3 + horizon)
    fitted = fitted.where((F.col("part") == "holdout") & (F.col("status") == "ok")).select(*keys, "ds", nan_to_null("yhat").alias("base"))
    return fitted.unionByName(short).withColumn("base", F.greatest("base", F.lit(0.0)))


def shared_down(base: DataFrame) -> DataFrame:
    """Adds ``yhat``: the overall forecast, shared at each level among a member's children in proportion to ``base``.

    Children share equally where all have a base of 0. So children always add up to their parent.
    """
    path = F.slice(F.array(*MEMBER), 1, F.array_position(F.array(*map(F.lit, LEVELS)), F.col("level")).cast("int") - 1)
    base = cut_lineage(base.withColumn("path", path))  # arrays are equal also where they hold nulls
    parents = base.where(F.size("path") == 0).withColumn("yhat", F.col("base"))
    result = parents
    for depth in range(1, len(LEVELS)):
        children = base.where(F.size("path") == depth).withColumn("parent", F.slice("path", 1, depth - 1))
        sums = children.groupBy("parent", "ds").agg(F.sum("base").alias("total"), F.count("*").alias("children"))
        given = sums.join(parents.select(F.col("path").alias("parent"), "ds", F.col("yhat").alias("given")), ["parent", "ds"])
        share = F.when(F.col("total") > 0, F.col("base") / F.col("total")).otherwise(1 / F.col("children"))
        parents = children.join(bounded_broadcast(given), ["parent", "ds"]).withColumn("yhat", F.col("given") * share).select(result.columns)
        result = result.unionByName(parents)
    return result.select("level", *MEMBER, "ds", "base", "yhat")


def forecasts_that_add_up(lines: DataFrame, horizon: int = 3) -> DataFrame:
    """Forecasts of every member of every level for the next months: ``level``, its names, ``ds``, ``base`` and ``yhat``."""
    return shared_down(base_forecasts(cut_lineage(_at_every_level(product_months(lines))), horizon))
