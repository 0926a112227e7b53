"""Where a region's growth comes from: new, returned, kept and lost customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandlens.functions.numeric import revenue
from demandlens.operators.cleaning import most_common
from demandlens.operators.joins import bounded_broadcast
from demandlens.sources.storage import cut_lineage


def growth_sources(lines: DataFrame) -> DataFrame:
    """Per region, year and kind of customer: ``customers``, ``revenue``, ``base_revenue`` (the year before) and ``change``.

    A customer is ``new`` in a region without lines there in any earlier year,
    ``kept`` with lines in the year before too, ``returned`` with older ones only,
    and ``lost`` with lines in the year before but none in this one. The
    data's first year has nothing to compare with and is left out. Regions that
    differ in case or surrounding spaces are one, in their most common spelling;
    lines without a region count nowhere.

    The lines are read once, into revenue per region, customer and year.
    """
    spelling = F.trim("region")
    per_year = cut_lineage(
        lines.groupBy(F.when(spelling != "", spelling).alias("region"), "customer_id", "year").agg(revenue("sales").alias("revenue"), F.count("*").alias("n"))
    )
    first, last = per_year.agg(F.min("year"), F.max("year")).first()
    placed = per_year.where(F.col("region").isNotNull()).withColumn("place", F.lower("region"))
    names = most_common(placed, ["place"], "region")

    own = Window.partitionBy("place", "customer_id").orderBy("year")
    yearly = placed.groupBy("place", "customer_id", "year").agg(revenue("revenue").alias("revenue"))
    yearly = yearly.withColumns({"before": F.lag("year").over(own), "base": F.lag("revenue").over(own), "after": F.lead("year").over(own)})
    year, kept = F.col("year"), F.col("before") == F.col("year") - 1
    kind = F.when(F.col("before").isNull(), "new").when(kept, "kept").otherwise("returned")
    base = F.when(kept, F.col("base")).otherwise(F.lit(0.0))
    here = F.struct(year.alias("year"), kind.alias("kind"), F.col("revenue").alias("revenue"), base.alias("base_revenue"))
    gone = F.struct((year + 1).alias("year"), F.lit("lost").alias("kind"), F.lit(0.0).alias("revenue"), F.col("revenue").alias("base_revenue"))
    left = F.col("after").isNull() | (F.col("after") > year + 1)
    moves = yearly.select("place", F.explode(F.array(here, F.when(left, gone))).alias("move")).select("place", "move.*")
    moves = moves.where((F.col("year") > F.lit(first)) & (F.col("year") <= F.lit(last)))
    sums = moves.groupBy("place", "year", "kind").agg(F.count("*").alias("customers"), revenue("revenue").alias("revenue"), revenue("base_revenue").alias("base_revenue"))
    change = (F.col("revenue") - F.col("base_revenue")).alias("change")
    return sums.join(bounded_broadcast(names), "place").select("region", "year", "kind", "customers", "revenue", "base_revenue", change)
