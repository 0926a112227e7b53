"""Which products to stock more next month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.functions.numeric import nan_to_null, revenue
from demandlens.operators.aggregates import monthly_sales
from demandlens.operators.forecast import additive_fit
from demandlens.operators.joins import bounded_broadcast
from demandlens.plans.segments import product_demand_segments
from demandlens.sources.order_lines import Tables, load_sales, read_table
from demandlens.sources.storage import cut_lineage


def product_stock_plan(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Per product: revenue expected next month, its recent monthly level, and stocking advice for its kind of demand.

    Next month follows the latest order month of all lines. ``recent`` is a third
    of the revenue of the three months before it. ``expected`` comes from the
    additive model, fitted on the product's own months; with fewer than three it is
    null, as is ``change``. Products without a demand label have no advice.
    """
    monthly = cut_lineage(monthly_sales(load_sales(spark, tables_dir), ["product_id"]).select("product_id", "ds", "y"))
    latest = F.lit(monthly.agg(F.max("ds")).first()[0]).cast("date")
    products = monthly.groupBy("product_id").agg((revenue(F.when(F.col("ds") >= F.add_months(latest, -2), F.col("y"))) / 3).alias("recent"))
    # Next month joins each series as a month to predict, however long ago the product last sold.
    ahead = products.select("product_id", F.add_months(latest, 1).alias("ds"), F.lit(None).cast("double").alias("y"))
    fitted = additive_fit(monthly.union(ahead), ["product_id"], horizon=0, holdout=1, min_rows=4).where(F.col("part") == "holdout")
    expected = fitted.select("product_id", "ds", nan_to_null("yhat").alias("expected"))
    labels = product_demand_segments(spark, tables_dir).select("product_id", "label")
    plan = products.join(expected, "product_id").join(labels, "product_id", "left")
    plan = plan.join(bounded_broadcast(read_table(spark, tables_dir, "stock_strategies")), "label", "left")
    return plan.select("product_id", "ds", "recent", "expected", (F.col("expected") - F.col("recent")).alias("change"), "label", "strategy")
