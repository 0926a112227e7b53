"""From the revenue of a raw extract to the final revenue, one reason after the other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlens.functions.numeric import nan_to_null, revenue
from demandlens.operators.amendments import amendment_patch
from demandlens.sources.order_lines import usable_order_date


def revenue_bridge(raw: DataFrame, amendments: DataFrame) -> DataFrame:
    """Per UTC month of delivery: ``lines, raw, undated, repeated, cancelled, corrected, final, final_lines``.

    ``raw - undated - repeated - cancelled + corrected = final``. Rows that share a
    ``row_id`` are copies. An amendment counts in the month its line was
    delivered. Missing sales add nothing.

    Every delivered row is summed up under its ``row_id``, which meets its
    amendments in the same partition: the extract is shuffled once, by four numbers.
    """
    seconds = F.unix_seconds(F.col("loaded_at").cast("timestamp"))
    month = F.trunc(F.date_from_unix_date(F.floor(seconds / 86400).cast("int")), "month")
    dated = F.coalesce(usable_order_date("order_date"), F.lit(False))
    per_line = raw.groupBy("row_id").agg(
        F.min(month).alias("load_month"), F.count("*").alias("copies"), F.max(dated).alias("dated"), F.min(nan_to_null("sales")).alias("sales")
    )
    patch = amendment_patch(amendments.where(F.col("action").isNotNull()))
    line = per_line.join(patch, "row_id", "left")
    gone = F.coalesce("__cancelled", F.lit(False))
    kept = F.col("dated") & ~gone
    now = F.coalesce("__sales", "sales")

    def total(amount: Column, where: Column | None = None) -> Column:
        return revenue(amount if where is None else F.when(where, amount))

    sales, copies = F.col("sales"), F.col("copies")
    return line.groupBy("load_month").agg(
        F.sum("copies").alias("lines"),
        total(sales * copies).alias("raw"),
        total(sales * copies, ~F.col("dated")).alias("undated"),
        total(sales * (copies - 1), F.col("dated")).alias("repeated"),
        total(sales, F.col("dated") & gone).alias("cancelled"),
        total(F.coalesce(now, F.lit(0.0)) - F.coalesce(sales, F.lit(0.0)), kept).alias("corrected"),
        total(now, kept).alias("final"),
        F.count_if(kept).alias("final_lines"),
    )
