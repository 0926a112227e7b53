"""Operational reports: ship modes, segment figures, repeat customers, basket sizes, late loads.

Jobs take ``(spark, tables_dir)`` and return lazy DataFrames over the typed
sales lines. The ``*_SQL`` constants state the same results in DuckDB SQL over
the raw tables; the tests run both and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.operators import operations as ops
from demandlens.sources.order_lines import exact_mean_sql, load_sales, revenue_sql, round_even_sql, with_lines

REV = revenue_sql()
MEAN = exact_mean_sql()


def ship_mode_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, spread and range of ship lag per ship mode and region, and lines shipped before ordered."""
    return ops.ship_mode_lag(load_sales(spark, tables_dir), ("ship_mode", "region"))


SHIP_MODE_LAG_SQL = with_lines(f"""
SELECT ship_mode, region, COUNT(*) AS lines, COUNT(ship_lag) AS lags,
       {round_even_sql('AVG(ship_lag)', 2)} AS avg_ship_lag,
       {round_even_sql('STDDEV_SAMP(ship_lag)', 2)} AS std_ship_lag,
       MIN(ship_lag) AS min_ship_lag, MAX(ship_lag) AS max_ship_lag,
       COUNT(*) FILTER (WHERE ship_lag < 0) AS early_lines
FROM lines WHERE ship_mode IS NOT NULL AND region IS NOT NULL
GROUP BY ship_mode, region
""")


def segment_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, distinct orders, mean line value and mean ship lag per customer segment and order year."""
    return ops.keyed_kpis(load_sales(spark, tables_dir), ("segment", "year"))


SEGMENT_KPIS_SQL = with_lines(f"""
SELECT segment, year, {REV} AS revenue, COUNT(DISTINCT order_id) AS orders,
       {MEAN} AS avg_line_value, AVG(ship_lag) AS avg_ship_lag
FROM lines WHERE segment IS NOT NULL
GROUP BY segment, year
""")


def customer_repeat_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order year: customers placing more than one order, their orders and their share of revenue."""
    return ops.repeat_customers(load_sales(spark, tables_dir), "year")


CUSTOMER_REPEAT_ORDERS_SQL = with_lines("""
, per AS (
  SELECT year, customer_id, COUNT(DISTINCT order_id) AS orders,
         COALESCE(SUM(sales), 0) AS u
  FROM lines WHERE customer_id IS NOT NULL GROUP BY year, customer_id
),
agg AS (
  SELECT year, COUNT(*) AS customers, COUNT(*) FILTER (WHERE orders > 1) AS repeat_customers,
         SUM(orders) AS orders, COALESCE(SUM(orders) FILTER (WHERE orders > 1), 0) AS repeat_orders,
         SUM(u) AS u, COALESCE(SUM(u) FILTER (WHERE orders > 1), 0) AS ru
  FROM per GROUP BY year
)
SELECT year, customers, repeat_customers, CAST(orders AS BIGINT) AS orders, CAST(repeat_orders AS BIGINT) AS repeat_orders,
       CAST(u AS DOUBLE) AS revenue, CAST(ru AS DOUBLE) AS repeat_revenue,
       CASE WHEN u = 0 THEN NULL ELSE CAST(ru AS DOUBLE) / CAST(u AS DOUBLE) * 100 END AS repeat_share
FROM agg
""")


def late_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, revenue and order weeks touched per band of delay between order date and load."""
    return ops.late_load_report(load_sales(spark, tables_dir), ops.DELAY_BANDS)


def _bands_sql() -> str:
    def num(v):
        return "NULL" if v is None else str(v)

    rows = ", ".join(f"({i}, {num(a)}, {num(b)}, '{label}')" for i, (a, b, label) in enumerate(ops.DELAY_BANDS))
    cases = " ".join(
        "WHEN "
        + " AND ".join(
            [c for c in (f"d >= {a}" if a is not None else "", f"d <= {b}" if b is not None else "") if c] or ["TRUE"]
        )
        + f" THEN {i}"
        for i, (a, b, _) in enumerate(ops.DELAY_BANDS)
    )
    return with_lines(f"""
, bands(i, first_day, last_day, band) AS (VALUES {rows}),
delays AS (
  SELECT CAST(floor(epoch(loaded_at) / 86400) AS BIGINT) - (order_date - DATE '1970-01-01') AS d,
         CAST(date_trunc('week', order_date) AS DATE) AS wk, sales
  FROM lines
),
banded AS (SELECT CASE {cases} END AS i, d, wk, sales FROM delays),
per AS (
  SELECT i, COUNT(*) AS lines, COALESCE(SUM(sales), 0) AS u,
         COUNT(DISTINCT wk) AS weeks_touched, MAX(d) AS max_delay
  FROM banded WHERE i IS NOT NULL GROUP BY i
)
SELECT b.band, CAST(b.first_day AS INTEGER) AS first_day, CAST(b.last_day AS INTEGER) AS last_day,
       COALESCE(p.lines, 0) AS lines,
       CASE WHEN SUM(COALESCE(p.lines, 0)) OVER () = 0 THEN NULL
            ELSE CAST(COALESCE(p.lines, 0) AS DOUBLE) / CAST(SUM(COALESCE(p.lines, 0)) OVER () AS DOUBLE) * 100 END AS line_share,
       CAST(COALESCE(p.u, 0) AS DOUBLE) AS revenue,
       COALESCE(p.weeks_touched, 0) AS weeks_touched, CAST(p.max_delay AS INTEGER) AS max_delay
FROM bands b LEFT JOIN per p ON b.i = p.i
""")


LATE_LOAD_REPORT_SQL = _bands_sql()


def order_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, their share, revenue and mean order value by number of lines per order."""
    return ops.order_size_distribution(load_sales(spark, tables_dir))


ORDER_SIZE_DISTRIBUTION_SQL = with_lines("""
, per_order AS (
  SELECT order_id, COUNT(DISTINCT row_id) AS order_lines, COALESCE(SUM(sales), 0) AS u
  FROM lines WHERE order_id IS NOT NULL GROUP BY order_id
),
per_size AS (SELECT order_lines, COUNT(*) AS orders, SUM(u) AS u FROM per_order GROUP BY order_lines)
SELECT order_lines, orders, CAST(orders AS DOUBLE) / CAST(SUM(orders) OVER () AS DOUBLE) * 100 AS order_share,
       CAST(u AS DOUBLE) AS revenue, (CAST(u AS DOUBLE)) / CAST(orders AS DOUBLE) AS avg_order_value
FROM per_size
""")


def ship_mode_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of lines and revenue per ship mode within each order year."""
    return ops.ship_mode_mix(load_sales(spark, tables_dir), "year", "ship_mode")


SHIP_MODE_MIX_SQL = with_lines("""
, per AS (
  SELECT year, ship_mode, COUNT(*) AS lines, COALESCE(SUM(sales), 0) AS u
  FROM lines WHERE year IS NOT NULL AND ship_mode IS NOT NULL GROUP BY year, ship_mode
)
SELECT year, ship_mode, lines,
       CAST(lines AS DOUBLE) / CAST(SUM(lines) OVER (PARTITION BY year) AS DOUBLE) * 100 AS line_share,
       CAST(u AS DOUBLE) AS revenue,
       CASE WHEN SUM(u) OVER (PARTITION BY year) = 0 THEN NULL
            ELSE CAST(u AS DOUBLE) / CAST(SUM(u) OVER (PARTITION BY year) AS DOUBLE) * 100 END AS revenue_share
FROM per
""")


def state_ship_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean ship lag and early shipments per state and ship mode, to find where delivery promises fail."""
    lines = load_sales(spark, tables_dir).where("state IS NOT NULL AND ship_mode IS NOT NULL")
    return lines.groupBy("state", "ship_mode").agg(
        F.count("*").alias("lines"), F.avg("ship_lag").alias("avg_ship_lag"), F.count_if(F.col("ship_lag") < 0).alias("early_lines")
    )


STATE_SHIP_LAG_SQL = with_lines("""
SELECT state, ship_mode, COUNT(*) AS lines, AVG(ship_lag) AS avg_ship_lag, COUNT(*) FILTER (WHERE ship_lag < 0) AS early_lines
FROM lines WHERE state IS NOT NULL AND ship_mode IS NOT NULL GROUP BY state, ship_mode
""")


def category_mix_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue share of each category within each customer segment and order year."""
    return ops.members_by_share(load_sales(spark, tables_dir), ("segment", "year"), "category")


CATEGORY_MIX_BY_SEGMENT_SQL = with_lines(f"""
, per AS (
  SELECT segment, year, category, {REV} AS revenue FROM lines
  WHERE segment IS NOT NULL AND category IS NOT NULL GROUP BY segment, year, category
)
SELECT *, revenue / NULLIF(SUM(revenue) OVER (PARTITION BY segment, year), 0) * 100 AS share FROM per
""")


def discontinue_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with low and falling revenue, with their last order date."""
    return ops.falling_products(load_sales(spark, tables_dir))


DISCONTINUE_CANDIDATES_SQL = with_lines("""
, latest AS (SELECT MAX(year) AS y FROM lines),
products AS (
  SELECT product_id, MIN(product_name) AS product_name,
         COALESCE(SUM(sales) FILTER (WHERE year = y), 0) AS revenue,
         COALESCE(SUM(sales) FILTER (WHERE year = y - 1), 0) AS base_revenue,
         MAX(order_date) AS last_order_date
  FROM lines, latest GROUP BY product_id HAVING MAX(year) >= MAX(y) - 1
)
SELECT product_id, product_name, revenue, base_revenue,
       (revenue - base_revenue) / NULLIF(base_revenue, 0) * 100 AS change_pct, last_order_date
FROM products WHERE revenue < base_revenue AND revenue < (SELECT MEDIAN(revenue) FROM products)
""")


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often two products are in one order, compared with chance, to plan bundles and joint stocking."""
    return ops.products_ordered_together(load_sales(spark, tables_dir))


PRODUCTS_BOUGHT_TOGETHER_SQL = with_lines("""
, baskets AS (SELECT DISTINCT order_id, product_id FROM lines),
alone AS (SELECT product_id, COUNT(*) AS orders FROM baskets GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders_together
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2
)
SELECT product_a, product_b, orders_together, x.orders AS orders_a, y.orders AS orders_b,
       orders_together * (SELECT COUNT(DISTINCT order_id) FROM lines) / (x.orders * y.orders) AS lift
FROM pairs JOIN alone x ON x.product_id = product_a JOIN alone y ON y.product_id = product_b
""")
