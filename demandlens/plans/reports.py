"""Overview reports over the typed sales table.

Each job takes ``(spark, tables_dir)``, where ``tables_dir`` is a folder of
Parquet tables (``order_lines.parquet`` and the lookups), and returns a lazy
DataFrame. The ``*_SQL`` constants state the same result in DuckDB SQL over
the raw tables; the tests run both and compare.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.functions.dates import period_start
from demandlens.functions.formatting import dollars_text, grouped_count_text, percent_text
from demandlens.operators import aggregates as agg
from demandlens.sources.order_lines import (
    RAW_ORDER_LINES_SCHEMA,
    exact_mean_sql,
    load_sales,
    read_table,
    revenue_sql,
    round_even_sql,
    with_lines,
)

REV = revenue_sql()
MEAN = exact_mean_sql()


def sales_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, columns and missing values per column of the raw extract as stored."""
    return agg.profile(read_table(spark, tables_dir, "order_lines"))


SALES_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS \"column\", COUNT(*) AS rows, 19 AS columns, "
    + (
        "COUNT(*) FILTER (WHERE sales IS NULL OR isnan(sales)) AS nulls"
        if f.name == "sales"
        else f"COUNT(*) - COUNT({f.name}) AS nulls"
    )
    + " FROM order_lines"
    for f in RAW_ORDER_LINES_SCHEMA.fields
)


def duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the raw extract repeating an earlier row in all 19 columns.

    A line number repeats only in copies of a line, so the count groups by
    ``row_id`` and checks the copies by a row hash; see
    :func:`demandlens.operators.aggregates.duplicate_count`.
    """
    return agg.duplicate_count(read_table(spark, tables_dir, "order_lines"), key="row_id")


DUPLICATE_COUNT_SQL = """
SELECT (SELECT COUNT(*) FROM order_lines) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_lines)) AS duplicates
"""


def dimension_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct region and category values the dashboard filters offer."""
    return agg.dimension_values(load_sales(spark, tables_dir), ("region", "category"))


DIMENSION_VALUES_SQL = with_lines("""
SELECT DISTINCT 'region' AS dimension, region AS value FROM lines WHERE region IS NOT NULL
UNION
SELECT DISTINCT 'category', category FROM lines WHERE category IS NOT NULL
""")


def sales_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, distinct orders, mean line value and mean ship lag."""
    return agg.sales_kpis(load_sales(spark, tables_dir))


SALES_KPIS_SQL = with_lines(f"""
SELECT {REV} AS revenue, COUNT(DISTINCT order_id) AS orders, {MEAN} AS avg_line_value,
       AVG(ship_lag) AS avg_ship_lag
FROM lines
""")


def filtered_sales_kpis(
    spark: SparkSession, tables_dir: str, regions: Sequence[str] | None = None, categories: Sequence[str] | None = None
) -> DataFrame:
    """The headline figures of lines whose region and category are both listed."""
    return agg.sales_kpis(agg.filter_sales(load_sales(spark, tables_dir), regions, categories))


FILTERED_SALES_KPIS_SQL = with_lines(f"""
SELECT {REV} AS revenue, COUNT(DISTINCT order_id) AS orders, {MEAN} AS avg_line_value,
       AVG(ship_lag) AS avg_ship_lag
FROM lines WHERE region IS NOT NULL AND category IS NOT NULL
""")


def monthly_sales(spark: SparkSession, tables_dir: str, keys: Sequence[str] = ()) -> DataFrame:
    """Revenue per calendar month, overall or per key columns."""
    return agg.monthly_sales(load_sales(spark, tables_dir), keys)


MONTHLY_SALES_SQL = with_lines(f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS ds, {REV} AS y FROM lines GROUP BY 1
""")


def weekly_sales(spark: SparkSession, tables_dir: str, keys: Sequence[str] = ()) -> DataFrame:
    """Revenue per Monday-based week, overall or per key columns."""
    return agg.weekly_sales(load_sales(spark, tables_dir), keys)


WEEKLY_SALES_SQL = with_lines(f"""
SELECT CAST(date_trunc('week', order_date) AS DATE) AS ds, {REV} AS y FROM lines GROUP BY 1
""")


def yearly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per calendar year of order date."""
    return agg.yearly_sales(load_sales(spark, tables_dir))


YEARLY_SALES_SQL = with_lines(f"SELECT year, {REV} AS revenue FROM lines GROUP BY year")


def category_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per category and its percent share of all categorised revenue."""
    return agg.category_sales(load_sales(spark, tables_dir), "category")


CATEGORY_SALES_SQL = with_lines("""
, per AS (
  SELECT category, COALESCE(SUM(sales), 0) AS u
  FROM lines WHERE category IS NOT NULL GROUP BY category
)
SELECT category, CAST(u AS DOUBLE) AS revenue,
       CASE WHEN SUM(u) OVER () = 0 THEN NULL
            ELSE CAST(u AS DOUBLE) / CAST(SUM(u) OVER () AS DOUBLE) * 100 END AS share
FROM per
""")


def weekday_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue mix by weekday of order date (Monday 0), showing the weekend dip."""
    return agg.revenue_mix(load_sales(spark, tables_dir), "day_of_week")


def season_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue mix by meteorological season of order date (December to February is winter)."""
    return agg.revenue_mix(load_sales(spark, tables_dir), "season")


def revenue_mix_sql(column: str) -> str:
    """DuckDB statement for :func:`weekday_sales` / :func:`season_sales`."""
    return with_lines(f"""
, per AS (
  SELECT {column}, COUNT(*) AS lines, COALESCE(SUM(sales), 0) AS u, COUNT(sales) AS priced
  FROM lines WHERE {column} IS NOT NULL GROUP BY {column}
)
SELECT {column}, lines, CAST(u AS DOUBLE) AS revenue,
       CASE WHEN SUM(u) OVER () = 0 THEN NULL
            ELSE CAST(u AS DOUBLE) / CAST(SUM(u) OVER () AS DOUBLE) * 100 END AS share,
       CASE WHEN priced = 0 THEN NULL ELSE (CAST(u AS DOUBLE)) / priced END AS avg_line_value
FROM per
""")


WEEKDAY_SALES_SQL = revenue_mix_sql("day_of_week")
SEASON_SALES_SQL = revenue_mix_sql("season")


def region_year_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per region and year, long form."""
    return agg.region_year_sales(load_sales(spark, tables_dir), "region")


REGION_YEAR_SALES_SQL = with_lines(f"""
SELECT region, year, {REV} AS revenue FROM lines WHERE region IS NOT NULL GROUP BY region, year
""")


def region_year_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region by year cross-tab of revenue; cells without lines stay null."""
    return agg.year_pivot(load_sales(spark, tables_dir), "region", fill=None)


def subcategory_year_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sub-category by year cross-tab of revenue; cells without lines are 0."""
    return agg.year_pivot(load_sales(spark, tables_dir), "sub_category", fill=0.0)


def year_pivot_sql(entity: str, years: Sequence[int], fill: bool) -> str:
    """DuckDB statement for :func:`region_year_pivot` / :func:`subcategory_year_pivot` for a known year list."""
    cells = []
    for y in years:
        cell = f"CASE WHEN COUNT(*) FILTER (WHERE year = {y}) > 0 THEN {revenue_sql(f'CASE WHEN year = {y} THEN sales END')} END"
        if fill:
            cell = f"COALESCE({cell}, 0.0)"
        cells.append(f"{cell} AS y{y}")
    return with_lines(f"SELECT {entity}, {', '.join(cells)} FROM lines WHERE {entity} IS NOT NULL GROUP BY {entity}")


REGION_YEAR_PIVOT_SQL = year_pivot_sql("region", range(2015, 2019), fill=False)
SUBCATEGORY_YEAR_PIVOT_SQL = year_pivot_sql("sub_category", range(2015, 2019), fill=True)


def ship_lag_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean signed days from order to shipment per region, 2 digits."""
    return agg.ship_lag_by_region(load_sales(spark, tables_dir), "region")


SHIP_LAG_BY_REGION_SQL = with_lines(f"""
SELECT region, {round_even_sql('AVG(ship_lag)', 2)} AS avg_ship_lag FROM lines WHERE region IS NOT NULL GROUP BY region
""")


def month_seasonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean line value per month of year across years, 2 digits."""
    return agg.month_seasonality(load_sales(spark, tables_dir))


MONTH_SEASONALITY_SQL = with_lines(f"""
SELECT month, {round_even_sql(MEAN, 2)} AS avg_line_value FROM lines GROUP BY month
""")


def state_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per state text with its two-letter code for the map."""
    return agg.state_sales(load_sales(spark, tables_dir), read_table(spark, tables_dir, "state_codes"))


STATE_SALES_SQL = with_lines(f"""
, per AS (SELECT state, {REV} AS revenue FROM lines WHERE state IS NOT NULL GROUP BY state)
SELECT per.state, c.state_code, per.revenue FROM per LEFT JOIN state_codes c ON per.state = c.state
""")


def yoy_growth(spark: SparkSession, tables_dir: str, year: int | None = None, base_year: int | None = None) -> DataFrame:
    """Percent revenue change of a year against a base year (default latest vs the one before)."""
    return agg.yoy_growth(load_sales(spark, tables_dir), year, base_year)


YOY_GROWTH_SQL = with_lines("""
, yy AS (SELECT MAX(year) AS y FROM lines),
per AS (
  SELECT y AS year, y - 1 AS base_year,
         COALESCE(SUM(sales) FILTER (WHERE year = y), 0) AS ru,
         COALESCE(SUM(sales) FILTER (WHERE year = y - 1), 0) AS bu
  FROM lines, yy GROUP BY y
)
SELECT CAST(year AS INTEGER) AS year, CAST(base_year AS INTEGER) AS base_year,
       CAST(ru AS DOUBLE) AS revenue, CAST(bu AS DOUBLE) AS base_revenue,
       CASE WHEN bu = 0 THEN NULL
            ELSE (CAST(ru AS DOUBLE) - CAST(bu AS DOUBLE)) / (CAST(bu AS DOUBLE)) * 100 END AS growth_pct
FROM per
""")


def span_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent change per sub-category from the first order year to the last, 2 digits."""
    return agg.span_growth(load_sales(spark, tables_dir), "sub_category")


SPAN_GROWTH_SQL = with_lines(f"""
, yy AS (SELECT MIN(year) AS f, MAX(year) AS l FROM lines),
per AS (
  SELECT sub_category,
         COALESCE(SUM(sales) FILTER (WHERE year = f), 0) AS fu,
         COALESCE(SUM(sales) FILTER (WHERE year = l), 0) AS lu
  FROM lines, yy WHERE sub_category IS NOT NULL GROUP BY sub_category
)
SELECT sub_category, CAST(fu AS DOUBLE) AS first_revenue, CAST(lu AS DOUBLE) AS last_revenue,
       CASE WHEN fu = 0 THEN NULL ELSE
       {round_even_sql('(CAST(lu AS DOUBLE) - CAST(fu AS DOUBLE)) / (CAST(fu AS DOUBLE)) * 100', 2)}
       END AS span_growth
FROM per
""")


def volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample deviation of monthly revenue per sub-category, 2 digits."""
    return agg.volatility(load_sales(spark, tables_dir), "sub_category")


VOLATILITY_SQL = with_lines(f"""
, m AS (
  SELECT sub_category, date_trunc('month', order_date) AS ds, {REV} AS y
  FROM lines WHERE sub_category IS NOT NULL GROUP BY 1, 2
)
SELECT sub_category, COUNT(*) AS months, {round_even_sql('STDDEV_SAMP(y)', 2)} AS volatility FROM m GROUP BY sub_category
""")


def revenue_ranking(spark: SparkSession, tables_dir: str, dimension: str = "category") -> DataFrame:
    """Members of a dimension ranked by revenue, ties by member text."""
    return agg.revenue_ranking(load_sales(spark, tables_dir), dimension)


REVENUE_RANKING_SQL = with_lines("""
, per AS (
  SELECT category AS member, COALESCE(SUM(sales), 0) AS u
  FROM lines WHERE category IS NOT NULL GROUP BY category
)
SELECT member, CAST(u AS DOUBLE) AS revenue,
       CAST(ROW_NUMBER() OVER (ORDER BY u DESC, member ASC) AS INTEGER) AS position
FROM per
""")


def top_performers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best category, region and state by revenue."""
    return agg.top_performers(load_sales(spark, tables_dir), ("category", "region", "state"))


TOP_PERFORMERS_SQL = with_lines("""
, stacked AS (
  SELECT 'category' AS dimension, category AS member, sales FROM lines
  UNION ALL SELECT 'region', region, sales FROM lines
  UNION ALL SELECT 'state', state, sales FROM lines
),
per AS (
  SELECT dimension, member, COALESCE(SUM(sales), 0) AS u
  FROM stacked WHERE member IS NOT NULL GROUP BY dimension, member
),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY dimension ORDER BY u DESC, member ASC) AS r FROM per)
SELECT dimension, member, CAST(u AS DOUBLE) AS revenue FROM ranked WHERE r = 1
""")


def monthly_top_products(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products with most revenue in each month."""
    return agg.monthly_top_products(load_sales(spark, tables_dir), k, "product_id")


MONTHLY_TOP_PRODUCTS_SQL = with_lines("""
, per AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS ds, product_id,
         COALESCE(SUM(sales), 0) AS u
  FROM lines WHERE product_id IS NOT NULL GROUP BY 1, 2
),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY ds ORDER BY u DESC, product_id ASC) AS r FROM per)
SELECT ds, CAST(r AS INTEGER) AS rank, product_id, CAST(u AS DOUBLE) AS revenue FROM ranked WHERE r <= 10
""")


def approx_monthly_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct orders and exact lines per region and month."""
    return agg.approx_monthly_orders(load_sales(spark, tables_dir), "region")


def approx_line_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles and 95th percentile of line value per sub-category."""
    return agg.approx_line_value_quantiles(load_sales(spark, tables_dir), "sub_category")


def line_calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar and shipping fields of each line with its month and week starts."""
    lines = load_sales(spark, tables_dir)
    return lines.select(
        "row_id", "year", "month", "quarter", "week", "day_of_week", "season", "ship_lag",
        period_start("order_date", "month").alias("month_start"),
        period_start("order_date", "week").alias("week_start"),
    )


LINE_CALENDAR_FEATURES_SQL = with_lines("""
SELECT row_id, year, month, quarter, week, day_of_week, season, ship_lag,
       CAST(date_trunc('month', order_date) AS DATE) AS month_start,
       CAST(date_trunc('week', order_date) AS DATE) AS week_start
FROM lines
""")


def segment_lines(spark: SparkSession, tables_dir: str, column: str = "category", value="Technology") -> DataFrame:
    """Lines of one category, region or order year (exact match; null never matches)."""
    return agg.filter_segment(load_sales(spark, tables_dir), column, value).select("row_id", "order_date", "sales")


SEGMENT_LINES_SQL = with_lines("SELECT row_id, order_date, sales FROM lines WHERE category = 'Technology'")


def drop_incomplete_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed lines with no missing value in any column (NaN sales count as missing)."""
    return load_sales(spark, tables_dir).na.drop("any").select("row_id", "order_id", "order_date", "sales")


def _all_present_sql() -> str:
    from demandlens.sources.order_lines import TYPED_COLUMNS

    return " AND ".join(f"{c} IS NOT NULL" for c in TYPED_COLUMNS)


DROP_INCOMPLETE_LINES_SQL = with_lines(f"SELECT row_id, order_id, order_date, sales FROM lines WHERE {_all_present_sql()}")


def kpi_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures as dashboard text: revenue, orders, mean line value, year-on-year growth."""
    folded = agg.headline_figures(load_sales(spark, tables_dir))
    return folded.select(
        dollars_text("revenue").alias("revenue_text"),
        grouped_count_text("orders").alias("orders_text"),
        dollars_text("avg_line_value").alias("avg_line_text"),
        percent_text("growth_pct", 1).alias("yoy_text"),
    )
