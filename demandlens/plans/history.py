"""Jobs on how sales changed over time: every version of each line, and what each region's growth is made of."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandlens.operators.growth import growth_sources
from demandlens.operators.history import line_history
from demandlens.plans.ingest import read_sales_table, write_sales_table
from demandlens.sources.order_lines import TYPED_COLUMNS, Tables, load_sales, read_table, with_lines
from demandlens.sources.storage import run_folder


def sales_line_history(spark: SparkSession, tables_dir: str | Tables, output_dir: str | None = None) -> DataFrame:
    """Every version of each sales line with the time it was valid, so that past figures can be reproduced.

    Writes the versioned sales table, partitioned by order year, to a new run
    folder and returns it as written. ``demandlens.operators.history.as_of``
    gives the table as it stood at any time.
    """
    history = line_history(load_sales(spark, tables_dir), read_table(spark, tables_dir, "line_amendments"))
    folder = run_folder(spark, "sales_line_history", output_dir)
    write_sales_table(history, f"{folder}/sales")
    return read_sales_table(spark, f"{folder}/sales", ["amended_at", "valid_from", "valid_to"])


SALES_LINE_HISTORY_SQL = with_lines(f"""
, copies AS MATERIALIZED (SELECT * REPLACE (CAST(loaded_at AS TIMESTAMP) AS loaded_at), row_number() OVER () AS copy FROM lines),
made AS (
  SELECT DISTINCT row_id, action, CAST(amended_at AS TIMESTAMP) AS made_at, struct_pack(t := amended_at, i := amendment_id) AS o,
         CASE WHEN isnan(sales) THEN NULL ELSE sales END AS s, ship_mode AS m,
         CASE WHEN regexp_full_match(trim(ship_date), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN CAST(try_strptime(trim(ship_date), '%d/%m/%Y') AS DATE) END AS d
  FROM line_amendments WHERE action IS NOT NULL
),
instants AS (
  SELECT copy, row_id, loaded_at AS instant FROM copies
  UNION SELECT c.copy, c.row_id, a.made_at FROM copies c JOIN made a ON a.row_id = c.row_id WHERE a.made_at > c.loaded_at
),
states AS (
  SELECT i.copy, i.instant, arg_max(action, o) AS last_action, max(made_at) AS amended_at,
         arg_max(s, o) FILTER (WHERE action = 'update' AND s IS NOT NULL) AS new_sales,
         arg_max(m, o) FILTER (WHERE action = 'update' AND m IS NOT NULL) AS new_mode,
         arg_max(d, o) FILTER (WHERE action = 'update' AND d IS NOT NULL) AS new_ship
  FROM instants i LEFT JOIN made a ON a.row_id = i.row_id AND a.made_at <= i.instant GROUP BY i.copy, i.instant
),
spans AS (SELECT *, lead(instant) OVER (PARTITION BY copy ORDER BY instant) AS valid_to FROM states),
versions AS (
  SELECT l.* REPLACE (coalesce(new_sales, sales) AS sales, coalesce(new_mode, ship_mode) AS ship_mode, coalesce(new_ship, ship_date) AS ship_date,
                      CAST(date_diff('day', order_date, coalesce(new_ship, ship_date)) AS INTEGER) AS ship_lag),
         s.amended_at, s.instant AS valid_from, s.valid_to
  FROM copies l JOIN spans s ON s.copy = l.copy WHERE last_action IS DISTINCT FROM 'cancel'
)
SELECT {", ".join(TYPED_COLUMNS)}, amended_at, valid_from, valid_to FROM versions
""")


def region_growth_sources(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """How much of each region's yearly growth comes from new, returned, kept and lost customers, to direct marketing."""
    return growth_sources(load_sales(spark, tables_dir))


REGION_GROWTH_SOURCES_SQL = with_lines("""
, placed AS (SELECT lower(trim(region)) AS place, trim(region) AS spelling, customer_id, year, sales FROM lines WHERE trim(region) <> ''),
names AS (
  SELECT place, arg_min(spelling, struct_pack(n := -n, t := spelling)) AS region
  FROM (SELECT place, spelling, count(*) AS n FROM placed GROUP BY 1, 2) GROUP BY place
),
years AS (SELECT unnest(range(min(year) + 1, max(year) + 1)) AS y FROM lines),
customers AS (
  SELECT place, y, customer_id,
         count(*) FILTER (WHERE year = y) AS now, count(*) FILTER (WHERE year = y - 1) AS before, count(*) AS ever,
         coalesce(sum(sales) FILTER (WHERE year = y), 0) AS revenue, coalesce(sum(sales) FILTER (WHERE year = y - 1), 0) AS base
  FROM placed JOIN years ON year <= y GROUP BY place, y, customer_id
)
SELECT region, CAST(y AS INTEGER) AS year,
       CASE WHEN now = 0 THEN 'lost' WHEN before > 0 THEN 'kept' WHEN ever > now THEN 'returned' ELSE 'new' END AS kind,
       count(*) AS customers, sum(revenue) AS revenue, sum(base) AS base_revenue, sum(revenue) - sum(base) AS change
FROM customers JOIN names USING (place) WHERE now + before > 0 GROUP BY region, y, kind
""")
