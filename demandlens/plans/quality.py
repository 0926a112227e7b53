"""Jobs that show whether the figures can be trusted: cleaned lines and the way from raw to final revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandlens.operators import bridge, cleaning
from demandlens.plans.ingest import MERGE_LINE_AMENDMENTS_SQL, write_sales_table
from demandlens.sources.order_lines import TYPED_COLUMNS, Tables, load_sales, read_table, with_lines
from demandlens.sources.storage import run_folder


def clean_sales_lines(spark: SparkSession, tables_dir: str | Tables, output_dir: str | None = None) -> DataFrame:
    """Sales lines freed of repeats, with one spelling per place and category and their gaps filled.

    Writes the cleaned sales table, partitioned by order year, to a new run
    folder and returns it as written.
    """
    cleaned = cleaning.clean_lines(load_sales(spark, tables_dir), read_table(spark, tables_dir, "state_codes"))
    folder = run_folder(spark, "clean_sales_lines", output_dir)
    write_sales_table(cleaned, f"{folder}/sales")
    return spark.read.schema(cleaned.schema).parquet(f"{folder}/sales").select(*cleaned.columns)


def revenue_bridge(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Why final revenue differs from the raw extract's, per month of delivery."""
    return bridge.revenue_bridge(read_table(spark, tables_dir, "order_lines"), read_table(spark, tables_dir, "line_amendments"))


REVENUE_BRIDGE_SQL = with_lines(f"""
, received AS (
  SELECT CAST(date_trunc('month', loaded_at) AS DATE) AS load_month, row_id, CASE WHEN isnan(sales) THEN NULL ELSE sales END AS s,
         row_id IN (SELECT row_id FROM lines) AS dated, row_number() OVER (PARTITION BY row_id) AS copy
  FROM order_lines
),
merged AS ({MERGE_LINE_AMENDMENTS_SQL}),
final AS (SELECT DISTINCT ON (row_id) row_id, sales FROM merged)
SELECT r.load_month, count(*) AS lines, coalesce(sum(s), 0) AS raw,
       coalesce(sum(s) FILTER (WHERE NOT dated), 0) AS undated,
       coalesce(sum(s) FILTER (WHERE dated AND copy > 1), 0) AS repeated,
       coalesce(sum(s) FILTER (WHERE dated AND copy = 1 AND f.row_id IS NULL), 0) AS cancelled,
       coalesce(sum(coalesce(f.sales, 0) - coalesce(s, 0)) FILTER (WHERE copy = 1 AND f.row_id IS NOT NULL), 0) AS corrected,
       coalesce(sum(f.sales) FILTER (WHERE copy = 1), 0) AS final,
       count(f.row_id) FILTER (WHERE copy = 1) AS final_lines
FROM received r LEFT JOIN final f ON f.row_id = r.row_id GROUP BY r.load_month
""")


def _spelling_sql(column: str) -> str:
    return f"""
{column}_names AS (
  SELECT lower({column}) AS low, arg_min({column}, struct_pack(n := -n, t := {column})) AS common
  FROM (SELECT {column}, count(*) AS n FROM trimmed WHERE {column} IS NOT NULL GROUP BY 1) GROUP BY lower({column})
)"""


CLEAN_SALES_LINES_SQL = with_lines(f"""
, once AS (SELECT DISTINCT ON (row_id) * FROM lines),
trimmed AS (
  SELECT * REPLACE (nullif(trim(state), '') AS state, nullif(trim(region), '') AS region,
                    nullif(trim(category), '') AS category, nullif(trim(sub_category), '') AS sub_category)
  FROM once
),
official AS (SELECT lower(state) AS low, min(state) AS state FROM state_codes GROUP BY 1),
{", ".join(map(_spelling_sql, ("state", "region", "category", "sub_category")))},
spelled AS (
  SELECT t.* REPLACE (coalesce(o.state, s.common) AS state, r.common AS region, c.common AS category, u.common AS sub_category)
  FROM trimmed t LEFT JOIN official o ON o.low = lower(t.state) LEFT JOIN state_names s ON s.low = lower(t.state)
  LEFT JOIN region_names r ON r.low = lower(t.region)
  LEFT JOIN category_names c ON c.low = lower(t.category) LEFT JOIN sub_category_names u ON u.low = lower(t.sub_category)
),
of_product AS (
  SELECT product_id, category, NULL AS sub_category, count(*) AS n FROM spelled WHERE category IS NOT NULL GROUP BY 1, 2
  UNION ALL SELECT product_id, NULL, sub_category, count(*) FROM spelled WHERE sub_category IS NOT NULL GROUP BY 1, 3
),
products AS (
  SELECT product_id, arg_min(category, struct_pack(n := -n, t := category)) FILTER (WHERE category IS NOT NULL) AS category,
         arg_min(sub_category, struct_pack(n := -n, t := sub_category)) FILTER (WHERE sub_category IS NOT NULL) AS sub_category
  FROM of_product GROUP BY 1
),
states AS (
  SELECT state, arg_min(region, struct_pack(n := -n, t := region)) AS region
  FROM (SELECT state, region, count(*) AS n FROM spelled WHERE state IS NOT NULL AND region IS NOT NULL GROUP BY 1, 2) GROUP BY 1
),
filled AS (
  SELECT s.* REPLACE (coalesce(s.category, p.category) AS category, coalesce(s.sub_category, p.sub_category) AS sub_category, coalesce(s.region, t.region) AS region)
  FROM spelled s LEFT JOIN products p ON p.product_id = s.product_id LEFT JOIN states t ON t.state = s.state
)
SELECT {", ".join(f"f.{c}" if c != "loaded_at" else "CAST(f.loaded_at AS TIMESTAMP) AS loaded_at" for c in TYPED_COLUMNS)},
       f.state IS DISTINCT FROM o.state OR f.region IS DISTINCT FROM o.region OR f.category IS DISTINCT FROM o.category
         OR f.sub_category IS DISTINCT FROM o.sub_category AS repaired
FROM filled f JOIN once o ON o.row_id = f.row_id
""")
