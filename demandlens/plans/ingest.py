"""Batch ingest of the extract, the amendment upsert and report publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandlens.operators.amendments import known_row_ids, set_aside
from demandlens.operators.sales_table import create_sales_table, read_amended_sales
from demandlens.sources.order_lines import (
    TYPED_COLUMNS,
    ingest_rows,
    ingest_schema,
    quarantine_part,
    read_table,
    sales_lines,
    typed_part,
    with_lines,
)
from demandlens.sources.storage import run_folder
from demandlens.sources.writers import open_file_per_folder, publish


def write_sales_table(lines: DataFrame, path: str) -> None:
    """Writes typed lines partitioned by order year, so reports on a year read only that year."""
    with open_file_per_folder(lines.sparkSession):
        lines.write.mode("errorifexists").partitionBy("year").parquet(path)


def read_sales_table(spark: SparkSession, path: str, extra: list[str] | None = None) -> DataFrame:
    """Reads a typed sales table back in its column order; one without rows gives none."""
    schema = ingest_schema(spark)
    for name in extra or []:
        schema = schema.add(name, "timestamp")
    return spark.read.schema(schema).parquet(path).select(*TYPED_COLUMNS, *(extra or []))


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The quarantined rows of an ingest table, exactly as received."""
    return quarantine_part(spark.read.schema(ingest_schema(spark)).parquet(path))


def ingest_order_lines(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Reads the raw extract with its declared schema, types it and writes the sales table with its quarantine.

    Rows whose order date is not a real day-first date are quarantined
    unchanged; all others, repeats included, form the typed sales table. Both
    are written by one pass over the extract: the sales table, partitioned by
    order year, to ``lines/part=sales``, and the quarantine beside it with the
    original text of the values typing changed (:func:`read_quarantine`). Returns
    the sales table as written.
    """
    raw = read_table(spark, tables_dir, "order_lines")
    folder = run_folder(spark, "ingest_order_lines", output_dir)
    ingest_rows(raw).write.mode("errorifexists").partitionBy("part", "year").parquet(f"{folder}/lines")
    return typed_part(spark.read.schema(ingest_schema(spark)).parquet(f"{folder}/lines"))


def merge_line_amendments(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Upserts the amendments into the typed sales table: the latest amendment per line decides.

    Writes the sales table, amended on the way, and the amendments set aside, and
    returns the table. Later amendments are applied to it in place by
    :func:`demandlens.operators.sales_table.upsert_amendments`; the same ones again change nothing.
    """
    lines = sales_lines(read_table(spark, tables_dir, "order_lines"))
    amendments = read_table(spark, tables_dir, "line_amendments")
    folder = run_folder(spark, "merge_line_amendments", output_dir)
    create_sales_table(lines, f"{folder}/sales", amendments)
    set_aside(amendments, known_row_ids(amendments, lines)).write.mode("errorifexists").parquet(f"{folder}/set_aside")
    return read_amended_sales(spark, f"{folder}/sales")


def publish_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publishes a result table (the state revenue table) as CSV, then again as Parquet over the same folder.

    The second write uses overwrite, which replaces the folder's content as a
    whole: it commits a newer version that readers take, and deletes nothing.
    Returns the publish record of the final write, whose path any reader can read.
    """
    from demandlens.plans.reports import state_sales

    result = state_sales(spark, tables_dir)
    target = f"{run_folder(spark, 'publish_report', output_dir)}/state_sales"
    publish(result, target, "csv", overwrite=False)
    return publish(result, target, "parquet", overwrite=True)


_TYPED_SELECT = ", ".join(c if c != "loaded_at" else "CAST(loaded_at AS TIMESTAMP) AS loaded_at" for c in TYPED_COLUMNS)

INGEST_ORDER_LINES_SQL = with_lines(f"SELECT {_TYPED_SELECT} FROM lines")

MERGE_LINE_AMENDMENTS_SQL = with_lines(f"""
, am AS (SELECT DISTINCT * FROM line_amendments),
ok AS (SELECT * FROM am WHERE action IS NOT NULL AND row_id IN (SELECT row_id FROM lines)),
marked AS (
  SELECT row_id, action, amended_at, struct_pack(t := amended_at, i := amendment_id) AS o,
         CASE WHEN isnan(sales) THEN NULL ELSE sales END AS s,
         ship_mode AS m,
         CASE WHEN regexp_full_match(trim(ship_date), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN CAST(try_strptime(trim(ship_date), '%d/%m/%Y') AS DATE) END AS d
  FROM ok
),
patch AS (
  SELECT row_id,
         arg_max(action, o) = 'cancel' AS cancelled,
         arg_max(s, o) FILTER (WHERE action = 'update' AND s IS NOT NULL) AS new_sales,
         arg_max(m, o) FILTER (WHERE action = 'update' AND m IS NOT NULL) AS new_mode,
         arg_max(d, o) FILTER (WHERE action = 'update' AND d IS NOT NULL) AS new_ship,
         CAST(arg_max(amended_at, o) AS TIMESTAMP) AS amended_at
  FROM marked GROUP BY row_id
),
merged AS (
  SELECT l.* REPLACE (
           COALESCE(p.new_sales, l.sales) AS sales,
           COALESCE(p.new_mode, l.ship_mode) AS ship_mode,
           COALESCE(p.new_ship, l.ship_date) AS ship_date,
           CAST(date_diff('day', l.order_date, COALESCE(p.new_ship, l.ship_date)) AS INTEGER) AS ship_lag,
           CAST(l.loaded_at AS TIMESTAMP) AS loaded_at),
         p.amended_at
  FROM lines l LEFT JOIN patch p ON l.row_id = p.row_id
  WHERE NOT COALESCE(p.cancelled, false)
)
SELECT {", ".join(TYPED_COLUMNS)}, amended_at FROM merged
""")
