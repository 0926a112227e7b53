"""The order-line extract: declared schemas, typing, quarantine and the sales view.

The extract is read with a declared schema (never inferred). Typing is a pure
projection, so a report that needs three columns makes Spark read three
columns; the only row filter is the usable-order-date test.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandlens.functions.dates import calendar_columns, parse_day_first
from demandlens.functions.numeric import nan_to_null

RAW_ORDER_LINES_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("ship_date", T.StringType()),
        T.StructField("ship_mode", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("sub_category", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("sales", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

LINE_AMENDMENTS_SCHEMA = T.StructType(
    [
        T.StructField("amendment_id", T.LongType()),
        T.StructField("row_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("amended_at", T.TimestampType()),
        T.StructField("action", T.StringType()),
        T.StructField("sales", T.DoubleType()),
        T.StructField("ship_date", T.StringType()),
        T.StructField("ship_mode", T.StringType()),
    ]
)

FORECAST_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("segment_type", T.StringType()),
        T.StructField("segment_value", T.StringType()),
        T.StructField("horizon", T.IntegerType()),
    ]
)

STATE_CODES_SCHEMA = T.StructType([T.StructField("state", T.StringType()), T.StructField("state_code", T.StringType())])
RETAIL_CALENDAR_SCHEMA = T.StructType([T.StructField("month", T.IntegerType()), T.StructField("likely_cause", T.StringType())])
STOCK_STRATEGIES_SCHEMA = T.StructType([T.StructField("label", T.StringType()), T.StructField("strategy", T.StringType())])

SCHEMAS = {
    "order_lines": RAW_ORDER_LINES_SCHEMA,
    "line_amendments": LINE_AMENDMENTS_SCHEMA,
    "forecast_requests": FORECAST_REQUESTS_SCHEMA,
    "state_codes": STATE_CODES_SCHEMA,
    "retail_calendar": RETAIL_CALENDAR_SCHEMA,
    "stock_strategies": STOCK_STRATEGIES_SCHEMA,
}

CALENDAR_COLUMNS = ["year", "month", "quarter", "week", "day_of_week", "season", "ship_lag"]
TYPED_COLUMNS = [f.name for f in RAW_ORDER_LINES_SCHEMA.fields] + CALENDAR_COLUMNS


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


@dataclass(frozen=True)
class Tables:
    """A folder of tables whose order lines come from somewhere else. Every report takes this in place of a folder.

    ``extract`` is a raw extract with the columns of ``RAW_ORDER_LINES_SCHEMA``,
    such as :func:`demandlens.sources.csv.read_sales_csv` gives. ``sales`` is a
    typed sales table; reports on it skip the parsing, and read only the years they ask for.
    """

    folder: str
    extract: DataFrame | None = None
    sales: DataFrame | None = None


def read_table(spark: SparkSession, tables_dir: str | Tables, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema."""
    if isinstance(tables_dir, Tables):
        if name == "order_lines" and (tables_dir.extract is not None or tables_dir.sales is not None):
            if tables_dir.extract is None:
                raise ValueError("this report needs the raw extract, not the typed sales table")
            return tables_dir.extract
        tables_dir = tables_dir.folder
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_order_lines(spark: SparkSession, path: str) -> DataFrame:
    """The raw extract exactly as stored, with the declared schema."""
    return spark.read.schema(RAW_ORDER_LINES_SCHEMA).parquet(path)


def _typed_projection(raw: DataFrame) -> list[Column]:
    order_date = parse_day_first("order_date")
    ship_date = parse_day_first("ship_date")
    cols: list[Column] = []
    for f in RAW_ORDER_LINES_SCHEMA.fields:
        if f.name == "order_date":
            cols.append(order_date.alias("order_date"))
        elif f.name == "ship_date":
            cols.append(ship_date.alias("ship_date"))
        elif f.name == "sales":
            cols.append(nan_to_null("sales").alias("sales"))
        else:
            cols.append(F.col(f.name))
    return cols


def type_lines(raw: DataFrame) -> DataFrame:
    """Typed and enriched lines, including those whose order date is unusable (null).

    Source text is neither trimmed nor recased; only the two dates are parsed and
    NaN sales become null. The calendar fields of :func:`calendar_columns` are added.
    """
    typed = raw.select(*_typed_projection(raw))
    return typed.withColumns(calendar_columns("order_date", "ship_date"))


def usable_order_date(raw_order_date: str | Column = "order_date") -> Column:
    """True when the raw order-date text parses as a real day-first date."""
    return parse_day_first(raw_order_date).isNotNull()


def sales_lines(raw: DataFrame) -> DataFrame:
    """The typed sales table: every raw row with a usable order date, repeats kept."""
    return type_lines(raw.where(usable_order_date("order_date")))


def quarantined_lines(raw: DataFrame) -> DataFrame:
    """Raw rows, unchanged, whose order date cannot be used."""
    return raw.where(~F.coalesce(usable_order_date("order_date"), F.lit(False)))


# Original values of the columns that typing changes, kept on quarantined rows
# only (null elsewhere), so those rows can be given back exactly as received.
HELD_ORIGINALS = {"order_date": "order_date_text", "ship_date": "ship_date_text", "sales": "sales_received"}


def ingest_rows(raw: DataFrame) -> DataFrame:
    """Every raw row once, typed: the sales lines and the quarantine in one frame.

    A row whose order date cannot be used has a null ``year`` and carries the
    original text of its dates and its sales as received; other rows carry
    nulls there. ``part`` is ``sales`` or ``quarantine``. Written partitioned by
    it, the two lie in folders of their own after one pass over the extract (:func:`typed_part`,
    :func:`quarantine_part`).
    """
    held = ~F.coalesce(usable_order_date("order_date"), F.lit(False))
    originals = [F.when(held, F.col(c)).alias(name) for c, name in HELD_ORIGINALS.items()]
    typed = raw.select(*_typed_projection(raw), *originals).withColumns(calendar_columns("order_date", "ship_date"))
    return typed.withColumn("part", F.when(F.col("year").isNull(), F.lit("quarantine")).otherwise(F.lit("sales")))


def ingest_schema(spark: SparkSession) -> T.StructType:
    """The columns :func:`ingest_rows` gives, for reading what may be an empty table."""
    return ingest_rows(spark.createDataFrame([], RAW_ORDER_LINES_SCHEMA)).schema


def typed_part(ingested: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The typed sales lines of an :func:`ingest_rows` frame or table."""
    return ingested.where(F.col("part") == "sales").select(*TYPED_COLUMNS, *(extra or []))


def quarantine_part(ingested: DataFrame) -> DataFrame:
    """The quarantined rows of an :func:`ingest_rows` frame or table, exactly as received."""
    cols = [
        (F.col(HELD_ORIGINALS[f.name]) if f.name in HELD_ORIGINALS else F.col(f.name)).cast(f.dataType).alias(f.name)
        for f in RAW_ORDER_LINES_SCHEMA.fields
    ]
    return ingested.where(F.col("part") == "quarantine").select(*cols)


def load_sales(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Typed sales lines of ``tables_dir/order_lines.parquet``, or of the source that stands in for it."""
    if isinstance(tables_dir, Tables) and tables_dir.sales is not None:
        return tables_dir.sales
    return sales_lines(read_table(spark, tables_dir, "order_lines"))


# The typed sales table in DuckDB SQL, used by the tests as an independent
# statement of the typing rules: ``WITH lines AS (...)`` over ``order_lines``.
_DAY_FIRST_SQL = (
    "CASE WHEN regexp_full_match(trim({c}), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
    "THEN CAST(try_strptime(trim({c}), '%d/%m/%Y') AS DATE) END"
)

TYPED_LINES_SQL = f"""
typed AS (
  SELECT row_id, order_id,
         {_DAY_FIRST_SQL.format(c='order_date')} AS order_date,
         {_DAY_FIRST_SQL.format(c='ship_date')} AS ship_date,
         ship_mode, customer_id, customer_name, segment, country, city, state, postal_code, region,
         product_id, category, sub_category, product_name,
         CASE WHEN isnan(sales) THEN NULL ELSE sales END AS sales,
         loaded_at
  FROM order_lines
),
lines AS (
  SELECT *,
         CAST(year(order_date) AS INTEGER) AS year,
         CAST(month(order_date) AS INTEGER) AS month,
         CAST(quarter(order_date) AS INTEGER) AS quarter,
         CAST(weekofyear(order_date) AS INTEGER) AS week,
         CAST(isodow(order_date) - 1 AS INTEGER) AS day_of_week,
         CASE WHEN month(order_date) IN (12, 1, 2) THEN 'Winter'
              WHEN month(order_date) IN (3, 4, 5) THEN 'Spring'
              WHEN month(order_date) IN (6, 7, 8) THEN 'Summer'
              ELSE 'Autumn' END AS season,
         CAST(date_diff('day', order_date, ship_date) AS INTEGER) AS ship_lag
  FROM typed
  WHERE order_date IS NOT NULL
)"""

# Exact money sum in DuckDB, matching demandlens.functions.numeric.revenue.
REVENUE_SQL = "COALESCE(CAST(SUM({c}) AS DOUBLE), 0.0)"
EXACT_MEAN_SQL = "(CAST(SUM({c}) AS DOUBLE)) / COUNT({c})"
ROUND_EVEN_SQL = "(round_even(({x}) * {scale}, 0) / {scale})"


def revenue_sql(c: str = "sales") -> str:
    return REVENUE_SQL.format(c=c)


def exact_mean_sql(c: str = "sales") -> str:
    return EXACT_MEAN_SQL.format(c=c)


def round_even_sql(x: str, digits: int = 2) -> str:
    return ROUND_EVEN_SQL.format(x=x, scale=float(10**digits))


def with_lines(select_sql: str) -> str:
    """Prefixes ``select_sql`` with the typed-lines CTE."""
    return "WITH " + TYPED_LINES_SQL + "\n" + select_sql
