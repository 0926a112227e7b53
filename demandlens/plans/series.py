"""Series preparation jobs over monthly and weekly revenue per category.

Each job builds the per-category series with one aggregate and then applies a
keyed window operator, so every category is processed alone but all in one job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.operators import aggregates as agg
from demandlens.operators import series as ser
from demandlens.sources.order_lines import load_sales, revenue_sql, with_lines

KEYS = ["category"]


def category_monthly(spark: SparkSession, tables_dir: str, keys: Sequence[str] = KEYS) -> DataFrame:
    return agg.monthly_sales(load_sales(spark, tables_dir), keys)


_MONTHLY_CTE = f"""
, s AS (
  SELECT category, CAST(date_trunc('month', order_date) AS DATE) AS ds, {revenue_sql()} AS y
  FROM lines WHERE category IS NOT NULL GROUP BY 1, 2
)"""


def _sql(select: str) -> str:
    return with_lines(_MONTHLY_CTE + "\n" + select)


def lag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three lags, the mean of the three previous values, month and quarter per category."""
    return ser.lag_features(category_monthly(spark, tables_dir), KEYS, 3)


LAG_FEATURES_SQL = _sql("""
, l AS (
  SELECT category, ds, y,
         LAG(y, 1) OVER w AS lag1, LAG(y, 2) OVER w AS lag2, LAG(y, 3) OVER w AS lag3,
         ROW_NUMBER() OVER w AS pos
  FROM s WINDOW w AS (PARTITION BY category ORDER BY ds)
)
SELECT category, ds, y, lag1, lag2, lag3, (0.0 + lag3 + lag2 + lag1) / 3.0 AS roll3,
       CAST(month(ds) AS INTEGER) AS month, CAST(quarter(ds) AS INTEGER) AS quarter
FROM l WHERE pos > 3
""")


def rolling_stats(spark: SparkSession, tables_dir: str, window: int = 8) -> DataFrame:
    """Trailing eight-week mean and sample deviation of weekly revenue per category."""
    weekly = agg.weekly_sales(load_sales(spark, tables_dir), KEYS)
    return ser.rolling_stats(weekly, KEYS, window)


ROLLING_STATS_SQL = with_lines(f"""
, s AS (
  SELECT category, CAST(date_trunc('week', order_date) AS DATE) AS ds, {revenue_sql()} AS y
  FROM lines WHERE category IS NOT NULL GROUP BY 1, 2
)
SELECT category, ds, y,
       AVG(y) OVER w AS roll_mean, STDDEV_SAMP(y) OVER w AS roll_std
FROM s WINDOW w AS (PARTITION BY category ORDER BY ds ROWS BETWEEN 7 PRECEDING AND CURRENT ROW)
""")


def sequence_windows(spark: SparkSession, tables_dir: str, window: int = 6) -> DataFrame:
    """Six consecutive monthly values and the next one, per category."""
    return ser.sequences(category_monthly(spark, tables_dir), KEYS, window)


SEQUENCE_WINDOWS_SQL = _sql("""
, l AS (
  SELECT category, ds,
         [LAG(y, 6) OVER w, LAG(y, 5) OVER w, LAG(y, 4) OVER w, LAG(y, 3) OVER w, LAG(y, 2) OVER w, LAG(y, 1) OVER w] AS x,
         y AS target, ROW_NUMBER() OVER w AS pos
  FROM s WINDOW w AS (PARTITION BY category ORDER BY ds)
)
SELECT category, ds, x, target FROM l WHERE pos > 6
""")


def seasonal_decomposition(spark: SparkSession, tables_dir: str, period: int = 12) -> DataFrame:
    """Classical additive trend, seasonal and residual parts per category, period 12."""
    return ser.decompose(category_monthly(spark, tables_dir), KEYS, period)


def first_last_months(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first and last ``n`` months of each category's series."""
    return ser.edge_periods(category_monthly(spark, tables_dir), KEYS, n)


FIRST_LAST_MONTHS_SQL = _sql("""
, r AS (
  SELECT category, ds, y,
         ROW_NUMBER() OVER (PARTITION BY category ORDER BY ds) AS f,
         ROW_NUMBER() OVER (PARTITION BY category ORDER BY ds DESC) AS b
  FROM s
)
SELECT category, ds, y, 'first' AS edge FROM r WHERE f <= 5
UNION ALL
SELECT category, ds, y, 'last' FROM r WHERE b <= 5
""")


def holdout_split(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Marks each category's last ``n`` months test and the rest train."""
    return ser.holdout_split(category_monthly(spark, tables_dir), KEYS, n)


HOLDOUT_SPLIT_SQL = _sql("""
SELECT category, ds, y,
       CASE WHEN ROW_NUMBER() OVER (PARTITION BY category ORDER BY ds DESC) <= 3 THEN 'test' ELSE 'train' END AS part
FROM s
""")


def future_periods(spark: SparkSession, tables_dir: str, horizon: int = 3) -> DataFrame:
    """Observed months of each category plus the next ``horizon`` month starts."""
    return ser.future_periods(category_monthly(spark, tables_dir), KEYS, horizon)


FUTURE_PERIODS_SQL = _sql("""
SELECT category, ds, false AS is_future FROM s
UNION ALL
SELECT category, CAST(max(ds) + INTERVAL (h) MONTH AS DATE), true
FROM s, range(1, 4) t(h) GROUP BY category, h
""")


def minmax_scaled_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's monthly revenue scaled to [0, 1] by its min and max."""
    return ser.minmax_scale(category_monthly(spark, tables_dir), KEYS).select("category", "ds", "y", "y_scaled")


MINMAX_SCALED_SERIES_SQL = _sql("""
SELECT category, ds, y,
       CASE WHEN MAX(y) OVER p = MIN(y) OVER p THEN 0.0
            ELSE (y - MIN(y) OVER p) / (MAX(y) OVER p - MIN(y) OVER p) END AS y_scaled
FROM s WINDOW p AS (PARTITION BY category)
""")


def first_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change from the previous month with lines, per category."""
    return ser.difference(category_monthly(spark, tables_dir), KEYS, 1)


FIRST_DIFFERENCES_SQL = _sql("""
, d AS (
  SELECT category, ds, y - LAG(y) OVER w AS diff, ROW_NUMBER() OVER w AS pos
  FROM s WINDOW w AS (PARTITION BY category ORDER BY ds)
)
SELECT category, ds, diff FROM d WHERE pos > 1
""")


def stack_segments(lines: DataFrame, dimensions: Sequence[str] = ("category", "region")) -> DataFrame:
    """Each line once per dimension as ``(segment_type, segment)``: a UNION ALL in one scan."""
    pairs = F.array(*[F.struct(F.lit(d).alias("segment_type"), F.col(d).cast("string").alias("segment")) for d in dimensions])
    return lines.select(F.inline(pairs), "order_date", "sales").where(F.col("segment").isNotNull())


def stacked_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue per overlapping segment: every category and every region."""
    stacked = stack_segments(load_sales(spark, tables_dir))
    return agg.monthly_sales(stacked, ["segment_type", "segment"]).select("segment_type", "segment", "ds", "y")


STACKED_SEGMENTS_SQL = with_lines(f"""
, st AS (
  SELECT 'category' AS segment_type, category AS segment, order_date, sales FROM lines WHERE category IS NOT NULL
  UNION ALL
  SELECT 'region', region, order_date, sales FROM lines WHERE region IS NOT NULL
)
SELECT segment_type, segment, CAST(date_trunc('month', order_date) AS DATE) AS ds, {revenue_sql()} AS y
FROM st GROUP BY 1, 2, 3
""")


SEASONAL_DECOMPOSITION_SQL = _sql("""
, b AS (
  SELECT category, ds, y,
         ROW_NUMBER() OVER w - 1 AS pos,
         COUNT(*) OVER (PARTITION BY category) AS n,
         date_diff('month', MIN(ds) OVER (PARTITION BY category), MAX(ds) OVER (PARTITION BY category)) + 1 AS span,
         AVG(y) OVER (PARTITION BY category ORDER BY ds ROWS BETWEEN 6 PRECEDING AND 5 FOLLOWING) AS a1,
         AVG(y) OVER (PARTITION BY category ORDER BY ds ROWS BETWEEN 5 PRECEDING AND 6 FOLLOWING) AS a2
  FROM s WINDOW w AS (PARTITION BY category ORDER BY ds)
),
t AS (SELECT *, CASE WHEN pos >= 6 AND pos < n - 6 THEN (a1 + a2) / 2 END AS trend FROM b),
ph AS (SELECT category, pos % 12 AS phase, AVG(y - trend) AS pm FROM t GROUP BY 1, 2),
c AS (SELECT category, SUM(pm) / 12 AS centre FROM ph GROUP BY 1)
SELECT t.category, t.ds, t.y, t.trend, ph.pm - c.centre AS seasonal, t.y - t.trend - (ph.pm - c.centre) AS resid,
       CASE WHEN t.span = t.n THEN 'ok' ELSE 'gapped' END AS status
FROM t JOIN ph ON t.category = ph.category AND t.pos % 12 = ph.phase JOIN c ON t.category = c.category
WHERE t.n >= 24
UNION ALL
SELECT category, NULL, NULL, NULL, NULL, NULL, 'short' FROM t WHERE n < 24 GROUP BY category
""")
