"""Jobs that explain figures of the dashboard: what drives an unusual week, how far forecasts can be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandlens.operators import aggregates as agg
from demandlens.operators import anomalies as an
from demandlens.operators import drivers, replay
from demandlens.plans.anomalies import WEEKLY_SCORES_SQL
from demandlens.sources.order_lines import Tables, load_sales, with_lines
from demandlens.sources.storage import cut_lineage, run_folder, write_and_reread


def unusual_week_drivers(spark: SparkSession, tables_dir: str | Tables, window: int = 8, threshold: float = 2.0) -> DataFrame:
    """What each category, region, state, customer segment and customer added to or took from every unusual week.

    Answers questions such as what causes the November spike. The lines are read
    twice: for the weekly totals, which tell the unusual weeks, and for the
    revenue per week and member of the weeks these are compared with.
    """
    lines = load_sales(spark, tables_dir)
    weekly = cut_lineage(agg.weekly_sales(lines))
    flags = an.zscore_anomalies(weekly, (), window, threshold)
    return drivers.week_drivers(lines, flags, window)


UNUSUAL_WEEK_DRIVERS_SQL = with_lines(
    WEEKLY_SCORES_SQL
    + """
, numbered AS (SELECT *, ROW_NUMBER() OVER (ORDER BY ds) AS n FROM scored),
windows AS (
  SELECT s.ds, s.y - s.roll_mean AS above, w.ds AS wk, COUNT(*) OVER (PARTITION BY s.ds) AS weeks
  FROM numbered s JOIN numbered w ON w.n BETWEEN s.n - 7 AND s.n
  WHERE abs(s.z_score) > 2
),
members AS (
  SELECT CAST(date_trunc('week', order_date) AS DATE) AS wk, sales,
         unnest(['category', 'sub_category', 'region', 'state', 'segment', 'customer_id']) AS dimension,
         unnest([category, sub_category, region, state, segment, customer_id]) AS member
  FROM lines
),
totals AS (
  SELECT w.ds, w.above, w.weeks, m.dimension, m.member,
         COALESCE(CAST(SUM(m.sales) FILTER (WHERE m.wk = w.ds) AS DOUBLE), 0) AS sales,
         COALESCE(CAST(SUM(m.sales) AS DOUBLE), 0) / w.weeks AS usual
  FROM windows w JOIN members m ON m.wk = w.wk
  GROUP BY w.ds, w.above, w.weeks, m.dimension, m.member
)
SELECT ds, dimension, member, sales, usual, sales - usual AS excess, (sales - usual) / above * 100 AS share FROM totals
"""
)


def forecast_replay(spark: SparkSession, tables_dir: str | Tables, output_dir: str | None = None) -> DataFrame:
    """The forecasts the dashboard would have shown at every past month start, beside last year's and the final revenue.

    Also writes the mean absolute errors per segment and step, of the forecasts
    and of simply repeating last year, to ``accuracy`` in a new run folder.
    """
    folder = run_folder(spark, "forecast_replay", output_dir)
    replayed = write_and_reread(replay.replay_forecasts(load_sales(spark, tables_dir)), f"{folder}/forecasts")
    write_and_reread(replay.replay_accuracy(replayed), f"{folder}/accuracy", partitions=1)
    return replayed
