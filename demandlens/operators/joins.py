"""Lookups and alignments expressed as equi-joins.

Lookups (state codes, the retail calendar, stocking advice) are fixed-size
tables. They are broadcast only after their row count has been checked against
a bound; past the bound the join is left to Spark's shuffle join (and AQE,
which can still switch to a broadcast from runtime sizes).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup we are willing to ship whole to every executor.
MAX_BROADCAST_ROWS = 100_000
# Keys that :func:`apart` tells from each other. Its table has at most a 64th as many rows.
_PLACES = 1 << 26


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df`` unchanged."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def apart(df: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows of ``df`` whose ``key``, a whole number, may be among those of ``keys``, and all other rows.

    When few rows of a large table have a match, only the first part needs a join
    by shuffle. Every task gets a table of bits of bounded size, one bit per key; keys
    that are equal modulo its size share one. Null keys are in the first part.
    """
    word, bit = F.expr(f"({key} & {_PLACES - 1}) div 64").alias("__word"), F.expr(f"shiftleft(1L, cast({key} & 63 AS INT))")
    held = keys.where(F.col(key).isNotNull()).groupBy(word).agg(F.bit_or(bit).alias("__bits"))
    marked = df.withColumn("__word", word).join(F.broadcast(held), "__word", "left")
    may = F.col(key).isNull() | (F.coalesce(F.col("__bits").bitwiseAND(bit), F.lit(0)) != 0)
    return marked.where(may).select(*df.columns), marked.where(~may).select(*df.columns)


def lookup_join(df: DataFrame, lookup: DataFrame, on: str | Sequence[str], max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Left join of ``df`` to a small lookup; unmatched rows keep nulls."""
    return df.join(bounded_broadcast(lookup, max_rows), on=on, how="left")


def with_state_code(df: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Adds ``state_code`` by exact state name; unknown names get null."""
    return lookup_join(df, state_codes.select("state", "state_code"), "state")


def with_retail_event(series: DataFrame, calendar: DataFrame, date_col: str = "ds") -> DataFrame:
    """Adds ``likely_cause``, the calendar's event for the month of ``date_col``."""
    keyed = series.withColumn("__m", F.month(date_col))
    cal = calendar.select(F.col("month").alias("__m"), "likely_cause")
    return lookup_join(keyed, cal, "__m").drop("__m")


def align_forecast(forecast: DataFrame, actuals: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Pairs forecast rows with actuals on ``keys + ds``; forecast dates without actuals drop out."""
    return forecast.join(actuals, on=[*keys, "ds"], how="inner")
