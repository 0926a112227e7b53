"""Every version of each sales line, and the sales table as it stood at a given time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlens.functions.dates import parse_day_first
from demandlens.functions.numeric import nan_to_null
from demandlens.operators.amendments import apply_patch
from demandlens.sources.order_lines import TYPED_COLUMNS


def patch_versions(amendments: DataFrame) -> DataFrame:
    """What the amendments of each line add up to after each of their instants, and before the first.

    The columns of :func:`demandlens.operators.amendments.amendment_patch`, with
    ``valid_from`` (null before the first instant) and ``valid_to`` (null after the last).
    """
    order = Window.partitionBy("row_id").orderBy("amended_at", "amendment_id")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def latest(value: Column) -> Column:
        return F.last(F.when(F.col("action") == "update", value), ignorenulls=True).over(so_far)

    states = amendments.select(
        "row_id",
        (F.col("action") == "cancel").alias("__cancelled"),
        latest(nan_to_null("sales")).alias("__sales"),
        latest(F.col("ship_mode")).alias("__ship_mode"),
        latest(parse_day_first("ship_date")).alias("__ship_date"),
        F.col("amended_at").alias("__amended_at"),
        F.col("amended_at").alias("valid_from"),
        F.lead("amended_at").over(order).alias("valid_to"),
    )
    states = states.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))  # one per instant
    unamended = amendments.groupBy("row_id").agg(F.min("amended_at").alias("valid_to"))
    return states.unionByName(unamended, allowMissingColumns=True)


def line_history(lines: DataFrame, amendments: DataFrame) -> DataFrame:
    """The typed columns and ``amended_at`` of each line at each time, with ``valid_from`` and ``valid_to``.

    A version starts when the line is loaded or amended and ends with the next
    amendment; the current one has a null ``valid_to``. While a line is cancelled it has
    no version. Amendments made before their line was loaded count from then on.
    Those without an action or a line change nothing. Repeated lines have versions each.

    Amended lines are shuffled once, to meet their amendments.
    """
    patches = patch_versions(amendments.where(F.col("action").isNotNull()))
    versions = apply_patch(lines, patches, "valid_from", "valid_to")
    versions = versions.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("loaded_at")))
    return versions.withColumn("valid_from", F.greatest("loaded_at", "valid_from"))


def as_of(history: DataFrame, instant: dt.datetime) -> DataFrame:
    """The typed sales lines as they stood at ``instant``, for any report: ``Tables(folder, sales=as_of(...))``."""
    at = F.lit(instant).cast("timestamp")
    valid = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(valid).select(*TYPED_COLUMNS)
