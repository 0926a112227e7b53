"""Structured Streaming jobs over the order-line extract and its amendments.

Rows land as Parquet files in a landing folder. Every job reads them with the
declared schema, applies the same typing as the batch jobs and keeps its
progress in a checkpoint folder, so a stop and restart resumes where it left
off without losing or repeating rows.

Two sink patterns are used:

* Append-only results (the typed table with its quarantine partition) go to
  Spark's file sink, which is exactly-once with its checkpoint.
* Running aggregates and per-batch results (set-aside amendments, new orders) go
  out through ``foreachBatch`` as versioned folders:
  batch ``N`` writes ``<table>/batch_id=N/attempt=<id>`` and then a commit
  record. A batch replayed after a failure writes a new attempt; nothing is
  deleted. Readers open the newest committed version (complete results), or a few
  folders that hold the rows of all batches (appended results).

Late lines are never dropped: the weekly aggregates keep one state row per
week (bounded by the calendar), so no watermark is needed. The only watermark
bounds how long the KPI job remembers an order id (see :func:`start_sales_kpis`).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from demandlens.functions.dates import period_start
from demandlens.functions.numeric import MONEY_SCALE, money_total
from demandlens.operators.anomalies import zscore_anomalies
from demandlens.operators.sales_table import upsert_amendments
from demandlens.sources.order_lines import (
    LINE_AMENDMENTS_SCHEMA,
    RAW_ORDER_LINES_SCHEMA,
    ingest_rows,
    ingest_schema,
    quarantine_part,
    sales_lines,
    typed_part,
)
from demandlens.sources.storage import names_in, write_marker

COMMITS = "_commits"
#: A batch takes landed files up to this size together, so that a load made of many files is spread over all tasks at once.
BYTES_PER_BATCH = 2_000_000_000


def read_line_stream(spark: SparkSession, landing_dir: str, bytes_per_trigger: int = BYTES_PER_BATCH) -> DataFrame:
    """The raw extract as a stream of landed Parquet files, oldest file first."""
    return _read_landed(spark, landing_dir, RAW_ORDER_LINES_SCHEMA, bytes_per_trigger)


def read_amendment_stream(spark: SparkSession, landing_dir: str, bytes_per_trigger: int = BYTES_PER_BATCH) -> DataFrame:
    return _read_landed(spark, landing_dir, LINE_AMENDMENTS_SCHEMA, bytes_per_trigger)


def _read_landed(spark: SparkSession, landing_dir: str, schema: T.StructType, bytes_per_trigger: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_trigger).parquet(landing_dir)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


# ------------------------------------------------------------------ versioned sinks


def _versioned_writer(table_dir: str):
    """``foreachBatch`` function writing each batch as a new attempt folder and then committing it.

    Batch ``N`` goes to ``<table>/batch_id=N/attempt=<id>``, then an empty file
    names that attempt. A batch replayed after a failure writes a fresh
    attempt instead of replacing the earlier one, so nothing is ever deleted;
    readers take one committed attempt per batch (replays of a batch hold the
    same rows).
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = "a" + uuid.uuid4().hex[:12]
        batch.write.mode("errorifexists").parquet(f"{table_dir}/batch_id={batch_id}/attempt={attempt}")
        write_marker(batch.sparkSession, f"{table_dir}/{COMMITS}/{batch_id}.{attempt}")

    return write


def _appending_writer(table_dir: str):
    """As :func:`_versioned_writer`, for results that are the rows of all batches together.

    A batch's folder also takes in the rows of earlier ones: counted from 1, batch
    ``n`` holds the last ``n & -n`` batches. So all rows up to any batch lie in at most
    one folder per binary digit of its number, and a row is copied as many times at most.
    """
    write = _versioned_writer(table_dir)

    def append(batch: DataFrame, batch_id: int) -> None:
        number = batch_id + 1
        first = number - (number & -number)
        earlier = _covering(number - 1, first)
        if earlier:
            done = committed_versions(batch.sparkSession, table_dir)
            batch = batch.unionByName(batch.sparkSession.read.schema(batch.schema).parquet(*[done[b] for b in earlier]))
        write(batch, batch_id)

    return append


def _covering(last: int, first: int = 0) -> list[int]:
    """Ids of the batches whose folders hold batches ``first + 1`` to ``last``, counted from 1, each once."""
    ids = []
    while last > first:
        ids.append(last - 1)
        last -= last & -last
    return ids


def committed_versions(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """Folder of the committed output of every batch, by batch id, from one listing of names."""
    chosen: dict[int, str] = {}
    for name in names_in(spark, f"{table_dir}/{COMMITS}"):
        batch_id, attempt = name.split(".")
        chosen.setdefault(int(batch_id), f"{table_dir}/batch_id={batch_id}/attempt={attempt}")
    return chosen


def read_latest_version(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    """The newest committed version of a complete-mode result; empty before the first commit."""
    done = committed_versions(spark, table_dir)
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(done[max(done)])


def read_appended(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    """The rows of all committed batches of an appended result; empty before the first commit."""
    done = committed_versions(spark, table_dir)
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[done[b] for b in _covering(max(done) + 1)])


# ------------------------------------------------------------------ ingest


def start_ingest(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> list[StreamingQuery]:
    """Continuous typing of landed lines into the sales table and its quarantine (exactly once).

    One query reads each landed file once and writes the rows of
    :func:`demandlens.sources.order_lines.ingest_rows` to a file sink
    partitioned by part (``sales`` or ``quarantine``) and order year, so the two
    lie in folders of their own; :func:`read_streamed_sales` and
    :func:`read_streamed_quarantine` read one each.
    """
    rows = ingest_rows(read_line_stream(spark, landing_dir))
    query = _trigger(
        rows.writeStream.format("parquet").partitionBy("part", "year")
        .option("path", table_dir).option("checkpointLocation", f"{checkpoint_dir}/lines"),
        available_now,
        interval,
    ).start()
    return [query]


def read_streamed_sales(spark: SparkSession, table_dir: str) -> DataFrame:
    """The typed sales table written by :func:`start_ingest`, in the batch column order."""
    return typed_part(spark.read.schema(ingest_schema(spark)).parquet(table_dir))


def read_streamed_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """The quarantined rows written by :func:`start_ingest`, exactly as received."""
    return quarantine_part(spark.read.schema(ingest_schema(spark)).parquet(table_dir))


# ------------------------------------------------------------------ weekly revenue


def weekly_units(lines: DataFrame) -> DataFrame:
    return lines.groupBy(period_start("order_date", "week").alias("ds")).agg(
        F.coalesce(money_total("sales"), F.lit(0.0)).alias("u")
    )


WEEKLY_SCHEMA = "ds date, y double"


def start_weekly_sales(
    spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, available_now: bool = True, interval: str = "1 minute"
) -> StreamingQuery:
    """Weekly revenue kept current from the line stream; each batch publishes the whole weekly table."""
    weekly = weekly_units(sales_lines(read_line_stream(spark, landing_dir)))
    write = _versioned_writer(table_dir)

    def publish(batch: DataFrame, batch_id: int) -> None:
        write(batch.select("ds", (F.col("u") / F.lit(float(MONEY_SCALE))).alias("y")), batch_id)

    writer = weekly.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, interval).start()


def read_weekly_sales(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_latest_version(spark, table_dir, WEEKLY_SCHEMA)


ANOMALY_SCHEMA = "ds date, y double, z_score double, anomaly_z boolean"


def start_weekly_anomalies(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    window: int = 8,
    threshold: float = 2.0,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Rolling z-score flags on weekly revenue, republished whenever late lines revise a week."""
    weekly = weekly_units(sales_lines(read_line_stream(spark, landing_dir)))
    write = _versioned_writer(table_dir)

    def publish(batch: DataFrame, batch_id: int) -> None:
        series = batch.select("ds", (F.col("u") / F.lit(float(MONEY_SCALE))).alias("y"))
        flags = zscore_anomalies(series, (), window, threshold).select("ds", "y", "z_score", "anomaly_z")
        write(flags, batch_id)

    writer = weekly.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, interval).start()


def read_weekly_anomalies(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_latest_version(spark, table_dir, ANOMALY_SCHEMA)


# ------------------------------------------------------------------ running KPIs

TOTALS_SCHEMA = "u double, priced long, lines long, lag_sum long, lag_n long"
NEW_ORDERS_SCHEMA = "orders long"


def start_sales_kpis(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> list[StreamingQuery]:
    """Running headline figures from the line stream, as two queries.

    * Additive totals (revenue units, priced lines, lines, ship-lag sum and
      count) are one global aggregate: a single state row, published whole
      each batch.
    * Distinct orders: each order id is kept once, however late a line of it
      lands, and every batch publishes how many new ones it saw. The state holds
      one id per order, spread over the state store's partitions.
    """
    lines = sales_lines(read_line_stream(spark, landing_dir))
    totals = lines.groupBy().agg(
        F.coalesce(money_total("sales"), F.lit(0.0)).alias("u"),
        F.count("sales").alias("priced"),
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.col("ship_lag").cast("long")), F.lit(0).cast("long")).alias("lag_sum"),
        F.count("ship_lag").alias("lag_n"),
    )
    totals_query = _trigger(
        totals.writeStream.outputMode("complete")
        .foreachBatch(_versioned_writer(f"{table_dir}/totals"))
        .option("checkpointLocation", f"{checkpoint_dir}/totals"),
        available_now,
        interval,
    ).start()

    first_seen = lines.select("order_id").dropDuplicates(["order_id"])
    write_new = _appending_writer(f"{table_dir}/new_orders")

    def publish_new(batch: DataFrame, batch_id: int) -> None:
        write_new(batch.agg(F.count(F.lit(1)).alias("orders")), batch_id)

    orders_query = _trigger(
        first_seen.writeStream.outputMode("append")
        .foreachBatch(publish_new)
        .option("checkpointLocation", f"{checkpoint_dir}/new_orders"),
        available_now,
        interval,
    ).start()
    return [totals_query, orders_query]


def read_sales_kpis(spark: SparkSession, table_dir: str) -> DataFrame:
    """Headline figures from the newest committed totals and the sum of committed new-order counts."""
    totals = read_latest_version(spark, f"{table_dir}/totals", TOTALS_SCHEMA)
    new_orders = read_appended(spark, f"{table_dir}/new_orders", NEW_ORDERS_SCHEMA)
    orders = new_orders.agg(F.coalesce(F.sum("orders"), F.lit(0).cast("long")).alias("orders"))
    scale = F.lit(float(MONEY_SCALE))
    figures = totals.agg(
        F.coalesce(F.sum("u"), F.lit(0.0)).alias("__u"),
        F.sum("priced").alias("__p"),
        F.sum("lag_sum").alias("__ls"),
        F.sum("lag_n").alias("__ln"),
    )
    # two one-row results folded into one row
    stacked = figures.withColumn("orders", F.lit(None).cast("long")).unionByName(
        orders.select(*[F.lit(None).cast("long").alias(c) for c in ("__u", "__p", "__ls", "__ln")], "orders")
    )
    folded = stacked.agg(*[F.max(c).alias(c) for c in ("__u", "__p", "__ls", "__ln", "orders")])
    return folded.select(
        (F.col("__u") / scale).alias("revenue"),
        "orders",
        F.try_divide(F.col("__u") / scale, F.col("__p").cast("double")).alias("avg_line_value"),
        F.try_divide(F.col("__ls").cast("double"), F.col("__ln").cast("double")).alias("avg_ship_lag"),
    )


# ------------------------------------------------------------------ amendments

SET_ASIDE_SCHEMA = T.StructType([*LINE_AMENDMENTS_SCHEMA.fields, T.StructField("reason", T.StringType())])


def start_amendment_upsert(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    set_aside_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Continuous upsert of landed amendments into the sales table at ``table_dir``.

    The table is one that :func:`demandlens.operators.sales_table.create_sales_table`
    wrote. Each batch rewrites the ranges of row ids where it changes a line. The
    lines know which amendments they have taken, so late, repeated and out-of-order ones, and a
    batch replayed after a failure, end in the same table, and the stream keeps no state.
    Amendments with a null action or no line go to ``set_aside_dir`` with a reason.
    """
    write = _appending_writer(set_aside_dir)
    columns = SET_ASIDE_SCHEMA.names

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write(upsert_amendments(batch, table_dir).select(*columns), batch_id)

    writer = read_amendment_stream(spark, landing_dir).writeStream.foreachBatch(upsert)
    return _trigger(writer.option("checkpointLocation", checkpoint_dir), available_now, interval).start()


def read_set_aside(spark: SparkSession, set_aside_dir: str) -> DataFrame:
    """Every committed set-aside amendment with its reason, each once."""
    return read_appended(spark, set_aside_dir, SET_ASIDE_SCHEMA).dropDuplicates()
