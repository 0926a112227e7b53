"""A typed sales table that takes amendments: a change rewrites only the ranges of row ids it touches.

A version of the table is a list of folders, one per range of row ids. An upsert
writes the changed ranges to new folders and lists them with the untouched ones;
readers take the newest list. Amendments follow their lines within months and row
ids grow with time, so a night's amendments touch few ranges.

Beside its current values each line keeps which amendments gave them, in the column
``changes``, and a cancelled line stays in the files with that mark. So amendments may
come late, repeated and in any order. Only one job at a time may change a table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from demandlens.functions.dates import parse_day_first, ship_lag
from demandlens.functions.numeric import nan_to_null
from demandlens.operators.amendments import set_aside
from demandlens.operators.joins import MAX_BROADCAST_ROWS, apart, bounded_broadcast
from demandlens.sources.order_lines import TYPED_COLUMNS, ingest_schema
from demandlens.sources.storage import cut_lineage, names_in, write_marker
from demandlens.sources.writers import PUBLISHED, new_version, open_file_per_folder

RANGE_ROWS = 5_000_000
LISTS = "ranges"

_CHANGED = {"sales": "double", "ship_mode": "string", "ship_date": "date", "action": "string"}
_CHANGES = ",".join(f"{name}: struct<amended_at: timestamp, amendment_id: bigint, value: {kind}>" for name, kind in _CHANGED.items())
_CHANGES = f"struct<{_CHANGES}>"


def latest_changes(amendments: DataFrame) -> DataFrame:
    """Per amended line (``row_id, new``), the last value its updates give each field and its last action, with their amendments."""

    def latest(name: str, value: Column, given: Column) -> Column:
        return F.max(F.when(given, F.struct("amended_at", "amendment_id", value.alias("value")))).alias(name)

    given = {"sales": nan_to_null("sales"), "ship_mode": F.col("ship_mode"), "ship_date": parse_day_first("ship_date")}
    fields = [latest(name, value, (F.col("action") == "update") & value.isNotNull()) for name, value in given.items()]
    fields.append(latest("action", F.col("action"), F.lit(True)))
    return amendments.where(F.col("action").isNotNull()).groupBy("row_id").agg(F.struct(*fields).alias("new"))


def _later(name: str) -> Column:
    return F.greatest(F.col(f"changes.{name}"), F.col(f"new.{name}"))


def _amended(lines: DataFrame, new: DataFrame) -> DataFrame:
    """Stored lines with new changes applied. Few changes are sent to the lines; for many, the lines they change are shuffled."""
    if new.count() <= MAX_BROADCAST_ROWS:
        return _changed_lines(lines.join(F.broadcast(new), "row_id", "left"))
    touched, others = apart(lines, new, "row_id")
    changed = _changed_lines(touched.join(new, "row_id", "left")).repartitionByRange("row_id")
    return changed.unionByName(others)


def _changed_lines(joined: DataFrame) -> DataFrame:
    merged = F.struct(*[_later(name).alias(name) for name in _CHANGED])
    joined = joined.withColumn("changes", F.when(F.col("new").isNotNull(), merged).otherwise(F.col("changes")))
    current = {c: F.coalesce(F.col(f"changes.{c}.value"), F.col(c)) for c in ("sales", "ship_mode", "ship_date")}
    return joined.withColumns(current).withColumn("ship_lag", ship_lag("order_date", "ship_date")).select(*TYPED_COLUMNS, "changes")


def _range_of(size: int) -> Column:
    return F.coalesce(F.expr(f"row_id div {size}"), F.lit(0)).alias("range")


def _write(lines: DataFrame, path: str, size: int, untouched: list[Row]) -> None:
    spark, version = lines.sparkSession, new_version()
    folder = f"version={version}"
    with open_file_per_folder(spark):
        lines.withColumn("range", _range_of(size)).write.partitionBy("range").parquet(f"{path}/{folder}")
    written = [name.removeprefix("range=") for name in names_in(spark, f"{path}/{folder}") if name.startswith("range=")]
    listed = [*map(tuple, untouched), *((int(number), folder, size) for number in written)]
    listing = spark.createDataFrame(listed, "range long, folder string, size long")
    listing.coalesce(1).write.parquet(f"{path}/{LISTS}/{version}")
    write_marker(spark, f"{path}/{PUBLISHED}/{version}")


def listed_ranges(spark: SparkSession, path: str) -> list[Row]:
    """The ranges of the table's newest version (``range, folder, size``): one row per ``size`` row ids."""
    versions = names_in(spark, f"{path}/{PUBLISHED}")
    if not versions:
        raise FileNotFoundError(f"{path} holds no sales table")
    return spark.read.parquet(f"{path}/{LISTS}/{versions[-1]}").collect()


def _stored(spark: SparkSession, path: str, ranges: list[Row]) -> DataFrame:
    typed = spark.createDataFrame([], ingest_schema(spark)).select(*TYPED_COLUMNS)
    empty = typed.withColumn("changes", F.lit(None).cast(_CHANGES))
    if not ranges:
        return empty
    return spark.read.schema(empty.schema).parquet(*[f"{path}/{r.folder}/range={r.range}" for r in ranges])


def create_sales_table(lines: DataFrame, path: str, amendments: DataFrame | None = None, range_rows: int = RANGE_ROWS) -> None:
    """Writes typed lines as a new table at ``path``, with amendments, if given, applied on the way.

    Lines are written where they are read, without a shuffle: extracts list them by
    row id, so a task writes few ranges.
    """
    if names_in(lines.sparkSession, f"{path}/{PUBLISHED}"):
        raise FileExistsError(f"{path} already holds a sales table")
    rows = lines.select(*TYPED_COLUMNS, F.lit(None).cast(_CHANGES).alias("changes"))
    if amendments is not None:
        rows = _amended(rows, cut_lineage(latest_changes(amendments)))
    _write(rows, path, range_rows, [])


def upsert_amendments(amendments: DataFrame, path: str) -> DataFrame:
    """Applies amendments to the table at ``path`` and returns those set aside, each once, with a ``reason``.

    First only the row ids and changes of the ranges in question are read. Ranges where
    an amendment brings something new are then rewritten; amendments
    applied before rewrite nothing.
    """
    spark = amendments.sparkSession
    new = cut_lineage(latest_changes(amendments))
    ranges = listed_ranges(spark, path)
    size = ranges[0].size if ranges else RANGE_ROWS

    def holding(rows: DataFrame) -> set[int]:
        return {r.range for r in rows.select(_range_of(size)).distinct().collect()}

    near = holding(new)
    stored = _stored(spark, path, [r for r in ranges if r.range in near]).select("row_id", "changes")
    newer = reduce(Column.__or__, [~_later(name).eqNullSafe(F.col(f"changes.{name}")) for name in _CHANGED])
    touched, _ = apart(stored, new, "row_id")
    known = cut_lineage(touched.join(bounded_broadcast(new), "row_id").groupBy("row_id").agg(F.bool_or(newer).alias("newer")))
    changed = holding(known.where("newer"))
    if changed:
        lines = _stored(spark, path, [r for r in ranges if r.range in changed])
        _write(_amended(lines, new), path, size, [r for r in ranges if r.range not in changed])
    return set_aside(amendments, known)


def read_amended_sales(spark: SparkSession, path: str) -> DataFrame:
    """The table's current lines: the typed columns and ``amended_at``, the time of the last amendment. Cancelled lines are left out."""
    last = F.col("changes.action")
    lines = _stored(spark, path, listed_ranges(spark, path)).where(F.coalesce(last["value"] != "cancel", F.lit(True)))
    return lines.select(*TYPED_COLUMNS, last["amended_at"].alias("amended_at"))
