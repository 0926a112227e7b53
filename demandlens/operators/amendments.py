"""Upsert of line amendments into the typed sales table.

Amendments are reduced to one patch row per amended line with ``max_by``
aggregates ordered by ``(amended_at, amendment_id)``, so the latest amendment
decides whatever order the amendments arrive in, and repeats change nothing.
The patch (a few percent of the lines) is then joined to the lines by
``row_id``. Amendments with a null action or for a line that does not exist
are set aside with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.functions.dates import parse_day_first, ship_lag
from demandlens.functions.numeric import nan_to_null
from demandlens.operators.joins import apart, bounded_broadcast
from demandlens.sources.order_lines import TYPED_COLUMNS


def _order():
    """Amendment order: time, then id."""
    return F.struct(F.col("amended_at"), F.col("amendment_id"))


def known_row_ids(amendments: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct row ids of ``amendments`` that some line carries.

    A semi-join of the lines' ``row_id`` column against the amendments' distinct
    row ids, which are broadcast when their count is within the bound, so the
    lines are then scanned once and never shuffled; past the bound the row ids of
    lines that may be amended are shuffled.
    """
    ids = amendments.select("row_id").distinct()
    touched, _ = apart(lines.select("row_id"), ids, "row_id")
    return touched.join(bounded_broadcast(ids), on="row_id", how="left_semi").distinct()


def _with_reason(amendments: DataFrame, known: DataFrame) -> DataFrame:
    marked = amendments.dropDuplicates().join(known.select("row_id", F.lit(True).alias("__known")), on="row_id", how="left")
    reason = F.when(F.col("action").isNull(), F.lit("null action")).when(F.col("__known").isNull(), F.lit("no such line"))
    return marked.withColumn("reason", reason).drop("__known")


def set_aside(amendments: DataFrame, known: DataFrame) -> DataFrame:
    """Amendments that cannot be applied, each once, with a ``reason``: a null action, or a row id not among the ``known``."""
    return _with_reason(amendments, known).where(F.col("reason").isNotNull())


def split_amendments(amendments: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct amendments that apply, and those set aside (null action or no such line) with a reason."""
    marked = _with_reason(amendments, known_row_ids(amendments, lines))
    return marked.where(F.col("reason").isNull()).drop("reason"), marked.where(F.col("reason").isNotNull())


def amendment_patch(applicable: DataFrame) -> DataFrame:
    """One row per amended line: whether its last amendment cancels it, the latest non-null
    value each update gives, and the last amendment's time."""
    is_update = F.col("action") == "update"
    new_sales = nan_to_null("sales")
    new_ship = parse_day_first("ship_date")

    def latest(value):
        given = is_update & value.isNotNull()
        return F.max_by(F.when(given, value), F.when(given, _order()))

    return applicable.groupBy("row_id").agg(
        (F.max_by(F.col("action"), _order()) == "cancel").alias("__cancelled"),
        latest(new_sales).alias("__sales"),
        latest(F.col("ship_mode")).alias("__ship_mode"),
        latest(new_ship).alias("__ship_date"),
        F.max_by(F.col("amended_at"), _order()).alias("__amended_at"),
    )


def apply_patch(lines: DataFrame, patch: DataFrame, *extra: str) -> DataFrame:
    """Lines with the patch applied: cancelled lines removed, amended fields replaced, ship lag recomputed.

    ``extra`` columns of the patch are kept. Only lines that may have a patch are shuffled.
    """
    touched, others = apart(lines, patch, "row_id")
    joined = touched.join(patch, on="row_id", how="left").unionByName(others, allowMissingColumns=True).where(~F.coalesce(F.col("__cancelled"), F.lit(False)))
    ship_date = F.coalesce(F.col("__ship_date"), F.col("ship_date"))
    replaced = {
        "sales": F.coalesce(F.col("__sales"), F.col("sales")),
        "ship_mode": F.coalesce(F.col("__ship_mode"), F.col("ship_mode")),
        "ship_date": ship_date,
        "ship_lag": ship_lag("order_date", ship_date),
    }
    cols = [replaced.get(c, F.col(c)).alias(c) for c in TYPED_COLUMNS]
    return joined.select(*cols, F.col("__amended_at").alias("amended_at"), *extra)


def merge_amendments(lines: DataFrame, amendments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The typed lines with amendments applied, and the amendments set aside.

    The merge needs no check that a line exists: the patch is built from every
    amendment with an action (a repeated row cannot change a ``max_by``), and a
    patch for a row id without a line is never applied by the left join. So
    the merged table costs one shuffle of the amended lines, and only the set-aside
    result reads the lines' row ids.
    """
    _, set_aside = split_amendments(amendments, lines)
    patch = amendment_patch(amendments.where(F.col("action").isNotNull()))
    return apply_patch(lines, patch), set_aside
