"""Roll-ups of typed sales lines: KPIs, period totals, cross-tabs, rankings.

Every function takes the typed lines (see :mod:`demandlens.sources.order_lines`)
and returns a lazy DataFrame. Revenue is summed exactly (see
:func:`demandlens.functions.numeric.exact_sum`), so results do not depend on
partitioning. Aggregates are computed before any window, lookup or ranking, so a
window only ever sees one row per member and period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlens.functions.dates import period_start
from demandlens.functions.numeric import MONEY_SCALE, exact_mean, money_total, pct_change, revenue, round_even
from demandlens.operators.joins import lookup_join
from demandlens.sources.storage import cut_lineage


def _units_total(c: str | Column = "sales") -> Column:
    """Revenue as a long count of ten-thousandths; 0 when nothing is summed."""
    return F.coalesce(money_total(c), F.lit(0.0))


def _money(units: str | Column) -> Column:
    u = F.col(units) if isinstance(units, str) else units
    return u / F.lit(float(MONEY_SCALE))


def non_null(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key columns are all non-null (keys compare exactly)."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df if cond is None else df.where(cond)


# ---------------------------------------------------------------- profiling


def profile(raw: DataFrame) -> DataFrame:
    """Row count, column count and missing values per column in one pass.

    A value is missing when null or, for floating columns, NaN. Empty text is
    not missing. One row per column: ``column, rows, columns, nulls``.
    """
    fields = raw.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(fields):
        missing = F.col(f.name).isNull()
        if f.dataType.typeName() in ("double", "float"):
            missing = missing | F.isnan(F.col(f.name))
        aggs.append(F.count_if(missing).alias(f"__n{i}"))
    counted = raw.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(f.name).alias("column"), F.col(f"__n{i}").alias("nulls")) for i, f in enumerate(fields)])
    return counted.select(F.col("__rows").alias("rows"), F.inline(pairs)).select(
        "column", "rows", F.lit(len(fields)).alias("columns"), "nulls"
    )


def duplicate_count(raw: DataFrame, key: str | None = None) -> DataFrame:
    """Rows that repeat an earlier row in every column (nulls equal, NaN equal).

    Without ``key``: one grouping by every column, a shuffle of whole rows.

    With ``key``, a column that repeats only in copies of a row (such as a line
    number), the wide shuffle is avoided: rows are grouped by the key alone,
    carrying a count and the smallest and largest 64-bit hash of the whole row.
    A key whose rows all hash alike holds copies and adds ``count - 1``. Only
    the rows of keys whose hashes differ are grouped by every column. While the key
    keeps its promise there are none, and the extract is read once, shuffling one
    key and three numbers per key and map task instead of whole rows.
    """
    if key is None:
        groups = raw.groupBy(*raw.columns).count()
        return groups.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("duplicates"))
    row_hash = F.xxhash64(*[F.col(c) for c in raw.columns])
    per_key = raw.groupBy(key).agg(
        F.count(F.lit(1)).alias("__n"), F.min(row_hash).alias("__lo"), F.max(row_hash).alias("__hi")
    )
    alike = F.col("__lo") == F.col("__hi")
    copies = F.coalesce(F.sum(F.when(alike, F.col("__n") - 1)), F.lit(0)).cast("long").alias("duplicates")
    known = per_key.agg(copies, F.count_if(~alike).alias("mixed")).first()
    counted = raw.sparkSession.createDataFrame([(known.duplicates,)], "duplicates long")
    if not known.mixed:
        return counted
    mixed_keys = per_key.where(~alike).select(F.col(key).alias("__k"))
    mixed = raw.join(mixed_keys, raw[key].eqNullSafe(mixed_keys["__k"]), how="left_semi")
    return counted.unionByName(duplicate_count(mixed)).agg(F.sum("duplicates").cast("long").alias("duplicates"))


def dimension_values(lines: DataFrame, dimensions: Sequence[str] = ("region", "category")) -> DataFrame:
    """Distinct non-null values of each dimension, in one scan: ``dimension, value``."""
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dimensions])
    return lines.select(F.inline(pairs)).where(F.col("value").isNotNull()).distinct()


# ---------------------------------------------------------------- KPIs


def sales_kpis(lines: DataFrame) -> DataFrame:
    """Revenue, distinct orders, mean line value (per line, not per order), mean ship lag."""
    return lines.agg(
        revenue("sales").alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
        exact_mean("sales").alias("avg_line_value"),
        F.avg("ship_lag").alias("avg_ship_lag"),
    )


def headline_figures(lines: DataFrame) -> DataFrame:
    """Revenue, distinct orders, mean line value and the latest year's growth over the one before, from one scan.

    The lines become one row per order and year, then one row per year and one for all.
    """
    per_order = lines.groupBy("order_id", "year").agg(_units_total("sales").alias("u"), F.count("sales").alias("priced"))
    rows = per_order.rollup("year").agg(F.sum("u").alias("u"), F.sum("priced").alias("priced"), F.count_distinct("order_id").alias("orders"))
    ranked = rows.withColumn("age", F.max("year").over(Window.partitionBy()) - F.col("year"))

    def where(condition: Column, column: str) -> Column:
        return F.coalesce(F.max(F.when(condition, F.col(column))), F.lit(0))

    all_years, latest, before = F.col("year").isNull(), F.col("age") == 0, F.col("age") == 1
    return ranked.agg(
        _money(where(all_years, "u")).alias("revenue"),
        where(all_years, "orders").alias("orders"),
        F.try_divide(_money(where(all_years, "u")), where(all_years, "priced")).alias("avg_line_value"),
        pct_change(_money(where(latest, "u")), _money(where(before, "u"))).alias("growth_pct"),
    )


def filter_sales(lines: DataFrame, regions: Sequence[str] | None = None, categories: Sequence[str] | None = None) -> DataFrame:
    """Lines whose region and category are both listed; ``None`` lists every value.

    An empty list selects nothing and null never matches.
    """
    cond = F.lit(True)
    if regions is not None:
        cond = cond & (F.col("region").isin(*regions) if regions else F.lit(False))
    else:
        cond = cond & F.col("region").isNotNull()
    if categories is not None:
        cond = cond & (F.col("category").isin(*categories) if categories else F.lit(False))
    else:
        cond = cond & F.col("category").isNotNull()
    return lines.where(cond)


def filter_segment(lines: DataFrame, column: str, value) -> DataFrame:
    """Lines whose ``column`` equals ``value`` exactly; null never matches."""
    return lines.where(F.col(column) == F.lit(value))


# ---------------------------------------------------------------- period totals


def period_sales(lines: DataFrame, grain: str, keys: Sequence[str] = (), value: str = "y") -> DataFrame:
    """Revenue per key values and period start (``grain`` month or week).

    Lines with a null key are left out; periods without lines are absent.
    """
    keys = list(keys)
    return (
        non_null(lines, keys)
        .groupBy(*keys, period_start("order_date", grain).alias("ds"))
        .agg(revenue("sales").alias(value))
    )


def monthly_sales(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Revenue per calendar month (``ds`` the first of the month), overall or per keys."""
    return period_sales(lines, "month", keys)


def weekly_sales(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Revenue per Monday-based week (``ds`` the Monday), overall or per keys."""
    return period_sales(lines, "week", keys)


def yearly_sales(lines: DataFrame) -> DataFrame:
    """Revenue per calendar year of order date."""
    return lines.groupBy("year").agg(revenue("sales").alias("revenue"))


def category_sales(lines: DataFrame, column: str = "category") -> DataFrame:
    """Revenue per member and its percent share of all revenue with a non-null member.

    The share divides exact totals; the window runs over the aggregate, one row
    per member.
    """
    per = non_null(lines, [column]).groupBy(column).agg(_units_total("sales").alias("__u"))
    total = F.sum("__u").over(Window.partitionBy())
    return per.select(
        column,
        _money("__u").alias("revenue"),
        (F.try_divide(F.col("__u").cast("double"), total.cast("double")) * F.lit(100.0)).alias("share"),
    )


def revenue_mix(lines: DataFrame, column: str) -> DataFrame:
    """Lines, revenue, percent share of revenue and mean line value per member of ``column``.

    For calendar fields such as weekday or season: the share divides exact
    totals and the window runs over the aggregate, one row per member.
    """
    per = non_null(lines, [column]).groupBy(column).agg(
        F.count(F.lit(1)).alias("lines"),
        _units_total("sales").alias("__u"),
        F.count("sales").alias("__priced"),
    )
    total = F.sum("__u").over(Window.partitionBy())
    return per.select(
        column,
        "lines",
        _money("__u").alias("revenue"),
        (F.try_divide(F.col("__u").cast("double"), total.cast("double")) * F.lit(100.0)).alias("share"),
        F.try_divide(_money("__u"), F.col("__priced").cast("double")).alias("avg_line_value"),
    )


def region_year_sales(lines: DataFrame, column: str = "region") -> DataFrame:
    """Revenue per member and calendar year, long form."""
    return non_null(lines, [column]).groupBy(column, "year").agg(revenue("sales").alias("revenue"))


def order_years(lines: DataFrame) -> list[int]:
    """Calendar years present among the lines; a handful of scalars.

    Pass an aggregate that carries ``year`` rather than raw lines where one is
    at hand, so that finding the years does not scan the lines again.
    """
    return sorted(r[0] for r in lines.select("year").distinct().collect() if r[0] is not None)


def year_edges(frame: DataFrame, year: str | Column = "year") -> DataFrame:
    """The first and last calendar year in ``frame`` as at most two rows ``year, is_first, is_last``.

    One row when the two coincide, none when ``frame`` is empty; so small that
    callers broadcast it. Meant for a checkpointed aggregate that the caller
    reads anyway, so finding the edges costs no pass over the lines.
    """
    y = F.col(year) if isinstance(year, str) else year
    bounds = frame.agg(F.min(y).alias("__f"), F.max(y).alias("__l"))
    edges = bounds.select(F.explode(F.array_distinct(F.array("__f", "__l"))).alias("year"), "__f", "__l")
    return edges.where(F.col("year").isNotNull()).select(
        F.col("year").cast("int").alias("year"),
        (F.col("year") == F.col("__f")).alias("is_first"),
        (F.col("year") == F.col("__l")).alias("is_last"),
    )


def literal_year_edges(spark, years: Sequence[int]) -> DataFrame:
    """:func:`year_edges` for a given list of years."""
    ys = sorted(set(years))
    rows = [(y, y == ys[0], y == ys[-1]) for y in sorted({ys[0], ys[-1]})] if ys else []
    return spark.createDataFrame(rows, "year int, is_first boolean, is_last boolean")


def year_pivot(lines: DataFrame, entity: str, fill: float | None = None, years: Sequence[int] | None = None) -> DataFrame:
    """Entity by year cross-tab of revenue, one column ``yNNNN`` per year present among all lines.

    Absent cells are null, or ``fill`` when given. The lines are read once,
    into revenue per entity and year (null entities included, since they
    still make a year present), which is checkpointed; the year list (bounded
    by the calendar) is collected from that aggregate and the pivot runs on it.
    """
    per_year = cut_lineage(lines.groupBy(entity, "year").agg(revenue("sales").alias("__rev")))
    years = list(years) if years is not None else order_years(per_year)
    base = non_null(per_year, [entity]).groupBy(entity).pivot("year", years).agg(F.first("__rev"))
    cols = [F.col(entity)]
    for y in years:
        c = F.col(f"`{y}`")
        cols.append((F.coalesce(c, F.lit(float(fill))) if fill is not None else c).alias(f"y{y}"))
    return base.select(*cols)


def exact_sum_or_null() -> Column:
    """Exact revenue, ``0`` for all-null sales but null for no lines (pivot cells)."""
    return F.when(F.count(F.lit(1)) > 0, revenue("sales"))


def ship_lag_by_region(lines: DataFrame, column: str = "region") -> DataFrame:
    """Mean signed ship lag per member, 2 digits half to even; null if none."""
    return non_null(lines, [column]).groupBy(column).agg(round_even(F.avg("ship_lag"), 2).alias("avg_ship_lag"))


def month_seasonality(lines: DataFrame) -> DataFrame:
    """Mean line value per month of year across all years, 2 digits half to even."""
    return lines.groupBy("month").agg(round_even(exact_mean("sales"), 2).alias("avg_line_value"))


def state_sales(lines: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Revenue per state with its two-letter code; unknown names keep a null code."""
    per = non_null(lines, ["state"]).groupBy("state").agg(revenue("sales").alias("revenue"))
    return lookup_join(per, state_codes, "state").select("state", "state_code", "revenue")


def yoy_growth(lines: DataFrame, year: int | None = None, base_year: int | None = None) -> DataFrame:
    """Percent revenue change of ``year`` against ``base_year``.

    Defaults are the latest order year and the one before. Works on the yearly
    aggregate (one row per year), so the window below is tiny.
    """
    yearly = lines.groupBy("year").agg(_units_total("sales").alias("__u"))
    latest = F.max("year").over(Window.partitionBy())
    y = F.lit(year) if year is not None else latest
    b = F.lit(base_year) if base_year is not None else y - 1
    marked = yearly.select("year", "__u", y.cast("int").alias("__y"), b.cast("int").alias("__b"))
    out = marked.agg(
        F.max("__y").alias("year"),
        F.max("__b").alias("base_year"),
        F.coalesce(F.sum(F.when(F.col("year") == F.col("__y"), F.col("__u"))), F.lit(0).cast("long")).alias("__ru"),
        F.coalesce(F.sum(F.when(F.col("year") == F.col("__b"), F.col("__u"))), F.lit(0).cast("long")).alias("__bu"),
    )
    if year is not None:
        out = out.withColumn("year", F.lit(year))
    if base_year is not None:
        out = out.withColumn("base_year", F.lit(base_year))
    return out.select(
        "year",
        "base_year",
        _money("__ru").alias("revenue"),
        _money("__bu").alias("base_revenue"),
        pct_change(_money("__ru"), _money("__bu")).alias("growth_pct"),
    )


def span_growth(lines: DataFrame, entity: str = "sub_category", years: Sequence[int] | None = None) -> DataFrame:
    """Percent change per entity from the data's first order year to its last, 2 digits.

    A missing year counts as 0; a zero first year gives null growth. The lines
    are read once, into revenue per entity and year (checkpointed; null
    entities included, since the first and last years are those of all lines);
    the two edge years come from that aggregate and are broadcast as two rows.
    """
    per_year = cut_lineage(lines.groupBy(entity, "year").agg(_units_total("sales").alias("__u")))
    edges = year_edges(per_year) if years is None else literal_year_edges(lines.sparkSession, years)
    marked = non_null(per_year, [entity]).join(F.broadcast(edges), on="year", how="left")
    per = marked.groupBy(entity).agg(
        F.coalesce(F.sum(F.when(F.col("is_first"), F.col("__u"))), F.lit(0).cast("long")).alias("__f"),
        F.coalesce(F.sum(F.when(F.col("is_last"), F.col("__u"))), F.lit(0).cast("long")).alias("__l"),
    )
    return per.select(
        entity,
        _money("__f").alias("first_revenue"),
        _money("__l").alias("last_revenue"),
        round_even(pct_change(_money("__l"), _money("__f")), 2).alias("span_growth"),
    )


def volatility(lines: DataFrame, entity: str = "sub_category") -> DataFrame:
    """Sample deviation of monthly revenue per entity over months with lines, 2 digits."""
    monthly = monthly_sales(lines, [entity])
    return monthly.groupBy(entity).agg(
        F.count(F.lit(1)).alias("months"),
        round_even(F.stddev_samp("y"), 2).alias("volatility"),
    )


# ---------------------------------------------------------------- ranking


def revenue_ranking(lines: DataFrame, dimension: str) -> DataFrame:
    """Members by descending revenue with a consecutive position (ties by member text).

    The ranking window runs over the per-member aggregate, so its single
    partition holds one row per member of a low-cardinality dimension.
    """
    per = non_null(lines, [dimension]).groupBy(dimension).agg(_units_total("sales").alias("__u"))
    pos = F.row_number().over(Window.orderBy(F.col("__u").desc(), F.col(dimension).asc()))
    return per.select(F.col(dimension).cast("string").alias("member"), _money("__u").alias("revenue"), pos.alias("position"))


def top_performers(lines: DataFrame, dimensions: Sequence[str] = ("category", "region", "state")) -> DataFrame:
    """Best member of each dimension by revenue, ties to the smallest text.

    One scan stacks the dimensions, one aggregate totals each member and an
    arg-max picks the winner, so nothing is sorted globally.
    """
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("member")) for d in dimensions])
    stacked = lines.select(F.inline(pairs), "sales").where(F.col("member").isNotNull())
    per = stacked.groupBy("dimension", "member").agg(_units_total("sales").alias("__u"))
    best = per.groupBy("dimension").agg(
        F.min_by(F.struct("member", "__u"), F.struct((-F.col("__u")).alias("n"), F.col("member").alias("m"))).alias("b")
    )
    return best.select("dimension", F.col("b.member").alias("member"), _money("b.__u").alias("revenue"))


def monthly_top_products(lines: DataFrame, k: int = 10, entity: str = "product_id") -> DataFrame:
    """The ``k`` entities with most revenue per month, ties to the smaller id.

    ``row_number() <= k`` lets Spark insert a per-partition group limit before
    the window's shuffle, so each map task ships at most ``k`` rows per month.
    """
    per = non_null(lines, [entity]).groupBy(period_start("order_date", "month").alias("ds"), entity).agg(
        _units_total("sales").alias("__u")
    )
    w = Window.partitionBy("ds").orderBy(F.col("__u").desc(), F.col(entity).asc())
    ranked = per.select("ds", entity, "__u", F.row_number().over(w).alias("rank")).where(F.col("rank") <= k)
    return ranked.select("ds", "rank", entity, _money("__u").alias("revenue"))


# ---------------------------------------------------------------- approximate


def approx_monthly_orders(lines: DataFrame, column: str = "region", rsd: float = 0.01) -> DataFrame:
    """Approximate distinct orders (HyperLogLog++) and exact line count per member and month."""
    return (
        non_null(lines, [column])
        .groupBy(column, period_start("order_date", "month").alias("ds"))
        .agg(F.approx_count_distinct("order_id", rsd).alias("orders"), F.count(F.lit(1)).alias("lines"))
    )


def approx_line_value_quantiles(
    lines: DataFrame, column: str = "sub_category", quantiles: Sequence[float] = (0.25, 0.5, 0.75, 0.95), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of non-null line value per member (rank error about n/accuracy)."""
    q = F.percentile_approx("sales", list(quantiles), accuracy)
    per = non_null(lines, [column]).where(F.col("sales").isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias("n"), q.alias("__q")
    )
    names = [f"q{int(round(x * 100))}" for x in quantiles]
    return per.select(column, "n", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])
