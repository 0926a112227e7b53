"""Operational roll-ups: delivery times and mix per ship mode, headline figures
per customer segment, repeat customers, basket sizes and how late lines land.

Each is one or two aggregates over the typed lines. Money is summed exactly
(whole ten-thousandths in a long), so results do not depend on partitioning,
and every later step (shares, labels, bands) runs on the aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlens.functions.dates import period_start
from demandlens.functions.numeric import MONEY_SCALE, exact_mean, money_total, pct_change, revenue, round_even
from demandlens.operators.aggregates import non_null
from demandlens.sources.storage import cut_lineage

# Bands of load delay in whole days (first day, last day, label); ``None`` is open.
# A line normally lands the night after its order, that is one day later.
DELAY_BANDS: tuple[tuple[int | None, int | None, str], ...] = (
    (None, 1, "next day"),
    (2, 7, "2-7 days"),
    (8, 30, "8-30 days"),
    (31, 90, "31-90 days"),
    (91, None, "over 90 days"),
)

SECONDS_PER_DAY = 86_400


def _units_total(c: str | Column) -> Column:
    return F.coalesce(money_total(c), F.lit(0.0))


def _money(units: str | Column) -> Column:
    u = F.col(units) if isinstance(units, str) else units
    return u / F.lit(float(MONEY_SCALE))


def ship_mode_lag(lines: DataFrame, keys: Sequence[str] = ("ship_mode", "region")) -> DataFrame:
    """Ship lag per ship mode and region: how long each delivery promise really takes.

    One row per key values (null keys left out; text compares exactly):
    ``lines``; ``lags``, lines with a known ship lag; ``avg_ship_lag`` and
    ``std_ship_lag`` (sample deviation, null below two lags), both rounded half
    to even to 2 digits; ``min_ship_lag``, ``max_ship_lag``; ``early_lines``,
    lines shipped before they were ordered (a data fault worth chasing).
    """
    keys = list(keys)
    lag = F.col("ship_lag")
    return non_null(lines, keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(lag).alias("lags"),
        round_even(F.avg(lag), 2).alias("avg_ship_lag"),
        round_even(F.stddev_samp(lag), 2).alias("std_ship_lag"),
        F.min(lag).alias("min_ship_lag"),
        F.max(lag).alias("max_ship_lag"),
        F.count_if(lag < 0).alias("early_lines"),
    )


def keyed_kpis(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The headline figures per key values: revenue, distinct orders, mean line value, mean ship lag.

    Lines with a null key are left out. Distinct orders are counted with the
    usual two-step plan (by key and order first, then by key), so a customer or
    segment holding a large share of orders is spread over the first shuffle.
    """
    keys = list(keys)
    return non_null(lines, keys).groupBy(*keys).agg(
        revenue("sales").alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
        exact_mean("sales").alias("avg_line_value"),
        F.avg("ship_lag").alias("avg_ship_lag"),
    )


def repeat_customers(lines: DataFrame, period: str = "year") -> DataFrame:
    """Customers with more than one order in a period, and their share of its revenue.

    First one row per period and customer (distinct orders, exact revenue),
    then one row per period: ``customers``, ``repeat_customers``, ``orders``,
    ``repeat_orders``, ``revenue``, ``repeat_revenue`` and ``repeat_share``
    (percent of revenue; null when revenue is 0). A customer's period is the
    order year of each of its lines.
    """
    per_customer = (
        non_null(lines, [period, "customer_id"])
        .groupBy(period, "customer_id")
        .agg(F.count_distinct("order_id").alias("__orders"), _units_total("sales").alias("__u"))
    )
    repeat = F.col("__orders") > 1
    per_period = per_customer.groupBy(period).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(repeat).alias("repeat_customers"),
        F.sum("__orders").alias("orders"),
        F.coalesce(F.sum(F.when(repeat, F.col("__orders"))), F.lit(0).cast("long")).alias("repeat_orders"),
        F.sum("__u").alias("__u"),
        F.coalesce(F.sum(F.when(repeat, F.col("__u"))), F.lit(0).cast("long")).alias("__ru"),
    )
    return per_period.select(
        period,
        "customers",
        "repeat_customers",
        "orders",
        "repeat_orders",
        _money("__u").alias("revenue"),
        _money("__ru").alias("repeat_revenue"),
        (F.try_divide(F.col("__ru").cast("double"), F.col("__u").cast("double")) * F.lit(100.0)).alias("repeat_share"),
    )


def load_delay_days(loaded_at: str | Column = "loaded_at", order_date: str | Column = "order_date") -> Column:
    """Whole UTC days from the order date to the day the line landed.

    Counted on the UTC calendar (seconds since the epoch), so the session time
    zone does not move a line between days.
    """
    t = F.col(loaded_at) if isinstance(loaded_at, str) else loaded_at
    d = F.col(order_date) if isinstance(order_date, str) else order_date
    return (F.floor(F.unix_seconds(t) / F.lit(SECONDS_PER_DAY)) - F.unix_date(d)).cast("int")


def _band_index(delay: Column, bands: Sequence[tuple[int | None, int | None, str]]) -> Column:
    expr = None
    for i, (first, last, _) in enumerate(bands):
        cond = F.lit(True)
        if first is not None:
            cond = cond & (delay >= F.lit(first))
        if last is not None:
            cond = cond & (delay <= F.lit(last))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def late_load_report(
    lines: DataFrame, bands: Sequence[tuple[int | None, int | None, str]] = DELAY_BANDS
) -> DataFrame:
    """Lines per load-delay band: how much data arrives late and how many past weeks it revises.

    One row per band, empty bands included: ``band``, ``first_day`` and
    ``last_day`` (null when open), ``lines``, ``line_share`` (percent of all
    lines), ``revenue``, ``weeks_touched`` (distinct Monday weeks of order date
    that the band's lines fall in; a late line revises its week's totals) and
    ``max_delay``. Bands must not overlap; a delay outside every band is not counted.
    """
    delay = load_delay_days()
    per = (
        lines.select(
            _band_index(delay, bands).alias("__band"),
            delay.alias("__delay"),
            period_start("order_date", "week").alias("__week"),
            "sales",
        )
        .where(F.col("__band").isNotNull())
        .groupBy("__band")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            _units_total("sales").alias("__u"),
            F.count_distinct("__week").alias("weeks_touched"),
            F.max("__delay").alias("max_delay"),
        )
    )
    spark = lines.sparkSession
    band_rows = [(i, first, last, label) for i, (first, last, label) in enumerate(bands)]
    band_frame = spark.createDataFrame(band_rows, "__band int, first_day int, last_day int, band string")
    joined = F.broadcast(band_frame).join(per, on="__band", how="left")
    n = F.coalesce(F.col("lines"), F.lit(0).cast("long"))
    total = F.sum(n).over(Window.partitionBy())
    return joined.select(
        "band",
        "first_day",
        "last_day",
        n.alias("lines"),
        (F.try_divide(n.cast("double"), total.cast("double")) * F.lit(100.0)).alias("line_share"),
        _money(F.coalesce(F.col("__u"), F.lit(0).cast("long"))).alias("revenue"),
        F.coalesce(F.col("weeks_touched"), F.lit(0).cast("long")).alias("weeks_touched"),
        "max_delay",
    )


def order_size_distribution(lines: DataFrame) -> DataFrame:
    """Orders by their number of lines: how large a typical basket is.

    First one row per order (its lines, a redelivered one counted once, and its revenue), then one row per
    line count: ``order_lines`` (lines in the order), ``orders``, ``order_share``
    (percent of orders), ``revenue`` and ``avg_order_value``. An order holds a
    handful of lines, so grouping by order spreads evenly whatever the customer.
    """
    per_order = (
        non_null(lines, ["order_id"])
        .groupBy("order_id")
        .agg(F.count_distinct("row_id").alias("order_lines"), _units_total("sales").alias("__u"))
    )
    per_size = per_order.groupBy("order_lines").agg(F.count(F.lit(1)).alias("orders"), F.sum("__u").alias("__u"))
    total = F.sum("orders").over(Window.partitionBy())
    return per_size.select(
        "order_lines",
        "orders",
        (F.col("orders").cast("double") / total.cast("double") * F.lit(100.0)).alias("order_share"),
        _money("__u").alias("revenue"),
        (_money("__u") / F.col("orders").cast("double")).alias("avg_order_value"),
    )


def ship_mode_mix(lines: DataFrame, period: str = "year", column: str = "ship_mode") -> DataFrame:
    """Share of lines and revenue per ship mode within each period.

    One row per period and mode (null modes left out): ``lines``, ``line_share``
    and ``revenue_share`` (percent within the period; null when the period's
    revenue is 0) and ``revenue``. The shares are windows over the aggregate,
    a few rows per period.
    """
    per = non_null(lines, [period, column]).groupBy(period, column).agg(
        F.count(F.lit(1)).alias("lines"), _units_total("sales").alias("__u")
    )
    w = Window.partitionBy(period)
    return per.select(
        period,
        column,
        "lines",
        (F.col("lines").cast("double") / F.sum("lines").over(w).cast("double") * F.lit(100.0)).alias("line_share"),
        _money("__u").alias("revenue"),
        (F.try_divide(F.col("__u").cast("double"), F.sum("__u").over(w).cast("double")) * F.lit(100.0)).alias("revenue_share"),
    )


def members_by_share(lines: DataFrame, within: Sequence[str], member: str) -> DataFrame:
    """Revenue of each ``member`` and its percent share inside each group of ``within`` columns.

    Lines with a null group or member are left out. The share is null where the
    group's revenue is 0. Shares are taken on the aggregate, whose groups hold one
    row per member.
    """
    keys = [*within, member]
    per = non_null(lines, keys).groupBy(*keys).agg(revenue("sales").alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy(*within))
    return per.withColumn("share", F.try_divide(F.col("revenue"), total) * F.lit(100.0))


def exact_median(rows: DataFrame, column: str, held: int = 10_000) -> float | None:
    """The median of a column's non-null numbers, the mean of the middle two for an even count; None without any.

    No task sorts all values: they are counted in 1,000 equal ranges, and the range with the
    middle is counted again in the same way, until at most ``held`` different values are left.
    """
    value = F.col(column).cast("double").alias("value")
    counts = cut_lineage(rows.where(F.col(column).isNotNull()).groupBy(value).agg(F.count("*").alias("times")))
    total = counts.agg(F.sum("times")).first()[0]

    def at(rank: int) -> float:
        values = counts
        while True:
            low, high, different = values.agg(F.min("value"), F.max("value"), F.count("*")).first()
            if different <= held:
                return _holding(values.select("value", "times"), rank)[0]
            part = F.width_bucket("value", F.lit(low), F.lit(high), F.lit(1000))
            middle, rank = _holding(values.groupBy(part).agg(F.sum("times")), rank)
            values = values.where(part == middle)

    return (at((total - 1) // 2) + at(total // 2)) / 2 if total else None


def _holding(counts: DataFrame, rank: int) -> tuple[float, int]:
    """Which of a few counted values, in order, the item of that rank (from 0) has, and its rank among those."""
    for value, times in sorted(map(tuple, counts.collect())):
        if rank < times:
            return value, rank
        rank -= times
    raise ValueError("rank beyond the last item")


def falling_products(lines: DataFrame) -> DataFrame:
    """Products that sold less in the latest order year than the year before, and less than the median product.

    The median is over all products with lines in either year; a year without
    lines counts as 0. The lines are read once, into one row per product and year.
    """
    per_year = cut_lineage(
        non_null(lines, ["product_id", "year"])
        .groupBy("product_id", "year")
        .agg(revenue("sales").alias("revenue"), F.min("product_name").alias("name"), F.max("order_date").alias("last"))
    )
    latest = per_year.agg(F.max("year")).scalar()

    def in_year(year: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("year") == year, F.col("revenue"))), F.lit(0.0))

    products = (
        per_year.withColumn("latest", latest)
        .groupBy("product_id")
        .agg(
            F.min("name").alias("product_name"),
            in_year(F.col("latest")).alias("revenue"),
            in_year(F.col("latest") - 1).alias("base_revenue"),
            F.max("last").alias("last_order_date"),
            F.max(F.col("year") >= F.col("latest") - 1).alias("compared"),
        )
        .where("compared")
        .drop("compared")
    )
    median = F.lit(exact_median(products, "revenue")).cast("double")
    return (
        products.where((F.col("revenue") < F.col("base_revenue")) & (F.col("revenue") < median))
        .select("product_id", "product_name", "revenue", "base_revenue", pct_change("revenue", "base_revenue").alias("change_pct"), "last_order_date")
    )


def products_ordered_together(lines: DataFrame) -> DataFrame:
    """Pairs of products that share an order, how many orders hold both, and the lift over chance.

    Baskets are small, so pairs are made inside each order by a join on
    ``order_id``; a product found in very many orders adds one row per order and
    partner, which the count then combines before it is shuffled.
    """
    baskets = cut_lineage(lines.select("order_id", "product_id").distinct())
    orders = baskets.agg(F.count_distinct("order_id")).scalar()
    alone = baskets.groupBy("product_id").agg(F.count("*").alias("orders"))
    a, b = (baskets.select("order_id", F.col("product_id").alias(f"product_{side}")) for side in "ab")
    pairs = a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    for side in "ab":
        pairs = pairs.join(alone.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    lift = F.col("orders_together").cast("double") * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
