"""Operational reports on small hand-built lines with exact answers, and against DuckDB."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest

from conftest import as_rows, duck
from demandlens.operators import aggregates
from demandlens.operators import operations as ops
from demandlens.plans import operations as plans

# Invented lines: one order with two lines, a repeated row, a ship date before
# the order date, a null ship mode, a line landing before its order date, and
# late lines in several delay bands.
LINE_SCHEMA = (
    "row_id long, order_id string, customer_id string, segment string, ship_mode string, region string, "
    "order_date date, ship_lag int, sales double, year int, loaded_at timestamp"
)


def _line(row_id, order, customer, mode, lag, sales, day, loaded, segment="Consumer", region="West"):
    return (row_id, order, customer, segment, mode, region, day, lag, sales, day.year, loaded)


D = dt.date(2017, 3, 6)  # a Monday
NEXT_NIGHT = dt.datetime(2017, 3, 7, 2, 0)
LINES = [
    _line(1, "O-1", "C-1", "First Class", 2, 10.0, D, NEXT_NIGHT),
    _line(2, "O-1", "C-1", "First Class", 2, 5.5, D, NEXT_NIGHT),
    _line(3, "O-2", "C-1", "First Class", 4, 20.0, D, dt.datetime(2017, 3, 10, 2, 0)),
    _line(3, "O-2", "C-1", "First Class", 4, 20.0, D, dt.datetime(2017, 3, 10, 2, 0)),
    _line(4, "O-3", "C-2", "First Class", -1, 7.25, D, dt.datetime(2017, 3, 5, 23, 0)),
    _line(5, "O-4", "C-2", None, None, None, D, dt.datetime(2017, 7, 1, 2, 0), segment="Corporate"),
    _line(6, "O-5", "C-3", "Same Day", 0, 1.0, dt.date(2018, 1, 1), dt.datetime(2018, 2, 15, 2, 0), region="WEST"),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, LINE_SCHEMA)


def test_ship_mode_lag_hand_example(lines):
    rows = {(r.ship_mode, r.region): r for r in ops.ship_mode_lag(lines).collect()}
    assert set(rows) == {("First Class", "West"), ("Same Day", "WEST")}
    fc = rows[("First Class", "West")]
    # lags 2, 2, 4, 4, -1: mean 2.2, sample deviation sqrt(16.8 / 4) = 2.049
    assert (fc.lines, fc.lags, fc.avg_ship_lag, fc.std_ship_lag) == (5, 5, 2.2, 2.05)
    assert (fc.min_ship_lag, fc.max_ship_lag, fc.early_lines) == (-1, 4, 1)
    sd = rows[("Same Day", "WEST")]
    assert (sd.lines, sd.avg_ship_lag, sd.std_ship_lag) == (1, 0.0, None)


def test_keyed_kpis_hand_example(lines):
    rows = {(r.segment, r.year): r for r in ops.keyed_kpis(lines, ["segment", "year"]).collect()}
    c = rows[("Consumer", 2017)]
    assert (c.revenue, c.orders, c.avg_line_value, c.avg_ship_lag) == (62.75, 3, 12.55, 2.2)
    corp = rows[("Corporate", 2017)]
    assert (corp.revenue, corp.orders, corp.avg_line_value, corp.avg_ship_lag) == (0.0, 1, None, None)


def test_repeat_customers_hand_example(lines):
    rows = {r.year: r for r in ops.repeat_customers(lines).collect()}
    y = rows[2017]
    # C-1 has orders O-1 and O-2 (repeated row counts its revenue twice); C-2 has O-3 and O-4
    assert (y.customers, y.repeat_customers, y.orders, y.repeat_orders) == (2, 2, 4, 4)
    assert (y.revenue, y.repeat_revenue, y.repeat_share) == (62.75, 62.75, 100.0)
    z = rows[2018]
    assert (z.customers, z.repeat_customers, z.orders, z.repeat_orders, z.repeat_share) == (1, 0, 1, 0, 0.0)


def test_late_load_bands_hand_example(lines):
    rows = {r.band: r for r in ops.late_load_report(lines).collect()}
    assert list(rows) and set(rows) == {b[2] for b in ops.DELAY_BANDS}
    # delays: 1, 1, 4, 4, -1 (landed the evening before), 117, 45
    assert (rows["next day"].lines, rows["next day"].max_delay) == (3, 1)
    assert (rows["2-7 days"].lines, rows["2-7 days"].revenue, rows["2-7 days"].weeks_touched) == (2, 40.0, 1)
    assert (rows["8-30 days"].lines, rows["8-30 days"].revenue, rows["8-30 days"].max_delay) == (0, 0.0, None)
    assert (rows["31-90 days"].lines, rows["over 90 days"].lines) == (1, 1)
    assert sum(r.line_share for r in rows.values()) == pytest.approx(100.0)


def test_load_delay_ignores_session_time_zone(spark, lines):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        shifted = {r.band: r.lines for r in ops.late_load_report(lines).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert shifted["next day"] == 3 and shifted["2-7 days"] == 2


def test_order_size_distribution_hand_example(lines):
    rows = {r.order_lines: r for r in ops.order_size_distribution(lines).collect()}
    # O-1 has two lines, O-2 one line, delivered twice, O-3, O-4 and O-5 one line each
    assert set(rows) == {1, 2}
    assert (rows[2].orders, rows[2].revenue, rows[2].avg_order_value) == (1, 15.5, 15.5)
    assert (rows[1].orders, rows[1].revenue, rows[1].order_share) == (4, 48.25, 80.0)


def test_ship_mode_mix_hand_example(lines):
    rows = {(r.year, r.ship_mode): r for r in ops.ship_mode_mix(lines).collect()}
    assert set(rows) == {(2017, "First Class"), (2018, "Same Day")}
    fc = rows[(2017, "First Class")]
    assert (fc.lines, fc.line_share, fc.revenue, fc.revenue_share) == (5, 100.0, 62.75, 100.0)


CASES = [
    (plans.ship_mode_lag, plans.SHIP_MODE_LAG_SQL),
    (plans.segment_kpis, plans.SEGMENT_KPIS_SQL),
    (plans.customer_repeat_orders, plans.CUSTOMER_REPEAT_ORDERS_SQL),
    (plans.late_load_report, plans.LATE_LOAD_REPORT_SQL),
    (plans.order_size_distribution, plans.ORDER_SIZE_DISTRIBUTION_SQL),
    (plans.ship_mode_mix, plans.SHIP_MODE_MIX_SQL),
    (plans.state_ship_lag, plans.STATE_SHIP_LAG_SQL),
    (plans.category_mix_by_segment, plans.CATEGORY_MIX_BY_SEGMENT_SQL),
    (plans.discontinue_candidates, plans.DISCONTINUE_CANDIDATES_SQL),
    (plans.products_bought_together, plans.PRODUCTS_BOUGHT_TOGETHER_SQL),
]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_operations_match_duckdb_statement(spark, request, tables, job, sql):
    tables_dir = request.getfixturevalue(tables)
    df = job(spark, tables_dir)
    rel = duck(tables_dir).sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    assert as_rows(df.collect()) == as_rows(rel.fetchall())


# Invented lines: pens fall from 100 to 10, ink grows, paper is last sold long ago, glue falls but sells well.
PRODUCT_LINES = [
    ("A", "pen", "Pen", 100.0, dt.date(2017, 1, 5)),
    ("B", "pen", None, 10.0, dt.date(2018, 2, 5)),
    ("B", "ink", "Ink", 50.0, dt.date(2018, 2, 5)),
    ("B", "ink", "Ink", 50.0, dt.date(2018, 2, 5)),
    ("C", "paper", "Paper", 5.0, dt.date(2015, 1, 1)),
    ("A", "glue", "Glue", 900.0, dt.date(2017, 1, 5)),
    ("B", "glue", "Glue", 800.0, dt.date(2018, 2, 5)),
]


@pytest.fixture(scope="module")
def product_lines(spark):
    rows = [(*row, row[4].year) for row in PRODUCT_LINES]
    return spark.createDataFrame(rows, "order_id string, product_id string, product_name string, sales double, order_date date, year int")


def test_falling_products_hand_example(product_lines):
    # revenue of 2018: pen 10, ink 100, glue 800, so the median is 100; paper was last sold too long ago to count
    assert [tuple(r) for r in ops.falling_products(product_lines).collect()] == [("pen", "Pen", 10.0, 100.0, -90.0, dt.date(2018, 2, 5))]


def test_products_ordered_together_hand_example(product_lines):
    rows = {tuple(r)[:2]: tuple(r)[2:] for r in ops.products_ordered_together(product_lines).collect()}
    assert rows == {("glue", "pen"): (2, 2, 2, 1.5), ("glue", "ink"): (1, 2, 1, 1.5), ("ink", "pen"): (1, 1, 2, 1.5)}


def test_members_by_share_hand_example(product_lines):
    rows = {(r.year, r.product_id): (r.revenue, r.share) for r in ops.members_by_share(product_lines, ["year"], "product_id").collect()}
    assert rows[(2017, "pen")] == (100.0, 10.0) and rows[(2017, "glue")] == (900.0, 90.0) and rows[(2015, "paper")] == (5.0, 100.0)


def test_headline_figures_hand_example(product_lines):
    row = aggregates.headline_figures(product_lines).first()
    assert (row.revenue, row.orders, row.growth_pct) == (1915.0, 3, -9.0) and row.avg_line_value == pytest.approx(1915 / 7)
    empty = aggregates.headline_figures(product_lines.where("false")).first()
    assert tuple(empty) == (0.0, 0, None, None)


def test_exact_median_narrows_to_the_middle(spark):
    skewed = [float(i % 97) ** 4 - 50.0 for i in range(1000)] + [1e9]
    halves = [0.0] * 6 + [1.0, 2.0, 1e6, 1e6 + 1, 1e6 + 2, 1e6 + 3, 1e6 + 4, 1e6 + 5] * 2  # the middle two lie far apart
    for values in (skewed, skewed[1:], halves, [3.0], [1.0, 2.0], [0.0] * 50):
        rows = spark.createDataFrame([(v,) for v in [*values, None]], "v double")
        assert ops.exact_median(rows, "v", held=3) == statistics.median(values)
    assert ops.exact_median(spark.createDataFrame([(None,)], "v double"), "v") is None
