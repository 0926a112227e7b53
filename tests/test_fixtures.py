"""Small hand-checked inputs: six CSV order lines and series with exact answers."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandlens.functions.dates import parse_day_first, season
from demandlens.functions.numeric import revenue, round_even
from demandlens.operators import aggregates as agg
from demandlens.operators import series as ser
from demandlens.sources.csv import read_sales_csv
from demandlens.sources.order_lines import sales_lines

# Six invented order lines: a non-ASCII state, a quoted comma and quote, an
# unpadded date, a week spanning two years, a duplicate row, an unknown state
# and revenue ties.
SIX_LINES = "\n".join(
    [
        "Order ID,Order Date,Ship Date,Region,State,Category,Sub-Category,Sales",
        "O-1,01/01/2017,04/01/2017,West,California,Technology,Phones,100.0",
        "O-1,01/01/2017,04/01/2017,West,California,Furniture,Chairs,50.0",
        "O-2,2/1/2017,6/1/2017,East,New York,Technology,Phones,50.0",
        'O-3,02/03/2018,02/03/2018,East,Québec,Furniture,"Tables, 48""",100.0',
        'O-3,02/03/2018,02/03/2018,East,Québec,Furniture,"Tables, 48""",100.0',
        "O-4,31/12/2018,05/01/2019,West,California,Technology,Phones,100.0",
    ]
) + "\n"


@pytest.fixture(scope="module")
def six(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("csv") / "six.csv"
    path.write_bytes(SIX_LINES.encode("latin-1"))
    return sales_lines(read_sales_csv(spark, str(path)))


def test_csv_reads_latin1_and_quotes(six):
    rows = six.select("state", "sub_category", "order_date").collect()
    assert {r.state for r in rows} == {"California", "New York", "Québec"}
    assert 'Tables, 48"' in {r.sub_category for r in rows}
    assert dt.date(2017, 1, 2) in {r.order_date for r in rows}


def test_six_line_kpis(six):
    k = agg.sales_kpis(six).first()
    assert (k.revenue, k.orders, round(k.avg_line_value, 2), k.avg_ship_lag) == (500.0, 4, 83.33, 2.5)
    assert agg.duplicate_count(six).first().duplicates == 1


def test_six_line_periods(six):
    monthly = {r.ds: r.y for r in agg.monthly_sales(six).collect()}
    assert monthly == {dt.date(2017, 1, 1): 200.0, dt.date(2018, 3, 1): 200.0, dt.date(2018, 12, 1): 100.0}
    weekly = {r.ds: r.y for r in agg.weekly_sales(six).collect()}
    assert weekly == {
        dt.date(2016, 12, 26): 150.0,
        dt.date(2017, 1, 2): 50.0,
        dt.date(2018, 2, 26): 200.0,
        dt.date(2018, 12, 31): 100.0,
    }


def test_six_line_region_growth_and_states(spark, six):
    lag = {r.region: r.avg_ship_lag for r in agg.ship_lag_by_region(six).collect()}
    assert lag == {"East": 1.33, "West": 3.67}
    codes = spark.createDataFrame([("California", "CA"), ("New York", "NY")], "state string, state_code string")
    states = {r.state: (r.state_code, r.revenue) for r in agg.state_sales(six, codes).collect()}
    assert states == {"California": ("CA", 250.0), "New York": ("NY", 50.0), "Québec": (None, 200.0)}
    g = agg.yoy_growth(six, 2018, 2017).first()
    assert (g.revenue, g.base_revenue, g.growth_pct) == (300.0, 200.0, 50.0)


def test_six_line_top_performers(six):
    top = {r.dimension: (r.member, r.revenue) for r in agg.top_performers(six).collect()}
    assert top == {"category": ("Furniture", 250.0), "region": ("East", 250.0), "state": ("California", 250.0)}


def test_day_first_parsing_and_season(spark):
    # made-up date text, including the invalid forms the extract is known to carry
    vals = ["01/01/2015", " 8/1/2017 ", "31/02/2017", "13/13/2016", "2016-07-04", "00/00/0000", "TBD", "", None, "1/1/15"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(parse_day_first("s")).collect()]
    assert got == [dt.date(2015, 1, 1), dt.date(2017, 1, 8)] + [None] * 8
    seasons = [r[0] for r in spark.range(1, 13).select(season(F.col("id"))).collect()]
    assert seasons == ["Winter"] * 2 + ["Spring"] * 3 + ["Summer"] * 3 + ["Autumn"] * 3 + ["Winter"]


def test_round_half_even(spark):
    got = [r[0] for r in spark.createDataFrame([(0.125,), (0.135,), (2.5,), (-1.005,)], "x double").select(round_even("x", 2)).collect()]
    assert got == [0.12, 0.14, 2.5, -1.0]


def _months(spark, values, key=None):
    start = dt.date(2015, 1, 1)
    rows = []
    for t, y in enumerate(values):
        d = dt.date(start.year + (start.month - 1 + t) // 12, (start.month - 1 + t) % 12 + 1, 1)
        rows.append((key, d, float(y)) if key is not None else (d, float(y)))
    schema = "k string, ds date, y double" if key is not None else "ds date, y double"
    return spark.createDataFrame(rows, schema)


def test_decomposition_recovers_line_and_season(spark):
    s = _months(spark, [100 + 2 * t + (t % 12 - 5.5) for t in range(48)])
    rows = ser.decompose(s).orderBy("ds").collect()
    trends = [(i, r.trend) for i, r in enumerate(rows) if r.trend is not None]
    assert len(trends) == 36
    assert all(math.isclose(tr, 100 + 2 * i, abs_tol=1e-9) for i, tr in trends)
    assert all(math.isclose(r.seasonal, i % 12 - 5.5, abs_tol=1e-9) for i, r in enumerate(rows))
    assert all(abs(r.resid) < 1e-9 for r in rows if r.trend is not None)
    assert {r.status for r in rows} == {"ok"}


def test_lag_features_and_sequences(spark):
    s = _months(spark, [100 + 2 * t + (t % 12 - 5.5) for t in range(48)])
    lags = ser.lag_features(s).orderBy("ds").collect()
    assert len(lags) == 45
    assert (lags[0].y, lags[0].lag1, lags[0].lag3, lags[0].roll3) == (103.5, 100.5, 94.5, 97.5)
    assert ser.sequences(s).count() == 42


def test_frame_steps_and_formats(spark):
    from demandlens.functions.formatting import format_metric
    from demandlens.operators.frames import align_measures, drop_incomplete, fill_missing, project_report, split_by_flag

    df = spark.createDataFrame([("a", True, 1.0), ("b", None, float("nan")), ("c", False, None)], "k string, f boolean, v double")
    yes, no = split_by_flag(df, "f")
    assert [r.k for r in yes.collect()] == ["a"] and sorted(r.k for r in no.collect()) == ["b", "c"]
    assert [r.k for r in drop_incomplete(df).collect()] == ["a"]
    assert sorted(r.v for r in fill_missing(df.where("k = 'c'"), {"v": 0.0}).collect()) == [0.0]
    assert project_report(df, {"k": "key"}).columns == ["key"]
    other = spark.createDataFrame([("a", 5), ("z", 6)], "k string, n int")
    assert align_measures([df.select("k"), other], ["k"]).count() == 4
    row = spark.createDataFrame([(1234567.5, 14743, 12.345, dt.date(2019, 1, 1))], "r double, n long, p double, d date").select(
        format_metric("r", "dollars"), format_metric("n", "count"), format_metric("p", "percent"), format_metric("d", "month"),
        format_metric("r", "millions"),
    ).first()
    assert tuple(row) == ("$1,234,568", "14,743", "12.3%", "Jan 2019", "$1.23M")


def test_six_line_revenue_mix(six):
    # 2017-01-01 is a Sunday, 2017-01-02 a Monday, 2018-03-02 a Friday, 2018-12-31 a Monday
    by_day = {r.day_of_week: (r.lines, r.revenue, round(r.share, 6)) for r in agg.revenue_mix(six, "day_of_week").collect()}
    assert by_day == {6: (2, 150.0, 30.0), 0: (2, 150.0, 30.0), 4: (2, 200.0, 40.0)}
    by_season = {r.season: (r.lines, r.revenue, r.avg_line_value) for r in agg.revenue_mix(six, "season").collect()}
    assert by_season == {"Winter": (4, 300.0, 75.0), "Spring": (2, 200.0, 100.0)}


def test_revenue_keeps_every_digit_of_an_amount(spark):
    lines = spark.createDataFrame([(1815.16868151685,), (0.1,), (None,)], "sales double")
    assert lines.agg(revenue("sales").alias("r")).first().r == pytest.approx(1815.26868151685, abs=1e-10)
