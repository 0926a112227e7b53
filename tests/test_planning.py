"""Forecasts that add up from products to the whole business."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

from demandlens.operators.planning import forecasts_that_add_up, product_months, shared_down

LINES = "product_id string, category string, sub_category string, order_date date, sales double"


def test_products_lie_whole_where_most_of_their_lines_do(spark):
    day = dt.date(2018, 5, 3)
    rows = [
        ("a", "Tech", "Phones ", day, 1.0), ("a", " Tech", "Phones", day, 2.0), ("a", "Office", "Paper", day, 4.0),
        ("b", "Tech", "Phones", day, 1.0), ("b", "Office", "Paper", day, 1.0),  # a tie
        ("c", None, "Paper", day, 1.0), ("c", "Office", " ", day, None),
    ]
    got = {tuple(r) for r in product_months(spark.createDataFrame(rows, LINES)).collect()}
    month = dt.date(2018, 5, 1)
    assert got == {("Tech", "Phones", "a", month, 7.0), ("Office", "Paper", "b", month, 2.0), (None, None, "c", month, 1.0)}


def test_parents_are_shared_by_base_and_equally_without_one(spark):
    ds = dt.date(2019, 1, 1)
    base = [
        ("overall", None, None, None, ds, 90.0), ("category", "A", None, None, ds, 20.0), ("category", None, None, None, ds, 10.0),
        ("sub_category", "A", "x", None, ds, 5.0), ("sub_category", None, None, None, ds, 0.0),
        ("product", "A", "x", "p", ds, 0.0), ("product", "A", "x", "q", ds, 0.0), ("product", None, None, "r", ds, 3.0),
    ]
    schema = "level string, category string, sub_category string, product_id string, ds date, base double"
    got = {(r.level, r.category, r.product_id): r.yhat for r in shared_down(spark.createDataFrame(base, schema)).collect()}
    assert got == {
        ("overall", None, None): 90.0, ("category", "A", None): 60.0, ("category", None, None): 30.0,
        ("sub_category", "A", None): 60.0, ("sub_category", None, None): 30.0,
        ("product", "A", "p"): 30.0, ("product", "A", "q"): 30.0, ("product", None, "r"): 30.0,
    }


def test_forecasts_of_all_levels_add_up(spark):
    months = [dt.date(2017 + m // 12, m % 12 + 1, 5) for m in range(24)]
    rows = [("steady", "A", "x", m, 100.0) for m in months] + [("ended", "A", "y", m, 50.0) for m in months[:10]]
    rows += [("new", "B", "z", months[-1], 30.0), ("refunded", "B", "z", months[-1], -30.0)]
    got = forecasts_that_add_up(spark.createDataFrame(rows, LINES)).collect()
    members = {"overall": 1, "category": 2, "sub_category": 3, "product": 4}
    assert {level: sum(r.level == level for r in got) for level in members} == {level: 3 * n for level, n in members.items()}
    assert {r.ds for r in got} == {dt.date(2019, m, 1) for m in (1, 2, 3)}
    assert {r.base for r in got if r.product_id == "new"} == {30.0} and {r.base for r in got if r.product_id == "refunded"} == {0.0}
    assert all(math.isclose(r.base, 100.0, rel_tol=0.01) for r in got if r.product_id == "steady")
    sums, given = defaultdict(float), {}
    depth = {level: i for i, level in enumerate(members)}
    for r in got:
        path = (r.category, r.sub_category, r.product_id)[: depth[r.level]]
        given[path, r.ds] = r.yhat
        assert r.yhat >= 0
        if path:
            sums[path[:-1], r.ds] += r.yhat
    assert all(math.isclose(total, given[parent], abs_tol=1e-6) for parent, total in sums.items())


def test_no_lines_give_no_forecasts(spark):
    assert forecasts_that_add_up(spark.createDataFrame([], LINES)).count() == 0
