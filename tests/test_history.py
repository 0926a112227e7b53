"""Versions of sales lines and the sources of regional growth: against DuckDB, by their laws and on small lines."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import as_rows, duck, same_rows
from pyspark.sql import functions as F

from demandlens.operators.amendments import merge_amendments
from demandlens.operators.growth import growth_sources
from demandlens.operators.history import as_of
from demandlens.plans import history
from demandlens.plans.ingest import merge_line_amendments
from demandlens.plans.reports import monthly_sales
from demandlens.sources.order_lines import TYPED_COLUMNS, Tables, load_sales, read_table

CASES = {
    "history": (history.sales_line_history, history.SALES_LINE_HISTORY_SQL),
    "growth": (history.region_growth_sources, history.REGION_GROWTH_SOURCES_SQL),
}


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_equals_sql(spark, request, name, folder):
    tables, (job, statement) = request.getfixturevalue(folder), CASES[name]
    found, want = job(spark, tables), duck(tables).sql(statement)
    assert found.columns == want.columns
    assert same_rows(found.collect(), want.fetchall())


def test_history_gives_the_table_of_any_time(spark, tiny):
    versions = history.sales_line_history(spark, tiny)
    now = versions.where("valid_to IS NULL").select(*TYPED_COLUMNS, "amended_at")
    assert as_rows(now.collect()) == as_rows(merge_line_amendments(spark, tiny).collect())

    past = dt.datetime(2017, 6, 1, tzinfo=dt.timezone.utc)
    lines = load_sales(spark, tiny).where(F.col("loaded_at") <= F.lit(past))
    merged, _ = merge_amendments(lines, read_table(spark, tiny, "line_amendments").where(F.col("amended_at") <= F.lit(past)))
    then = as_of(versions, past)
    assert as_rows(then.collect()) == as_rows(merged.select(*TYPED_COLUMNS).collect())
    assert monthly_sales(spark, Tables(tiny, sales=then)).agg(F.max("ds")).first()[0] < past.date()


def test_growth_by_hand(spark):
    lines = [
        ("West", "A", 2015, 10.0), (" west", "A", 2016, 4.0), ("West", "A", 2016, None),  # kept, then lost, then back
        ("West", "A", 2018, 7.0), ("West", "B", 2016, 5.0), ("East", "B", 2015, 1.0), (None, "C", 2016, 9.0), (" ", "C", 2017, 9.0),
    ]
    found = growth_sources(spark.createDataFrame(lines, "region string, customer_id string, year int, sales double"))
    assert as_rows(found.collect()) == as_rows(
        [
            ("East", 2016, "lost", 1, 0.0, 1.0, -1.0),
            ("West", 2016, "kept", 1, 4.0, 10.0, -6.0),
            ("West", 2016, "new", 1, 5.0, 0.0, 5.0),
            ("West", 2017, "lost", 2, 0.0, 9.0, -9.0),
            ("West", 2018, "returned", 1, 7.0, 0.0, 7.0),
        ]
    )
    assert growth_sources(spark.createDataFrame([], "region string, customer_id string, year int, sales double")).count() == 0
