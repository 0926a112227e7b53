"""Jobs that explain or repair figures, CSV extracts, and the dashboard refresh."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import as_rows, duck, same_rows
from pyspark.sql import functions as F

from demandlens.operators import cleaning, replay
from demandlens.plans import investigations, quality
from demandlens.plans.ingest import ingest_order_lines
from demandlens.sources.csv import read_sales_csv
from demandlens.sources.order_lines import TYPED_COLUMNS, load_sales, read_table

CASES = {
    "drivers": (investigations.unusual_week_drivers, investigations.UNUSUAL_WEEK_DRIVERS_SQL),
    "cleaning": (quality.clean_sales_lines, quality.CLEAN_SALES_LINES_SQL),
    "bridge": (quality.revenue_bridge, quality.REVENUE_BRIDGE_SQL),
}


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_equals_sql(spark, request, name, folder):
    tables, (job, statement) = request.getfixturevalue(folder), CASES[name]
    found, want = job(spark, tables), duck(tables).sql(statement)
    assert found.columns == want.columns
    assert same_rows(found.collect(), want.fetchall())


def test_excess_adds_up_to_the_distance_of_the_week(spark, sf001):
    found = investigations.unusual_week_drivers(spark, sf001)
    for r in found.groupBy("ds", "dimension").agg(F.sum("share").alias("share")).collect():
        assert r.share == pytest.approx(100)


def test_cleaning_again_repairs_nothing(spark, odd):
    codes = read_table(spark, odd, "state_codes")
    once = quality.clean_sales_lines(spark, odd)
    assert once.where("repaired").count() > 0
    again = cleaning.clean_lines(once.select(TYPED_COLUMNS), codes)
    assert again.where("repaired").isEmpty()
    assert as_rows(again.drop("repaired").collect()) == as_rows(once.drop("repaired").collect())


def test_bridge_leads_from_raw_to_final(spark, sf001):
    for r in quality.revenue_bridge(spark, sf001).collect():
        assert r.raw - r.undated - r.repeated - r.cancelled + r.corrected == pytest.approx(r.final, abs=1e-6)


def test_first_month_start_at_which_a_line_is_known(spark):
    rows = [
        (dt.date(2017, 1, 31), "2017-02-01T02:00:00Z", dt.date(2017, 2, 1)),  # landed on the first day: still counts
        (dt.date(2017, 1, 31), "2017-02-02T00:00:00Z", dt.date(2017, 3, 1)),
        (dt.date(2017, 2, 1), "2017-02-02T02:00:00Z", dt.date(2017, 3, 1)),
        (dt.date(2016, 5, 3), "2017-06-20T02:00:00Z", dt.date(2017, 7, 1)),
        (dt.date(2016, 5, 3), None, dt.date(2016, 6, 1)),
    ]
    df = spark.createDataFrame(rows, "order_date date, at string, want date").withColumn("loaded_at", F.to_timestamp("at"))
    assert df.where(replay.first_known() != F.col("want")).isEmpty()


def test_later_lines_do_not_change_earlier_forecasts(spark, sf001):
    lines = load_sales(spark, sf001).where("region = 'West'")
    early = lines.where((F.col("order_date") < "2017-06-01") & (F.col("loaded_at") < "2017-06-02"))
    key = ["segment_type", F.coalesce("segment", F.lit("all")).alias("segment"), "origin", "step", "yhat", "last_year"]
    upto = "origin <= '2017-05-01' AND ds <= '2017-05-01'"
    whole = replay.replay_forecasts(lines).where(upto).select(key).collect()
    assert same_rows(whole, replay.replay_forecasts(early).where(upto).select(key).collect())
    assert {r.segment for r in whole} >= {"all", "West", "Furniture"} and all(r.last_year is not None for r in whole if r.segment == "all")
    known = {(r.origin, r.step) for r in whole}
    assert (dt.date(2017, 1, 1), 1) in known and min(known)[0] == dt.date(2017, 1, 1)  # 24 months of orders from 2015 on


def test_csv_keeps_text_as_it_is(spark, tmp_path):
    """Made-up lines with words that some readers take for missing values."""
    path = tmp_path / "lines.csv"
    path.write_bytes('Row ID,State,Customer Name,Postal Code,Sales,Note\n1,NA,null,01234,NaN,x\n2,"", Zoé ,,12.5,"a ""b"", c\nd"\n'.encode("latin-1"))
    rows = read_sales_csv(spark, str(path)).select("row_id", "state", "customer_name", "postal_code", F.col("sales").cast("string"), "note", "loaded_at").collect()
    assert list(map(tuple, rows)) == [(1, "NA", "null", "01234", "NaN", "x", None), (2, None, " Zoé ", None, "12.5", 'a "b", c\nd', None)]
