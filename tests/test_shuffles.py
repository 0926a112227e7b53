"""Jobs over many lines shuffle whole lines only where a line may need it, and streams take many landed files at once."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import DataFrameWriter

from demandlens.operators import aggregates, cleaning
from demandlens.operators import sales_table as table
from demandlens.operators.history import line_history
from demandlens.operators.joins import apart
from demandlens.plans.ingest import write_sales_table
from demandlens.sources.order_lines import LINE_AMENDMENTS_SCHEMA, RAW_ORDER_LINES_SCHEMA, sales_lines
from demandlens.streaming import lines as st

T0 = dt.datetime(2017, 1, 10, 2)


def _lines(spark, ids):
    raw = spark.createDataFrame([(i, f"O-{i}", "01/01/2017", "03/01/2017", float(i), T0) for i in ids], "row_id long, order_id string, order_date string, ship_date string, sales double, loaded_at timestamp")
    empty = spark.createDataFrame([], RAW_ORDER_LINES_SCHEMA)
    return sales_lines(empty.unionByName(raw, allowMissingColumns=True))


def _updates(spark, ids):
    return spark.createDataFrame([(i, i, f"O-{i}", T0 + dt.timedelta(hours=1), "update", 0.5, None, None) for i in ids], LINE_AMENDMENTS_SCHEMA)


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_rows_that_cannot_match_are_set_apart(spark):
    rows = spark.createDataFrame([(i,) for i in [None, -1, 0, 3, 63, 64, 65, 70]], "k long")
    keys = spark.createDataFrame([(i,) for i in [None, -1, 3, 64, (1 << 26) + 70]], "k long")
    may, others = (sorted((r.k for r in part.collect()), key=str) for part in apart(rows, keys, "k"))
    assert may == [-1, 3, 64, 70, None]
    assert others == [0, 63, 65]


def test_duplicate_count_reads_the_rows_once_while_the_key_keeps_its_promise(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "row_id long, x string")
    counted = aggregates.duplicate_count(rows, key="row_id")
    assert counted.first().duplicates == 1
    assert "Join" not in _plan(counted)


def test_many_amendments_shuffle_only_lines_they_may_change(spark, monkeypatch):
    monkeypatch.setattr(table, "MAX_BROADCAST_ROWS", 0)
    stored = _lines(spark, range(20)).selectExpr("*", f"cast(null AS {table._CHANGES}) AS changes")
    amended = table._amended(stored, table.latest_changes(_updates(spark, [3, 7])))
    assert {r.row_id: r.sales for r in amended.collect()} == {i: 0.5 if i in (3, 7) else float(i) for i in range(20)}
    assert "Union" in _plan(amended)


def test_line_history_shuffles_only_amended_lines(spark):
    history = line_history(_lines(spark, range(20)), _updates(spark, [3, 7]))
    assert history.count() == 22
    assert "Union" in _plan(history).split("Join LeftOuter")[0]


def test_cleaning_shuffles_only_repeated_lines(spark):
    codes = spark.createDataFrame([("Texas", "TX")], "state string, state_code string")
    cleaned = cleaning.clean_lines(_lines(spark, [1, 2, 2, 3]), codes)
    assert sorted(r.row_id for r in cleaned.collect()) == [1, 2, 3]
    assert "Union" in _plan(cleaned)


def test_amendments_of_many_landed_files_rewrite_the_table_once(spark, tmp_path):
    table.create_sales_table(_lines(spark, range(20)), f"{tmp_path}/sales")
    _updates(spark, range(9)).repartition(3).write.parquet(f"{tmp_path}/landing")
    st.start_amendment_upsert(spark, f"{tmp_path}/landing", f"{tmp_path}/sales", f"{tmp_path}/aside", f"{tmp_path}/ckpt").awaitTermination()
    assert len([name for name in os.listdir(tmp_path / "sales" / table.PUBLISHED) if not name.startswith(".")]) == 2
    assert table.read_amended_sales(spark, f"{tmp_path}/sales").where("sales = 0.5").count() == 9


@pytest.mark.parametrize("write", [table.create_sales_table, write_sales_table])
def test_sales_tables_are_written_with_a_file_open_per_folder(spark, tmp_path, monkeypatch, write):
    setting, seen, parquet = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda *given: seen.append(int(spark.conf.get(setting))) or parquet(*given))
    write(_lines(spark, range(5)), f"{tmp_path}/sales")
    assert seen[0] > 1
    assert int(spark.conf.get(setting)) == 0
