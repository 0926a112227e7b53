"""Keyed operators, the amendment upsert, publishing and the streaming jobs on small built inputs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import as_rows
from demandlens.operators import amendments as am
from demandlens.operators import series as ser
from demandlens.operators.sales_table import create_sales_table, listed_ranges, read_amended_sales, upsert_amendments
from demandlens.plans import ingest
from demandlens.sources.order_lines import LINE_AMENDMENTS_SCHEMA, RAW_ORDER_LINES_SCHEMA, quarantined_lines, read_table, sales_lines
from demandlens.streaming import lines as st


def _month(t: int) -> dt.date:
    return dt.date(2015 + t // 12, t % 12 + 1, 1)


def test_windows_unchanged_by_row_order_and_partitions(spark, sf001):
    from demandlens.plans.series import category_monthly

    s = category_monthly(spark, sf001)
    a = as_rows(ser.lag_features(s, ["category"]).collect())
    b = as_rows(ser.lag_features(s.repartition(7).orderBy(F.rand(3)), ["category"]).collect())
    assert a == b


def _raw_rows(spark, rows):
    """Made-up raw order lines: (row_id, order_id, order_date, ship_date, sales, loaded_at)."""
    full = []
    for row_id, order_id, od, sd, sales, loaded in rows:
        full.append((row_id, order_id, od, sd, "Standard Class", "CU-1", "Ann", "Consumer", "United States", "Town",
                     "Ohio", "43001", "East", "P-1", "Technology", "Phones", "Phone", sales, loaded))
    return spark.createDataFrame(full, RAW_ORDER_LINES_SCHEMA)


def test_amendment_upsert_rules_and_idempotence(spark):
    t0 = dt.datetime(2017, 1, 10, 2)
    lines = sales_lines(_raw_rows(spark, [
        (1, "O-1", "01/01/2017", "03/01/2017", 10.0, t0),
        (1, "O-1", "01/01/2017", "03/01/2017", 10.0, t0),  # a repeated row stays repeated
        (2, "O-2", "02/01/2017", "04/01/2017", 20.0, t0),
        (3, "O-3", "02/01/2017", None, 30.0, t0),
    ]))
    a = [
        (10, 1, "O-1", t0 + dt.timedelta(hours=1), "update", 11.0, None, None),
        (11, 1, "O-1", t0 + dt.timedelta(hours=2), "update", None, "09/01/2017", "First Class"),
        (11, 1, "O-1", t0 + dt.timedelta(hours=2), "update", None, "09/01/2017", "First Class"),
        (12, 2, "O-2", t0 + dt.timedelta(hours=1), "cancel", None, None, None),
        (13, 3, "O-3", t0 + dt.timedelta(hours=1), "update", 31.0, "bad text", None),
        (14, 3, "O-3", t0 + dt.timedelta(hours=1), "update", 32.0, None, None),  # same time, larger id wins
        (15, 9, "O-9", t0, "update", 1.0, None, None),
        (16, 1, "O-1", t0, None, 99.0, None, None),
    ]
    amendments = spark.createDataFrame(a, LINE_AMENDMENTS_SCHEMA)
    merged, aside = am.merge_amendments(lines, amendments)
    got = sorted((r.row_id, r.sales, r.ship_mode, r.ship_date, r.ship_lag) for r in merged.collect())
    assert got == [
        (1, 11.0, "First Class", dt.date(2017, 1, 9), 8),
        (1, 11.0, "First Class", dt.date(2017, 1, 9), 8),
        (3, 32.0, "Standard Class", None, None),
    ]
    assert sorted((r.amendment_id, r.reason) for r in aside.collect()) == [(15, "no such line"), (16, "null action")]
    again, _ = am.merge_amendments(merged.drop("amended_at"), amendments)
    assert as_rows(again.collect()) == as_rows(merged.collect())


def test_stream_ingest_survives_restart(spark, tiny):
    folder = tempfile.mkdtemp(prefix="stream-")
    raw = read_table(spark, tiny, "order_lines")
    halves = raw.randomSplit([0.5, 0.5], seed=1)
    for part in halves:
        part.coalesce(1).write.mode("append").parquet(f"{folder}/landing")
        for q in st.start_ingest(spark, f"{folder}/landing", f"{folder}/lines", f"{folder}/ckpt"):
            q.awaitTermination()
    got = st.read_streamed_sales(spark, f"{folder}/lines")
    assert as_rows(got.collect()) == as_rows(sales_lines(raw).collect())
    held = st.read_streamed_quarantine(spark, f"{folder}/lines")
    assert as_rows(held.collect()) == as_rows(quarantined_lines(raw).collect())


def test_stream_weekly_counts_late_lines(spark):
    folder = tempfile.mkdtemp(prefix="stream-weekly-")
    t0 = dt.datetime(2017, 1, 10, 2)
    early = _raw_rows(spark, [(1, "O-1", "02/01/2017", None, 10.0, t0), (2, "O-2", "03/01/2017", None, 5.0, t0)])
    # a line for the first week that lands 300 days late, and an unusable date
    late = _raw_rows(spark, [
        (3, "O-3", "04/01/2017", None, 7.0, t0 + dt.timedelta(days=300)),
        (4, "O-4", "TBD", None, 1.0, t0 + dt.timedelta(days=300)),
        (5, "O-5", "20/03/2017", None, 2.0, t0 + dt.timedelta(days=300)),
    ])
    for part in (early, late):
        part.coalesce(1).write.mode("append").parquet(f"{folder}/landing")
        st.start_weekly_sales(spark, f"{folder}/landing", f"{folder}/weekly", f"{folder}/ckpt").awaitTermination()
        st.start_weekly_anomalies(spark, f"{folder}/landing", f"{folder}/flags", f"{folder}/ckpt-flags").awaitTermination()
    weekly = {r.ds: r.y for r in st.read_weekly_sales(spark, f"{folder}/weekly").collect()}
    assert weekly == {dt.date(2017, 1, 2): 22.0, dt.date(2017, 3, 20): 2.0}
    flags = st.read_weekly_anomalies(spark, f"{folder}/flags").orderBy("ds").collect()
    assert [r.y for r in flags] == [22.0, 2.0]


def test_stream_amendments_in_any_order(spark):
    folder = tempfile.mkdtemp(prefix="stream-amend-")
    t0 = dt.datetime(2017, 1, 10, 2)
    lines = sales_lines(_raw_rows(spark, [
        (1, "O-1", "01/01/2017", "03/01/2017", 10.0, t0),
        (2, "O-2", "02/01/2017", "04/01/2017", 20.0, t0),
    ]))
    later = (20, 1, "O-1", t0 + dt.timedelta(hours=5), "update", 15.0, None, None)
    earlier = (21, 1, "O-1", t0 + dt.timedelta(hours=1), "update", 12.0, None, "Same Day")
    cancel = (22, 2, "O-2", t0 + dt.timedelta(hours=2), "cancel", None, None, None)
    orphan = (23, 7, "O-7", t0, "update", 1.0, None, None)
    batches = [[later, orphan], [earlier, later], [cancel, orphan]]  # repeats and out-of-order times
    create_sales_table(lines, f"{folder}/sales")
    for rows in batches:
        spark.createDataFrame(rows, LINE_AMENDMENTS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/landing")
        st.start_amendment_upsert(spark, f"{folder}/landing", f"{folder}/sales", f"{folder}/aside", f"{folder}/ckpt").awaitTermination()
    streamed = read_amended_sales(spark, f"{folder}/sales")
    batch, aside = am.merge_amendments(lines, spark.createDataFrame([later, earlier, cancel, orphan], LINE_AMENDMENTS_SCHEMA))
    assert as_rows(streamed.collect()) == as_rows(batch.collect())
    got = streamed.collect()
    assert [(r.row_id, r.sales, r.ship_mode) for r in got] == [(1, 15.0, "Same Day")]
    assert [(r.amendment_id, r.reason) for r in st.read_set_aside(spark, f"{folder}/aside").collect()] == [(23, "no such line")]


def test_stream_upsert_matches_batch_merge_on_dirty_tables(spark, odd):
    folder = tempfile.mkdtemp(prefix="stream-amend-odd-")
    lines = sales_lines(read_table(spark, odd, "order_lines"))
    amendments = read_table(spark, odd, "line_amendments")
    # three arrivals, the last one repeating the first in reverse time order
    first, second = amendments.randomSplit([0.5, 0.5], seed=7)
    create_sales_table(lines, f"{folder}/sales", range_rows=500)
    for part in (first, second, first.orderBy(F.col("amended_at").desc())):
        part.coalesce(1).write.mode("append").parquet(f"{folder}/landing")
        st.start_amendment_upsert(spark, f"{folder}/landing", f"{folder}/sales", f"{folder}/aside", f"{folder}/ckpt").awaitTermination()
    merged, aside = am.merge_amendments(lines, amendments)
    assert as_rows(read_amended_sales(spark, f"{folder}/sales").collect()) == as_rows(merged.collect())
    cols = aside.columns
    streamed_aside = st.read_set_aside(spark, f"{folder}/aside").select(*cols)
    assert as_rows(streamed_aside.collect()) == as_rows(aside.collect())
    assert aside.count() > 0


def test_stream_kpis_count_each_order_once_across_batches(spark):
    folder = tempfile.mkdtemp(prefix="stream-kpis-")
    t0 = dt.datetime(2017, 1, 10, 2)
    first = _raw_rows(spark, [(1, "O-1", "02/01/2017", "04/01/2017", 10.0, t0), (2, "O-2", "03/01/2017", None, 5.0, t0)])
    # a second line of O-1 landing 300 days later, a repeated row of O-2 and an unusable date
    later = _raw_rows(spark, [
        (3, "O-1", "02/01/2017", "05/01/2017", 7.0, t0 + dt.timedelta(days=300)),
        (2, "O-2", "03/01/2017", None, 5.0, t0 + dt.timedelta(days=300)),
        (4, "O-3", "TBD", None, 1.0, t0 + dt.timedelta(days=300)),
    ])
    # an order whose only line lands 900 days behind the newest one
    behind = _raw_rows(spark, [(5, "O-4", "02/01/2017", "04/01/2017", 3.0, t0 - dt.timedelta(days=600))])
    for part in (first, later, behind):
        part.coalesce(1).write.mode("append").parquet(f"{folder}/landing")
        for q in st.start_sales_kpis(spark, f"{folder}/landing", f"{folder}/kpis", f"{folder}/ckpt"):
            q.awaitTermination()
    k = st.read_sales_kpis(spark, f"{folder}/kpis").first()
    assert (k.revenue, k.orders, k.avg_line_value, k.avg_ship_lag) == (30.0, 3, 6.0, 7 / 3)


@pytest.mark.parametrize("tables", ["tiny", "odd"])
def test_ingest_writes_sales_and_quarantine_in_one_pass(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    out = tempfile.mkdtemp(prefix="ingest-")
    sales = ingest.ingest_order_lines(spark, tables_dir, output_dir=out)
    raw = read_table(spark, tables_dir, "order_lines")
    assert as_rows(sales.collect()) == as_rows(sales_lines(raw).collect())
    folders = [os.path.join(out, "ingest_order_lines", d, "lines") for d in os.listdir(os.path.join(out, "ingest_order_lines"))]
    assert spark.read.parquet(f"{folders[0]}/part=sales").count() == sales.count()
    held = ingest.read_quarantine(spark, folders[0])
    assert held.schema == raw.schema
    assert as_rows(held.collect()) == as_rows(quarantined_lines(raw).collect())
    assert held.count() + sales.count() == raw.count()


def test_replayed_stream_batch_is_read_once_and_nothing_is_deleted(spark):
    folder = tempfile.mkdtemp(prefix="versions-")
    write = st._versioned_writer(folder)
    batch = spark.createDataFrame([(1, 10.0), (2, 5.0)], "k long, v double")
    write(batch, 0)
    write(batch, 0)  # the same batch again, as after a failure before the stream recorded it
    write(spark.createDataFrame([(2, 7.0)], "k long, v double"), 1)
    assert len(os.listdir(os.path.join(folder, "batch_id=0"))) == 2
    assert sorted(st.committed_versions(spark, folder)) == [0, 1]
    assert [tuple(r) for r in st.read_latest_version(spark, folder, "k long, v double").collect()] == [(2, 7.0)]


def test_appended_stream_results_lie_in_few_folders(spark):
    folder = tempfile.mkdtemp(prefix="appended-")
    write = st._appending_writer(folder)
    assert st.read_appended(spark, folder, "k long").count() == 0
    for batch_id in range(12):
        for _ in range(2 if batch_id in (3, 7) else 1):  # two batches are replayed, as after a failure
            write(spark.createDataFrame([(batch_id,)], "k long").coalesce(1), batch_id)
        rows = st.read_appended(spark, folder, "k long")
        assert sorted(r.k for r in rows.collect()) == list(range(batch_id + 1))
    assert len({os.path.dirname(f) for f in rows.inputFiles()}) == 2
    assert len(st._covering(10_000)) <= 14


def test_upsert_rewrites_only_ranges_with_changes(spark):
    path = tempfile.mkdtemp(prefix="sales-") + "/sales"
    t0 = dt.datetime(2017, 1, 10, 2)
    lines = sales_lines(_raw_rows(spark, [(i, f"O-{i}", "01/01/2017", "03/01/2017", float(i), t0) for i in range(40)]))
    create_sales_table(lines, path, range_rows=10)
    before = {r.range: r.folder for r in listed_ranges(spark, path)}
    assert sorted(before) == [0, 1, 2, 3]
    cancel = (1, 12, "O-12", t0 + dt.timedelta(hours=9), "cancel", None, None, None)
    orphan = (2, 99, "O-99", t0, "update", 1.0, None, None)
    aside = upsert_amendments(spark.createDataFrame([cancel, orphan, orphan], LINE_AMENDMENTS_SCHEMA), path)
    assert [(r.amendment_id, r.reason) for r in aside.collect()] == [(2, "no such line")]
    after = {r.range: r.folder for r in listed_ranges(spark, path)}
    assert {n for n in before if before[n] != after[n]} == {1}
    assert read_amended_sales(spark, path).count() == 39
    # the same amendment again, and one older than it, leave the line cancelled; a newer one brings it back with both values
    upsert_amendments(spark.createDataFrame([cancel], LINE_AMENDMENTS_SCHEMA), path)
    assert {r.range: r.folder for r in listed_ranges(spark, path)} == after
    older = (3, 12, "O-12", t0 + dt.timedelta(hours=1), "update", 5.0, None, None)
    upsert_amendments(spark.createDataFrame([older], LINE_AMENDMENTS_SCHEMA), path)
    assert read_amended_sales(spark, path).count() == 39
    newer = (4, 12, "O-12", t0 + dt.timedelta(hours=10), "update", None, "05/01/2017", None)
    upsert_amendments(spark.createDataFrame([newer], LINE_AMENDMENTS_SCHEMA), path)
    line = read_amended_sales(spark, path).where("row_id = 12").first()
    assert (line.sales, line.ship_lag, line.amended_at) == (5.0, 4, t0 + dt.timedelta(hours=10))
    with pytest.raises(FileExistsError):
        create_sales_table(lines, path)


def test_many_amendments_are_joined_by_a_shuffle_with_the_same_result(spark, odd, monkeypatch):
    lines, amendments = sales_lines(read_table(spark, odd, "order_lines")), read_table(spark, odd, "line_amendments")
    monkeypatch.setattr("demandlens.operators.sales_table.MAX_BROADCAST_ROWS", 0)
    path = tempfile.mkdtemp(prefix="sales-many-") + "/sales"
    create_sales_table(lines, path, amendments, range_rows=500)
    merged, _ = am.merge_amendments(lines, amendments)
    assert as_rows(read_amended_sales(spark, path).collect()) == as_rows(merged.collect())
