"""Property tests: the day-first parser against Python's calendar, exact sums against split order, keyed duplicate counts."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from demandlens.functions.dates import parse_day_first
from demandlens.functions.numeric import revenue
from demandlens.operators import aggregates as agg


def _expected(day: int, month: int, year: int) -> dt.date | None:
    try:
        return dt.date(year, month, day)
    except ValueError:
        return None


date_text = st.tuples(
    st.integers(0, 40), st.integers(0, 15), st.integers(1000, 9999), st.booleans(), st.booleans(), st.sampled_from(["", " ", "  "])
)


@settings(max_examples=1, deadline=None)
@given(st.lists(date_text, min_size=50, max_size=200))
def test_parser_accepts_exactly_real_dates(spark, cases):
    texts, expected = [], []
    for day, month, year, pad_day, pad_month, space in cases:
        d = f"{day:02d}" if pad_day else str(day)
        m = f"{month:02d}" if pad_month else str(month)
        texts.append((f"{space}{d}/{m}/{year}{space}",))
        expected.append(_expected(day, month, year))
    got = [r[0] for r in spark.createDataFrame(texts, "s string").select(parse_day_first("s")).collect()]
    assert got == expected


@settings(max_examples=1, deadline=None)
@given(st.lists(st.integers(-10_000_000, 10_000_000), min_size=1, max_size=300), st.integers(1, 9))
def test_exact_sum_ignores_partitioning(spark, cents, parts):
    # amounts with four decimals, summed in any split, give the same total
    df = spark.createDataFrame([(c / 10_000,) for c in cents], "sales double")
    one = df.coalesce(1).agg(revenue("sales")).first()[0]
    many = df.repartition(parts).orderBy(F.rand(parts)).agg(revenue("sales")).first()[0]
    assert one == many == sum(cents) / 10_000


def test_keyed_duplicate_count_equals_full_row_grouping(spark):
    # made-up rows: copies of a line, a line number reused by a different row,
    # null and NaN fields, and a zero of either sign
    rows = [
        (1, "a", 1.0), (1, "a", 1.0), (1, "a", 1.0),
        (2, "b", None), (2, "b", None),
        (3, "c", float("nan")), (3, "c", float("nan")),
        (4, "d", 2.0), (4, "e", 2.0), (4, "d", 2.0),
        (5, None, 0.0), (5, None, -0.0),
        (6, "f", 3.0),
        (None, "g", 1.0), (None, "g", 1.0), (None, "h", 1.0),
    ]
    df = spark.createDataFrame(rows, "row_id long, t string, v double")
    full = agg.duplicate_count(df).first().duplicates
    keyed = agg.duplicate_count(df, key="row_id").first().duplicates
    assert keyed == full == 2 + 1 + 1 + 1 + 1 + 1


row = st.tuples(
    st.one_of(st.none(), st.integers(0, 6)),
    st.one_of(st.none(), st.sampled_from(["a", "b", "", "é"])),
    st.one_of(st.none(), st.sampled_from([0.0, -0.0, 1.5, float("nan")])),
)


@settings(max_examples=3, deadline=None)
@given(st.lists(row, min_size=0, max_size=60), st.integers(1, 5))
def test_keyed_duplicate_count_matches_full_grouping_on_any_rows(spark, rows, parts):
    # made-up rows where line numbers may repeat with different contents
    df = spark.createDataFrame(rows, "row_id long, t string, v double").repartition(parts)
    assert agg.duplicate_count(df, key="row_id").first().duplicates == agg.duplicate_count(df).first().duplicates
