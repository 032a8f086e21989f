import datetime as dt

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keelhouse.functions import dates
from keelhouse.functions.render import plain_number

# Instants around the extract cut, spring and autumn clock changes and a new local day.
EASTERN = [
    (1704085199999, "2023-12-31T23:59:59"),
    (1704085200000, "2024-01-01T00:00:00"),
    (1710053999000, "2024-03-10T01:59:59"),
    (1710054000000, "2024-03-10T03:00:00"),
    (1730611800000, "2024-11-03T01:30:00"),
    (1730615400000, "2024-11-03T01:30:00"),
    (1719808200000, "2024-07-01T00:30:00"),
]


def test_eastern_wall_clock_cut_to_second(spark):
    df = spark.createDataFrame([(ms,) for ms, _ in EASTERN], "ms bigint")
    day, ts = dates.local_date_split("ms")
    got = [(r.ms, r.ts.isoformat(), r.day) for r in df.select("ms", ts.alias("ts"), day.alias("day")).collect()]
    want = dict(EASTERN)
    for ms, ts_text, d in got:
        assert ts_text == want[ms]
        assert d.isoformat() == want[ms][:10]


def test_results_do_not_depend_on_session_time_zone(spark):
    df = spark.createDataFrame([(ms,) for ms, _ in EASTERN], "ms bigint")
    _, ts = dates.local_date_split("ms")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        tokyo = [r[0].isoformat() for r in df.select(ts).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tokyo == [t for _, t in EASTERN]


def test_load_day_and_window_agree(spark):
    lo, hi = dates.window_bounds_ms("2024-01-01")
    df = spark.createDataFrame([(lo - 1,), (lo,), (hi - 1,), (hi,)], "ms bigint")
    got = [r[0].isoformat() for r in df.select(dates.load_day("ms")).collect()]
    assert got == ["2023-12-31", "2024-01-01", "2024-01-01", "2024-01-02"]


def test_lenient_dates(spark):
    texts = ["junk", "", "2024-02-30", "9999-12-31", "12/31/9999", "9999-12-31 00:00:00.000", "1/5/2024",
             "2024-1-5", " 2024-01-05", None, "TBD"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(dates.parse_date_lenient("s")).collect()]
    open_end = dt.date(9999, 12, 31)
    assert got == [None, None, None, open_end, open_end, open_end, dt.date(2024, 1, 5), None, None, None, None]


def test_date_text_kinds(spark):
    texts = [None, " ", "\t", "2024-01-05", "1/5/2024", "2024-01-05 10:00:00.000", "2024-02-30", "TBD"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(dates.date_text_kind("s")).collect()]
    assert got == ["null", "blank", "blank", "iso", "us", "timestamp", "invalid", "invalid"]


def test_strict_date_fails_the_run(spark):
    df = spark.createDataFrame([("2024-01-05",), (None,), ("1/5/2024",)], "s string")
    with pytest.raises(Exception, match="unparseable"):
        df.select(dates.parse_date_strict("s", "Open_Date__c")).collect()


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(
    st.integers(-10**9, 10**9).map(lambda c: c / 100),
    st.floats(min_value=-1e15, max_value=1e15, allow_nan=False, allow_infinity=False),
), min_size=1, max_size=40))
def test_plain_number_is_shortest_plain_text(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "d double")
    for r in df.select("d", plain_number(F.col("d")).alias("t")).collect():
        assert r.t == np.format_float_positional(r.d, unique=True, trim="-")
