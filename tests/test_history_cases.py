"""Hand-made history cases: the daily merge, its laws, and the audit of what it builds."""

import datetime as dt

from pyspark.sql import functions as F

from keelhouse.operators.history import audit_history, merge_day, replay, snapshot_as_of
from tests.conftest import spark_rows

OPEN = dt.date(9999, 12, 31)
D = dt.date(2024, 3, 18)
SCHEMA = "K string, STATUS string, FEE double, DAYS_OPEN double, EFFECTIVE_DATE date, END_DATE date"
TRACKED = ("STATUS", "FEE")


def d(m, day):
    return dt.date(2024, m, day)


def stored(spark):
    return spark.createDataFrame([
        ("A", "Open", 100.0, 1.0, d(1, 1), d(2, 9)),
        ("A", "Hold", 100.0, 40.0, d(2, 10), OPEN),
        ("B", "Open", None, 5.0, d(3, 1), OPEN),
        ("C", "Open", 200.0, 7.0, d(3, 1), OPEN),
        ("D", "Open", 300.0, 9.0, d(3, 1), OPEN),
        ("F", "Open", 50.0, 0.0, d(3, 18), OPEN),
    ], SCHEMA)


def batch(spark):
    return spark.createDataFrame([
        ("A", "Closed", 100.0, 77.0), ("B", "Open", None, 22.0), ("C", "Open", None, 24.0),
        ("E", "Open", 400.0, 0.0), ("F", "Hold", 50.0, 0.0),
    ], "K string, STATUS string, FEE double, DAYS_OPEN double")


def test_daily_merge_case(spark):
    history, appended = merge_day(stored(spark), batch(spark), "K", TRACKED, D)
    rows = {(r.K, r.EFFECTIVE_DATE, r.END_DATE, r.STATUS, r.DAYS_OPEN) for r in history.collect()}
    assert rows == {
        ("A", d(1, 1), d(2, 9), "Open", 1.0), ("A", d(2, 10), d(3, 17), "Hold", 40.0), ("A", D, OPEN, "Closed", 77.0),
        ("B", d(3, 1), OPEN, "Open", 5.0),
        ("C", d(3, 1), d(3, 17), "Open", 7.0), ("C", D, OPEN, "Open", 24.0),
        ("D", d(3, 1), OPEN, "Open", 9.0),
        ("E", D, OPEN, "Open", 0.0),
        ("F", D, OPEN, "Hold", 0.0),
    }
    assert history.count() == 9 and history.where(F.col("END_DATE") == OPEN).count() == 6
    assert sorted(r.K for r in appended.collect()) == ["A", "C", "E", "F"]


def test_merging_a_batch_twice_changes_nothing(spark):
    once, _ = merge_day(stored(spark), batch(spark), "K", TRACKED, D)
    once = spark.createDataFrame(once.collect(), SCHEMA)
    twice, appended = merge_day(once, batch(spark), "K", TRACKED, D + dt.timedelta(days=1))
    assert appended.count() == 0
    assert spark_rows(twice) == spark_rows(once)


def test_null_and_blank_and_swapped_values_are_changes(spark):
    hist = spark.createDataFrame([("X", "a", None, 0.0, d(1, 1), OPEN), ("Y", "", 1.0, 0.0, d(1, 1), OPEN)], SCHEMA)
    new = spark.createDataFrame([("X", None, None, 0.0), ("Y", None, 1.0, 0.0)], "K string, STATUS string, FEE double, DAYS_OPEN double")
    _, appended = merge_day(hist, new, "K", TRACKED, D)
    assert sorted(r.K for r in appended.collect()) == ["X", "Y"]


def test_daily_loads_equal_one_replay(spark):
    days = [
        [("A", "Open", 1.0, 1.0), ("B", "Open", 2.0, 1.0)],
        [("A", "Open", 1.0, 2.0), ("B", "Hold", 2.0, 2.0)],
        [("A", "Closed", 1.0, 3.0)],
        [("A", "Closed", 1.0, 4.0), ("B", "Open", 2.0, 3.0), ("C", None, None, 1.0)],
        [("C", None, None, 2.0), ("B", "Open", 2.0, 4.0)],
    ]
    cols = "K string, STATUS string, FEE double, DAYS_OPEN double"
    history = spark.createDataFrame([], SCHEMA)
    for i, rows in enumerate(days):
        history, _ = merge_day(history, spark.createDataFrame(rows, cols), "K", TRACKED, d(5, 1 + i))
        history = spark.createDataFrame(history.collect(), SCHEMA)
    feed = spark.createDataFrame([(*r, d(5, 1 + i)) for i, rows in enumerate(days) for r in rows], cols + ", DAY date")
    replayed = replay(feed, "K", "DAY", TRACKED, ("K", "STATUS", "FEE", "DAYS_OPEN")).drop("CHANGE_TYPE")
    assert spark_rows(replayed) == spark_rows(history)
    assert audit_history(replayed, "K").count() == 0
    for day in (d(5, 1), d(5, 3), d(5, 9)):
        as_of = snapshot_as_of(replayed, day)
        assert as_of.count() == as_of.select("K").distinct().count()


def test_audit_finds_each_fault(spark):
    hist = spark.createDataFrame([
        ("K1", "a", 1.0, 0.0, d(1, 1), d(1, 10)), ("K1", "a", 1.0, 0.0, d(1, 1), d(1, 10)),
        ("K1", "b", 1.0, 0.0, d(1, 5), d(1, 20)), ("K1", "c", 1.0, 0.0, d(1, 25), OPEN),
        ("K1", "d", 1.0, 0.0, d(2, 1), OPEN), ("K2", "x", 1.0, 0.0, d(3, 5), d(3, 4)),
    ], SCHEMA)
    faults = {(r.K, r.FAULT, r.EFFECTIVE_DATE) for r in audit_history(hist, "K").collect()}
    assert faults == {
        ("K1", "duplicate", d(1, 1)), ("K1", "overlap", d(1, 5)), ("K1", "gap", d(1, 25)),
        ("K1", "multiple_open", d(1, 25)), ("K1", "multiple_open", d(2, 1)), ("K1", "overlap", d(2, 1)),
        ("K2", "inverted", d(3, 5)),
    }
