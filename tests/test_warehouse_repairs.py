"""Snapshots, repairs, overlapping periods, raw responses and log folders on small made-up rows."""

import datetime as dt
import os
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelhouse.operators.history import audit_history, history_from_snapshots, repair_dates
from keelhouse.operators.intervals import overlapping_pairs
from keelhouse.operators.text_values import typed
from keelhouse.plans import logs, responses, submittals
from keelhouse.sources import schemas
from keelhouse.sources.responses import judge_responses
from keelhouse.sources.tables import read_table

OPEN = dt.date(9999, 12, 31)


def day(n: int) -> dt.date:
    return dt.date(2025, 1, 1) + dt.timedelta(days=n)


def test_snapshots_end_vanished_rows_and_start_returning_ones_anew(spark):
    shown = {1: [("kept", "a"), ("gone", "a"), ("changed", "a")], 2: [("kept", "a"), ("changed", "b")], 3: [("kept", "a"), ("gone", "a"), ("changed", "b"), ("late", None)]}
    dates = {1: day(0), 2: day(5), 3: day(7)}
    rows = [(k, v, n, n, dates[n], dates.get(n + 1)) for n, seen in shown.items() for k, v in seen]
    snapshots = spark.createDataFrame(rows, "ID STRING, VALUE STRING, VOLATILE INT, _no INT, _date DATE, _next DATE")
    got = {tuple(r) for r in history_from_snapshots(snapshots, "ID", ("VALUE",), ("ID", "VALUE", "VOLATILE")).collect()}
    assert got == {
        ("kept", "a", 1, day(0), OPEN), ("gone", "a", 1, day(0), day(4)), ("gone", "a", 3, day(7), OPEN),
        ("changed", "a", 1, day(0), day(4)), ("changed", "b", 2, day(5), OPEN), ("late", None, 3, day(7), OPEN)}


def test_open_submittals_are_those_of_the_last_complete_pull(spark, small):
    history = submittals.submittal_history(spark, small)
    pulled = submittals.pulled_submittals(read_table(spark, small, "submittal_pages")).where(F.col("_next").isNull())
    ids = lambda df: Counter(r.ID for r in df.select("ID").collect())
    assert ids(history.where(F.col("END_DATE") == OPEN)) == ids(pulled) != Counter()
    assert audit_history(history, "ID").where("FAULT <> 'gap'").count() == 0


@pytest.mark.parametrize("table, key", [("job_versions", "JOB_ID"), ("placement_versions", "PLACEMENT_ID")])
def test_repaired_history_has_no_faults_and_stays_as_it_is(spark, odd, table, key):
    stored = read_table(spark, odd, table)
    repaired = repair_dates(stored, key).cache()
    assert audit_history(stored, key).count() > 0 == audit_history(repaired, key).count()
    assert repaired.columns == stored.columns
    assert repair_dates(repaired, key).exceptAll(repaired).count() == repaired.exceptAll(repair_dates(repaired, key)).count() == 0


@pytest.mark.parametrize("bucket_days", [1, 3, 365])
def test_overlapping_pairs_equal_every_pair_that_shares_a_day(spark, bucket_days):
    """Also with periods that begin together, end before they begin, never end, or have no key."""
    periods = [(k, a, b) for k, (a, b) in product(["x", "y"], [(0, 9), (0, 0), (3, 5), (5, 3), (9, 12), (11, None)])] + [(None, 0, 9)]
    rows = [(k, i, day(a), OPEN if b is None else day(b)) for i, (k, a, b) in enumerate(periods)]
    df = spark.createDataFrame(rows, "K STRING, N INT, EFFECTIVE_DATE DATE, END_DATE DATE")
    expected = Counter()
    for (k, i, a, b), (m, j, c, d) in product(rows, rows[:9]):
        if k is not None and k == m and a <= b and c <= d and a <= d and c <= b:
            expected[k, i, j, max(a, c), min(b, d)] += 1
    pairs = overlapping_pairs(df, df.where("N < 9"), "K", "K", bucket_days).select("key", "left.N", F.col("right.N").alias("M"), "START", "END")
    assert Counter(map(tuple, pairs.collect())) == expected


# Made-up response texts, most of them broken on purpose.
BODIES = {
    '[{"Id": "a", "n": 5}]': None,
    ' [ {"n": 5.0, "Id": "a", "more": {"deep": [1]}} ]\n': None,
    "[]": None,
    None: "empty",
    " ": "empty",
    "null": "not a list of records",
    '{"Id": "a"}': "not a list of records",
    "<html>Service unavailable</html>": "not a list of records",
    '[{"Id": "a", "n": 5}': "cut off or not valid JSON",
    '[{"Id": "a"}] <br>': "cut off or not valid JSON",
    '[{"Id": "a"}]]': "cut off or not valid JSON",
    '[{"Id": "a"}], []': "cut off or not valid JSON",
    '[{"Id": "a"}], "v": []': "cut off or not valid JSON",
    "[{'Id': 'a'}]": "cut off or not valid JSON",
    '[{"n": 1}]': "a record without an id",
    '[{"Id": "a"}, null]': "a record without an id",
}


def test_responses_are_taken_whole_or_set_aside_with_a_reason(spark):
    df = spark.createDataFrame([(b,) for b in BODIES], "body STRING")
    judged = judge_responses(df, T.StructType.fromDDL("Id STRING, n BIGINT"), "Id").collect()
    assert {r.body: r.reason for r in judged} == BODIES
    assert {tuple(map(tuple, r.records)) for r in judged if r.records is not None} == {(("a", 5),), ()}


def test_a_second_landing_and_broken_responses_change_nothing(spark, small, tmp_path):
    table = spark.read.schema(schemas.ddl("job_responses")).parquet(f"{small}/job_responses.parquet")
    broken = spark.createDataFrame([("[{}]",), ("[",), (None,)], "body STRING").select(
        F.lit(10**9).cast("long").alias("response_id"), F.lit(dt.datetime(2030, 1, 1)).alias("landed_at"), "body")
    again = table.withColumn("response_id", F.col("response_id") + 10**6)
    table.unionByName(again).unionByName(broken).write.parquet(f"{tmp_path}/job_responses.parquet")
    first, second = (responses.load_job_responses(spark, folder, f"{tmp_path}/{i}") for i, folder in enumerate((small, str(tmp_path))))
    assert first.exceptAll(second).count() == second.exceptAll(first).count() == 0 < first.count()
    set_aside = [spark.read.parquet(f"{tmp_path}/{i}/quarantine").count() for i in range(2)]
    assert set_aside[1] == 2 * set_aside[0] + 3


def test_tracebacks_count_for_their_entry_across_blocks_and_sub_folders(spark, tmp_path):
    """Made-up log lines; small blocks put an entry and its continuation lines into different tasks."""
    trace = ["Traceback (most recent call last):", '  File "x.py", line 1', "WARNING 2025-13-45 00:00:00,000 not a time", "ERROR without a time"]
    lines = ["ignored above the first entry", "INFO 2025-01-02 23:59:59,999 start", "WARNING 2025-01-03 00:00:00,001 Atribute", *trace * 50,
             "CRITICAL 2025-01-03 05:00:00,000 stop", "INFO 2025-01-02 08:00:00,000 late", "tail"]
    (tmp_path / "logs/sub folder").mkdir(parents=True)
    for name in ("sub folder/a+b.log", "skipped.LOG", "skipped.log.1"):
        (tmp_path / "logs" / name).write_text("\n".join(lines) + "\n")
    (tmp_path / "logs/empty.log").write_text("")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 600)
    try:
        got = logs.log_folder_report(spark, f"{tmp_path}/logs").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    at = lambda d, *t: dt.datetime(2025, 1, d, *t)
    assert {tuple(r) for r in got} == {
        ("sub folder/a+b.log", dt.date(2025, 1, 2), 2, 0, 0, 1, at(2, 8), at(2, 23, 59, 59, 999000)),
        ("sub folder/a+b.log", dt.date(2025, 1, 3), 2, 1, 1, 200, at(3, 0, 0, 0, 1000), at(3, 5))}


def test_unreadable_texts_become_rejects_and_missing_ones_do_not(spark):
    """Made-up values in every spelling; each bad one is kept with its column."""
    values = {
        "double": {"85000": 85000.0, "8.5e+04": 85000.0, "-.5": -0.5, "85,000": None, "1 000": None, "Infinity": None, "nan": None},
        "boolean": {"True": True, "0": False, "true": None, "": None},
        "date": {"2014-02-28": dt.date(2014, 2, 28), "2/3/2014": dt.date(2014, 2, 3), "9999-12-31 00:00:00.000": OPEN, "2014-02-30": None, "TBD": None, "NaT": None},
        "timestamp_ntz": {"2014-02-28 23:59:59": dt.datetime(2014, 2, 28, 23, 59, 59), "2014-02-28 24:00:01": None, "2014-02-28": None, "None": None},
    }
    missing = {"", "nan", "NaT", "None"}
    for kind, texts in values.items():
        rows = typed(spark.createDataFrame([(t, t) for t in (*texts, None)], "GIVEN STRING, V STRING"), {"V": kind}).collect()
        assert {r.GIVEN: r.V for r in rows} == {**texts, None: None}
        assert {r.GIVEN for r in rows if r.REJECTS} == {t for t, v in texts.items() if v is None and t not in missing}
        assert all(tuple(x) == ("V", r.GIVEN) for r in rows for x in r.REJECTS)
