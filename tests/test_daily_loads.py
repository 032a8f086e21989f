"""The daily loads as a whole: which open row they close, which stored tables they refuse, and what they pass on."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from keelhouse import specs
from keelhouse.operators.conform import SchemaMismatch
from keelhouse.operators.history import merge_day, merge_days
from keelhouse.plans import  versioned
from keelhouse.sources.tables import read_table
from tests.conftest import spark_rows
from tests.test_history_cases import OPEN, SCHEMA, TRACKED, D, d


def test_only_the_chosen_one_of_two_tied_open_rows_is_closed(spark):
    history = spark.createDataFrame([("T", "Open", 1.0, 0.0, d(3, 1), OPEN), ("T", "Open", 2.0, 0.0, d(3, 1), OPEN)], SCHEMA)
    batch = spark.createDataFrame([("T", "Closed", 2.0, 5.0)], "K string, STATUS string, FEE double, DAYS_OPEN double")
    one_day, _ = merge_day(history, batch, "K", TRACKED, D)
    in_one_pass, _ = merge_days(history, batch.withColumn("DAY", F.lit(D)), "K", TRACKED, tuple(batch.columns), "DAY")
    for merged in (one_day, in_one_pass):
        assert {(r.STATUS, r.FEE, r.END_DATE) for r in merged.collect()} == {("Open", 1.0, OPEN), ("Open", 2.0, d(3, 17)), ("Closed", 2.0, OPEN)}


def test_stored_columns_that_differ_are_reported_and_stop_the_load(spark, small, tmp_path):
    for table in ("job_extracts", "placement_extracts", "placement_versions"):
        os.symlink(f"{small}/{table}.parquet", tmp_path / f"{table}.parquet")
    stored = read_table(spark, small, "job_versions").drop("STATUS").withColumn("EXTRA", F.lit(1)).withColumn("FEE_AMOUNT", F.col("FEE_AMOUNT").cast("string"))
    stored.write.parquet(str(tmp_path / "job_versions.parquet"))
    found = {tuple(r) for r in versioned.schema_drift_report(spark, str(tmp_path)).collect()}
    assert found == {("jobs", "STATUS", "batch"), ("jobs", "EXTRA", "stored"), ("jobs", "FEE_AMOUNT", "type")}
    with pytest.raises(SchemaMismatch):
        versioned.load_jobs_daily(spark, str(tmp_path))


def test_daily_user_loads_equal_one_replay(spark, small, tmp_path):
    for day in ("2025-03-04", "2025-03-05"):
        loaded = versioned.load_users_daily(spark, small, day, target=str(tmp_path / "users"))
    feed = read_table(spark, small, "user_extracts")
    assert spark_rows(loaded) == spark_rows(versioned.replay_history(feed, specs.USERS, until=dt.date(2025, 3, 5)))
