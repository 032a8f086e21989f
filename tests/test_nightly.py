"""The nightly run: one report row per target, failures that stop nothing else, and reruns."""

import datetime as dt
import os

from pyspark.sql import functions as F

from keelhouse.plans import nightly, versioned
from keelhouse.sources.tables import read_table
from tests.conftest import spark_rows

DAY = dt.date(2025, 3, 4)


def test_one_failing_load_stops_no_other_and_leaves_its_target(spark, small, tmp_path):
    """The second run gets made-up job records with an impossible open date, and no complete submittal response."""
    first = {r.TARGET: r for r in nightly.nightly_warehouse_run(spark, small, DAY, f"{tmp_path}/out").collect()}
    assert len(first) == 8 and {r.STATUS for r in first.values()} == {"loaded"}
    summary = {r.CHANGE_TYPE: r.KEYS for r in versioned.job_change_summary(spark, small, DAY).collect()}
    assert (first["jobs"].NEW_KEYS, first["jobs"].CHANGED_KEYS) == (summary["new"], summary["changed"])
    assert first["fee_tiers"].ROWS == read_table(spark, small, "fee_tiers").count() and first["fee_tiers"].NEW_KEYS is None

    (tmp_path / "broken").mkdir()
    for name in os.listdir(small):
        if name not in ("job_extracts.parquet", "submittal_pages.parquet"):
            os.symlink(f"{small}/{name}", tmp_path / "broken" / name)
    read_table(spark, small, "job_extracts").withColumn("Open_Date__c", F.lit("2025-02-30")).write.parquet(f"{tmp_path}/broken/job_extracts.parquet")
    read_table(spark, small, "submittal_pages").limit(0).write.parquet(f"{tmp_path}/broken/submittal_pages.parquet")
    kept = spark_rows(spark.read.parquet(f"{tmp_path}/out/submittals"))
    second = {r.TARGET: r for r in nightly.nightly_warehouse_run(spark, f"{tmp_path}/broken", DAY, f"{tmp_path}/out").collect()}
    assert {t for t, r in second.items() if r.STATUS == "failed"} == {"jobs", "submittals"}
    assert second["jobs"].ROWS is None and spark_rows(spark.read.parquet(f"{tmp_path}/out/submittals")) == kept
    assert {t: r for t, r in second.items() if t not in ("jobs", "submittals")} == {t: r for t, r in first.items() if t not in ("jobs", "submittals")}
    failures = {r.TARGET for r in spark.read.parquet(f"{tmp_path}/out/failures").collect()}
    assert {"jobs", "submittals"} <= failures
