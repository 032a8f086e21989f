"""Folder tables, restarts and edge cases of the sinks, on small tables that the tests build."""

import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from keelhouse.plans import versioned
from keelhouse.sources.sinks import read_csv_lossless, sink_truncate_reload, write_csv_lossless
from keelhouse.sources.tables import read_table
from tests.conftest import spark_rows


def test_null_marker_text_survives_a_backup(spark, tmp_path):
    values = ["\\N", "\\\\N", None, "", "N", "a\\N"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id INT, t STRING")
    write_csv_lossless(df, f"{tmp_path}/b")
    assert [r.t for r in read_csv_lossless(spark, f"{tmp_path}/b", df.schema).orderBy("id").collect()] == values


def test_an_empty_partitioned_load_gives_an_empty_table(spark, tmp_path):
    df = spark.range(3).select("id", F.lit(2020).alias("year"))
    assert sink_truncate_reload(df.limit(0), f"{tmp_path}/t", ["year"]).count() == 0


class Stopped(Exception):
    """Stands for a job that is killed."""


def test_a_rerun_replaces_all_rows_of_its_day(spark, small, tmp_path):
    """The day's records are withdrawn before the rerun, so it closes nothing where the first run closed versions."""
    (tmp_path / "tables").mkdir()
    for name in ("job_extracts", "job_versions"):
        os.symlink(f"{small}/{name}.parquet", tmp_path / f"tables/{name}.parquet")
    first = versioned.load_jobs_daily(spark, f"{tmp_path}/tables", target=f"{tmp_path}/jobs").count()
    read_table(spark, small, "job_extracts").limit(0).write.parquet(f"{tmp_path}/empty/job_extracts.parquet")
    os.symlink(f"{small}/job_versions.parquet", tmp_path / "empty/job_versions.parquet")
    again = versioned.load_jobs_daily(spark, f"{tmp_path}/empty", target=f"{tmp_path}/jobs")
    stored = read_table(spark, small, "job_versions")
    assert spark_rows(again) == spark_rows(stored) and first > stored.count()
