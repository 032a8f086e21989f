"""Jobs over long histories move, sort and read only what they need."""

import datetime as dt
import os

from pyspark.sql import functions as F
from keelhouse.operators import history as h
from keelhouse.plans import history_reports
from keelhouse.sources import schemas, sinks
from keelhouse.sources.history_store import HistoryStore

OPEN = dt.date(9999, 12, 31)
COLUMNS = "K STRING, STATUS STRING, NOTE STRING, EFFECTIVE_DATE DATE, END_DATE DATE"


def stored(spark, path):
    rows = [("a", "x", "1", dt.date(2024, 1, 1), dt.date(2024, 1, 9)), ("a", "y", "2", dt.date(2024, 1, 10), OPEN),
            ("b", "x", None, dt.date(2024, 1, 5), OPEN), ("b", "x", None, dt.date(2024, 1, 5), OPEN)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(str(path))
    return spark.read.schema(COLUMNS).parquet(str(path))


def exchanges(df):
    return [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]


def test_change_frequency_deals_versions_by_key_and_month(spark, tmp_path):
    df = history_reports.change_frequency(stored(spark, tmp_path / "t"), "K", ["STATUS", "NOTE"])
    assert not [x for x in exchanges(df) if "NOTE" in x]
    assert sorted(map(tuple, df.collect())) == [("NOTE", 1, 1), ("STATUS", 1, 1)]


def test_spans_deal_versions_by_key_and_month(spark, tmp_path):
    df = h.value_spans(h.clean_versions(stored(spark, tmp_path / "t"), "K"), "K", ["STATUS"])
    assert not [x for x in exchanges(df) if "NOTE" in x]
    assert sorted((r.K, r.STATUS, r.VERSIONS) for r in df.collect()) == [("a", "x", 1), ("a", "y", 1), ("b", "x", 1)]


def test_audit_moves_only_keys_and_dates(spark, tmp_path):
    df = h.audit_history(stored(spark, tmp_path / "t"), "K")
    assert not [x for x in exchanges(df) if "NOTE" in x]
    assert [(r.K, r.FAULT) for r in df.collect()] == [("b", "duplicate")]


def test_date_repair_moves_versions_once(spark, tmp_path):
    df = h.repair_dates(stored(spark, tmp_path / "t"), "K")
    assert len(exchanges(df)) == 1
    assert df.count() == 3


def job_history(spark, rows):
    """``rows`` open job versions that differ in their id only."""
    names = [f.name for f in spark.createDataFrame([], schemas.ddl("job_versions")).schema.fields]
    empty = spark.createDataFrame([(None,) * len(names)], schemas.ddl("job_versions"))
    return spark.range(0, rows, 1, 1).crossJoin(empty).select(
        *[F.col("id").cast("string").alias(c) if c == "JOB_ID" else F.lit(OPEN).alias(c) if c == "END_DATE"
          else F.lit(dt.date(2024, 1, 1)).alias(c) if c == "EFFECTIVE_DATE" else F.col(c) for c in names])


def test_backup_of_a_long_table_has_files_that_several_tasks_can_read(spark, tmp_path):
    path = str(tmp_path / "backup")
    sinks.write_csv_lossless(spark.range(0, 120_000, 1, 1), path)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 3


def test_history_store_writes_both_parts_without_sorting(spark, tmp_path):
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before, seen = spark.conf.get(name), []
    store = HistoryStore(spark, str(tmp_path / "store"), COLUMNS)
    rows = stored(spark, tmp_path / "t")

    class Watched:
        def withColumn(self, *args):
            seen.append(int(spark.conf.get(name)))
            return rows.withColumn(*args)

    run = store.write(Watched())
    assert seen and seen[0] >= 2 and spark.conf.get(name) == before
    assert store.written(run).exceptAll(rows).isEmpty() and store.written(run).count() == 4


def test_ending_versions_leaves_closed_ones_out_of_the_join(spark, tmp_path):
    rows = stored(spark, tmp_path / "t")
    opened = h.open_versions(rows, "K").where("K = 'a'")
    ends = opened.select("K", h.whole_row(rows).alias("_open"), F.lit(dt.date(2024, 2, 1)).alias("_new_end"))
    ended = h.end_versions(rows, ends, "K")
    assert "Union" in ended._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r.K, r.END_DATE) for r in ended.collect()) == [
        ("a", dt.date(2024, 1, 9)), ("a", dt.date(2024, 2, 1)), ("b", OPEN), ("b", OPEN)]
