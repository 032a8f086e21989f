"""Questions answered from stored history: point-in-time tables, archives, audits, spans and series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelhouse import specs
from keelhouse.operators.filters import (
    DEFAULT_OWN_NAME, RETENTION_CUTOFF, archived, is_open_version, not_deleted, open_job_test, retained,
)
from keelhouse.operators.history import (
    audit_history, clean_versions, consecutive_pairs, snapshot_as_of, value_spans,
)
from keelhouse.operators.metrics import inventory_by_group, inventory_series
from keelhouse.plans.common import day, load
from keelhouse.session import work_path
from keelhouse.sources.sinks import sink_create

AS_OF_DEFAULT = dt.date(2024, 6, 30)
SERIES_FROM = dt.date(2020, 1, 1)
SERIES_TO = dt.date(2025, 1, 1)


def jobs_as_of(spark: SparkSession, tables_dir: str, as_of: dt.date | str = AS_OF_DEFAULT) -> DataFrame:
    """The stored jobs rows in force on a day."""
    return snapshot_as_of(load(spark, tables_dir, "job_versions"), day(as_of))


def placements_as_of(spark: SparkSession, tables_dir: str, as_of: dt.date | str = AS_OF_DEFAULT) -> DataFrame:
    """The stored placements rows in force on a day."""
    return snapshot_as_of(load(spark, tables_dir, "placement_versions"), day(as_of))


def archived_job_versions(versions: DataFrame, cutoff: dt.date = RETENTION_CUTOFF) -> DataFrame:
    """Job versions closed before the cutoff; a null closed date is never archived."""
    return versions.where(archived("CLOSED_DATE", cutoff))


def archive_closed_jobs(spark: SparkSession, tables_dir: str, cutoff: dt.date | str = RETENTION_CUTOFF,
                        target: str | None = None) -> DataFrame:
    """Copy job versions closed before the cutoff into their own archive table; history is left unchanged."""
    rows = archived_job_versions(load(spark, tables_dir, "job_versions"), day(cutoff))
    return sink_create(rows, target or work_path(spark, "job_archive"))


def archive_placements_of_archived_jobs(spark: SparkSession, tables_dir: str, cutoff: dt.date | str = RETENTION_CUTOFF,
                                        target: str | None = None) -> DataFrame:
    """Copy every placement version whose job has an archived version, once each, into an archive table."""
    placements, jobs = load(spark, tables_dir, "placement_versions", "job_versions")
    job_ids = archived_job_versions(jobs, day(cutoff)).select(F.col("JOB_ID").alias("JOB")).distinct()
    rows = placements.join(job_ids, "JOB", "left_semi").select(*placements.columns)
    return sink_create(rows, target or work_path(spark, "placement_archive"))


def audit_job_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate, inverted, multiply open, overlapping and gapped job versions."""
    return audit_history(load(spark, tables_dir, "job_versions"), "JOB_ID")


def audit_placement_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate, inverted, multiply open, overlapping and gapped placement versions."""
    return audit_history(load(spark, tables_dir, "placement_versions"), "PLACEMENT_ID")


def job_status_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per job, the periods over which its status stayed the same (exact text; null equals null)."""
    return value_spans(clean_versions(load(spark, tables_dir, "job_versions"), "JOB_ID"), "JOB_ID", ["STATUS"])


def placement_status_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per placement, the periods over which its falloff and assignment-ended flags both stayed the same."""
    return value_spans(clean_versions(load(spark, tables_dir, "placement_versions"), "PLACEMENT_ID"), "PLACEMENT_ID",
                       ["FALLOFF", "ASSIGNMENT_ENDED"])


def change_frequency(history: DataFrame, key: str, tracked: list[str]) -> DataFrame:
    """How often each tracked column changes between consecutive versions (exact, null-safe)."""
    pairs = consecutive_pairs(clean_versions(history, key), key, tracked)
    counts = pairs.agg(
        F.count(F.lit(1)).alias("TRANSITIONS"),
        *[F.count_if(~F.col("_cur").getField(c).eqNullSafe(F.col("_prev").getField(c))).alias(c) for c in tracked],
    )
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("COLUMN_NAME"), F.col(c).alias("CHANGES")) for c in tracked]))
    return counts.select(stacked.alias("s"), "TRANSITIONS").select(
        "s.COLUMN_NAME", F.col("s.CHANGES").cast("long").alias("CHANGES"), F.col("TRANSITIONS").cast("long"))


def column_change_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each tracked job column changes between consecutive stored versions."""
    return change_frequency(load(spark, tables_dir, "job_versions"), "JOB_ID", list(specs.JOBS.tracked))


def placement_column_change_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each tracked placement column changes between consecutive stored versions."""
    return change_frequency(load(spark, tables_dir, "placement_versions"), "PLACEMENT_ID",
                            list(specs.PLACEMENTS.tracked))


def open_inventory_series(spark: SparkSession, tables_dir: str, lo: dt.date | str = SERIES_FROM,
                          hi: dt.date | str = SERIES_TO, own_name: str = DEFAULT_OWN_NAME) -> DataFrame:
    """Open-job count for every day of [lo, hi], from stored history (every row counts)."""
    return inventory_series(load(spark, tables_dir, "job_versions"), open_job_test(own_name), day(lo), day(hi))


def open_inventory_by_company(spark: SparkSession, tables_dir: str, lo: dt.date | str = SERIES_FROM,
                              hi: dt.date | str = SERIES_TO, own_name: str = DEFAULT_OWN_NAME) -> DataFrame:
    """Open-job counts per client company and day of [lo, hi]; zero pairs omitted."""
    return inventory_by_group(load(spark, tables_dir, "job_versions"), open_job_test(own_name), "COMPANY", day(lo), day(hi))


def current_placements_with_job(spark: SparkSession, tables_dir: str, cutoff: dt.date | str = RETENTION_CUTOFF) -> DataFrame:
    """Open placements paired with the open, undeleted, retained version of their job."""
    placements, jobs = load(spark, tables_dir, "placement_versions", "job_versions")
    p = placements.where(is_open_version()).select(
        "PLACEMENT_ID", F.col("JOB").alias("_job"), F.col("EFFECTIVE_DATE").alias("PLACEMENT_EFFECTIVE_DATE"))
    j = jobs.where(is_open_version() & not_deleted() & retained("CLOSED_DATE", day(cutoff))).select(
        "JOB_ID", F.col("EFFECTIVE_DATE").alias("JOB_EFFECTIVE_DATE"), F.col("STATUS").alias("JOB_STATUS"),
        F.col("CLOSED_DATE").alias("JOB_CLOSED_DATE"))
    return p.join(j, p["_job"] == j["JOB_ID"], "inner").select(
        "PLACEMENT_ID", "JOB_ID", "PLACEMENT_EFFECTIVE_DATE", "JOB_EFFECTIVE_DATE", "JOB_STATUS", "JOB_CLOSED_DATE")
