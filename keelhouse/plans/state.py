"""The CRM's state at a run instant, and the counts and reconciliations built on it.

A job's state at run date D (instant D 05:00Z) is its latest landed record
modified before that instant whose load day is after its stored open version
began; failing that, the stored open version itself. The open-inventory count,
the open-jobs list and the source side of the reconciliations all read it.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelhouse import specs
from keelhouse.functions import dates
from keelhouse.operators.conform import conform
from keelhouse.operators.filters import (
    DEFAULT_OWN_NAME, RETENTION_CUTOFF, is_open_version, not_deleted, open_job_test, retained,
)
from keelhouse.operators.history import open_version_columns, open_versions
from keelhouse.operators.metrics import agg_open_inventory
from keelhouse.operators.relational import latest_per_key, limit_preview
from keelhouse.plans.common import DEFAULT_RUN_DATE, day, load
from keelhouse.session import work_path
from keelhouse.sources.sinks import sink_daily_metric

LATEST = ["LastModifiedDate", "landed_at"]
# What the open-job test reads.
OPEN_TEST_COLUMNS = ("IS_DELETED", "STATUS", "NAME", "COMPANY_NAME", "RECORD_TYPE_NAME")
log = logging.getLogger(__name__)


def state_at(extracts: DataFrame, versions: DataFrame, spec: specs.EntitySpec, run_date: dt.date,
             columns: Sequence[str] | None = None) -> DataFrame:
    """Each key's record as the CRM held it at D 05:00Z: the landed feed over stored history.

    The newest record modified before the instant has the latest load day of
    all such records, so it is enough to reduce the feed to that one record per
    key (a partial aggregate) and test it against the open version's start.
    With ``columns``, only the key and these are returned, read and shuffled.
    """
    key, src_key = spec.key, spec.source_key
    _, instant = dates.window_bounds_ms(run_date)
    if columns is None:
        stored = open_versions(versions, key)
    else:
        spec = replace(spec, fields=tuple(f for f in spec.fields if {key, *columns}.intersection(f.outputs())))
        extracts = extracts.select(*dict.fromkeys([*(f.source for f in spec.fields), *LATEST]))
        stored = open_version_columns(versions, key, list(spec.columns))
    newest = latest_per_key(extracts.where(F.col("LastModifiedDate") < F.lit(instant)), src_key, LATEST)
    starts = stored.select(F.col(key).alias("_k"), F.col("EFFECTIVE_DATE").alias("_start"))
    candidate = newest.join(starts, newest[src_key] == starts["_k"], "left").where(
        F.col("_start").isNull() | (dates.load_day(F.col("LastModifiedDate")) > F.col("_start")))
    from_feed = conform(candidate, spec).withColumn("_fed", F.lit(True))
    held = stored.select(*[F.col(c).alias(f"_s_{c}") for c in spec.columns])
    both = from_feed.join(held, from_feed[key] == held[f"_s_{key}"], "full_outer")
    fed = F.col("_fed").isNotNull()
    return both.select(*[F.when(fed, F.col(c)).otherwise(F.col(f"_s_{c}")).alias(c) for c in spec.columns])


def _job_state(spark, tables_dir, run_date, columns=None):
    extracts, versions = load(spark, tables_dir, "job_extracts", "job_versions")
    return state_at(extracts, versions, specs.JOBS, day(run_date), columns)


def job_state_at(spark: SparkSession, tables_dir: str, run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    """Each job's record as the CRM held it at the run instant, from stored history plus the landed feed."""
    return _job_state(spark, tables_dir, run_date)


def open_jobs(state: DataFrame, own_name: str = DEFAULT_OWN_NAME) -> DataFrame:
    return state.where(open_job_test(own_name))


def daily_open_inventory(spark: SparkSession, tables_dir: str, run_date: dt.date | str = DEFAULT_RUN_DATE,
                         own_name: str = DEFAULT_OWN_NAME, target: str | None = None) -> DataFrame:
    """The day's open-inventory count, written into the dated series (a rerun replaces the day's row)."""
    run_date = day(run_date)
    row = agg_open_inventory(_job_state(spark, tables_dir, run_date, OPEN_TEST_COLUMNS), open_job_test(own_name), run_date)
    series = sink_daily_metric(row, target or work_path(spark, "open_inventory"), "EFFECTIVE_DATE")
    return series.where(F.col("EFFECTIVE_DATE") == F.lit(run_date)).select("EFFECTIVE_DATE", F.col("OPEN_INVENTORY").cast("long"))


def open_jobs_list(spark: SparkSession, tables_dir: str, run_date: dt.date | str = DEFAULT_RUN_DATE,
                   own_name: str = DEFAULT_OWN_NAME) -> DataFrame:
    """The open, eligible jobs behind the day's open-inventory count."""
    return open_jobs(_job_state(spark, tables_dir, run_date, (*OPEN_TEST_COLUMNS, "OPEN_DATE")), own_name).select(
        "JOB_ID", "NAME", "STATUS", "COMPANY_NAME", "RECORD_TYPE_NAME", "OPEN_DATE")


def extract_preview(spark: SparkSession, tables_dir: str, run_date: dt.date | str = DEFAULT_RUN_DATE,
                    own_name: str = DEFAULT_OWN_NAME, n: int = 2) -> DataFrame:
    """The first two open jobs by id (binary order), for a deterministic look at the day's extract."""
    return limit_preview(open_jobs_list(spark, tables_dir, run_date, own_name), "JOB_ID", n).select("JOB_ID", "OPEN_DATE")


def _retained(cutoff) -> F.Column:
    return not_deleted() & retained("CLOSED_DATE", cutoff)


def reconcile_keys(spark: SparkSession, tables_dir: str, run_date: dt.date | str = DEFAULT_RUN_DATE,
                   cutoff: dt.date | str = RETENTION_CUTOFF) -> DataFrame:
    """Retained job keys found on only one side: the source state at D or the warehouse's open versions."""
    extracts, versions = load(spark, tables_dir, "job_extracts", "job_versions")
    cutoff = day(cutoff)
    source = state_at(extracts, versions, specs.JOBS, day(run_date), ("IS_DELETED", "CLOSED_DATE")).where(_retained(cutoff)).select(
        F.col("JOB_ID").alias("_s")).distinct()
    warehouse = versions.where(is_open_version() & _retained(cutoff)).select(F.col("JOB_ID").alias("_w")).distinct()
    both = source.join(warehouse, source["_s"] == warehouse["_w"], "full_outer").where(F.col("_s").isNull() | F.col("_w").isNull())
    return both.select(
        F.coalesce("_s", "_w").alias("JOB_ID"),
        F.when(F.col("_w").isNull(), F.lit("source_only")).otherwise(F.lit("warehouse_only")).alias("SIDE"))


def placements_by_job_closed_date(spark: SparkSession, tables_dir: str,
                                  cutoff: dt.date | str = RETENTION_CUTOFF) -> DataFrame:
    """Latest undeleted source placements whose parent job is retained; a missing parent counts as never closed."""
    placements, jobs = load(spark, tables_dir, "placement_extracts", "job_extracts")
    latest_p = latest_per_key(placements.select("Id", "Job__c", "IsDeleted", *LATEST), "Id", LATEST).where(not_deleted("IsDeleted"))
    latest_j = latest_per_key(jobs.select("Id", "Closed_Date__c", *LATEST), "Id", LATEST).select(
        F.col("Id").alias("_job"), dates.iso_date("Closed_Date__c").alias("JOB_CLOSED_DATE"))
    joined = latest_p.join(latest_j, latest_p["Job__c"] == latest_j["_job"], "left")
    return joined.where(retained("JOB_CLOSED_DATE", day(cutoff))).select(
        F.col("Id").alias("PLACEMENT_ID"), F.col("Job__c").alias("JOB_ID"), "JOB_CLOSED_DATE")


