"""Source-to-warehouse count reconciliation, with a dated log row per day.

Four checks, one per entity, each a pair of counts computed in one pass:

* Jobs: retained records of the CRM state at D, against retained open versions.
* Placements: latest undeleted source placements whose job is missing or
  retained, against open placement versions paired with counted job versions.
* Submittals: distinct ids against rows of the refreshed submittals.
* Contacts: distinct ids against rows of undeleted reloaded contacts created
  from 2021 on.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelhouse import specs
from keelhouse.functions import dates
from keelhouse.operators.filters import RETENTION_CUTOFF, is_open_version, not_deleted, retained
from keelhouse.operators.relational import latest_per_key
from keelhouse.plans.common import DEFAULT_RUN_DATE, day, load
from keelhouse.plans.contacts import by_created_year
from keelhouse.plans.entities import latest_complete_submittals
from keelhouse.plans.state import state_at
from keelhouse.session import materialize, work_path
from keelhouse.sources.sinks import sink_daily_metric

LATEST = ["LastModifiedDate", "landed_at"]
ENTITIES = ("Jobs", "Placements", "Submittals", "Contacts")
CONTACTS_FROM = dt.date(2021, 1, 1)
log = logging.getLogger(__name__)


def _both(df: DataFrame, entity: str, source: F.Column, warehouse: F.Column) -> DataFrame:
    """Both counts of one entity taken from the same rows in one aggregate."""
    return df.agg(source.cast("long").alias("SOURCE_COUNT"), warehouse.cast("long").alias("WAREHOUSE_COUNT")).select(
        F.lit(entity).alias("ENTITY"), "SOURCE_COUNT", "WAREHOUSE_COUNT")


def _side(df: DataFrame, entity: str, side: str, count: F.Column) -> DataFrame:
    """One tagged count row: (ENTITY, SOURCE_COUNT, WAREHOUSE_COUNT) with the other side 0."""
    n = count.cast("long")
    return df.agg(n.alias("_n")).select(
        F.lit(entity).alias("ENTITY"),
        (F.col("_n") if side == "source" else F.lit(0).cast("long")).alias("SOURCE_COUNT"),
        (F.col("_n") if side == "warehouse" else F.lit(0).cast("long")).alias("WAREHOUSE_COUNT"),
    )


def count_checks(spark: SparkSession, tables_dir: str, run_date: dt.date, cutoff: dt.date = RETENTION_CUTOFF) -> DataFrame:
    """The four (ENTITY, SOURCE_COUNT, WAREHOUSE_COUNT) rows for run date D.

    Each side is one tagged count; the tagged rows are unioned and summed per
    entity, so every count is a partial aggregate and nothing is joined whole.
    """
    (job_x, job_v, pl_x, pl_v, pages, contacts) = load(
        spark, tables_dir, "job_extracts", "job_versions", "placement_extracts", "placement_versions",
        "submittal_pages", "contact_records")
    keep = not_deleted() & retained("CLOSED_DATE", cutoff)
    state = materialize(state_at(job_x, job_v, specs.JOBS, run_date, ("IS_DELETED", "CLOSED_DATE")))
    warehouse_jobs = job_v.where(is_open_version() & keep)

    _, instant = dates.window_bounds_ms(run_date)
    placements = pl_x.select("Id", "Job__c", "IsDeleted", *LATEST)
    latest_p = latest_per_key(placements.where(F.col("LastModifiedDate") < F.lit(instant)), "Id", LATEST).where(
        not_deleted("IsDeleted"))
    state_keys = state.select(F.col("JOB_ID").alias("_sj"), keep.alias("_kept"))
    p_src = latest_p.join(state_keys, latest_p["Job__c"] == state_keys["_sj"], "left").where(
        F.col("Job__c").isNull() | F.col("_sj").isNull() | F.col("_kept"))
    p_wh = pl_v.where(is_open_version()).select(F.col("JOB").alias("_pj")).join(
        warehouse_jobs.select("JOB_ID"), F.col("_pj") == F.col("JOB_ID"), "inner")

    subs = latest_complete_submittals(pages)
    reloaded = by_created_year(contacts).where(
        F.coalesce(~F.col("IS_DELETED"), F.lit(False)) & (F.col("CREATED_DATE_DT") >= F.lit(CONTACTS_FROM)))

    sides = [
        _side(state.where(keep), "Jobs", "source", F.count(F.lit(1))),
        _side(warehouse_jobs, "Jobs", "warehouse", F.count(F.lit(1))),
        _side(p_src, "Placements", "source", F.countDistinct("Id")),
        _side(p_wh, "Placements", "warehouse", F.count(F.lit(1))),
        _both(subs, "Submittals", F.countDistinct("ID"), F.count(F.lit(1))),
        _both(reloaded, "Contacts", F.countDistinct("CONTACT_ID"), F.count(F.lit(1))),
    ]
    tagged = sides[0]
    for t in sides[1:]:
        tagged = tagged.unionByName(t)
    return tagged.groupBy("ENTITY").agg(
        F.sum("SOURCE_COUNT").cast("long").alias("SOURCE_COUNT"),
        F.sum("WAREHOUSE_COUNT").cast("long").alias("WAREHOUSE_COUNT"))


def judge(checks: DataFrame, run_date: dt.date) -> DataFrame:
    """Add CHECK_RESULT, AHEAD (the larger side), GAP and EFFECTIVE_DATE."""
    s, w = F.col("SOURCE_COUNT"), F.col("WAREHOUSE_COUNT")
    return checks.select(
        "ENTITY", "SOURCE_COUNT", "WAREHOUSE_COUNT",
        F.when(s == w, F.lit("Equal")).otherwise(F.lit("Un-Equal")).alias("CHECK_RESULT"),
        F.when(s > w, F.lit("source")).when(w > s, F.lit("warehouse")).alias("AHEAD"),
        F.abs(s - w).cast("long").alias("GAP"),
        F.lit(run_date).alias("EFFECTIVE_DATE"),
    )


def log_row(result: DataFrame) -> DataFrame:
    """The day's 13-column log row: source, warehouse and check per entity, then Effective_Date."""
    cols = []
    for e in ENTITIES:
        pick = F.col("ENTITY") == e
        cols += [
            F.max(F.when(pick, F.col("SOURCE_COUNT"))).alias(f"TR_{e}_count"),
            F.max(F.when(pick, F.col("WAREHOUSE_COUNT"))).alias(f"DW_{e}_count"),
            F.max(F.when(pick, F.col("CHECK_RESULT"))).alias(f"{e}_check"),
        ]
    return result.groupBy(F.col("EFFECTIVE_DATE").alias("Effective_Date")).agg(*cols).select(
        *[c for e in ENTITIES for c in (f"TR_{e}_count", f"DW_{e}_count", f"{e}_check")], "Effective_Date")


def reconcile_warehouse_counts(spark: SparkSession, tables_dir: str, run_date: dt.date | str = DEFAULT_RUN_DATE,
                               target: str | None = None) -> DataFrame:
    """Daily source-to-warehouse count check for four entities; writes the day's log row and warns on gaps."""
    run_date = day(run_date)
    root = target or work_path(spark, "reconciliation")
    checks = sink_daily_metric(judge(count_checks(spark, tables_dir, run_date), run_date), f"{root}/checks")
    today = checks.where(F.col("EFFECTIVE_DATE") == F.lit(run_date)).select(
        "ENTITY", "SOURCE_COUNT", "WAREHOUSE_COUNT", "CHECK_RESULT", "AHEAD", "GAP", "EFFECTIVE_DATE")
    sink_daily_metric(log_row(today), f"{root}/log", "Effective_Date")
    for r in today.where(F.col("CHECK_RESULT") != "Equal").collect():
        log.warning("%s counts differ on %s: source %s, warehouse %s (%s ahead by %s)",
                    r.ENTITY, run_date, r.SOURCE_COUNT, r.WAREHOUSE_COUNT, r.AHEAD, r.GAP)
    return today


def jobs_count_log(spark: SparkSession, tables_dir: str, run_date: dt.date | str = DEFAULT_RUN_DATE,
                   cutoff: dt.date | str = RETENTION_CUTOFF, target: str | None = None) -> DataFrame:
    """The jobs-only count log row for the day: source and warehouse job counts."""
    run_date, cutoff = day(run_date), day(cutoff)
    job_x, job_v = load(spark, tables_dir, "job_extracts", "job_versions")
    keep = not_deleted() & retained("CLOSED_DATE", cutoff)
    source = _side(state_at(job_x, job_v, specs.JOBS, run_date, ("IS_DELETED", "CLOSED_DATE")).where(keep), "Jobs", "source", F.count(F.lit(1)))
    warehouse = _side(job_v.where(is_open_version() & keep), "Jobs", "warehouse", F.count(F.lit(1)))
    row = source.unionByName(warehouse).agg(
        F.sum("SOURCE_COUNT").cast("long").alias("TR_Job_count"),
        F.sum("WAREHOUSE_COUNT").cast("long").alias("DW_Jobs_count"),
    ).select("TR_Job_count", "DW_Jobs_count", F.lit(run_date).alias("Effective_Date"))
    written = sink_daily_metric(row, target or work_path(spark, "jobs_count_log"), "Effective_Date")
    return written.where(F.col("Effective_Date") == F.lit(run_date)).select(
        F.col("TR_Job_count").cast("long"), F.col("DW_Jobs_count").cast("long"), "Effective_Date")
