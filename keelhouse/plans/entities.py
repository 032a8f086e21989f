"""Conform and refresh jobs: raw CRM records to typed warehouse tables.

Conform jobs return one typed row per raw row. Refresh jobs replace a snapshot
table (companies, submittals, fee tiers, billing terms) from its extract.
Feed jobs pick rows out of the landed feeds: a day's extract window, the newest
record per key, or the union of a day's modified and created contacts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelhouse import specs
from keelhouse.operators.conform import conform
from keelhouse.operators.filters import change_window, filter_change_window
from keelhouse.operators.relational import join_exists_flag, latest_per_key
from keelhouse.plans.common import DEFAULT_RUN_DATE, load
from keelhouse.session import work_path
from keelhouse.sources.sinks import sink_replace

LATEST = ["LastModifiedDate", "landed_at"]
# Submittals created before this date are not loaded.
SUBMITTALS_FROM = dt.date(2023, 1, 1)


# ----------------------------------------------------------------------------- conform


def conform_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed job rows, one per landed job record; an unparseable open or billing date fails the run."""
    return conform(load(spark, tables_dir, "job_extracts"), specs.JOBS)


def conform_placements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed placement rows, one per landed placement record."""
    return conform(load(spark, tables_dir, "placement_extracts"), specs.PLACEMENTS)


def conform_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed user rows, missing text stored as ''."""
    return conform(load(spark, tables_dir, "user_extracts"), specs.USERS)


def conform_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed contact rows, missing text stored as ''."""
    return conform(load(spark, tables_dir, "contact_records"), specs.CONTACTS)


# ----------------------------------------------------------------------------- refresh


def _replace(spark: SparkSession, df: DataFrame, job: str, target: str | None) -> DataFrame:
    return sink_replace(df, target or work_path(spark, job))


def refresh_companies(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Replace the companies table from the account extract."""
    return _replace(spark, conform(load(spark, tables_dir, "company_records"), specs.COMPANIES), "companies", target)


def refresh_fee_tiers(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Replace the fee tier lookup; values are renamed only."""
    return _replace(spark, conform(load(spark, tables_dir, "fee_tiers"), specs.FEE_TIERS), "fee_tiers", target)


def refresh_billing_terms(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Replace the billing term lookup; the created instant stays in UTC with its milliseconds."""
    return _replace(spark, conform(load(spark, tables_dir, "billing_terms"), specs.BILLING_TERMS), "billing_terms", target)


def unwrap_pages(pages: DataFrame) -> DataFrame:
    """One row per record of every page: the page's locator, number and landing time, then the record."""
    record_fields = [f.name for f in pages.schema["records"].dataType.elementType.fields if f.name != "attributes"]
    exploded = pages.select("query_locator", "page_no", "landed_at", F.explode("records").alias("r"))
    return exploded.select("query_locator", "page_no", "landed_at", *[F.col("r").getField(c).alias(c) for c in record_fields])


def unwrap_submittal_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten every landed submittal response page into one row per record."""
    return unwrap_pages(load(spark, tables_dir, "submittal_pages"))


def complete_responses(pages: DataFrame) -> DataFrame:
    """One row per complete response: pages 0..n-1 without gaps, the last marked done, holding totalSize records.

    Returns ``query_locator`` and ``first_landed`` (when its page 0 landed).
    """
    per = pages.groupBy("query_locator").agg(
        F.count(F.lit(1)).alias("pages"),
        F.countDistinct("page_no").alias("numbers"),
        F.min("page_no").alias("first_no"),
        F.max("page_no").alias("last_no"),
        F.max_by("done", "page_no").alias("last_done"),
        F.sum(F.size("records")).alias("records"),
        F.max("totalSize").alias("total"),
        F.min("totalSize").alias("total_min"),
        F.min(F.when(F.col("page_no") == 0, F.col("landed_at"))).alias("first_landed"),
    )
    ok = (
        (F.col("first_no") == 0) & (F.col("pages") == F.col("numbers")) & (F.col("last_no") == F.col("pages") - 1)
        & F.coalesce(F.col("last_done"), F.lit(False)) & (F.col("records") == F.col("total"))
        & (F.col("total") == F.col("total_min"))
    )
    return per.where(ok).select("query_locator", "first_landed")


class NoCompleteResponse(RuntimeError):
    """Raised when no landed response is complete, so a refresh cannot proceed."""


def latest_complete_submittals(pages: DataFrame, created_from: dt.date = SUBMITTALS_FROM) -> DataFrame:
    """Submittals of the complete response whose first page landed last, created on or after a date."""
    chosen = complete_responses(pages).orderBy(F.col("first_landed").desc(), F.col("query_locator").desc()).limit(1)
    picked = chosen.select("query_locator").collect()
    if not picked:
        raise NoCompleteResponse("no complete submittal response has landed")
    records = unwrap_pages(pages.where(F.col("query_locator") == picked[0][0]))
    conformed = conform(records, specs.SUBMITTALS)
    return conformed.where(F.col("CREATED_DATE") >= F.lit(created_from))


def refresh_submittals(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Replace submittals from the latest complete landed response, created from 2023 on."""
    pages = load(spark, tables_dir, "submittal_pages")
    return _replace(spark, latest_complete_submittals(pages), "submittals", target)


# ----------------------------------------------------------------------------- feeds


def latest_record_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest landed record of each job: greatest LastModifiedDate, then landed_at."""
    return latest_per_key(load(spark, tables_dir, "job_extracts"), "Id", LATEST)


def change_window_rows(spark: SparkSession, tables_dir: str, run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    """Job records modified or created in the run date's window [D-1 05:00Z, D 05:00Z)."""
    return filter_change_window(load(spark, tables_dir, "job_extracts"), run_date, created="CreatedDate")


def contact_feed_union(spark: SparkSession, tables_dir: str, run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    """The day's modified-contacts feed and created-contacts feed as one bag, tagged by FEED."""
    contacts = load(spark, tables_dir, "contact_records")
    modified = contacts.where(change_window(run_date)).withColumn("FEED", F.lit("modified"))
    created = contacts.where(change_window(run_date, modified="CreatedDate")).withColumn("FEED", F.lit("created"))
    return modified.unionByName(created)


def job_key_presence(spark: SparkSession, tables_dir: str, run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    """Each job key of the day's batch, and whether history already holds any version of it."""
    extracts, versions = load(spark, tables_dir, "job_extracts", "job_versions")
    keys = extracts.where(change_window(run_date)).select(F.col("Id").alias("JOB_ID")).distinct()
    stored = versions.select("JOB_ID").join(keys, "JOB_ID", "left_semi")
    return join_exists_flag(keys, stored, "JOB_ID", "JOB_ID", "IN_HISTORY")


def created_date_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies per Eastern created day and per modified day, most frequent first."""
    companies = conform(load(spark, tables_dir, "company_records"), specs.COMPANIES)
    kinds = companies.select(F.explode(F.array(
        F.struct(F.lit("created").alias("DATE_KIND"), F.col("CREATED_DATE_DT").alias("DAY")),
        F.struct(F.lit("modified").alias("DATE_KIND"), F.col("LAST_MODIFIED_DATE_DT").alias("DAY")),
    )).alias("k")).select("k.DATE_KIND", "k.DAY").where(F.col("DAY").isNotNull())
    counts = kinds.groupBy("DATE_KIND", "DAY").agg(F.count(F.lit(1)).alias("ROWS"))
    return counts.orderBy(F.col("ROWS").desc(), F.col("DAY"), F.col("DATE_KIND"))

