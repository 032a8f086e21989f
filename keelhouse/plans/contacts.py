"""Contacts: a current table kept without history, by keyed upsert or by reload per created year."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelhouse import specs
from keelhouse.functions import dates
from keelhouse.operators.conform import conform
from keelhouse.operators.filters import change_window
from keelhouse.operators.relational import anti_join, latest_per_key
from keelhouse.plans.common import DEFAULT_RUN_DATE, day, load
from keelhouse.session import work_path
from keelhouse.sources.sinks import sink_create, sink_truncate_reload

LATEST = ["LastModifiedDate", "landed_at"]
RELOAD_YEARS = tuple(range(2021, 2027))


def upsert(records: DataFrame, run_date: dt.date) -> DataFrame:
    """The contacts table after the day's upsert.

    The stored table is each key's latest record modified before the day's
    window; the batch is every record modified or created in the window. A
    batch key takes its latest batch record, other keys keep the stored one.
    Both are picked by one keyed reduction in which batch records rank first.
    """
    lo, _ = dates.window_bounds_ms(run_date)
    in_batch = change_window(run_date) | change_window(run_date, modified="CreatedDate")
    candidates = records.where(in_batch | (F.col("LastModifiedDate") < F.lit(lo))).withColumn("_in_batch", in_batch)
    picked = latest_per_key(candidates, "Id", ["_in_batch", *LATEST])
    return conform(picked, specs.CONTACTS)


def upsert_contacts(spark: SparkSession, tables_dir: str, run_date: dt.date | str = DEFAULT_RUN_DATE,
                    target: str | None = None) -> DataFrame:
    """Keyed upsert of the day's modified and created contacts; the result is written as one new table."""
    table = upsert(load(spark, tables_dir, "contact_records"), day(run_date))
    return sink_create(table, target or work_path(spark, "contacts"))


def current_contacts(records: DataFrame) -> DataFrame:
    """Each contact's latest record, conformed."""
    return conform(latest_per_key(records, "Id", LATEST), specs.CONTACTS, keep=("CreatedDate",))


def by_created_year(records: DataFrame, years=RELOAD_YEARS, min_rows: int = 0) -> DataFrame:
    """Current contacts whose UTC created year is listed and holds at least ``min_rows`` contacts.

    Adds ``CREATED_YEAR``; smaller years are dropped whole.
    """
    current = current_contacts(records).withColumn(
        "CREATED_YEAR", F.year(dates.utc_date_of_ms(F.col("CreatedDate")))).drop("CreatedDate")
    listed = current.where(F.col("CREATED_YEAR").isin(list(years)))
    if min_rows > 0:
        big = listed.groupBy("CREATED_YEAR").count().where(F.col("count") >= min_rows).select("CREATED_YEAR")
        listed = listed.join(F.broadcast(big), "CREATED_YEAR", "left_semi")
    return listed


def reload_contacts_by_year(spark: SparkSession, tables_dir: str, years=RELOAD_YEARS, min_rows: int = 0,
                            target: str | None = None) -> DataFrame:
    """Rebuild the contacts table from records sliced by created year, written partitioned by that year.

    The target keeps its schema: it is emptied, then loaded; a year with no
    rows writes nothing.
    """
    rows = by_created_year(load(spark, tables_dir, "contact_records"), years, min_rows)
    written = sink_truncate_reload(rows, target or work_path(spark, "contacts_by_year"), partition_by=["CREATED_YEAR"])
    return written.select(*specs.CONTACTS.columns)


def remove_contact_keys(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The current contacts table without the contacts whose latest record is deleted."""
    current = current_contacts(load(spark, tables_dir, "contact_records")).drop("CreatedDate")
    removed = current.where(F.col("IS_DELETED")).select("CONTACT_ID")
    return sink_create(anti_join(current, removed, "CONTACT_ID"), target or work_path(spark, "contacts_removed"))
