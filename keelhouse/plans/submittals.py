"""Effective-dated submittals history from successive full pulls of the CRM."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from keelhouse import specs
from keelhouse.operators.conform import conform
from keelhouse.operators.history import history_from_snapshots
from keelhouse.operators.relational import latest_per_key
from keelhouse.plans.common import load
from keelhouse.plans.entities import SUBMITTALS_FROM, complete_responses
from keelhouse.session import work_path
from keelhouse.sources.sinks import sink_replace

# The number of days in a stage grows with every pull, so it makes no version.
UNTRACKED = ("ID", "NUMBER_OF_DAYS_IN_STAGE")


def dated_pulls(pages: DataFrame) -> DataFrame:
    """The complete pulls that count, one per UTC date (the last to land): locator, number, date and next date."""
    complete = complete_responses(pages).withColumn("_date", F.to_date("first_landed"))
    chosen = complete.groupBy("_date").agg(F.max(F.struct("first_landed", "query_locator")).getField("query_locator").alias("query_locator"))
    # One row per day of pulls, so a single window over all of them stays small.
    in_order = W.orderBy("_date")
    return chosen.select("query_locator", "_date", F.row_number().over(in_order).alias("_no"), F.lead("_date").over(in_order).alias("_next"))


def pulled_submittals(pages: DataFrame, created_from: dt.date = SUBMITTALS_FROM) -> DataFrame:
    """One conformed row per submittal and counted pull; a repeated id counts from the last page and place it is on."""
    records = pages.join(dated_pulls(pages), "query_locator").select(
        "_no", "_date", "_next", "page_no", F.posexplode("records").alias("_at", "_record")).select(
        "_no", "_date", "_next", "page_no", "_at", "_record.*")
    rows = conform(records, specs.SUBMITTALS, keep=("_no", "_date", "_next", "page_no", "_at"))
    return latest_per_key(rows.where(F.col("CREATED_DATE") >= F.lit(created_from)), ["ID", "_no"], ["page_no", "_at"])


def submittal_history(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """What changed, appeared or vanished between complete pulls, as versions; the open ones are the last pull's submittals."""
    rows = pulled_submittals(load(spark, tables_dir, "submittal_pages"))
    tracked = tuple(c for c in specs.SUBMITTALS.columns if c not in UNTRACKED)
    return sink_replace(history_from_snapshots(rows, "ID", tracked, specs.SUBMITTALS.columns), target or work_path(spark, "submittal_history"))
