"""The whole scheduled night: every load for one run date, then the open-jobs count and the count check."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelhouse import specs
from keelhouse.functions import dates
from keelhouse.operators.history import EFFECTIVE, END
from keelhouse.plans import contacts, entities, reconcile, state, versioned
from keelhouse.plans.common import LAST_RUN_DATE, day
from keelhouse.session import work_path
from keelhouse.sources.history_store import HistoryStore
from keelhouse.sources.sinks import sink_daily_metric, sink_replace

log = logging.getLogger(__name__)

HISTORIES = {"jobs": specs.JOBS, "placements": specs.PLACEMENTS, "users": specs.USERS}
SNAPSHOTS = {
    "contacts": contacts.reload_contacts_by_year,
    "companies": entities.refresh_companies,
    "submittals": entities.refresh_submittals,
    "fee_tiers": entities.refresh_fee_tiers,
    "billing_terms": entities.refresh_billing_terms,
}
REPORT = "TARGET STRING, RUN_DATE DATE, STATUS STRING, ROWS BIGINT, NEW_KEYS BIGINT, CHANGED_KEYS BIGINT"


def load_history(spark: SparkSession, tables_dir: str, spec: specs.EntitySpec, run_date: dt.date, folder: str) -> tuple[int, int, int]:
    """Run a daily load; returns the rows of the whole history, and how many keys are new or changed on the day."""
    rows = versioned.daily_load(spark, tables_dir, spec, run_date, folder).count()
    store = HistoryStore(spark, f"{folder}/history", versioned.history_ddl(spec))
    before, _ = store.open_set(before=run_date)
    after, _ = store.open_set(before=run_date + dt.timedelta(days=1))
    began = after.where((F.col(EFFECTIVE) == F.lit(run_date)) & (F.col(END) == dates.open_end())).select(spec.key).distinct()
    known = before.select(spec.key, F.lit(True).alias("_known")).distinct()
    new, changed = began.join(known, spec.key, "left").agg(F.count_if(F.col("_known").isNull()), F.count("_known")).collect()[0]
    return rows, new, changed


def load_snapshot(spark: SparkSession, tables_dir: str, refresh: Callable, folder: str) -> tuple[int, None, None]:
    """Refresh a table without history. It is made aside first, so that a load that fails leaves the table as it was."""
    made = refresh(spark, tables_dir, target=work_path(spark, "nightly"))
    return sink_replace(made, folder).count(), None, None


def nightly_warehouse_run(spark: SparkSession, tables_dir: str, run_date: dt.date | str = LAST_RUN_DATE, target: str | None = None) -> DataFrame:
    """Load all eight targets under ``target`` for run date D and report each one; a load that fails stops no other.

    Every target has a folder of its name; histories keep the day's new and changed rows as CSV beside them. The day's
    open-jobs count joins the series ``open_inventory``, its count check those in ``reconciliation``, and failures with
    their reasons go to ``failures``. A rerun of a day replaces that day's rows in all of them.
    """
    run_date, root = day(run_date), target or work_path(spark, "nightly_run")
    report, failures = [], []

    def attempt(name: str, step: Callable) -> tuple | None:
        try:
            return step()
        except Exception as error:
            log.error("%s failed on %s: %s", name, run_date, error)
            failures.append((name, str(error), run_date))
            return None

    for name, spec in HISTORIES.items():
        report.append((name, attempt(name, lambda: load_history(spark, tables_dir, spec, run_date, f"{root}/{name}"))))
    for name, refresh in SNAPSHOTS.items():
        report.append((name, attempt(name, lambda: load_snapshot(spark, tables_dir, refresh, f"{root}/{name}"))))
    attempt("open_inventory", lambda: state.daily_open_inventory(spark, tables_dir, run_date, target=f"{root}/open_inventory"))
    attempt("reconciliation", lambda: reconcile.reconcile_warehouse_counts(spark, tables_dir, run_date, target=f"{root}/reconciliation"))
    # A day without failures has a row of its own, so that a rerun replaces the failures of an earlier attempt.
    sink_daily_metric(spark.createDataFrame(failures or [(None, None, run_date)], "TARGET STRING, REASON STRING, RUN_DATE DATE"), f"{root}/failures", "RUN_DATE")
    rows = [(name, run_date, "loaded" if counts else "failed", *(counts or (None, None, None))) for name, counts in report]
    return spark.createDataFrame(rows, REPORT)
