"""Jobs over the versioned entities (jobs, placements, users).

* replay_*: build history from the landed feed alone, as daily loads would.
* bootstrap_*: the first load, every current record one open version.
* load_*_daily: one day's batch merged into stored history, written as a new
  table together with the day's CSV extract of new and changed rows.
* detect / diff / summary / close: the pieces of the daily load on their own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelhouse import specs
from keelhouse.functions import dates
from keelhouse.functions.render import as_text
from keelhouse.operators.conform import conform, schema_differences, schema_guard, stamp_validity
from keelhouse.operators.filters import change_window
from keelhouse.operators.history import (
    close_versions, day_rows_from_feed, detect_changes, merge_day, open_versions, replay,
)
from keelhouse.operators.metrics import agg_change_summary
from keelhouse.operators.relational import latest_per_key
from keelhouse.plans.common import DEFAULT_RUN_DATE, FIRST_RUN_DATE, day, load
from keelhouse.session import materialize, work_path
from keelhouse.sources import schemas
from keelhouse.sources.history_store import HistoryStore
from keelhouse.sources.sinks import sink_create, sink_daily_extract
from keelhouse.sources.tables import as_stored
from keelhouse.specs import EntitySpec

LATEST = ["LastModifiedDate", "landed_at"]


# ----------------------------------------------------------------------------- replay


def replay_history(extracts: DataFrame, spec: EntitySpec, until: dt.date | None = None) -> DataFrame:
    """The history daily loads of every run date (up to ``until``) would build from an empty table."""
    feed = extracts
    if until is not None:
        feed = feed.where(F.col("LastModifiedDate") < F.lit(dates.window_bounds_ms(until)[1]))
    per_day = day_rows_from_feed(feed, spec.source_key, "LastModifiedDate", "landed_at")
    conformed = conform(per_day, spec, keep=("_load_day",))
    versions = replay(conformed, spec.key, "_load_day", spec.tracked, spec.columns)
    return versions.select(*spec.history_columns)


def replay_job_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs history built in one pass from the landed job feed."""
    return replay_history(load(spark, tables_dir, "job_extracts"), specs.JOBS)


def replay_placement_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Placements history built in one pass from the landed placement feed."""
    return replay_history(load(spark, tables_dir, "placement_extracts"), specs.PLACEMENTS)


def replay_user_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users history built in one pass from the landed user feed; every column is tracked."""
    return replay_history(load(spark, tables_dir, "user_extracts"), specs.USERS)


def load_users_daily(spark: SparkSession, tables_dir: str, run_date: dt.date | str = DEFAULT_RUN_DATE,
                     target: str | None = None) -> DataFrame:
    """The daily users load for run date D: the day's window compared with the open versions only.

    Any modification makes a new version, as nothing is volatile. A new
    ``target`` starts from the history that the feed gives up to the day before.
    """
    return daily_load(spark, tables_dir, specs.USERS, run_date, target)


# ----------------------------------------------------------------------------- bootstrap


def bootstrap_history(extracts: DataFrame, spec: EntitySpec, run_date: dt.date) -> DataFrame:
    """Each key's latest record modified before D 05:00Z, as one open version from D."""
    _, hi = dates.window_bounds_ms(run_date)
    current = latest_per_key(extracts.where(F.col("LastModifiedDate") < F.lit(hi)), spec.source_key, LATEST)
    return stamp_validity(conform(current, spec), run_date)


def _bootstrap(spark, tables_dir, spec, run_date, target):
    rows = bootstrap_history(load(spark, tables_dir, spec.raw_table), spec, day(run_date))
    return sink_create(rows, target or work_path(spark, f"{spec.name}_history"))


def bootstrap_jobs_history(spark: SparkSession, tables_dir: str, run_date: dt.date | str = FIRST_RUN_DATE,
                           target: str | None = None) -> DataFrame:
    """First jobs load: creates the history table (failing if it exists) with one open version per job."""
    return _bootstrap(spark, tables_dir, specs.JOBS, run_date, target)


def bootstrap_placements_history(spark: SparkSession, tables_dir: str, run_date: dt.date | str = FIRST_RUN_DATE,
                                 target: str | None = None) -> DataFrame:
    """First placements load: one open version per placement."""
    return _bootstrap(spark, tables_dir, specs.PLACEMENTS, run_date, target)


def bootstrap_users_history(spark: SparkSession, tables_dir: str, run_date: dt.date | str = FIRST_RUN_DATE,
                            target: str | None = None) -> DataFrame:
    """First users load: one open version per user."""
    return _bootstrap(spark, tables_dir, specs.USERS, run_date, target)


# ----------------------------------------------------------------------------- daily load


def day_batch(extracts: DataFrame, spec: EntitySpec, run_date: dt.date | str) -> DataFrame:
    """The day's window of landed records, conformed, one per key (latest modification, then landing)."""
    window = extracts.where(change_window(run_date))
    conformed = conform(window, spec, keep=tuple(LATEST))
    return latest_per_key(conformed, spec.key, LATEST).drop(*LATEST)


def history_before(spark: SparkSession, tables_dir: str, spec: EntitySpec, run_date: dt.date, batch: DataFrame) -> DataFrame:
    """The history a first daily load starts from: the stored table, or the feed replayed where none is stored.

    Stops the load if the stored table's own columns or types are not those of ``batch``.
    """
    if spec.stored_table is None:
        return replay_history(load(spark, tables_dir, spec.raw_table), spec, until=run_date - dt.timedelta(days=1))
    schema_guard(batch, as_stored(spark, tables_dir, spec.stored_table), specs.VALIDITY)
    return load(spark, tables_dir, spec.stored_table)


def daily_load(spark: SparkSession, tables_dir: str, spec: EntitySpec, run_date: dt.date | str,
               target: str | None = None, history: DataFrame | None = None) -> DataFrame:
    """Merge one day's batch into stored history; write the open set, the day's closed rows and extract.

    History is kept in a ``HistoryStore`` under ``<target>/history``: the load
    reads the latest open set before D, so its cost follows the open set and
    the day's changes rather than the whole history. The store is started from
    ``history``, or else ``history_before``, on first use. New and changed rows go to
    ``<target>/extracts/run_date=D`` as CSV. Returns the whole history after D.
    """
    run_date = day(run_date)
    root = target or work_path(spark, f"{spec.name}_daily")
    store = HistoryStore(spark, f"{root}/history", history_ddl(spec))
    batch = day_batch(load(spark, tables_dir, spec.raw_table), spec, run_date)
    if not store.initialized():
        if history is None:
            history = history_before(spark, tables_dir, spec, run_date, batch)
        store.initialize(history, run_date - dt.timedelta(days=1))
    open_rows, _ = store.open_set(before=run_date)
    new_part, appended = merge_day(open_rows, batch, spec.key, spec.tracked, run_date)
    run = store.write(new_part)
    sink_daily_extract(appended, f"{root}/extracts", run_date)
    store.commit(run, run_date, run_date)
    return store.history(run_date)


def history_ddl(spec: EntitySpec) -> str:
    """The declared schema of an entity's history table."""
    if spec.stored_table:
        return schemas.ddl(spec.stored_table)
    return ", ".join(f"{c} {t}" for c, t in _conformed_types(spec)) + ", EFFECTIVE_DATE DATE, END_DATE DATE"


def _conformed_types(spec: EntitySpec):
    names = {"text": "STRING", "double": "DOUBLE", "bool": "BOOLEAN", "utc_date": "DATE", "instant": "TIMESTAMP",
             "date": "DATE", "date_iso_us": "DATE", "date_strict": "DATE"}
    for f in spec.fields:
        if f.rule == "local":
            yield f"{f.target}_DT", "DATE"
            yield f"{f.target}_TS", "TIMESTAMP_NTZ"
        else:
            yield f.target, names[f.rule]


def load_jobs_daily(spark: SparkSession, tables_dir: str, run_date: dt.date | str = DEFAULT_RUN_DATE,
                    target: str | None = None) -> DataFrame:
    """The daily jobs load: detect, close and append effective-dated versions for run date D."""
    return daily_load(spark, tables_dir, specs.JOBS, run_date, target)


def load_placements_daily(spark: SparkSession, tables_dir: str, run_date: dt.date | str = DEFAULT_RUN_DATE,
                          target: str | None = None) -> DataFrame:
    """The daily placements load for run date D."""
    return daily_load(spark, tables_dir, specs.PLACEMENTS, run_date, target)


def _job_day(spark, tables_dir, run_date):
    extracts, versions = load(spark, tables_dir, "job_extracts", "job_versions")
    batch = materialize(day_batch(extracts, specs.JOBS, run_date))
    return batch, versions


def detect_job_changes(spark: SparkSession, tables_dir: str, run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    """Each job of the day's batch labelled new, changed or unchanged against its open version."""
    batch, versions = _job_day(spark, tables_dir, run_date)
    return detect_changes(batch, versions, "JOB_ID", specs.JOBS.tracked).select("JOB_ID", "CHANGE_TYPE")


def job_change_summary(spark: SparkSession, tables_dir: str, run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    """Numbers of new, changed and unchanged jobs in the day's batch."""
    batch, versions = _job_day(spark, tables_dir, run_date)
    return agg_change_summary(detect_changes(batch, versions, "JOB_ID", specs.JOBS.tracked), "JOB_ID")


def diff_columns(batch: DataFrame, history: DataFrame, spec: EntitySpec) -> DataFrame:
    """One row per tracked column whose value differs between a changed key's batch row and open version.

    Cells are exploded per value type first, so each type's text rendering
    (``as_text``) is one expression applied to the differing cells only.
    SEVERITY is 'possible' for columns whose name holds DATE, else 'definite'.
    """
    key = spec.key
    keys = batch.select(key).distinct()
    current = open_versions(history.join(keys, key, "left_semi"), key)
    types = {f.name: f.dataType for f in batch.schema.fields}
    old = current.select(F.col(key).alias("_k"), *[F.col(c).alias(f"_o_{c}") for c in spec.tracked])
    # Each value type reads this once more, so it is computed once.
    joined = materialize(batch.join(old, batch[key] == old["_k"], "inner"))
    groups: dict[str, list[str]] = {}
    for c in spec.tracked:
        groups.setdefault(types[c].simpleString(), []).append(c)
    parts = []
    for cols in groups.values():
        cells = F.array(*[
            F.struct(F.lit(c).alias("COLUMN_NAME"), F.col(f"_o_{c}").alias("o"), F.col(c).alias("n"),
                     (~F.col(c).eqNullSafe(F.col(f"_o_{c}"))).alias("d"))
            for c in cols
        ])
        exploded = joined.select(F.col(key), F.inline(F.filter(cells, lambda x: x["d"])))
        t = types[cols[0]]
        parts.append(exploded.select(key, "COLUMN_NAME", as_text(F.col("o"), t).alias("OLD_VALUE"),
                                     as_text(F.col("n"), t).alias("NEW_VALUE")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn(
        "SEVERITY", F.when(F.col("COLUMN_NAME").contains("DATE"), F.lit("possible")).otherwise(F.lit("definite")))


def diff_job_columns(spark: SparkSession, tables_dir: str, run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    """For each changed job of the day, every tracked column that changed, with old and new values."""
    batch, versions = _job_day(spark, tables_dir, run_date)
    return diff_columns(batch, versions, specs.JOBS)


def close_superseded_jobs(spark: SparkSession, tables_dir: str, run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    """Stored jobs history with the open version of each changed job ended on D-1; nothing appended."""
    batch, versions = _job_day(spark, tables_dir, run_date)
    labelled = detect_changes(batch, versions, "JOB_ID", specs.JOBS.tracked)
    closures = labelled.where(F.col("CHANGE_TYPE") == "changed").select("JOB_ID", "_open")
    return close_versions(versions, closures, "JOB_ID", run_date, drop_same_day=False)


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns the conformed batch and the stored history do not share (or type differently), per entity.

    The stored side is what the table's files hold. Only schemas are compared; no rows are read.
    """
    rows = []
    for spec in (specs.JOBS, specs.PLACEMENTS):
        batch = conform(load(spark, tables_dir, spec.raw_table), spec)
        stored = as_stored(spark, tables_dir, spec.stored_table)
        rows += [(spec.name, c, side) for c, side in schema_differences(batch.schema, stored.schema, specs.VALIDITY)]
    return spark.createDataFrame(rows, "ENTITY string, COLUMN_NAME string, SIDE string")


