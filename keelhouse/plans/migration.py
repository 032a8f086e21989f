"""Migration of an older jobs history that stores every value as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelhouse.operators.text_values import typed
from keelhouse.plans.common import load
from keelhouse.session import work_path
from keelhouse.sources.sinks import sink_create

TEXT_JOB_KINDS = (
    {c: "double" for c in ("FEE_AMOUNT", "SALARY_LOW", "FTE")} | {c: "boolean" for c in ("IS_DELETED", "INTAKE_COMPLETED")}
    | {c: "date" for c in ("OPEN_DATE", "CLOSED_DATE", "EFFECTIVE_DATE", "END_DATE")} | {"CREATED_DATE_TS": "timestamp_ntz"})


def migrate_text_history(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The older jobs history with real dates, numbers and booleans, row by row, and the count of unreadable values per row.

    Written as ``<target>/jobs``. Each unreadable value is kept in ``<target>/rejects`` with its job, the start of its
    version as stored, and its column.
    """
    root = target or work_path(spark, "text_history")
    stored = load(spark, tables_dir, "text_job_versions")
    # The stored start is carried along, as it may itself be unreadable.
    rows = typed(stored.withColumn("STORED_START", F.col("EFFECTIVE_DATE")), TEXT_JOB_KINDS)
    sink_create(rows.select("JOB_ID", F.col("STORED_START").alias("EFFECTIVE_DATE"), F.inline("REJECTS")), f"{root}/rejects")
    return sink_create(rows.select(*stored.columns, F.size("REJECTS").cast("long").alias("BAD_VALUES")), f"{root}/jobs")
