"""Loads from the CRM's raw query responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelhouse import specs
from keelhouse.operators.conform import conform
from keelhouse.operators.relational import latest_per_key
from keelhouse.plans.common import load
from keelhouse.session import work_path
from keelhouse.sources import schemas
from keelhouse.sources.responses import judge_responses
from keelhouse.sources.sinks import sink_replace


def load_job_responses(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The newest record of each job in the raw job responses, conformed and written as ``<target>/jobs``.

    A response that is not one whole JSON list of job records changes nothing: it goes to ``<target>/quarantine`` with
    its text and the reason. Of several records of a job the one modified last counts, then the one landed last.
    """
    root = target or work_path(spark, "job_responses")
    sent = {f.source for f in specs.JOBS.fields}
    record = T.StructType([f for f in T.StructType.fromDDL(schemas.ddl("job_extracts")) if f.name in sent])
    judged = judge_responses(load(spark, tables_dir, "job_responses"), record, "Id")
    sink_replace(judged.where(F.col("reason").isNotNull()).select("response_id", "landed_at", "reason", "body"), f"{root}/quarantine")
    records = judged.where(F.col("reason").isNull()).select("response_id", "landed_at", F.posexplode("records").alias("place", "record")).select(
        "response_id", "landed_at", "place", "record.*")
    newest = latest_per_key(records, "Id", ["LastModifiedDate", "landed_at", "response_id", "place"])
    return sink_replace(conform(newest, specs.JOBS), f"{root}/jobs")
