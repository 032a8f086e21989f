"""Reports that follow two stored histories through time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelhouse.operators.intervals import overlapping_pairs
from keelhouse.operators.relational import distinct_rows
from keelhouse.plans.common import load


def placement_job_timeline(spark: SparkSession, tables_dir: str, bucket_days: int = 365) -> DataFrame:
    """Each placement beside its job as both stood over time, one row per pair of versions in force together.

    The rows in force on a day are the placements of that day joined with the jobs of that day. Identical stored rows
    count as one; placements without a job in force are left out.
    """
    placements, jobs = load(spark, tables_dir, "placement_versions", "job_versions")
    validity = ["EFFECTIVE_DATE", "END_DATE"]
    pairs = overlapping_pairs(
        distinct_rows(placements, ["PLACEMENT_ID", "JOB", "FALLOFF", "FEE_AMOUNT", *validity]),
        distinct_rows(jobs, ["JOB_ID", "STATUS", "COMPANY_NAME", "JOB_OWNER", *validity]), "JOB", "JOB_ID", bucket_days)
    return pairs.select(
        "left.PLACEMENT_ID", F.col("key").alias("JOB_ID"), F.col("START").alias("START_DATE"), F.col("END").alias("END_DATE"),
        "left.FALLOFF", "left.FEE_AMOUNT", "right.STATUS", "right.COMPANY_NAME", "right.JOB_OWNER")
