"""Session helpers shared by every job.

Jobs never read the wall clock and never depend on the session time zone for
their results, but rendered timestamps do, so jobs pin the session to UTC.
Intermediate and output tables go under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``); a fresh local folder is made only when the session
names none, as in tests on one machine.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, in which all instants are stored."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint folder. Only
    when neither is set in a local session is a new temporary folder made and
    registered as the checkpoint folder; on a cluster that is an error, as
    executors do not share local folders.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="keelhouse-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def work_path(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/keelhouse/{job}/{uuid.uuid4().hex}"


def materialize(df):
    """Compute a DataFrame once and cut its lineage with a reliable checkpoint in the shared folder.

    Used for intermediates that several later steps read, so they are not
    recomputed per use; never for whole stored tables.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)
