"""Defaults and helpers shared by the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from keelhouse.session import use_utc
from keelhouse.sources.tables import read_table

# Run date used when a daily job is called without one.
DEFAULT_RUN_DATE = dt.date(2025, 3, 4)
# First and last run dates of the landed feeds.
FIRST_RUN_DATE = dt.date(2025, 1, 2)
LAST_RUN_DATE = dt.date(2025, 7, 1)


def day(d: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(d) if isinstance(d, str) else d


def load(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame] | DataFrame:
    """Pin the session to UTC and read the named tables with their declared schemas."""
    use_utc(spark)
    dfs = [read_table(spark, tables_dir, n) for n in names]
    return dfs[0] if len(dfs) == 1 else dfs
