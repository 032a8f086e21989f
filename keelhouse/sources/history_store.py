"""Effective-dated history stored as closed versions and the open set.

Closed versions never change again, so each run only adds those it closed (``kind=closed/run=R``). The open set is what
a load reads and rewrites; each run writes it anew (``kind=open/run=R``). Nothing stored is ever overwritten: every
attempt has a folder of its own, and it counts only once its run dates are in the small ``runs`` log, which is written
last and in one file. A run that stopped part-way is invisible, and of several runs of a date the last one counts, with
all its rows and none of those that it replaces.

A run may cover several dates. The table as of any of them can still be read, since a version closed by the run was open
until the day on which the next one began.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelhouse.functions import dates
from keelhouse.sources.sinks import table_exists, unsorted_partitions

LOG = "RUN_DATE DATE, LAST_DATE DATE, RUN STRING, RUN_NO INT"


@dataclass(frozen=True)
class Run:
    """A committed run: its folder name and the first and last date it covers."""

    name: str
    first: dt.date
    last: dt.date


class HistoryStore:
    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    @property
    def rows_path(self) -> str:
        return f"{self.root}/rows"

    @property
    def runs_path(self) -> str:
        return f"{self.root}/runs"

    def initialized(self) -> bool:
        return bool(self.runs())

    def initialize(self, history: DataFrame, as_of: dt.date) -> None:
        """Split a whole stored history into its closed part and its open set, as of a day."""
        self.commit(self.write(history), as_of, as_of)

    def _log(self) -> list:
        if not table_exists(self.spark, self.runs_path):
            return []
        return self.spark.read.schema(LOG).parquet(self.runs_path).collect()

    def runs(self) -> list[Run]:
        """The runs that count, in date order. The log holds one row per run date."""
        log = self._log()
        latest = {r.RUN_DATE: r for r in sorted(log, key=lambda r: r.RUN_NO)}
        firsts = {}
        for r in log:
            firsts[r.RUN] = min(r.RUN_DATE, firsts.get(r.RUN, r.RUN_DATE))
        return [Run(r.RUN, firsts[r.RUN], d) for d, r in sorted(latest.items()) if d == r.LAST_DATE]

    def _rows(self, kind: str, runs: list[str]) -> DataFrame:
        rows = self.spark.read.schema(f"{self.schema}, kind STRING, run STRING").parquet(self.rows_path)
        return rows.where((F.col("kind") == kind) & F.col("run").isin(runs)).drop("kind", "run")

    def open_set(self, before: dt.date | None = None) -> tuple[DataFrame, dt.date]:
        """The latest committed open set (before a run date, if given) and its day."""
        runs = [r for r in self.runs() if before is None or r.last < before]
        if not runs:
            raise FileNotFoundError(f"no open set committed under {self.root}")
        return self._rows("open", [runs[-1].name]), runs[-1].last

    def write(self, rows: DataFrame) -> str:
        """Store a run's result in one write, not yet visible: rows no longer open as closed, the rest as the open set."""
        run = uuid.uuid4().hex
        kind = F.when(F.col("END_DATE") == dates.open_end(), F.lit("open")).otherwise(F.lit("closed"))
        with unsorted_partitions(self.spark):
            rows.withColumn("kind", kind).withColumn("run", F.lit(run)).write.mode("append").partitionBy("kind", "run").parquet(self.rows_path)
        return run

    def written(self, run: str) -> DataFrame:
        """Everything a run wrote: the versions it closed and its open set."""
        return self._rows("closed", [run]).unionByName(self._rows("open", [run]))

    def commit(self, run: str, first: dt.date, last: dt.date) -> None:
        """Make a written run count for all dates from ``first`` to ``last``."""
        number = max((r.RUN_NO for r in self._log()), default=0) + 1
        days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
        log = self.spark.createDataFrame([(d, last, run, number) for d in days], LOG)
        log.coalesce(1).write.mode("append").parquet(self.runs_path)

    def history(self, as_of: dt.date | None = None) -> DataFrame:
        """The whole history after the run of a date (the latest run if None)."""
        runs = [r for r in self.runs() if as_of is None or r.first <= as_of]
        if not runs:
            raise FileNotFoundError(f"no run committed under {self.root}")
        *earlier, latest = runs
        rows = self.written(latest.name)
        if as_of is not None and as_of < latest.last:
            # Versions that the run closed later than this day were still open.
            end = F.when(F.col("END_DATE") >= F.lit(as_of), dates.open_end()).otherwise(F.col("END_DATE"))
            rows = rows.where(F.col("EFFECTIVE_DATE") <= F.lit(as_of)).withColumn("END_DATE", end)
        return self._rows("closed", [r.name for r in earlier]).unionByName(rows) if earlier else rows
