"""Counts and series: open inventory, value counts, change summaries, digests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from keelhouse.functions import dates

CHANGE_TYPES = ("new", "changed", "unchanged")


def _day(d: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(d) if isinstance(d, str) else d


def calendar(spark, lo: dt.date | str, hi: dt.date | str, name: str = "DAY") -> DataFrame:
    """One row per day of [lo, hi]."""
    lo_d, hi_d = _day(lo), _day(hi)
    n = (hi_d - lo_d).days + 1
    return spark.range(0, max(n, 0), numPartitions=1).select(F.date_add(F.lit(lo_d), F.col("id").cast("int")).alias(name))


def agg_open_inventory(jobs: DataFrame, predicate: Column, run_date: dt.date | str) -> DataFrame:
    """One row ``(EFFECTIVE_DATE, OPEN_INVENTORY)``: the jobs passing ``predicate``; 0 when none."""
    return jobs.agg(F.count_if(predicate).cast("long").alias("OPEN_INVENTORY")).select(
        dates.as_date(run_date).alias("EFFECTIVE_DATE"), "OPEN_INVENTORY"
    )


def _interval_deltas(history: DataFrame, lo: dt.date, hi: dt.date, groups: list[str]) -> DataFrame:
    """+1 on the first and -1 after the last day of each row's validity clipped to [lo, hi], summed per day."""
    start = F.greatest(F.col("EFFECTIVE_DATE"), F.lit(lo))
    stop = F.least(F.col("END_DATE"), F.lit(hi))
    clipped = history.select(*groups, start.alias("_start"), stop.alias("_stop")).where(F.col("_start") <= F.col("_stop"))
    edges = clipped.select(*groups, F.explode(F.array(
        F.struct(F.col("_start").alias("DAY"), F.lit(1).alias("_d")),
        F.struct(F.date_add(F.col("_stop"), 1).alias("DAY"), F.lit(-1).alias("_d")),
    )).alias("_e")).select(*groups, "_e.DAY", "_e._d")
    return edges.groupBy(*groups, "DAY").agg(F.sum("_d").alias("_delta"))


def inventory_series(history: DataFrame, predicate: Column, lo: dt.date | str, hi: dt.date | str,
                     day_name: str = "EFFECTIVE_DATE", count_name: str = "OPEN_INVENTORY") -> DataFrame:
    """For each day of [lo, hi], the number of rows in force that day and passing ``predicate``.

    Each row adds +1 at its clipped start and -1 the day after its clipped end;
    deltas are summed per day (a partial aggregate, so skew-safe) and a running
    sum over the calendar gives the daily count. The calendar has one row per
    day of the range, so the single ordered window is bounded by the range, not
    by the data.
    """
    lo, hi = _day(lo), _day(hi)
    deltas = _interval_deltas(history.where(predicate), lo, hi, [])
    cal = calendar(history.sparkSession, lo, hi)
    w = W.orderBy("DAY").rowsBetween(W.unboundedPreceding, 0)
    # At most one delta row per day of the range: a size bounded by the range, safe to broadcast.
    joined = cal.join(F.broadcast(deltas.where(F.col("DAY") <= F.lit(hi))), "DAY", "left")
    return joined.select(
        F.col("DAY").alias(day_name),
        F.sum(F.coalesce(F.col("_delta"), F.lit(0))).over(w).cast("long").alias(count_name),
    )


def inventory_by_group(history: DataFrame, predicate: Column, group: str, lo: dt.date | str, hi: dt.date | str,
                       day_name: str = "EFFECTIVE_DATE", count_name: str = "OPEN_INVENTORY") -> DataFrame:
    """Daily counts per group value (null is its own group); days with a zero count are omitted.

    Per group, a running sum over its change days gives constant-count segments,
    each expanded to its days only when the count is positive, so the work is
    proportional to the output.
    """
    lo, hi = _day(lo), _day(hi)
    deltas = _interval_deltas(history.where(predicate), lo, hi, [group])
    w = W.partitionBy(group).orderBy("DAY")
    running = deltas.withColumn("_count", F.sum("_delta").over(w.rowsBetween(W.unboundedPreceding, 0))).withColumn(
        "_next", F.lead("DAY").over(w))
    segments = running.where((F.col("_count") > 0) & F.col("_next").isNotNull())
    return segments.select(
        F.explode(F.sequence(F.col("DAY"), F.date_sub(F.col("_next"), 1))).alias(day_name),
        F.col(group),
        F.col("_count").cast("long").alias(count_name),
    )


def agg_value_counts(df: DataFrame, col: str, name: str = "ROWS") -> DataFrame:
    """Rows per value of ``col``, nulls left out, most frequent first."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(name)).orderBy(
        F.desc(name), F.col(col))


def agg_change_summary(labelled: DataFrame, key: str) -> DataFrame:
    """Keys per change type, with all three types present (0 if none)."""
    counts = labelled.groupBy("CHANGE_TYPE").agg(F.countDistinct(key).alias("KEYS"))
    types = labelled.sparkSession.createDataFrame([(t,) for t in CHANGE_TYPES], "CHANGE_TYPE string")
    return types.join(F.broadcast(counts), "CHANGE_TYPE", "left").select(
        "CHANGE_TYPE", F.coalesce(F.col("KEYS"), F.lit(0)).cast("long").alias("KEYS"))


def agg_filtered_counts(df: DataFrame, predicates: dict[str, Column]) -> DataFrame:
    """Several filtered counts in one pass: one column per named predicate."""
    return df.agg(*[F.count_if(p).cast("long").alias(n) for n, p in predicates.items()])


def agg_warning_digest(warnings: DataFrame, day: str) -> DataFrame:
    """One digest row: SUBJECT, BODY ('file: line' entries by file and line number) and N_WARNINGS.

    The entries are gathered with ``collect_list`` on the already filtered
    warning lines of one day, then sorted inside the aggregate.
    """
    entries = warnings.select(F.struct("file_name", "line_no", F.concat_ws(": ", "file_name", "line").alias("text")).alias("e"))
    agg = entries.agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("e")).alias("es"))
    return agg.select(
        F.when(F.col("n") > 0, F.lit(f"WARNING messages in logs found {day}"))
        .otherwise(F.lit(f"Normal performance for warehouse scripts {day}")).alias("SUBJECT"),
        F.when(F.col("n") > 0, F.array_join(F.transform("es", lambda e: e.getField("text")), "\n"))
        .otherwise(F.lit("No warning messages found in warehouse logs for today.")).alias("BODY"),
        F.col("n").cast("long").alias("N_WARNINGS"),
    )
