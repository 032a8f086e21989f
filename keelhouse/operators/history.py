"""Effective-dated (type-2) history.

A versioned table holds many rows per key, each in force from
``EFFECTIVE_DATE`` to ``END_DATE`` inclusive; the open version ends 9999-12-31.
A run on day D starts new versions on D and ends superseded ones on D-1.

Two ways of building history share one comparison rule:

* ``merge_day`` applies one day's batch to stored history (the daily load).
* ``replay`` builds, in a single pass, the history that daily loads over a
  whole feed would leave, optionally seeded with the stored open versions.

Both compare only tracked columns, exactly and null-safely ('' differs from
null), and only ever join the batch against open versions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from keelhouse.functions import dates
from keelhouse.operators.relational import latest_per_key, row_hash
from keelhouse.session import materialize

EFFECTIVE = "EFFECTIVE_DATE"
END = "END_DATE"
CHANGE = "CHANGE_TYPE"
CHUNK = "_chunk"


def _q(c: str) -> Column:
    return F.col(f"`{c}`")


def tracked_equal(left: str, right: str, tracked: tuple[str, ...]) -> Column:
    """Null-safe equality of two structs' tracked fields."""
    eq = F.lit(True)
    for c in tracked:
        eq = eq & F.col(left).getField(c).eqNullSafe(F.col(right).getField(c))
    return eq


# ---------------------------------------------------------------------------
# Replay: many days in one pass
# ---------------------------------------------------------------------------


def classify_days(rows: DataFrame, key: str, day: str, tracked: tuple[str, ...], seed_flag: str = "_seed") -> DataFrame:
    """Label each (key, day) row against the row before it in day order.

    ``rows`` holds at most one row per key and day; rows with ``seed_flag`` true
    are the stored versions a replay starts from (they sort first on a tie).
    Adds ``CHANGE_TYPE``: 'seed', 'new' (no earlier row), 'changed' (a tracked
    value differs from the previous row) or 'unchanged'. Comparing with the
    previous row equals comparing with the key's last version, because a row
    that starts no version equals that version in every tracked column.
    """
    w = W.partitionBy(key).orderBy(F.col(day).asc(), F.col(seed_flag).desc())
    prev = F.lag(F.struct(*[_q(c) for c in tracked])).over(w)
    cur = F.struct(*[_q(c) for c in tracked])
    labelled = rows.withColumn("_prev", prev).withColumn("_cur", cur)
    return labelled.withColumn(
        CHANGE,
        F.when(F.col(seed_flag), F.lit("seed"))
        .when(F.col("_prev").isNull(), F.lit("new"))
        .when(tracked_equal("_prev", "_cur", tracked), F.lit("unchanged"))
        .otherwise(F.lit("changed")),
    ).drop("_prev", "_cur")


def with_ends(classified: DataFrame, key: str, day: str, seed_end: str | None = None) -> DataFrame:
    """Add the validity that each classified day row has if it is a version: until the day before the key's next one."""
    backwards = W.partitionBy(key).orderBy(F.col(day).desc(), F.col("_seed").asc()).rowsBetween(W.unboundedPreceding, -1)
    nxt = F.last(F.when(F.col(CHANGE) != "unchanged", F.col(day)), ignorenulls=True).over(backwards)
    end_when_last = F.when(F.col("_seed"), F.col(seed_end)).otherwise(dates.open_end()) if seed_end else dates.open_end()
    return classified.withColumn(END, F.when(nxt.isNotNull(), F.date_sub(nxt, 1)).otherwise(end_when_last)).withColumn(EFFECTIVE, F.col(day))


def versions_from(classified: DataFrame, key: str, day: str, seed_end: str | None = None) -> DataFrame:
    """Turn classified day rows into versions.

    Each 'new' or 'changed' row starts a version on its day, which lasts until
    the day before the key's next version, or stays open. A seed row keeps its
    own start; it ends the day before the first version after it, or keeps
    ``seed_end`` (its stored end) when none follows.
    """
    return with_ends(classified, key, day, seed_end).where(F.col(CHANGE) != "unchanged")


def replay(day_rows: DataFrame, key: str, day: str, tracked: tuple[str, ...], columns: tuple[str, ...],
           seeds: DataFrame | None = None) -> DataFrame:
    """History built from one row per key and load day.

    ``day_rows`` has ``columns`` plus ``day``. ``seeds`` (optional) has
    ``columns`` plus ``EFFECTIVE_DATE`` and ``END_DATE``: the stored version
    each key continues from; day rows on or before a seed's start are ignored.
    Returns ``columns`` + validity + ``CHANGE_TYPE`` (seed rows included, with
    their end date updated) for kept versions.
    """
    rows = day_rows.select(*[_q(c) for c in columns], F.col(day).alias("_day"), F.lit(False).alias("_seed"),
                           F.lit(None).cast("date").alias("_seed_end"))
    if seeds is not None:
        starts = seeds.select(F.col(key).alias("_k"), F.col(EFFECTIVE).alias("_start"))
        rows = rows.join(starts, rows[key] == starts["_k"], "left").where(
            F.col("_start").isNull() | (F.col("_day") > F.col("_start"))
        ).drop("_k", "_start")
        seed_rows = seeds.select(*[_q(c) for c in columns], F.col(EFFECTIVE).alias("_day"),
                                 F.lit(True).alias("_seed"), F.col(END).alias("_seed_end"))
        rows = rows.unionByName(seed_rows)
    classified = classify_days(rows, key, "_day", tracked)
    versions = versions_from(classified, key, "_day", seed_end="_seed_end")
    return versions.select(*[_q(c) for c in columns], EFFECTIVE, END, CHANGE)


def day_rows_from_feed(feed: DataFrame, key: str, modified: str, landed: str | None,
                       extra_order: tuple[str, ...] = ()) -> DataFrame:
    """Reduce a raw change feed to its latest row per key and load day (adds ``_load_day``)."""
    with_day = feed.withColumn("_load_day", dates.load_day(F.col(modified)))
    order = [modified] + ([landed] if landed else []) + list(extra_order)
    return latest_per_key(with_day, [key, "_load_day"], order)


# ---------------------------------------------------------------------------
# Daily merge: one day against stored history
# ---------------------------------------------------------------------------


def open_versions(history: DataFrame, key: str) -> DataFrame:
    """Each key's open version: the row ending 9999-12-31 with the greatest start.

    Identical copies of that row count once. Should two different rows share
    the greatest start, the greater by the remaining columns (in table order,
    nulls lowest) is taken, so the choice never depends on data layout.
    """
    opened = history.where(F.col(END) == dates.open_end())
    rest = [c for c in history.columns if c not in (key, EFFECTIVE, END)]
    return latest_per_key(opened, key, [EFFECTIVE, *rest])


def open_version_columns(history: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The key, the start and ``columns`` of each key's open version, as ``open_versions`` chooses it.

    Only these columns are read, unless versions with one key and start differ in them: a first job looks for such
    keys, and only then are whole rows compared, for these keys alone.
    """
    opened = history.where(F.col(END) == dates.open_end())
    narrow = opened.select(key, EFFECTIVE, *[c for c in columns if c not in (key, EFFECTIVE)])
    values = F.struct(*[F.col(c) for c in narrow.columns])
    tied = narrow.groupBy(key, EFFECTIVE).agg(F.min(values).alias("_low"), F.max(values).alias("_high")).where(
        ~F.col("_low").eqNullSafe(F.col("_high"))).select(key).distinct()
    if tied.isEmpty():
        return latest_per_key(narrow, key, [EFFECTIVE])
    chosen = open_versions(opened.join(tied, key, "left_semi"), key).select(narrow.columns)
    return latest_per_key(narrow.join(tied, key, "left_anti"), key, [EFFECTIVE]).unionByName(chosen)


def detect_changes(batch: DataFrame, history: DataFrame, key: str, tracked: tuple[str, ...]) -> DataFrame:
    """Label each batch key 'new', 'changed' or 'unchanged' against its open version.

    Returns the batch columns plus ``CHANGE_TYPE`` and ``_open`` (the whole open
    version, null for new keys). Only open versions of batch keys are read from
    history.
    """
    keys = batch.select(key).distinct()
    current = open_versions(history.join(keys, key, "left_semi"), key)
    old = current.select(F.col(key).alias("_k"), whole_row(history).alias("_open"))
    joined = batch.join(old, batch[key] == old["_k"], "left").withColumn(
        "_new", F.struct(*[_q(c) for c in tracked])
    )
    return joined.withColumn(
        CHANGE,
        F.when(F.col("_k").isNull(), F.lit("new"))
        .when(tracked_equal("_open", "_new", tracked), F.lit("unchanged"))
        .otherwise(F.lit("changed")),
    ).drop("_k", "_new")


def whole_row(history: DataFrame) -> Column:
    """All columns of a stored row as one value, to find that very row (and its identical copies) again."""
    return F.struct(*[_q(c) for c in history.columns])


def close_versions(history: DataFrame, closures: DataFrame, key: str, run_date: dt.date | str,
                   drop_same_day: bool = True) -> DataFrame:
    """End on D-1 the open version of each key in ``closures`` (``key``, ``_open``).

    Every identical copy of that version changes; other rows are kept exactly,
    also another open row with the same start.
    A version that began on D itself is removed when ``drop_same_day``.
    """
    d = dates.as_date(run_date)
    c = closures.select(F.col(key).alias("_ck"), "_open")
    joined = history.join(c, history[key] == c["_ck"], "left")
    hit = whole_row(history).eqNullSafe(F.col("_open"))
    if drop_same_day:
        joined = joined.where(~(hit & (F.col(EFFECTIVE) == d)))
    cols = [F.when(hit, F.date_sub(d, 1)).otherwise(F.col(END)).alias(END) if n == END else _q(n)
            for n in history.columns]
    return joined.select(*cols)


def end_versions(history: DataFrame, ends: DataFrame, key: str) -> DataFrame:
    """Set ``END_DATE`` of each key's open version ``_open`` to ``_new_end``.

    ``ends`` has one row per key; every identical copy of that version changes
    and all other rows are kept exactly.
    """
    e = ends.select(F.col(key).alias("_ek"), "_open", F.col("_new_end").alias("_ne"))
    is_open = F.col(END) == dates.open_end()
    joined = history.where(is_open).join(e, F.col(key) == F.col("_ek"), "left")
    hit = whole_row(history).eqNullSafe(F.col("_open"))
    ended = joined.select(*[F.when(hit, F.col("_ne")).otherwise(F.col(END)).alias(END) if n == END else _q(n)
                            for n in history.columns])
    # Closed versions cannot change, so they are not moved for the join.
    return ended.unionByName(history.where(~F.coalesce(is_open, F.lit(False))))


def merge_days(history: DataFrame, day_rows: DataFrame, key: str, tracked: tuple[str, ...],
               columns: tuple[str, ...], day: str) -> tuple[DataFrame, DataFrame]:
    """Apply several days' batches in day order, in one pass.

    ``day_rows`` holds one conformed row per key and load day. Equivalent to
    running ``merge_day`` for each day in order, provided every day is after
    the open versions it continues from. Returns ``(new_history, labelled)``
    where ``labelled`` has every day row with its ``CHANGE_TYPE`` and, for new
    and changed rows, the validity of the version it starts.
    """
    day_rows = materialize(day_rows)
    keys = day_rows.select(key).distinct()
    seeds = materialize(open_versions(history.join(keys, key, "left_semi"), key))
    rows = day_rows.select(*[_q(c) for c in columns], F.col(day).alias("_day"), F.lit(False).alias("_seed"),
                           F.lit(None).cast("date").alias("_seed_end"))
    starts = seeds.select(F.col(key).alias("_k"), F.col(EFFECTIVE).alias("_start"))
    rows = rows.join(starts, rows[key] == starts["_k"], "left").where(
        F.col("_start").isNull() | (F.col("_day") > F.col("_start"))).drop("_k", "_start")
    seed_rows = seeds.select(*[_q(c) for c in columns], F.col(EFFECTIVE).alias("_day"), F.lit(True).alias("_seed"),
                             F.col(END).alias("_seed_end"))
    # The ends are found in the same pass over a key's days, so that the stored result is not moved again.
    classified = materialize(with_ends(classify_days(rows.unionByName(seed_rows), key, "_day", tracked), key, "_day", "_seed_end"))
    versions = classified.where(F.col(CHANGE) != "unchanged")
    ends = versions.where(F.col(CHANGE) == "seed").where(F.col(END) != F.col("_seed_end")).select(
        key, F.col(END).alias("_new_end")).join(seeds.select(key, whole_row(history).alias("_open")), key)
    appended = versions.where(F.col(CHANGE) != "seed").select(*[_q(c) for c in columns], EFFECTIVE, END)
    labelled = classified.where(~F.col("_seed")).select(key, F.col("_day").alias(day), CHANGE)
    return end_versions(history, ends, key).unionByName(appended), labelled


def merge_day(history: DataFrame, batch: DataFrame, key: str, tracked: tuple[str, ...],
              run_date: dt.date | str) -> tuple[DataFrame, DataFrame]:
    """The daily load: detect, close, append.

    ``batch`` holds one conformed row per key. Returns ``(new_history,
    appended)``, where ``appended`` is the new and changed batch rows stamped
    with the run date: the day's extract.
    """
    labelled = materialize(detect_changes(materialize(batch), history, key, tracked))
    d = dates.as_date(run_date)
    to_write = labelled.where(F.col(CHANGE).isin("new", "changed"))
    closures = to_write.where(F.col(CHANGE) == "changed").select(key, "_open")
    closed = close_versions(history, closures, key, run_date)
    appended = to_write.select(*[_q(c) for c in batch.columns], d.alias(EFFECTIVE), dates.open_end().alias(END))
    return closed.unionByName(appended), appended


# ---------------------------------------------------------------------------
# Reading history
# ---------------------------------------------------------------------------


def snapshot_as_of(history: DataFrame, day: dt.date | str) -> DataFrame:
    """The rows in force on a day (``EFFECTIVE_DATE <= day <= END_DATE``)."""
    d = dates.as_date(day)
    return history.where((F.col(EFFECTIVE) <= d) & (F.col(END) >= d))


def by_month(history: DataFrame, key: str) -> DataFrame:
    """History dealt by key and month of start (``_chunk``), so that the steps within a key's month move no row again."""
    if CHUNK in history.columns:
        return history
    month = F.year(EFFECTIVE) * 12 + F.month(EFFECTIVE)
    return history.withColumn(CHUNK, month).repartition(key, CHUNK)


def clean_versions(history: DataFrame, key: str) -> DataFrame:
    """History without inverted rows and with identical rows made one, dealt ``by_month``."""
    return by_month(history.where(F.col(END) >= F.col(EFFECTIVE)), key).dropDuplicates()


def version_order(history: DataFrame, key: str) -> list[Column]:
    """Order of a key's versions: start, end, then the remaining columns (nulls first) to settle ties."""
    rest = [c for c in history.columns if c not in (key, EFFECTIVE, END, CHUNK)]
    return [F.col(EFFECTIVE).asc(), F.col(END).asc()] + [F.col(f"`{c}`").asc_nulls_first() for c in rest]


def value_spans(history: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Per key, the periods over which ``values`` stayed the same from one version to the next.

    Versions are taken in ``version_order`` (exact values, null equals null);
    a span starts at a key's first version and wherever a value differs from
    the version before. Returns ``key``, ``values``, START_DATE (first start),
    END_DATE (end of the span's last version) and VERSIONS.

    Runs in two levels so that no task orders all versions of one key: versions
    are ordered and joined into spans within (key, month of start), and each
    month's first and last values and span count are carried across that key's
    months, one row per month. Whole rows are moved once.
    """
    inner = W.partitionBy(key, CHUNK).orderBy(*version_order(history, key))
    # Both readers of these rows join on key and month; with nulls left out here they share one shuffle.
    rows = by_month(history, key).where(F.col(key).isNotNull() & F.col(CHUNK).isNotNull()).withColumn("_v", F.struct(*[F.col(f"`{c}`") for c in values]))
    prev = F.lag("_v").over(inner)
    rows = rows.withColumn("_flag", F.when(prev.isNotNull() & ~prev.eqNullSafe(F.col("_v")), 1).otherwise(0))
    rows = rows.select(key, CHUNK, "_v", EFFECTIVE, END, F.sum("_flag").over(inner.rowsBetween(W.unboundedPreceding, 0)).alias("_inner"))
    parts = rows.groupBy(key, CHUNK, "_inner").agg(
        F.first("_v").alias("_v"), F.min(EFFECTIVE).alias("_start"), F.max(F.struct(EFFECTIVE, END)).alias("_last"), F.count(F.lit(1)).alias("_n"))
    chunks = parts.groupBy(key, CHUNK).agg(
        F.min_by("_v", "_inner").alias("_first"), F.max_by("_v", "_inner").alias("_last_v"), F.max("_inner").alias("_inner_n"))
    across = W.partitionBy(key).orderBy(CHUNK)
    prev_last = F.lag("_last_v").over(across)
    first_starts = F.when(prev_last.isNull() | ~prev_last.eqNullSafe(F.col("_first")), 1).otherwise(0)
    chunks = chunks.select(key, CHUNK, first_starts.alias("_fs"), "_inner_n")
    chunks = chunks.withColumn("_before", F.coalesce(
        F.sum(F.col("_fs") + F.col("_inner_n")).over(across.rowsBetween(W.unboundedPreceding, -1)), F.lit(0)))
    spans = parts.join(chunks.drop("_inner_n"), [key, CHUNK]).withColumn("_span", F.col("_before") + F.col("_fs") + F.col("_inner"))
    return spans.groupBy(key, "_span").agg(
        F.first("_v").alias("_v"), F.min("_start").alias("START_DATE"), F.max("_last").getField(END).alias("END_DATE"),
        F.sum("_n").alias("VERSIONS"),
    ).select(key, *[F.col("_v").getField(c).alias(c) for c in values], "START_DATE", "END_DATE", "VERSIONS")


def consecutive_pairs(history: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``(key, _prev, _cur)``: structs of ``columns`` for each pair of consecutive versions of a key.

    Versions follow ``version_order``. Pairs inside one (key, month of start)
    come from a window over that month; each month's first version is paired
    with the key's previous month's last version, at most two rows per month,
    so no task orders all versions of one key.
    """
    inner = W.partitionBy(key, CHUNK).orderBy(*version_order(history, key))
    value = F.struct(*[F.col(f"`{c}`") for c in columns])
    rows = by_month(history, key).select(
        key, CHUNK, value.alias("_cur"), F.lag(value).over(inner).alias("_prev"), F.lead(F.lit(True)).over(inner).isNull().alias("_is_last"))
    within = rows.select(key, "_prev", "_cur")
    is_first = F.col("_prev").isNull()
    edges = rows.where(is_first | F.col("_is_last")).select(key, CHUNK, "_cur", is_first.alias("_is_first"))
    across = W.partitionBy(key).orderBy(F.col(CHUNK), F.col("_is_first").desc())
    between = edges.select(key, F.lag("_cur").over(across).alias("_prev"), "_cur", "_is_first").where("_is_first").drop("_is_first")
    return within.unionByName(between).where(F.col("_prev").isNotNull())


def audit_history(history: DataFrame, key: str) -> DataFrame:
    """Validity faults per key: duplicate, inverted, multiple_open, overlap and gap.

    One row per finding (key, FAULT, EFFECTIVE_DATE, END_DATE of the row
    concerned; for pairs, the later row), identical findings once.
    """
    # A hash stands for the columns that only tell rows of one key and period apart.
    rows = history.select(key, EFFECTIVE, END, row_hash(history).alias("_row"))
    counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    dup = counted.where(F.col("_n") > 1).select(key, F.lit("duplicate").alias("FAULT"), EFFECTIVE, END)
    inverted = counted.where(F.col(END) < F.col(EFFECTIVE)).select(key, F.lit("inverted").alias("FAULT"), EFFECTIVE, END)
    opened = counted.where(F.col(END) == dates.open_end())
    per_key_open = opened.groupBy(key).agg(F.count(F.lit(1)).alias("_opens"))
    multi = opened.join(per_key_open.where(F.col("_opens") > 1), key, "left_semi").select(
        key, F.lit("multiple_open").alias("FAULT"), EFFECTIVE, END)
    valid = counted.where(F.col(END) >= F.col(EFFECTIVE))
    pairs = consecutive_pairs(valid, key, [EFFECTIVE, END]).select(
        key, F.col("_cur").getField(EFFECTIVE).alias(EFFECTIVE), F.col("_cur").getField(END).alias(END),
        F.col("_prev").getField(END).alias("_prev_end"))
    overlap = pairs.where(F.col(EFFECTIVE) <= F.col("_prev_end")).select(
        key, F.lit("overlap").alias("FAULT"), EFFECTIVE, END)
    gap = pairs.where(F.col(EFFECTIVE) > F.date_add(F.col("_prev_end"), 1)).select(
        key, F.lit("gap").alias("FAULT"), EFFECTIVE, END)
    return dup.unionByName(inverted).unionByName(multi).unionByName(overlap).unionByName(gap).distinct()


# ---------------------------------------------------------------------------
# History from full snapshots, and repairs
# ---------------------------------------------------------------------------


def history_from_snapshots(rows: DataFrame, key: str, tracked: tuple[str, ...], columns: tuple[str, ...]) -> DataFrame:
    """Effective-dated history from successive full snapshots.

    ``rows`` holds ``columns``, at most one row per key and snapshot, with the snapshot's number ``_no`` (counting all
    snapshots from 1), its date ``_date`` and the date of the next one ``_next`` (null for the last). A version starts
    where a key appears, returns or differs in a tracked column, and ends the day before the first snapshot that no
    longer shows it; versions that the last snapshot shows stay open.
    """
    by_key = W.partitionBy(key)
    in_order = by_key.orderBy("_no")
    with_before = rows.select(
        *columns, "_no", "_date", F.struct(*[_q(c) for c in tracked]).alias("_cur"), F.lag(F.struct(*[_q(c) for c in tracked])).over(in_order).alias("_prev"),
        F.lag("_no").over(in_order).alias("_prev_no"), F.lag("_next").over(in_order).alias("_prev_until"),
        F.last("_next").over(in_order.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)).alias("_until"))
    same = (F.col("_prev_no") == F.col("_no") - 1) & tracked_equal("_prev", "_cur", tracked)
    starts = with_before.where(~F.coalesce(same, F.lit(False)))
    # A version lasts until the row before the next one was superseded or went missing.
    until = F.when(F.lead("_no").over(in_order).isNotNull(), F.lead("_prev_until").over(in_order)).otherwise(F.col("_until"))
    return starts.select(*columns, F.col("_date").alias(EFFECTIVE), F.coalesce(F.date_sub(until, 1), dates.open_end()).alias(END))


def _until_next(key: str) -> Column:
    """The day before the key's next version begins, or the open end."""
    return F.coalesce(F.date_sub(F.lead(EFFECTIVE).over(W.partitionBy(key).orderBy(EFFECTIVE)), 1), dates.open_end())


def repair_dates(history: DataFrame, key: str) -> DataFrame:
    """One unbroken chain of versions per key, the last one open.

    Of the rows with the same key and start, the one with the greatest end stays (ties: the greater by the remaining
    columns in table order, nulls lowest). Every version then lasts until the next begins.
    """
    rest = [c for c in history.columns if c not in (key, EFFECTIVE, END)]
    # The chain needs a key's versions together, so they are dealt by key once, for both steps.
    kept = latest_per_key(history.repartition(key), [key, EFFECTIVE], [END, *rest])
    return kept.select(*[_until_next(key).alias(END) if c == END else _q(c) for c in history.columns])


def date_repairs(history: DataFrame, key: str) -> DataFrame:
    """What ``repair_dates`` does to each version: its stored end, its new end, and how many stored rows it stands for."""
    versions = history.groupBy(key, EFFECTIVE).agg(F.max(END).alias("STORED_END_DATE"), F.count(F.lit(1)).alias("STORED_ROWS"))
    return versions.withColumn(END, _until_next(key))
