"""Open items per day from the shared ``events`` table, read as a change feed.

Each event is a state of the item keyed by ``user_id``: ``event_type`` is
tracked, ``value`` is volatile, ``ts`` (UTC) is the change instant. The feed is
replayed into effective-dated versions, then the versions in force each day
whose type is neither 'purchase' nor 'error' are counted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelhouse.operators.history import replay
from keelhouse.operators.metrics import inventory_series
from keelhouse.operators.relational import latest_per_key
from keelhouse.plans.common import day, load

# Event types that do not leave an item open.
CLOSING_EVENT_TYPES = ("purchase", "error")


def event_versions(events: DataFrame) -> DataFrame:
    """Versions of each ``user_id`` built from its events, one load day at a time."""
    feed = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    # The load day of an instant: the UTC date of (ts - 5 h) plus one day.
    feed = feed.withColumn("_load_day", F.date_add(F.to_date(F.col("ts") - F.expr("INTERVAL 5 HOURS")), 1))
    per_day = latest_per_key(feed, ["user_id", "_load_day"], ["ts", "event_id", "event_type"])
    return replay(per_day, "user_id", "_load_day", ("event_type",), ("user_id", "event_type", "value"))


def events_open_item_series(spark: SparkSession, tables_dir: str, lo: dt.date | str = dt.date(2024, 1, 1),
                            hi: dt.date | str = dt.date(2024, 1, 31)) -> DataFrame:
    """Daily count of open items (DAY, OPEN_ITEMS) for each day of [lo, hi]."""
    events = load(spark, tables_dir, "events").select("event_id", "ts", "user_id", "event_type", "value")
    versions = event_versions(events)
    still_open = F.coalesce(~F.col("event_type").isin(*CLOSING_EVENT_TYPES), F.lit(True))
    return inventory_series(versions, still_open, day(lo), day(hi), day_name="DAY", count_name="OPEN_ITEMS")
