"""Date and time expressions.

All of them are independent of the session time zone: epoch milliseconds are
turned into UTC wall-clock ``TIMESTAMP_NTZ`` values by exact integer arithmetic,
and local time is derived with ``convert_timezone``, which follows daylight
saving rules. A run on day D loads the changes made from D-1 05:00Z to D 05:00Z.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The end date of a version that is still in force.
OPEN_END = dt.date(9999, 12, 31)
# The warehouse's local time zone.
LOCAL_TZ = "America/New_York"
# The hour of day (UTC) at which one day's extract window ends and the next begins.
WINDOW_CUT_HOUR = 5

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000

# Accepted date-text shapes: ISO date, US month/day/year, and ISO timestamp with millis.
ISO_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
US_DATE_RE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
ISO_TS_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}$"
ISO_DATE_FMT = "yyyy-MM-dd"
US_DATE_FMT = "M/d/yyyy"
ISO_TS_FMT = "yyyy-MM-dd HH:mm:ss.SSS"



def _epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as a wall-clock value (parsed from text, so no time zone applies)."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(d: dt.date | str | Column) -> Column:
    """A date literal (or column) from a ``date`` or ISO text."""
    if isinstance(d, Column):
        return d
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    return F.lit(d)


def open_end() -> Column:
    """The open-ended ``END_DATE`` literal."""
    return F.lit(OPEN_END)


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds to a UTC instant (``TIMESTAMP``), milliseconds kept."""
    return F.timestamp_millis(_col(ms))


def utc_date_of_ms(ms: Column | str) -> Column:
    """The UTC calendar date of an epoch-millisecond instant."""
    ms = _col(ms)
    days = ((ms - F.pmod(ms, F.lit(MS_PER_DAY))) / F.lit(MS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_wallclock_seconds(ms: Column | str) -> Column:
    """UTC wall-clock time of an instant as ``TIMESTAMP_NTZ``, cut (not rounded) to the second."""
    ms = _col(ms)
    seconds = (ms - F.pmod(ms, F.lit(1000))) / F.lit(1000)
    return F.timestamp_add("SECOND", seconds.cast("long"), _epoch_ntz())


def local_wallclock(ms: Column | str, tz: str = LOCAL_TZ) -> Column:
    """Local wall-clock time (``TIMESTAMP_NTZ``) of an epoch-ms instant, cut to the second."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wallclock_seconds(ms))


def local_date_split(ms: Column | str, tz: str = LOCAL_TZ) -> tuple[Column, Column]:
    """The ``(<col>_DT, <col>_TS)`` pair: local date and local wall-clock time."""
    ts = local_wallclock(ms, tz)
    return F.to_date(ts), ts


def load_day(ms: Column | str) -> Column:
    """The run date whose extract window holds a modification instant.

    The window of run date D is [D-1 05:00Z, D 05:00Z), so the load day is the
    UTC date of (instant - 5 h) plus one day.
    """
    shifted = _col(ms) - F.lit(WINDOW_CUT_HOUR * MS_PER_HOUR)
    return F.date_add(utc_date_of_ms(shifted), 1)


def window_bounds_ms(run_date: dt.date | str) -> tuple[int, int]:
    """Epoch-ms bounds [lo, hi) of a run date's extract window."""
    if isinstance(run_date, str):
        run_date = dt.date.fromisoformat(run_date)
    hi = dt.datetime.combine(run_date, dt.time(WINDOW_CUT_HOUR), tzinfo=dt.timezone.utc)
    hi_ms = int(hi.timestamp() * 1000)
    return hi_ms - MS_PER_DAY, hi_ms


def modified_in_load_days(ms: Column | str, first: dt.date | str, last: dt.date | str) -> Column:
    """Whether a modification instant falls in the extract windows of run dates ``first`` to ``last``.

    The same test as ``first <= load_day(ms) <= last``, stated as a range on the
    raw epoch-ms column so that Parquet scans can skip row groups by it.
    """
    lo, _ = window_bounds_ms(first)
    _, hi = window_bounds_ms(last)
    c = _col(ms)
    return (c >= F.lit(lo)) & (c < F.lit(hi))


def instant_ms(value: dt.datetime | str) -> int:
    """Epoch milliseconds of an instant given as ``datetime`` (naive means UTC) or ISO text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return int(value.timestamp() * 1000)


def run_date_offsets(run_date: dt.date | str) -> dict[str, object]:
    """Yesterday, tomorrow and the window bounds of a run date."""
    if isinstance(run_date, str):
        run_date = dt.date.fromisoformat(run_date)
    lo, hi = window_bounds_ms(run_date)
    return {
        "run_date": run_date,
        "yesterday": run_date - dt.timedelta(days=1),
        "tomorrow": run_date + dt.timedelta(days=1),
        "window_lo_ms": lo,
        "window_hi_ms": hi,
    }


def _shape_date(s: Column, pattern: str, fmt: str) -> Column:
    return F.when(s.rlike(pattern), F.try_to_date(s, fmt))


def iso_date(s: Column | str) -> Column:
    """A valid ``yyyy-MM-dd`` text as a date, else null."""
    return _shape_date(_col(s), ISO_DATE_RE, ISO_DATE_FMT)


def us_date(s: Column | str) -> Column:
    """A valid ``M/d/yyyy`` text (one or two digit month and day) as a date, else null."""
    return _shape_date(_col(s), US_DATE_RE, US_DATE_FMT)


def iso_timestamp_date(s: Column | str) -> Column:
    """The date of a valid ``yyyy-MM-dd HH:mm:ss.SSS`` text, else null."""
    s = _col(s)
    return F.when(s.rlike(ISO_TS_RE), F.to_date(F.try_to_timestamp(s, F.lit(ISO_TS_FMT))))


def parse_date_lenient(s: Column | str, shapes: tuple[str, ...] = ("iso", "us", "timestamp")) -> Column:
    """Text to date by the first accepted shape that parses; anything else is null."""
    s = _col(s)
    parsers = {"iso": iso_date, "us": us_date, "timestamp": iso_timestamp_date}
    return F.coalesce(*[parsers[k](s) for k in shapes])


def parse_date_strict(s: Column | str, field: str) -> Column:
    """``yyyy-MM-dd`` text to date; null stays null and anything else fails the run."""
    s = _col(s)
    parsed = iso_date(s)
    return F.when(s.isNull(), F.lit(None).cast("date")).otherwise(
        F.coalesce(parsed, F.raise_error(F.concat(F.lit(f"unparseable {field}: "), s)).cast("date"))
    )


def date_text_kind(s: Column | str) -> Column:
    """Classify a date text: null, blank, iso, us, timestamp or invalid."""
    s = _col(s)
    return (
        F.when(s.isNull(), F.lit("null"))
        .when(F.regexp_replace(s, r"\s", "") == "", F.lit("blank"))
        .when(iso_date(s).isNotNull(), F.lit("iso"))
        .when(us_date(s).isNotNull(), F.lit("us"))
        .when(iso_timestamp_date(s).isNotNull(), F.lit("timestamp"))
        .otherwise(F.lit("invalid"))
    )


DATE_STYLES = {
    "iso": "yyyy-MM-dd",
    "iso_seconds": "yyyy-MM-dd HH:mm:ss",
    "us_slash": "MM/dd/yyyy",
    "us_dash": "MM-dd-yyyy",
    "us_underscore": "MM_dd_yyyy",
}


def format_date(c: Column | str, style: str = "iso") -> Column:
    """Render a date or timestamp in one of the warehouse's text styles."""
    return F.date_format(_col(c), DATE_STYLES[style])
