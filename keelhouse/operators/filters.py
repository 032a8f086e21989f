"""Row filters: extract windows, key lists, open versions and eligibility tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelhouse.functions import dates

# Job statuses that are not open, compared without regard to case.
CLOSED_STATUSES = ("closed", "on hold", "hold")
# Words whose presence in a job title marks a pipeline ("funnel") job.
EXCLUDED_NAME_WORDS = ("funnel",)
# Words whose presence in an account name marks a non-client account.
EXCLUDED_ACCOUNT_WORDS = ("test", "training")
# Record types that count toward open inventory.
OPEN_RECORD_TYPES = ("RPO", "HRPO", "Permanent", "Consulting", "Retained", "Internal Recruitment")
# The default name of the recruiting firm's own account.
DEFAULT_OWN_NAME = "Corvane"
# Jobs closed before this date are archived and not retained.
RETENTION_CUTOFF = dt.date(2020, 1, 1)


def in_range(c: Column, lo, hi=None, strict: bool = False) -> Column:
    """``lo <= c < hi`` (half-open), or ``lo < c < hi`` when ``strict``; no upper bound if ``hi`` is None."""
    lower = (c > F.lit(lo)) if strict else (c >= F.lit(lo))
    return lower if hi is None else lower & (c < F.lit(hi))


def filter_time_range(df: DataFrame, col: str, lo, hi=None, strict: bool = False) -> DataFrame:
    """Rows whose ``col`` lies in [lo, hi), or after ``lo`` if ``hi`` is None."""
    return df.where(in_range(F.col(col), lo, hi, strict))


def change_window(run_date: dt.date | str, modified: str = "LastModifiedDate", created: str | None = None,
                  strict: bool = False) -> Column:
    """Predicate: modified (or created) in the run date's window [D-1 05:00Z, D 05:00Z)."""
    lo, hi = dates.window_bounds_ms(run_date)
    pred = in_range(F.col(modified), lo, hi, strict)
    if created:
        pred = pred | in_range(F.col(created), lo, hi, strict)
    return pred


def filter_change_window(df: DataFrame, run_date, modified: str = "LastModifiedDate", created: str | None = None,
                         strict: bool = False) -> DataFrame:
    """Rows modified (or created) in one run date's extract window."""
    return df.where(change_window(run_date, modified, created, strict))


def parse_id_list(ids: str | list[str]) -> list[str]:
    """Comma-separated ids, spaces around them ignored, empty entries dropped."""
    if isinstance(ids, str):
        ids = ids.split(",")
    return [i.strip() for i in ids if i and i.strip()]


def filter_keys(df: DataFrame, key: str, ids: str | list[str] | DataFrame) -> DataFrame:
    """Rows whose key is listed; a DataFrame of ids is semi-joined instead of inlined."""
    if isinstance(ids, DataFrame):
        return df.join(ids.select(F.col(ids.columns[0]).alias(key)), key, "left_semi")
    return df.where(F.col(key).isin(parse_id_list(ids)))


def is_open_version(end_col: str = "END_DATE") -> Column:
    return F.col(end_col) == dates.open_end()


def filter_current(history: DataFrame) -> DataFrame:
    """Versions still in force."""
    return history.where(is_open_version())


def not_deleted(col: str = "IS_DELETED") -> Column:
    """True only for a false soft-delete flag; a null flag is not kept."""
    return F.coalesce(~F.col(col).cast("boolean"), F.lit(False))


def filter_not_deleted(df: DataFrame, col: str = "IS_DELETED") -> DataFrame:
    return df.where(not_deleted(col))


def _lacks(c: Column, words) -> Column:
    """True unless the text holds one of the words (case-insensitive); null text passes."""
    lowered = F.lower(c)
    hit = F.lit(False)
    for w in words:
        hit = hit | lowered.contains(w.lower())
    return F.coalesce(~hit, F.lit(True))


def open_job_test(own_name: str = DEFAULT_OWN_NAME, deleted: str = "IS_DELETED", status: str = "STATUS",
                  name: str = "NAME", account: str = "COMPANY_NAME", record_type: str = "RECORD_TYPE_NAME") -> Column:
    """Whether a job counts toward open inventory.

    Undeleted; status not Closed, On Hold or Hold (case ignored, spaces kept);
    title without 'funnel'; account without 'test', 'training' or the firm's
    own name; an eligible record type. Null status, title or account pass; a
    null record type fails.
    """
    status_ok = F.coalesce(~F.lower(F.col(status)).isin(list(CLOSED_STATUSES)), F.lit(True))
    type_ok = F.coalesce(F.lower(F.col(record_type)).isin([t.lower() for t in OPEN_RECORD_TYPES]), F.lit(False))
    return (
        F.coalesce(F.col(deleted) == F.lit(False), F.lit(False))
        & status_ok
        & _lacks(F.col(name), EXCLUDED_NAME_WORDS)
        & _lacks(F.col(account), EXCLUDED_ACCOUNT_WORDS + (own_name,))
        & type_ok
    )


def filter_open_jobs(df: DataFrame, own_name: str = DEFAULT_OWN_NAME) -> DataFrame:
    return df.where(open_job_test(own_name))


def retained(col: str = "CLOSED_DATE", cutoff: dt.date = RETENTION_CUTOFF) -> Column:
    """Closed on or after the cutoff, or never closed."""
    return F.col(col).isNull() | (F.col(col) >= F.lit(cutoff))


def filter_retained(df: DataFrame, col: str = "CLOSED_DATE", cutoff: dt.date = RETENTION_CUTOFF) -> DataFrame:
    return df.where(retained(col, cutoff))


def archived(col: str = "CLOSED_DATE", cutoff: dt.date = RETENTION_CUTOFF) -> Column:
    """The complement of ``retained``: closed before the cutoff."""
    return F.col(col) < F.lit(cutoff)


def log_warning(line: str = "line", day: str | None = None, marker: str = "WARNING", ignore: str = "Atribute") -> Column:
    """A log line holding the warning marker (and the day's text), without the ignore marker.

    Case-sensitive substring tests.
    """
    c = F.col(line)
    pred = c.contains(marker) & ~c.contains(ignore)
    if day is not None:
        pred = pred & c.contains(day)
    return pred


def filter_log_warnings(lines: DataFrame, day: str | None = None, line: str = "line") -> DataFrame:
    return lines.where(log_warning(line, day))
