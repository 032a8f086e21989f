"""Typed values from tables that store everything as text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelhouse.functions.dates import parse_date_lenient

# Texts that stand for a missing value.
MISSING = ("", "nan", "NaT", "None")
NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
SECONDS = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def read_as(text: Column, kind: str) -> Column:
    """A text as ``double``, ``boolean``, ``date`` or ``timestamp_ntz``; null if it does not spell one."""
    if kind == "double":
        return F.when(text.rlike(NUMBER), text.try_cast("double"))
    if kind == "boolean":
        return F.when(text.isin("True", "1"), True).when(text.isin("False", "0"), False)
    if kind == "date":
        return parse_date_lenient(text)
    if kind == "timestamp_ntz":
        return F.when(text.rlike(SECONDS), text.try_cast("timestamp_ntz"))
    raise ValueError(f"unknown kind {kind!r}")


def typed(df: DataFrame, kinds: dict[str, str]) -> DataFrame:
    """``df`` with the named text columns converted, and ``REJECTS``, the unreadable values as (COLUMN, VALUE).

    A missing value is null and no reject. Every row stays, and so do the other columns.
    """
    rejects = []
    for name, kind in kinds.items():
        bad = F.col(name).isNotNull() & ~F.col(name).isin(*MISSING) & read_as(F.col(name), kind).isNull()
        rejects.append(F.when(bad, F.struct(F.lit(name).alias("COLUMN"), F.col(name).alias("VALUE"))))
    columns = [
        F.when(~F.col(c).isin(*MISSING), read_as(F.col(c), kinds[c])).alias(c) if c in kinds else F.col(c) for c in df.columns]
    return df.select(*columns, F.array_compact(F.array(*rejects)).alias("REJECTS"))
