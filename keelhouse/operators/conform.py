"""Conform raw CRM records into typed warehouse rows, and related projections."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelhouse.functions import dates
from keelhouse.specs import EntitySpec, Field

METADATA_COLUMNS = ("attributes", "index", "landed_at")


def _field_columns(f: Field, fill_blank: bool) -> list[Column]:
    src = F.col(f"`{f.source}`")
    if f.rule == "text":
        c = src.cast("string")
        if fill_blank:
            c = F.coalesce(c, F.lit(""))
        return [c.alias(f.target)]
    if f.rule == "double":
        return [src.cast("double").alias(f.target)]
    if f.rule == "bool":
        return [src.cast("boolean").alias(f.target)]
    if f.rule == "local":
        day, ts = dates.local_date_split(src)
        return [day.alias(f"{f.target}_DT"), ts.alias(f"{f.target}_TS")]
    if f.rule == "utc_date":
        return [dates.utc_date_of_ms(src).alias(f.target)]
    if f.rule == "instant":
        return [dates.epoch_ms_to_timestamp(src).alias(f.target)]
    if f.rule == "date":
        return [dates.parse_date_lenient(src).alias(f.target)]
    if f.rule == "date_iso_us":
        return [dates.parse_date_lenient(src, ("iso", "us")).alias(f.target)]
    if f.rule == "date_strict":
        return [dates.parse_date_strict(src, f.source).alias(f.target)]
    raise ValueError(f"unknown rule {f.rule!r} for {f.source}")


def conform_columns(spec: EntitySpec) -> list[Column]:
    """The conformed columns of an entity, in warehouse order."""
    return [c for f in spec.fields for c in _field_columns(f, spec.fill_blank)]


def conform(df: DataFrame, spec: EntitySpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rename, type and date one entity's raw records in a single projection.

    ``keep`` carries extra raw columns (for example ``landed_at``) through,
    after the conformed ones.
    """
    return df.select(*conform_columns(spec), *[F.col(k) for k in keep])


def project_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Pick source fields and give them warehouse names, in the mapping's order."""
    return df.select(*[F.col(f"`{s}`").alias(t) for s, t in mapping.items()])


def drop_metadata(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Drop the transport envelope and helper columns, where present."""
    return df.drop(*METADATA_COLUMNS, *extra)


def fill_blank(df: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Turn null strings into ''. Only string columns are touched."""
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if columns is not None:
        strings = [c for c in strings if c in columns]
    return df.fillna("", subset=strings) if strings else df


def normalize_nulls(df: DataFrame) -> DataFrame:
    """Make NaN equal to null in double columns, so that both read as missing."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)


def widen_numerics(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cast integer columns to double (so 1 equals 1.0), except those in ``keep``."""
    ints = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    cols = [
        F.col(f.name).cast("double").alias(f.name)
        if isinstance(f.dataType, ints) and f.name not in keep
        else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ]
    return df.select(*cols)


def stamp_validity(df: DataFrame, run_date: dt.date | str) -> DataFrame:
    """Add ``EFFECTIVE_DATE = run_date`` and the open ``END_DATE``."""
    return df.withColumns({"EFFECTIVE_DATE": dates.as_date(run_date), "END_DATE": dates.open_end()})


def schema_differences(batch: T.StructType, stored: T.StructType, ignore: tuple[str, ...] = ()) -> list[tuple[str, str]]:
    """Columns found on one side only (side 'batch' or 'stored'), or of differing type ('type')."""
    b = {f.name: f.dataType for f in batch.fields if f.name not in ignore}
    s = {f.name: f.dataType for f in stored.fields if f.name not in ignore}
    out = [(c, "batch") for c in b if c not in s]
    out += [(c, "stored") for c in s if c not in b]
    out += [(c, "type") for c in b if c in s and b[c] != s[c]]
    return out


class SchemaMismatch(ValueError):
    """Raised when a batch and the stored table do not share their columns."""


def schema_guard(batch: DataFrame, stored: DataFrame, ignore: tuple[str, ...] = ()) -> None:
    """Stop a merge whose batch and stored columns differ."""
    diff = schema_differences(batch.schema, stored.schema, ignore)
    if diff:
        raise SchemaMismatch(f"batch and stored columns differ: {diff}")
