"""Keyed reductions, joins and unions used by the loads and reports.

Reductions to one row per key use ``max`` aggregates rather than a
``row_number`` window: the aggregate is partially computed before the shuffle,
so a key holding a large share of the rows is reduced on every map task instead
of arriving whole at one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: str | list[str], order: list[str | Column]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (nulls lowest).

    Rows tied on the whole order tuple are told apart by their remaining
    columns, so the choice never depends on data layout.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    first = [F.col(f"`{o}`") if isinstance(o, str) else o.alias(f"_order_{i}") for i, o in enumerate(order) if not (isinstance(o, str) and o in keys)]
    rest = [F.col(f"`{c}`") for c in df.columns if c not in keys and c not in [o for o in order if isinstance(o, str)]]
    # The order columns come first in the row itself, so each row is moved once and not beside a copy of them.
    picked = df.groupBy(*keys).agg(F.max(F.struct(*first, *rest)).alias("_row"))
    return picked.select(*[F.col(f"`{c}`") if c in keys else F.col("_row").getField(c).alias(c) for c in df.columns])


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """The set of keys in a batch."""
    return df.select(key).where(F.col(key).isNotNull()).distinct()


def semi_join(df: DataFrame, keys: DataFrame, on: str | list[str]) -> DataFrame:
    """Rows of ``df`` whose key is in ``keys`` (each row at most once)."""
    return df.join(keys, on, "left_semi")


def anti_join(df: DataFrame, keys: DataFrame, on: str | list[str]) -> DataFrame:
    """Rows of ``df`` whose key is not in ``keys``."""
    return df.join(keys, on, "left_anti")


def join_exists_flag(df: DataFrame, other: DataFrame, key: str, other_key: str, flag: str) -> DataFrame:
    """Add a boolean column telling whether each row's key is present in ``other``."""
    present = other.select(F.col(other_key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    present = present.withColumn("_present", F.lit(True))
    joined = df.join(present, df[key] == present["_k"], "left")
    return joined.select(*[df[c] for c in df.columns], F.coalesce(F.col("_present"), F.lit(False)).alias(flag))


def union_feeds(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates stay."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def limit_preview(df: DataFrame, key: str, n: int = 2) -> DataFrame:
    """The first ``n`` rows by key, for a deterministic preview."""
    return df.orderBy(F.col(key).asc()).limit(n)


def row_hash(df: DataFrame) -> Column:
    """A hash of a whole row, in which nulls count."""
    nulls = F.concat(*[F.col(f"`{c}`").isNull().cast("int").cast("string") for c in df.columns])
    return F.xxhash64(nulls, *[F.col(f"`{c}`") for c in df.columns])


def distinct_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of each distinct row of ``df``: rows that differ in another column only stay apart.

    Only ``columns`` and a hash of the whole row are shuffled.
    """
    return df.select(*columns, row_hash(df).alias("_row")).dropDuplicates().drop("_row")
