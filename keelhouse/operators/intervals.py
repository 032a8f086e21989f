"""Joins of effective-dated tables over the periods their rows have in common."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelhouse.operators.history import EFFECTIVE, END


def overlapping_pairs(left: DataFrame, right: DataFrame, left_key: str, right_key: str, bucket_days: int = 365) -> DataFrame:
    """Every pair of rows with equal keys that are in force on a common day: ``key, START, END, left, right``.

    Two periods overlap exactly if one begins while the other lasts. So the rows of one side are laid out over the time
    buckets they last through and meet the other side's rows in the bucket in which those begin, once for either side.
    Each pair is found once, and a key with very many versions is shared out by bucket. Rows that end before they begin
    pair with nothing.
    """
    one, other = _periods(left, left_key, "left"), _periods(right, right_key, "right")
    during = _begins_during(one, other, "right", bucket_days, F.col("right_from") >= F.col("left_from"))
    after = _begins_during(other, one, "left", bucket_days, F.col("left_from") > F.col("right_from"))
    return during.unionByName(after).select(
        "key", F.greatest("left_from", "right_from").alias("START"), F.least("left_to", "right_to").alias("END"), "left", "right")


def _periods(df: DataFrame, key: str, side: str) -> DataFrame:
    rows = df.where(F.col(key).isNotNull() & (F.col(END) >= F.col(EFFECTIVE)))
    return rows.select(
        F.col(key).alias("key"), F.col(EFFECTIVE).alias(f"{side}_from"), F.col(END).alias(f"{side}_to"), F.struct(*df.columns).alias(side))


def _begins_during(lasting: DataFrame, beginning: DataFrame, side: str, bucket_days: int, first: Column) -> DataFrame:
    """Pairs in which a row of ``beginning`` (named ``side``) begins while one of ``lasting`` lasts."""
    other = "left" if side == "right" else "right"
    # Open ends reach no further than the last begin that they could meet.
    latest = beginning.agg(F.max(f"{side}_from")).collect()[0][0]
    bucket = lambda day: F.floor(F.unix_date(day) / bucket_days)
    through = F.sequence(bucket(F.col(f"{other}_from")), bucket(F.least(F.col(f"{other}_to"), F.lit(latest).cast("date"))))
    laid_out = lasting.where(F.col(f"{other}_from") <= F.lit(latest).cast("date")).withColumn("bucket", F.explode(through))
    starts = beginning.withColumn("bucket", bucket(F.col(f"{side}_from")))
    return laid_out.join(starts, ["key", "bucket"]).where(first & (F.col(f"{side}_from") <= F.col(f"{other}_to"))).drop("bucket")
