"""Reports over folders of loader logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from keelhouse.session import use_utc
from keelhouse.sources.log_files import scan_log_lines

# How an entry begins: level, local time with milliseconds, a space.
ENTRY = r"^(DEBUG|INFO|WARNING|ERROR|CRITICAL) (\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}),(\d{3}) "


def summarize_entries(lines: DataFrame) -> DataFrame:
    """Entries, warnings, errors and continuation lines per file and day, with the first and last entry time.

    Takes ``FILE_NAME, BLOCK, POSITION, LINE``. A line that does not begin an entry continues the one above it in its
    file, such as a traceback. Lines are ordered within a block of a file only; a block that begins inside an entry gets
    that entry's day from the blocks before it. Lines above a file's first entry are ignored.
    """
    written = F.concat(F.regexp_extract("LINE", ENTRY, 2), F.lit("."), F.regexp_extract("LINE", ENTRY, 3)).try_cast("timestamp_ntz")
    rows = lines.select("FILE_NAME", "BLOCK", "POSITION", written.alias("AT"), F.regexp_extract("LINE", ENTRY, 1).alias("LEVEL"))
    above = W.partitionBy("FILE_NAME", "BLOCK").orderBy("POSITION").rowsBetween(W.unboundedPreceding, W.currentRow)
    rows = rows.withColumn("DAY", F.last(F.to_date("AT"), ignorenulls=True).over(above))
    entry = F.col("AT").isNotNull()
    by_block = rows.groupBy("FILE_NAME", "BLOCK", "DAY").agg(
        F.count_if(entry).alias("ENTRIES"), F.count_if(entry & (F.col("LEVEL") == "WARNING")).alias("WARNINGS"),
        F.count_if(entry & F.col("LEVEL").isin("ERROR", "CRITICAL")).alias("ERRORS"), F.count_if(~entry).alias("CONTINUATION_LINES"),
        F.min("AT").alias("FIRST_AT"), F.max("AT").alias("LAST_AT"), F.max("POSITION").alias("LAST_POSITION"))
    blocks = by_block.groupBy("FILE_NAME", "BLOCK").agg(F.max_by("DAY", F.when(F.col("DAY").isNotNull(), F.col("LAST_POSITION"))).alias("LAST_DAY"))
    earlier = W.partitionBy("FILE_NAME").orderBy("BLOCK").rowsBetween(W.unboundedPreceding, -1)
    carried = blocks.select("FILE_NAME", "BLOCK", F.last("LAST_DAY", ignorenulls=True).over(earlier).alias("CARRIED"))
    dated = by_block.join(carried, ["FILE_NAME", "BLOCK"]).withColumn("LOG_DATE", F.coalesce("DAY", "CARRIED"))
    counts = ["ENTRIES", "WARNINGS", "ERRORS", "CONTINUATION_LINES"]
    return dated.where(F.col("LOG_DATE").isNotNull()).groupBy("FILE_NAME", "LOG_DATE").agg(
        *[F.sum(c).alias(c) for c in counts], F.min("FIRST_AT").alias("FIRST_AT"), F.max("LAST_AT").alias("LAST_AT"))


def log_folder_report(spark: SparkSession, log_dir: str) -> DataFrame:
    """Review every ``*.log`` file of a folder and its sub-folders: what was written per file and day, and when."""
    use_utc(spark)
    return summarize_entries(scan_log_lines(spark, log_dir))
