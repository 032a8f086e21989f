"""Table writes.

Tables are folders of Parquet files. A job never overwrites a folder that its
own plan reads: every load writes a new folder and the caller decides which
folder is current. Each writer returns the written table read back with the
schema it was written with, so later steps start from stored data rather than
from a long lineage.
"""

from __future__ import annotations

import datetime as dt
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV options under which text survives a write and read unchanged: null is
# written as \N, so it stays distinct from '', quotes are doubled, spaces are
# kept, values may span lines, and instants keep their microseconds.
LOSSLESS_CSV = {
    "header": "true",
    "nullValue": "\\N",
    "emptyValue": "",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "mode": "FAILFAST",
}


def read_back(df: DataFrame, path: str, schema: T.StructType | None = None) -> DataFrame:
    return df.sparkSession.read.schema(schema or df.schema).parquet(path)


def sink_replace(df: DataFrame, path: str) -> DataFrame:
    """Replace the table, schema included."""
    df.write.mode("overwrite").parquet(path)
    return read_back(df, path)


def sink_create(df: DataFrame, path: str) -> DataFrame:
    """Create the table; fail if it already exists."""
    df.write.mode("errorifexists").parquet(path)
    return read_back(df, path)


def sink_append(df: DataFrame, path: str) -> DataFrame:
    """Append rows to the table."""
    df.write.mode("append").parquet(path)
    return read_back(df, path)


@contextmanager
def unsorted_partitions(spark, writers: int = 4):
    """Write partitioned tables without sorting each task's rows first, for tables with few partitions.

    A task keeps up to ``writers`` files open; only with more partitions than that does it sort its remaining rows.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, writers)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def table_exists(spark, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def sink_truncate_reload(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Empty the table but keep its schema, then load: rows are cast to the stored schema by name."""
    spark = df.sparkSession
    schema = df.schema
    if table_exists(spark, path):
        schema = spark.read.parquet(path).schema
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # With a declared schema a load without rows reads back as an empty table.
    return spark.read.schema(schema).parquet(path)


def sink_daily_metric(df: DataFrame, path: str, date_col: str = "EFFECTIVE_DATE") -> DataFrame:
    """Write a day's rows into a series partitioned by date; a rerun replaces only that day's partition."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(date_col).parquet(path)
    return df.sparkSession.read.parquet(path)


def _day_text(run_date: dt.date | str) -> str:
    return run_date if isinstance(run_date, str) else run_date.isoformat()


def sink_daily_extract(df: DataFrame, folder: str, run_date: dt.date | str) -> str:
    """Write the day's new and changed rows as CSV with a header under ``run_date=D``."""
    path = f"{folder.rstrip('/')}/run_date={_day_text(run_date)}"
    df.write.mode("overwrite").options(**LOSSLESS_CSV).csv(path)
    return path


# A file whose values span lines is read by one task, so a backup's files stay small, whatever the table's are.
ROWS_PER_FILE = 50_000


def write_csv_lossless(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """One CSV folder with header; fails if it exists, so an earlier backup is never overwritten."""
    texts = {f.name: _marked(F.col(f"`{f.name}`")) for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    df.withColumns(texts).write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file).options(**LOSSLESS_CSV).csv(path)


def _marked(text):
    """Text that looks like the null marker gets one more backslash, so that it is not read back as null."""
    return F.when(text.rlike(r"^\\+N$"), F.concat(F.lit("\\"), text)).otherwise(text)


def _unmarked(text):
    return F.when(text.rlike(r"^\\{2,}N$"), F.substring(text, 2, 2**31 - 1)).otherwise(text)


def read_csv_lossless(spark, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a CSV folder written by ``write_csv_lossless`` with a declared schema."""
    df = spark.read.schema(schema).options(**LOSSLESS_CSV).csv(path)
    return df.withColumns({f.name: _unmarked(F.col(f"`{f.name}`")) for f in df.schema.fields if isinstance(f.dataType, T.StringType)})
