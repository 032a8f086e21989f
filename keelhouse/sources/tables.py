"""Scans of landed data and stored tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelhouse.sources import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored or landed table by name with its declared schema."""
    return spark.read.schema(schemas.ddl(name)).parquet(table_path(tables_dir, name))


def as_stored(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table with the columns and types that its files have, to compare them with the declared ones."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table written by this library, with a declared schema."""
    return spark.read.schema(schema).parquet(path)


def scan_record_pages(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Landed API pages, each file one JSON array of flat records, as one table."""
    return spark.read.schema(schema).option("multiLine", True).json(path)


def scan_record_envelope(spark: SparkSession, path: str, record_schema: str) -> DataFrame:
    """Landed query responses ``{"records": [...]}``: one row per record."""
    env = spark.read.schema(f"records ARRAY<{record_schema}>").option("multiLine", True).json(path)
    return env.select(F.inline("records"))


def scan_logs(spark: SparkSession, log_dir: str, pattern: str = "*.log", recursive: bool = False) -> DataFrame:
    """Every log file of a folder, by line, with its file name and 1-based line number.

    Each file is read whole and split into lines, so numbering follows the file
    even when files are large enough to be split for plain text scans.
    """
    reader = spark.read.format("binaryFile").option("pathGlobFilter", pattern)
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    files = reader.load(log_dir).select(
        F.regexp_extract(F.col("path"), r"[^/]+$", 0).alias("file_name"),
        F.split(F.regexp_replace(F.col("content").cast("string"), r"\r?\n$", ""), r"\r?\n").alias("lines"),
    )
    return files.select("file_name", F.posexplode("lines").alias("pos", "line")).select(
        "file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line"
    )


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A streaming scan of a landed table: its file, files named after it, or the part files in its folder, once each."""
    pattern = f"{tables_dir.rstrip('/')}/{name}*.parquet"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    if not found:
        raise FileNotFoundError(f"no table {name} in {tables_dir}")
    reader = spark.readStream.schema(schemas.ddl(name))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(pattern)
