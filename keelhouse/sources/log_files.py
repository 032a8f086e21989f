"""Log folders read by line, however large their files are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_log_lines(spark: SparkSession, log_dir: str, pattern: str = "*.log") -> DataFrame:
    """``FILE_NAME, BLOCK, POSITION, LINE`` of every matching file in a folder and its sub-folders.

    FILE_NAME is the path within the folder. A large file is read in blocks by several tasks: BLOCK is where a block
    begins in the file, and POSITION rises within it, so both together order the lines. Files whose name begins with a
    dot or an underscore are hidden from Spark.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(log_dir)
    root = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toUri().getPath().rstrip("/") + "/"
    lines = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", pattern).option("lineSep", "\n").text(log_dir)
    # Paths are given with escapes, in which a plus sign stands for itself.
    full = F.url_decode(F.regexp_replace(F.col("_metadata.file_path"), r"\+", "%2B"))
    name = F.substr(full, F.locate(root, full) + len(root))
    return lines.select(name.alias("FILE_NAME"), F.col("_metadata.file_block_start").alias("BLOCK"), F.monotonically_increasing_id().alias("POSITION"),
                        F.col("value").alias("LINE"))
