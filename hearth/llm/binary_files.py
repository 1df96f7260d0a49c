"""Binary files written and read by Spark, on any file system it reaches.

Rows of bytes go through Spark's text sink, which writes them as they are and
commits whole files only; what it puts after each row is a separator that the
file's format lets readers pass over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_binary(rows: DataFrame, column: str, path: str, separator: str) -> None:
    """Write one file per partition of ``rows``: the bytes of ``column``, row after row."""
    (rows.select(F.col(column).cast("string").alias("value"))
     .write.option("lineSep", separator).text(path))


def read_binary(spark: SparkSession, path: str) -> DataFrame:
    """``path`` and ``content`` of every file in the folder ``path``."""
    return spark.read.format("binaryFile").load(path).select("path", "content")
