"""Plain text: one value per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    """One row per line of a UTF-8 text file or a folder of part files; blank lines are kept."""
    return spark.read.text(path).withColumnRenamed("value", column)


def write_lines(df: DataFrame, path: str, column: str | None = None, mode: str = "error") -> None:
    """Write one string column as text, one value per line (empty strings as empty lines)."""
    col = column or df.columns[0]
    df.select(F.col(col).cast("string").alias("value")).write.mode(mode).text(path)


def write_numbers(df: DataFrame, path: str, column: str, mode: str = "error") -> None:
    """Write a double column as decimal text, one number per line.

    Spark's double-to-string cast prints the shortest text that reads back to the same double,
    so the values survive the round trip exactly.
    """
    write_lines(df.select(F.col(column).cast("string").alias(column)), path, column, mode)


def read_numbers(spark: SparkSession, path: str, column: str = "value") -> DataFrame:
    """Read one double per line; a blank or unparsable line fails the job (ANSI cast)."""
    return read_lines(spark, path, "text").select(F.col("text").cast("double").alias(column))
