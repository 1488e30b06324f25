"""Comma-separated text that round-trips exactly.

Values are quoted when they hold the separator, a quote or a line break, inner quotes are
doubled, nothing is trimmed, and empty strings are written quoted (``""``) so they read back as
empty strings while NULLs (written as nothing) read back as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_COMMON = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}

# An unquoted empty field reads as NULL by itself. Were "" the null value, quoted ones would too.
_NO_VALUE = "\u0001"


def write_fields(
    df: DataFrame, path: str, sep: str = ",", header: bool = False, mode: str = "error"
) -> None:
    """Write rows as delimited text, quoted where needed."""
    (
        df.write.mode(mode)
        .options(**_COMMON)
        .option("sep", sep)
        .option("header", str(header).lower())
        .option("emptyValue", '""')
        .option("nullValue", "")
        .csv(path)
    )


def line_end_of(spark: SparkSession, path: str) -> str:
    """How the first record of delimited text ends: with a line feed, alone or after a carriage return.

    A line break within quotes does not end a record, so lines are read until the quotes are even.
    """
    record = ""
    for row in spark.read.option("lineSep", "\n").text(path).toLocalIterator():
        record += row.value
        if record.count(_COMMON["quote"]) % 2 == 0:
            break
    return "\r\n" if record.endswith("\r") else "\n"


def read_fields(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    sep: str = ",",
    header: bool = False,
    line_end: str | None = None,
) -> DataFrame:
    """Read delimited text with an explicit schema (no inference), the inverse of write_fields.

    ``line_end`` is what ends each record, ``"\\n"`` in files of :func:`write_fields`. Without it the first
    record tells. Carriage returns within values are kept either way.
    """
    return (
        spark.read.options(**_COMMON)
        .option("sep", sep)
        .option("header", str(header).lower())
        .option("emptyValue", "")
        .option("nullValue", _NO_VALUE)
        .option("lineSep", line_end or line_end_of(spark, path))
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )
