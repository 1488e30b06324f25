"""The input tables of the workload, read from a folder of Parquet files.

Only the columns a job selects are read (Parquet column pruning), and filters on stored columns
reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import configure, table_path

VIEW_LOG_LINES = "view_log_lines"
BOOK_LINES = "book_lines"
PASSENGERS = "passengers"
DELIVERY_BATCHES = "delivery_batches"
CLOCK_READINGS = "clock_readings"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``)."""
    configure(spark)
    return spark.read.parquet(table_path(folder, name))


def view_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw delivered log lines: ``src_file, line_no, line, received_at``."""
    return read_table(spark, folder, VIEW_LOG_LINES)


def book_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the text corpus: ``work_id, line_no, line``."""
    return read_table(spark, folder, BOOK_LINES)


def passengers(spark: SparkSession, folder: str) -> DataFrame:
    """The passenger manifest."""
    return read_table(spark, folder, PASSENGERS)


def delivery_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Transfers that brought log lines: ``src_file``, a range of lines, and ``delivered_at``."""
    return read_table(spark, folder, DELIVERY_BATCHES)


def clock_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Checks of the collectors' clocks: ``collector, read_at, ahead_ms``."""
    return read_table(spark, folder, CLOCK_READINGS)
