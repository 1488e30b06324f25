"""Typed columnar records (Parquet): stored intermediates reloaded without parsing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_records(
    df: DataFrame, path: str, mode: str = "error", partition_by: Sequence[str] = ()
) -> None:
    """Write typed records, optionally partitioned by columns (e.g. the viewing day)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Reload typed records; TIMESTAMP_NTZ columns keep their wall-clock value in any zone."""
    return spark.read.parquet(path)
