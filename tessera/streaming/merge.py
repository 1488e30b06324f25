"""Idempotent upsert of daily deliveries into a stored event table partitioned by viewing day.

Lines are merged on their key ``(src_file, line_no)``: events whose key is stored already are left out,
the others are added. A delivery can so be merged whole, file by file, twice, late or out of order, and
the table is the same. It is partitioned by ``day`` (viewing day) and, below it, by ``delivery``, the
arrival date ``YYYYMMDD`` in ``collectorNN/tvlog_YYYYMMDD_S.log``; only the stored keys of the delivery
dates at hand are read.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import logs as logops
from tessera.session import configure

DELIVERY_PATTERN = r"tvlog_(\d{8})_"


def delivery_date(src_file: str = "src_file") -> F.Column:
    """The arrival date ``YYYYMMDD`` named in a delivery file path."""
    return F.regexp_extract(F.col(src_file), DELIVERY_PATTERN, 1)


def delivery_dates(raw: DataFrame) -> list[str]:
    """The distinct delivery dates present in raw lines (one small aggregate row per date)."""
    return sorted(r[0] for r in raw.select(delivery_date().alias("d")).distinct().collect())


def merge_batch(spark: SparkSession, batch: DataFrame, table: str) -> None:
    """Parse one delivery batch and upsert it into ``table`` on ``(src_file, line_no)``."""
    configure(spark)
    events = logops.parse_logs(batch).withColumn("day", F.col("shifted_ts").cast("date"))
    events = events.withColumn("delivery", delivery_date())
    # The table exists from the first merge on, so that it can be read here.
    events.where("false").write.mode("append").parquet(table)
    stored = spark.read.schema(events.schema).parquet(table).where(F.col("delivery").isin(delivery_dates(batch)))
    fresh = events.join(stored.select(*logops.LINE_KEY), logops.LINE_KEY, "left_anti")
    fresh.select(events.columns).write.mode("append").partitionBy("day", "delivery").parquet(table)


def apply_batches(spark: SparkSession, raw: DataFrame, table: str, dates: Iterable[str]) -> None:
    """Merge the delivery batches of ``dates`` into ``table``, in the order given."""
    for date in dates:
        merge_batch(spark, raw.where(delivery_date() == date), table)


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """The stored events in the parsed-event layout (partition columns dropped)."""
    return spark.read.parquet(table).select(*logops.EVENT_COLUMNS)
