"""Continuous ingest of delivered log lines into an append-only, deduplicated event table.

Pipeline per micro-batch:

1. Lines (``src_file, line_no``) stored by earlier batches are dropped. Their keys lie in a side table
   partitioned by delivery date, of which only the dates present in the batch are read. A line may
   therefore arrive any time late and in any order, and no state is kept in the stream.
2. So are copies within the batch. Both steps go by the key, so lines are shuffled once for the two.
3. The batch is validated and parsed; events go to ``<table>/batch_id=N``, without the columns that
   follow from their time, which :func:`read_events` adds, and rejected lines to ``<quarantine>/batch_id=N``. A batch folder is written with overwrite, so a batch that
   is re-run after a failure replaces its own output instead of adding to it, and the
   checkpoint makes a restart continue exactly after the last committed batch.
4. Running aggregates that the caller names get the totals of the batch's events
   (:mod:`tessera.streaming.aggregates`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators import logs as logops
from tessera.session import configure, join_path
from tessera.streaming.aggregates import add_batch
from tessera.streaming.merge import delivery_date, delivery_dates

LINES_SCHEMA = "src_file string, line_no bigint, line string, received_at timestamp_ntz"
KEYS_SCHEMA = "src_file string, line_no bigint, batch_id bigint, delivery string"


def read_delivered_lines(spark: SparkSession, folder: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Delivered lines arriving as Parquet files in ``folder``, as a stream."""
    configure(spark)
    return (
        spark.readStream.schema(LINES_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(folder)
    )


def keys_path(table: str) -> str:
    """Side table holding the keys of all stored lines."""
    return table.rstrip("/") + "_keys"


def new_lines(spark: SparkSession, batch: DataFrame, batch_id: int, table: str) -> DataFrame:
    """The batch's distinct lines that no other batch has stored, with their delivery date."""
    stored = spark.read.schema(KEYS_SCHEMA).parquet(keys_path(table)).where(
        F.col("delivery").isin(delivery_dates(batch)) & (F.col("batch_id") != batch_id))
    fresh = batch.join(stored.select(*logops.LINE_KEY), logops.LINE_KEY, "left_anti")
    return fresh.distinct().withColumn("delivery", delivery_date())


def ingest_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, table: str, quarantine: str, rollups: Sequence[str] = ()
) -> None:
    """Parse one micro-batch of delivered lines and store its events, rejects and keys."""
    lines = new_lines(spark, batch, batch_id, table).persist()
    try:
        events = logops.parsed_lines(lines, keep=["received_at"]).withColumnRenamed("_ts", "ts")
        stored = join_path(table, f"batch_id={batch_id}")
        events.write.mode("overwrite").parquet(stored)
        add_batch(_with_times(spark.read.schema(events.schema).parquet(stored)), batch_id, table, rollups)
        rejects = logops.keep_where(logops.with_fields(lines.drop("delivery")), "_reason IS NOT NULL").selectExpr(
            "src_file", "line_no", "line", "received_at", "_reason AS reason"
        )
        rejects.write.mode("overwrite").parquet(join_path(quarantine, f"batch_id={batch_id}"))
        lines.select(*logops.LINE_KEY, "delivery").write.mode("overwrite").partitionBy("delivery").parquet(
            join_path(keys_path(table), f"batch_id={batch_id}"))
    finally:
        lines.unpersist()


def start_ingest(
    lines: DataFrame,
    table: str,
    quarantine: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    rollups: Sequence[str] = (),
) -> StreamingQuery:
    """Start the ingest stream from a stream of delivered lines.

    ``available_now`` processes everything delivered so far and stops (a scheduled run);
    otherwise ``processing_time`` sets the trigger interval of a continuously running query.
    ``rollups`` names the running aggregates to keep; name the same ones from the first batch on.
    """
    spark = lines.sparkSession

    def sink(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(spark, batch, batch_id, table, quarantine, rollups)

    # The side table exists from the start, so that a failure to read it is never taken for "no keys".
    spark.createDataFrame([], KEYS_SCHEMA).write.mode("append").parquet(keys_path(table))
    writer = lines.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def _with_times(stored: DataFrame) -> DataFrame:
    """Stored events in the parsed-event layout."""
    return logops.derive_times(stored.withColumnRenamed("ts", "_ts"))


def read_events(spark: SparkSession, table: str) -> DataFrame:
    """The ingested events in the parsed-event layout."""
    return _with_times(spark.read.parquet(table))
