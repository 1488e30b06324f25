"""Running aggregates over ingested events, exact however late an event comes.

Every ingest batch adds the totals of its own new events, in a folder named after the batch. A batch
that runs again replaces its folder, so nothing counts twice. Readers put the totals of all
batches together (sums, minima, maxima). No state is kept between batches and there is no watermark,
so no event is ever too late.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import timefmt
from tessera.operators.sequences import session_slots, slot_sessions
from tessera.session import configure, join_path

WINDOW = "10 minutes"
IDLE_SECONDS = 1800


class Rollup(NamedTuple):
    """Totals of a set of events, and how those of several sets combine."""

    totals: Callable[[DataFrame], DataFrame]
    combine: dict[str, Callable]


def _user_days(events: DataFrame) -> DataFrame:
    return events.groupBy(timefmt.viewing_day("shifted_ts").alias("day"), "user_id").agg(
        F.min("shifted_ts").alias("first_ts"), F.count("*").alias("n"))


def _window_users(events: DataFrame) -> DataFrame:
    start = F.window(F.col("shifted_ts").cast("timestamp"), WINDOW).start
    return events.groupBy(start.alias("start"), "content_type", "user_id").agg(F.count("*").alias("n"))


def _items(events: DataFrame) -> DataFrame:
    return events.groupBy("content_id").agg(F.count("*").alias("n"))


def _session_slots(events: DataFrame) -> DataFrame:
    return session_slots(events, IDLE_SECONDS)


ROLLUPS = {
    "user_days": Rollup(_user_days, {"first_ts": F.min, "n": F.sum}),
    "window_users": Rollup(_window_users, {"n": F.sum}),
    "items": Rollup(_items, {"n": F.sum}),
    "session_slots": Rollup(_session_slots, {"first": F.min, "last": F.max, "n": F.sum}),
}


def rollup_path(table: str, name: str) -> str:
    """Where the totals called ``name`` of an event table lie."""
    return f"{table.rstrip('/')}_{name}"


def add_batch(events: DataFrame, batch_id: int, table: str, names: Iterable[str]) -> None:
    """Store the totals of one batch's events, in place of any that the batch stored before."""
    for name in names:
        ROLLUPS[name].totals(events).write.mode("overwrite").parquet(
            join_path(rollup_path(table, name), f"batch_id={batch_id}"))


def stored_totals(spark: SparkSession, table: str, name: str) -> DataFrame:
    """The totals called ``name`` as the batches stored them, so that a key may have several rows."""
    configure(spark)
    return spark.read.parquet(rollup_path(table, name)).drop("batch_id")


def combined(spark: SparkSession, table: str, name: str) -> DataFrame:
    """The totals called ``name`` over all batches, one row per key."""
    parts = stored_totals(spark, table, name)
    combine = ROLLUPS[name].combine
    return parts.groupBy(*[c for c in parts.columns if c not in combine]).agg(
        *[how(column).alias(column) for column, how in combine.items()])


def first_seen(spark: SparkSession, table: str) -> DataFrame:
    """``day, user_id, first_iso, n``: each user's first event of a viewing day, and their events."""
    return combined(spark, table, "user_days").select("day", "user_id", timefmt.iso("first_ts").alias("first_iso"), "n")


def daily_active_users(spark: SparkSession, table: str) -> DataFrame:
    """``day, n_events, n_users`` per viewing day."""
    return combined(spark, table, "user_days").groupBy("day").agg(
        F.sum("n").alias("n_events"), F.count("*").alias("n_users"))


def events_per_window(spark: SparkSession, table: str) -> DataFrame:
    """``window_start, content_type, n_events, n_users`` per ten minutes."""
    return combined(spark, table, "window_users").groupBy(
        F.col("start").cast("timestamp_ntz").alias("window_start"), "content_type"
    ).agg(F.sum("n").alias("n_events"), F.count("*").alias("n_users"))


def item_counts(spark: SparkSession, table: str) -> DataFrame:
    """``content_id, n``: events per content item."""
    return combined(spark, table, "items")


def viewing_sessions(spark: SparkSession, table: str) -> DataFrame:
    """``user_id, start_iso, end_iso, n_events, n_items``: sessions parted by over half an hour."""
    return slot_sessions(stored_totals(spark, table, "session_slots"), IDLE_SECONDS).select(
        "user_id", timefmt.iso(timefmt.from_epoch_sql("start")).alias("start_iso"),
        timefmt.iso(timefmt.from_epoch_sql("end")).alias("end_iso"), "n_events", "n_items")
