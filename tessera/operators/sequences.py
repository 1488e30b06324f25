"""Gaps between consecutive events of a key, and idle-gap sessions, safe under key skew.

A plain ``Window.partitionBy(user).orderBy(time)`` sorts all of a user's events in one task; a
single heavy user (a carrier gateway can carry a large share of all traffic) then dominates the
job. Here the time axis is cut into buckets of ``bucket_seconds``:

1. Events of one second are counted first, so a ``(key, bucket)`` has at most a row per second.
   Inside it the usual lag gives every gap except the first event's.
2. A per-``(key, bucket)`` aggregate (min and max time, counts) is small: at most one row per
   bucket a key is active in. A window over it, partitioned by key alone, links each bucket to
   the key's previous non-empty bucket and yields the gap across the boundary.

The multiset of gaps equals the one from a full per-key sort; no task ever holds more than one
key's bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3600


def _bucketed(events: DataFrame, time: str, bucket_seconds: int) -> DataFrame:
    return events.withColumn("_bucket", F.floor(F.col(time) / F.lit(bucket_seconds)).cast("long"))


def event_gaps(
    events: DataFrame,
    key: str = "user_id",
    time: str = "epoch_s",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """``(key, time, gap_minutes)``: one row per event after its key's first, the gap to the
    previous event in minutes. Equal times give 0; gaps span days; ``time`` is epoch seconds.
    """
    b = _bucketed(events.groupBy(key, time).agg(F.count("*").alias("_n")), time, bucket_seconds)
    lagged = b.withColumn("_prev", F.lag(time).over(Window.partitionBy(key, "_bucket").orderBy(time)))
    # A second with n events has one gap to the second before and n - 1 gaps of zero.
    inner = lagged.select(key, time, F.expr(
        f"explode(concat(IF(_prev IS NULL, CAST(array() AS ARRAY<DOUBLE>), array((`{time}` - _prev) / 60D)),"
        " array_repeat(0D, CAST(_n - 1 AS INT)))) AS gap_minutes"))
    # The window output is already partitioned by (key, bucket): this aggregate adds no shuffle.
    spans = lagged.groupBy(key, "_bucket").agg(F.min(time).alias("_first"), F.max(time).alias("_last"))
    prev_last = F.lag("_last").over(Window.partitionBy(key).orderBy("_bucket"))
    boundary = (
        spans.withColumn("_prev", prev_last)
        .where(F.col("_prev").isNotNull())
        .select(
            key,
            F.col("_first").alias(time),
            ((F.col("_first") - F.col("_prev")) / F.lit(60.0)).alias("gap_minutes"),
        )
    )
    return inner.unionByName(boundary)


def session_slots(
    events: DataFrame, idle_seconds: float, key: str = "user_id", time: str = "epoch_s", item: str = "content_id"
) -> DataFrame:
    """``(key, slot, item, first, last, n)``: events counted in slots no longer than the idle time.

    Two events of one slot are always in one session, so nothing has to be sorted to find that
    out. :func:`slot_sessions` also takes the union of the slots of several sets of events.
    """
    slot = F.floor(F.col(time) / F.lit(max(1, int(idle_seconds)))).alias("slot")
    return events.groupBy(key, slot, F.col(item).alias("item")).agg(
        F.min(time).alias("first"), F.max(time).alias("last"), F.count("*").alias("n"))


def slot_sessions(slots: DataFrame, idle_seconds: float, key: str = "user_id") -> DataFrame:
    """``(key, session_no, start, end, n_events, n_items)`` from the output of :func:`session_slots`.

    A gap above ``idle_seconds`` starts a new session. The only window runs over a key's slots.
    """
    spans = slots.groupBy(key, "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy(key).orderBy("slot")
    numbered = spans.withColumn("_gap", F.col("first") - F.lag("last").over(in_order)).withColumn(
        "session_no", F.count(F.when(F.col("_gap").isNull() | (F.col("_gap") > F.lit(float(idle_seconds))), 1)).over(
            in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    by_item = slots.join(numbered.select(key, "slot", "session_no"), [key, "slot"]).groupBy(
        key, "session_no", "item").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"))
    return by_item.groupBy(key, "session_no").agg(
        F.min("first").alias("start"), F.max("last").alias("end"), F.sum("n").alias("n_events"),
        F.count("item").alias("n_items"))


def sessionize(
    events: DataFrame,
    idle_minutes: float = 30.0,
    key: str = "user_id",
    time: str = "epoch_s",
    tie_break: Sequence[str] = ("src_file", "line_no"),
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Label every event with ``session_no`` (1-based per key).

    A gap above ``idle_minutes`` starts a new session; equal or smaller gaps continue it, also
    across midnight. Session numbers are built from per-bucket counts of session starts and a
    running offset over a key's buckets, so no task sorts a whole key.
    """
    idle_s = float(idle_minutes) * 60.0
    b = _bucketed(events, time, bucket_seconds)
    inner_w = Window.partitionBy(key, "_bucket").orderBy(time, *tie_break)
    running_w = inner_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged = b.withColumn("_prev", F.lag(time).over(inner_w)).withColumn(
        "_start", ((F.col(time) - F.col("_prev")) > F.lit(idle_s)).cast("int")
    )
    flagged = flagged.withColumn("_inner_starts", F.sum(F.coalesce("_start", F.lit(0))).over(running_w))
    spans = flagged.groupBy(key, "_bucket").agg(
        F.min(time).alias("_first"),
        F.max(time).alias("_last"),
        F.sum(F.coalesce("_start", F.lit(0))).alias("_n_inner"),
    )
    key_w = Window.partitionBy(key).orderBy("_bucket")
    spans = spans.withColumn("_prev_last", F.lag("_last").over(key_w)).withColumn(
        "_edge_start",
        F.when(
            F.col("_prev_last").isNull() | ((F.col("_first") - F.col("_prev_last")) > F.lit(idle_s)), 1
        ).otherwise(0),
    )
    spans = spans.withColumn(
        "_offset",
        F.coalesce(
            F.sum(F.col("_edge_start") + F.col("_n_inner")).over(
                key_w.rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select(key, "_bucket", "_offset", "_edge_start")
    labelled = flagged.join(spans, [key, "_bucket"])
    session_no = F.col("_offset") + F.col("_edge_start") + F.col("_inner_starts")
    return labelled.withColumn("session_no", session_no.cast("long")).drop(
        "_bucket", "_prev", "_start", "_inner_starts", "_offset", "_edge_start"
    )


def consecutive(
    rows: DataFrame, key: str, bucket: str, order: Sequence[str], value: str
) -> DataFrame:
    """``(this, next)``: for every row but its key's last, its ``value`` and that of the row after it.

    ``bucket`` is SQL that cuts the ``order`` of a key into runs of bounded size. Rows are sorted
    within their run only; the last row of a run meets the first row of the next one in a window
    over the runs. ``value`` is SQL and must not be null.
    """
    b = rows.selectExpr("*", f"{bucket} AS _bucket", f"{value} AS _value")
    led = b.withColumn("_next", F.lead("_value").over(Window.partitionBy(key, "_bucket").orderBy(*order)))
    inner = led.where("_next IS NOT NULL").selectExpr("_value AS this", "_next AS next")
    place = F.struct(*order)
    runs = led.groupBy(key, "_bucket").agg(
        F.min_by("_value", place).alias("_head"), F.max_by("_value", place).alias("this"))
    border = runs.withColumn("next", F.lead("_head").over(Window.partitionBy(key).orderBy("_bucket")))
    return inner.unionByName(border.where("next IS NOT NULL").select("this", "next"))
