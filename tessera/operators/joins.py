"""Joins on order rather than equality: the latest earlier row, and the intervals around a point.

Spark compares every pair of rows under an inequality. Both joins here turn it into an equality on
slots of the axis, so that rows only meet others close by, and a key with many rows is spread over
its slots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000
# Intervals are looked up in blocks of at least 2 ** 9 positions.
LEAST_LEVEL = 9


def as_of_join(
    rows: DataFrame, readings: DataFrame, key: str, time: str, value: str, slot_width: int = HOUR_US
) -> DataFrame:
    """``rows`` with the ``value`` of the latest reading of their ``key`` at or before their ``time``.

    Both sides have ``key`` and an integer ``time``; ``readings`` has one row for each of them. The
    value is null where there is no such reading, or no time. Readings are gathered by key and slot
    of ``slot_width``, and each slot also gets the last reading before it, so a row finds its
    reading in one small array. ``rows`` is read twice, and should be a stored table.
    """
    slot = F.floor(F.col(time) / F.lit(slot_width)).alias("_slot")
    known = readings.groupBy(key, slot).agg(
        F.array_sort(F.collect_list(F.struct(F.col(time).alias("t"), F.col(value).alias("v")))).alias("_known"))
    slotted = rows.select("*", slot)
    in_order = Window.partitionBy(key).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slotted.where("_slot IS NOT NULL").select(key, "_slot").distinct().join(known, [key, "_slot"], "full")
    slots = slots.withColumn("_before", F.last(F.expr("try_element_at(_known, -1)"), ignorenulls=True).over(in_order))
    found = f"coalesce(try_element_at(filter(_known, r -> r.t <= `{time}`), -1), _before).v AS `{value}`"
    return slotted.join(slots, [key, "_slot"], "left").selectExpr(*[f"`{c}`" for c in rows.columns], found)


def interval_join(
    points: DataFrame, intervals: DataFrame, key: str, point: str, start: str, stop: str
) -> DataFrame:
    """Every row of ``points`` with every row of ``intervals`` of its ``key`` that holds its ``point``.

    Both ends belong to an interval; one that stops before it starts holds nothing. An interval is
    filed under the one or two blocks it touches, which are about as wide as itself. A point looks
    in one block for each width that occurs, so the rows compared are in proportion to the matches.
    """
    level = f"CAST(greatest({LEAST_LEVEL}, ceil(log2(CAST(`{stop}` AS DOUBLE) - `{start}` + 1))) AS INT)"
    levelled = intervals.where(f"`{start}` <= `{stop}`").selectExpr("*", f"{level} AS _level")
    # At most 64 numbers: the widths of 64-bit intervals as powers of two.
    levels = sorted(r._level for r in levelled.select("_level").distinct().collect()) or [LEAST_LEVEL]
    filed = levelled.selectExpr(
        "*", f"explode(sequence(shiftright(`{start}`, _level), shiftright(`{stop}`, _level))) AS _block")
    placed = points.selectExpr("*", f"explode(array({', '.join(map(str, levels))})) AS _level").selectExpr(
        "*", f"shiftright(`{point}`, _level) AS _block")
    return placed.join(filed, [key, "_level", "_block"]).where(
        F.col(point).between(F.col(start), F.col(stop))).drop("_level", "_block")
