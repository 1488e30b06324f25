"""Counting, ranking and top-k without funnelling all rows through one task.

* :func:`count_by` is a hash aggregation with map-side partial counts, so a hot key costs one
  partial row per input split, not a skewed shuffle partition.
* :func:`top_k` keeps at most ``k`` rows per partition (``TakeOrderedAndProject``) before the
  final merge; only ``k`` rows ever meet in one place.
* :func:`top_k_per_group` first ranks inside ``(group, hash(key) % fanout)`` sub-groups, so a
  group with a huge number of keys is spread over ``fanout`` tasks, then ranks the survivors.
* :func:`global_rank` gives dense 1..N positions over a total order using range partitioning
  and per-partition offsets, never a window without ``partitionBy``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root


def count_by(df: DataFrame, *keys: str, name: str = "n") -> DataFrame:
    """Rows per distinct key (``groupBy(keys).count()``) as a ``long`` column ``name``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def frequency_order(count_col: str, key: str) -> list[Column]:
    """Most frequent first, ties broken by the key ascending in code-point order."""
    return [F.col(count_col).desc(), F.col(key).asc()]


def top_k(counts: DataFrame, key: str, k: int = 100, count_col: str = "n") -> DataFrame:
    """The ``k`` most frequent keys with ``rank`` 1..k (ties by key ascending)."""
    order = frequency_order(count_col, key)
    best = counts.orderBy(*order).limit(k)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"), key, count_col
    )


def top_k_per_group(
    counts: DataFrame,
    group: Sequence[str],
    key: str,
    k: int,
    count_col: str = "n",
    fanout: int = 64,
) -> DataFrame:
    """Per group, the ``k`` most frequent keys with ``rank`` 1..k (ties by key ascending).

    Ranking happens twice: inside ``(group, pmod(hash(key), fanout))`` to cut each sub-group to
    ``k`` rows, then inside the group over at most ``k * fanout`` survivors. The result is the
    same as one ranking per group because every global top-k row is also in its sub-group's
    top k.
    """
    order = frequency_order(count_col, key)
    salted = counts.withColumn("_salt", F.pmod(F.hash(F.col(key)), F.lit(fanout)))
    first = salted.withColumn(
        "_r", F.row_number().over(Window.partitionBy(*group, "_salt").orderBy(*order))
    ).where(F.col("_r") <= k)
    ranked = first.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)).cast("long")
    ).where(F.col("rank") <= k)
    return ranked.drop("_salt", "_r")


def running_total(
    df: DataFrame,
    order: Sequence[Column],
    weight: Column | None = None,
    name: str = "running",
    partitions: int | None = None,
) -> DataFrame:
    """Inclusive running sum of ``weight`` (1 per row by default) in a total ``order``.

    Rows are range-partitioned on the order and checkpointed to the shared checkpoint folder,
    which fixes the partition boundaries (they come from sampling and would otherwise differ
    between the branches below). Each partition computes local running sums; a table with one
    row per partition supplies the offsets, and is broadcast because its size is the partition
    count. ``order`` must be a total order (no ties) for the result to be unique.
    """
    checkpoint_root(df.sparkSession)
    w = weight if weight is not None else F.lit(1)
    n_parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.withColumn("_w", w.cast("long"))
        .repartitionByRange(n_parts, *order)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local = ranged.withColumn(
        "_local",
        F.sum("_w").over(
            Window.partitionBy("_pid").orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    totals = ranged.groupBy("_pid").agg(F.sum("_w").alias("_total"))
    offsets = totals.select(
        "_pid",
        F.coalesce(
            F.sum("_total").over(
                Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    joined = local.join(F.broadcast(offsets), "_pid")
    return joined.withColumn(name, (F.col("_offset") + F.col("_local")).cast("long")).drop(
        "_w", "_pid", "_local", "_offset"
    )


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Dense positions 1..N over a total ``order``, computed without a single-task window.

    Rows are shuffled once, into sorted ranges. An increasing id then tells each row's range and its place
    there, and is checkpointed, since the bounds of the ranges come from sampling.
    """
    checkpoint_root(df.sparkSession)
    n_parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order).withColumn(
        "_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    # The id holds the partition above its lowest 33 bits, and the row's place in it below.
    placed = placed.selectExpr("* EXCEPT (_id)", "shiftright(_id, 33) AS _pid", f"_id & {2 ** 33 - 1}L AS _local")
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_pid").agg(F.count("*").alias("_n")).select(
        "_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return placed.join(F.broadcast(offsets), "_pid").withColumn(name, F.expr("_offset + _local + 1")).drop(
        "_pid", "_local", "_offset")


def group_rank(
    df: DataFrame, group: str, order: Sequence[Column], name: str = "rank", few_groups: bool = False
) -> DataFrame:
    """Positions 1..n within each ``group``, where a group may be too large for one task.

    Positions over all groups come from :func:`global_rank`; each group's start is taken off. With
    ``few_groups`` the starts are broadcast and rows are not shuffled again.
    """
    everywhere = global_rank(df, [F.col(group), *order], "_place")
    starts = everywhere.groupBy(group).agg((F.min("_place") - 1).alias("_start"))
    if few_groups:
        starts = F.broadcast(starts)
    return everywhere.join(starts, group).withColumn(name, F.col("_place") - F.col("_start")).drop("_place", "_start")


def by_frequency(counts: DataFrame, key: str, count_col: str = "n") -> DataFrame:
    """All keys sorted by count descending, ties by key (a range-partitioned global sort)."""
    return counts.orderBy(*frequency_order(count_col, key))
