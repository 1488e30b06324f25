"""Summary statistics, histograms and exact quantiles as distributed aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ranking import running_total

# Fixed gap edges in minutes (0 to nine days), 23 edges and so 22 buckets.
GAP_EDGES = [
    0, 0.5, 1, 2, 3, 4, 5, 10, 15, 20, 25, 30, 60, 120,
    1440, 2880, 4320, 5760, 7200, 8640, 10080, 11520, 12960,
]


def stat_columns(x: Column) -> list[Column]:
    """Aggregates for n, mean, sample variance (0 for one value), min, max and non-zero count."""
    n = F.count(x)
    variance = F.when(n == 1, F.lit(0.0)).otherwise(F.var_samp(x))
    return [
        n.cast("long").alias("n"),
        F.avg(x).alias("mean"),
        variance.alias("variance"),
        F.min(x).cast("double").alias("min"),
        F.max(x).cast("double").alias("max"),
        F.count_if(x != 0).cast("long").alias("n_nonzero"),
    ]


def column_stats(df: DataFrame, column: str, group: Sequence[str] = ()) -> DataFrame:
    """n, mean, variance, min, max and n_nonzero of a column (NULLs ignored), optionally per
    group. With no values n and n_nonzero are 0 and the rest NULL."""
    x = F.col(column).cast("double")
    if group:
        return df.groupBy(*group).agg(*stat_columns(x))
    return df.agg(*stat_columns(x))


def bucket_index(x: Column, edges: Sequence[float], lo: int, hi: int) -> Column:
    """Index b in [lo, hi) with edges[b] <= x < edges[b+1], by nested comparisons (binary
    search, so about log2(buckets) comparisons per row and fully code-generated)."""
    if hi - lo == 1:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(x < F.lit(float(edges[mid])), bucket_index(x, edges, lo, mid)).otherwise(
        bucket_index(x, edges, mid, hi)
    )


def histogram_edges(
    spark: SparkSession, df: DataFrame, column: str, edges: Sequence[float] = GAP_EDGES
) -> DataFrame:
    """``(bucket, lo, hi, n)`` over explicit sorted edges.

    Buckets are ``[edge b, edge b+1)``, the last one also includes its upper edge; NULL, NaN and
    values outside the edges are dropped; empty buckets appear with n = 0.
    """
    edges = [float(e) for e in edges]
    if len(edges) < 2 or any(b <= a for a, b in zip(edges, edges[1:])):
        raise ValueError("edges must be at least two, sorted and distinct")
    n_buckets = len(edges) - 1
    x = F.col(column).cast("double")
    in_range = x.isNotNull() & ~F.isnan(x) & (x >= F.lit(edges[0])) & (x <= F.lit(edges[-1]))
    counts = (
        df.where(in_range)
        .select(bucket_index(x, edges, 0, n_buckets).cast("long").alias("bucket"))
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    bounds = spark.createDataFrame(
        [(i, edges[i], edges[i + 1]) for i in range(n_buckets)], "bucket long, lo double, hi double"
    )
    return (
        bounds.join(F.broadcast(counts), "bucket", "left")
        .select("bucket", "lo", "hi", F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    )


def histogram_uniform(spark: SparkSession, df: DataFrame, column: str, buckets: int = 40) -> DataFrame:
    """``(bucket, lo, hi, n)``: ``buckets`` equal-width buckets from the minimum to the maximum.

    Bucket b covers ``[min + b*w, min + (b+1)*w)`` with ``w = (max - min) / buckets``; the last
    includes the maximum. Equal minimum and maximum give one bucket holding every value. No
    values give no rows. NULL and NaN values are ignored.
    """
    if buckets < 1:
        raise ValueError("buckets must be at least 1")
    x = F.col(column).cast("double")
    values = df.select(x.alias("_x")).where(F.col("_x").isNotNull() & ~F.isnan("_x"))
    bounds = values.agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi")).where(
        F.col("_lo").isNotNull()
    )
    bounds = bounds.withColumn(
        "_k", F.when(F.col("_lo") == F.col("_hi"), F.lit(1)).otherwise(F.lit(buckets))
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.col("_k"))
    idx = F.when(F.col("_w") == 0, F.lit(0)).otherwise(
        F.least(F.floor((F.col("_x") - F.col("_lo")) / F.col("_w")), F.col("_k") - 1)
    )
    # ``bounds`` holds exactly one row (a global aggregate), so broadcasting it is safe.
    counts = (
        values.crossJoin(F.broadcast(bounds))
        .select(idx.cast("long").alias("bucket"))
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    all_buckets = spark.range(buckets).withColumnRenamed("id", "bucket").crossJoin(F.broadcast(bounds))
    all_buckets = all_buckets.where(F.col("bucket") < F.col("_k")).select(
        "bucket",
        (F.col("_lo") + F.col("bucket") * F.col("_w")).alias("lo"),
        F.when(F.col("bucket") == F.col("_k") - 1, F.col("_hi"))
        .otherwise(F.col("_lo") + (F.col("bucket") + 1) * F.col("_w"))
        .alias("hi"),
    )
    return all_buckets.join(F.broadcast(counts), "bucket", "left").select(
        "bucket", "lo", "hi", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


def exact_quantiles(df: DataFrame, column: str, probabilities: Sequence[float]) -> DataFrame:
    """``(p, value)``: for each p the smallest value v with at least ceil(p*n) values <= v.

    Values are first reduced to ``(value, count)`` pairs, then a distributed running total over
    the sorted distinct values finds each threshold; no task sees more than one range
    partition. No values give no rows.
    """
    spark = df.sparkSession
    x = F.col(column).cast("double")
    distinct = df.where(x.isNotNull() & ~F.isnan(x)).groupBy(x.alias("value")).agg(
        F.count(F.lit(1)).alias("_c")
    )
    cum = running_total(distinct, [F.col("value").asc()], F.col("_c"), "_cum")
    # The last running total is the value count; reading it from the checkpointed running
    # totals avoids recomputing the input.
    total = cum.agg(F.max("_cum").alias("_n")).where(F.col("_n") > 0)
    ps = spark.createDataFrame([(float(p),) for p in probabilities], "p double")
    # ceil(p*n) in exact decimal arithmetic: 0.9 * 10 must give 9, not 10 from a rounding error.
    exact = F.ceil(F.col("p").cast("decimal(12,9)") * F.col("_n").cast("decimal(20,0)"))
    targets = ps.crossJoin(F.broadcast(total)).select(
        "p", F.greatest(exact.cast("long"), F.lit(1)).alias("_target")
    )
    hits = cum.join(F.broadcast(targets), F.col("_cum") >= F.col("_target"))
    return hits.groupBy("p").agg(F.min("value").alias("value"))


def uniform_and_edge_histograms(
    spark: SparkSession,
    df: DataFrame,
    column: str,
    buckets: int = 40,
    edges: Sequence[float] = GAP_EDGES,
) -> DataFrame:
    """``(kind, bucket, lo, hi, n)`` for both histograms of one column in one counting pass.

    Rules as :func:`histogram_uniform` (``kind = 'uniform'``) and :func:`histogram_edges`
    (``kind = 'edges'``). Each value emits one row per histogram and a single aggregation counts
    them, so the input is read twice (bounds, counts) instead of three times.
    """
    edges = [float(e) for e in edges]
    n_edges = len(edges) - 1
    x = F.col("_x")
    values = df.select(F.col(column).cast("double").alias("_x")).where(x.isNotNull() & ~F.isnan(x))
    bounds = values.agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi")).where(F.col("_lo").isNotNull())
    bounds = bounds.withColumn(
        "_k", F.when(F.col("_lo") == F.col("_hi"), F.lit(1)).otherwise(F.lit(buckets))
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.col("_k"))
    uniform_idx = F.when(F.col("_w") == 0, F.lit(0)).otherwise(
        F.least(F.floor((x - F.col("_lo")) / F.col("_w")), F.col("_k") - 1)
    )
    edge_idx = F.when((x >= F.lit(edges[0])) & (x <= F.lit(edges[-1])), bucket_index(x, edges, 0, n_edges))
    # ``bounds`` holds exactly one row (a global aggregate), so broadcasting it is safe.
    tagged = values.crossJoin(F.broadcast(bounds)).select(
        F.explode(F.array(
            F.struct(F.lit("uniform").alias("kind"), uniform_idx.cast("long").alias("bucket")),
            F.struct(F.lit("edges").alias("kind"), edge_idx.cast("long").alias("bucket")),
        )).alias("_t")
    ).select("_t.kind", "_t.bucket").where(F.col("bucket").isNotNull())
    counts = tagged.groupBy("kind", "bucket").agg(F.count(F.lit(1)).alias("n"))
    uniform_rows = spark.range(buckets).withColumnRenamed("id", "bucket").crossJoin(F.broadcast(bounds))
    uniform_rows = uniform_rows.where(F.col("bucket") < F.col("_k")).select(
        F.lit("uniform").alias("kind"),
        "bucket",
        (F.col("_lo") + F.col("bucket") * F.col("_w")).alias("lo"),
        F.when(F.col("bucket") == F.col("_k") - 1, F.col("_hi"))
        .otherwise(F.col("_lo") + (F.col("bucket") + 1) * F.col("_w"))
        .alias("hi"),
    )
    edge_rows = spark.createDataFrame(
        [("edges", i, edges[i], edges[i + 1]) for i in range(n_edges)],
        "kind string, bucket long, lo double, hi double",
    )
    # At most ``buckets + n_edges`` counted rows: a broadcast with a fixed bound.
    return uniform_rows.unionByName(edge_rows).join(F.broadcast(counts), ["kind", "bucket"], "left").select(
        "kind", "bucket", "lo", "hi", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


def row_count(df: DataFrame, name: str = "n") -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def distinct_counts(df: DataFrame, *cols: str) -> DataFrame:
    """One row with the exact number of distinct values of each column (``n_<col>``), all
    counted in one aggregation."""
    return df.agg(*[F.count_distinct(c).alias(f"n_{c}") for c in cols])


def time_range(df: DataFrame, column: str) -> DataFrame:
    """One row with the earliest and latest value of a time column, in one pass."""
    return df.agg(F.min(column).alias("first"), F.max(column).alias("last"))


def distribution(df: DataFrame, key: str) -> DataFrame:
    """Rows and share of all rows per key. The total is a one-row aggregate, so joining it to
    every group by broadcast is safe."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = per_key.agg(F.sum("n").alias("_total"))
    return per_key.crossJoin(F.broadcast(total)).select(key, "n", (F.col("n") / F.col("_total")).alias("share"))


def first_seen(events: DataFrame, day, key: str = "user_id", time: str = "shifted_ts") -> DataFrame:
    """Each key's first event time and event count on one viewing day (see ``filter_day``)."""
    from tessera.operators.logs import filter_day

    return filter_day(events, day).groupBy(key).agg(F.min(time).alias("first_ts"), F.count(F.lit(1)).alias("n"))
