"""Reproducible uniform and stratified sampling, and sampling audits.

Keep decisions come from :func:`tessera.functions.hashing.uniform_draw` over row ids, so a
sample is the same on every rerun and under any partitioning, and copies of a row share one
decision (which lets a job sample raw input *before* deduplicating it).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.hashing import uniform_draw_sql

# Rate tiers by stratum size: under 20 rows keep all, 20-99 keep a tenth, 100 or more 1%.
DEFAULT_TIERS = ((20, 1.0), (100, 0.1))
DEFAULT_RATE = 0.01


def sample_uniform(
    df: DataFrame, fraction: float, seed: int, id_cols: Sequence[str] | None = None
) -> DataFrame:
    """Keep each row independently with probability ``fraction``, without replacement.

    With ``id_cols`` the decision is a hash of the seed and the ids (partition independent);
    without, Spark's seeded Bernoulli sampler is used, which depends on the partitioning.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    if id_cols:
        return df.where(f"{uniform_draw_sql(seed, id_cols)} < {float(fraction)!r}")
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def tier_rate_sql(n: str, tiers=DEFAULT_TIERS, default: float = DEFAULT_RATE) -> str:
    """SQL for the sampling rate of a stratum of ``n`` rows: the first tier whose bound
    exceeds n, else ``default``."""
    whens = " ".join(f"WHEN {n} < {int(bound)} THEN CAST({float(rate)!r} AS DOUBLE)" for bound, rate in tiers)
    return f"CASE {whens} ELSE CAST({float(default)!r} AS DOUBLE) END" if whens else f"CAST({float(default)!r} AS DOUBLE)"


def tier_rate(n: str, tiers=DEFAULT_TIERS, default: float = DEFAULT_RATE) -> Column:
    """Column form of :func:`tier_rate_sql` over a count column name."""
    return F.expr(tier_rate_sql(n, tiers, default))


def stratum_fractions(
    df: DataFrame, key: str, tiers=DEFAULT_TIERS, default: float = DEFAULT_RATE
) -> DataFrame:
    """``(key, n, fraction)``: each stratum's size and the rate its size selects."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("fraction", tier_rate("n", tiers, default))


def mark_stratified(
    df: DataFrame,
    key: str,
    fractions: DataFrame,
    seed: int,
    id_cols: Sequence[str],
    rate_col: str = "fraction",
) -> DataFrame:
    """Attach each row's stratum rate and a boolean ``kept`` decision.

    The fractions table has one row per stratum. The join is planned by the adaptive executor:
    it becomes a broadcast when the measured table is small and a shuffle join (with skewed
    partitions split) when it is not.
    """
    rates = fractions.select(key, F.col(rate_col).alias("_rate"))
    joined = df.join(rates, key)
    return joined.selectExpr("*", f"{uniform_draw_sql(seed, id_cols)} < _rate AS kept").withColumnRenamed(
        "_rate", rate_col
    )


def sample_stratified(
    df: DataFrame,
    key: str,
    fractions: DataFrame,
    seed: int,
    id_cols: Sequence[str],
    rate_col: str = "fraction",
) -> DataFrame:
    """Keep each row at its stratum's rate (sizes are approximate, decisions reproducible)."""
    marked = mark_stratified(df, key, fractions, seed, id_cols, rate_col)
    return marked.where("kept").drop("kept")


def sample_audit(full: DataFrame, sample: DataFrame, key: str) -> DataFrame:
    """Per stratum of ``full``: ``n``, ``n_sampled`` (0 when none kept) and ``ratio``."""
    n = full.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    kept = sample.groupBy(key).agg(F.count(F.lit(1)).alias("n_sampled"))
    joined = n.join(kept, key, "left").withColumn("n_sampled", F.coalesce("n_sampled", F.lit(0)))
    return joined.withColumn("ratio", F.col("n_sampled") / F.col("n"))


def audit_from_marks(marked: DataFrame, key: str, extra: Sequence[str] = ()) -> DataFrame:
    """Audit from rows carrying ``kept`` flags: one pass, no second scan of the sample."""
    out = marked.groupBy(key, *extra).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("kept").alias("n_sampled")
    )
    return out.withColumn("ratio", F.col("n_sampled") / F.col("n"))


def audit_of_draws(
    df: DataFrame, key: str, draw: str, tiers=DEFAULT_TIERS, default: float = DEFAULT_RATE
) -> DataFrame:
    """Per stratum: size ``n``, ``rate``, rows a stratified sample keeps and their share.

    One aggregation counts the rows whose ``draw`` (SQL) lies below each possible rate, and the
    stratum's size then picks the count that holds, so no row is joined with its stratum.
    """
    rates = sorted({rate for _, rate in tiers} | {default})
    counts = df.withColumn("_draw", F.expr(draw)).groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col("_draw") < rate).alias(f"_below_{i}") for i, rate in enumerate(rates)],
    ).withColumn("rate", tier_rate("n", tiers, default))
    kept = F.coalesce(*[F.when(F.col("rate") == rate, F.col(f"_below_{i}")) for i, rate in enumerate(rates)])
    return counts.select(key, "n", "rate", kept.alias("n_sampled"), (kept / F.col("n")).alias("ratio"))


def sample_totals(audit: DataFrame) -> DataFrame:
    """One row: all rows, all kept rows and the overall ratio (NULL when there are no rows)."""
    sums = audit.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n"),
        F.coalesce(F.sum("n_sampled"), F.lit(0)).cast("long").alias("n_sampled"),
    )
    return sums.withColumn("ratio", F.try_divide(F.col("n_sampled").cast("double"), F.col("n")))
