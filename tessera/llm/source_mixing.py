"""Mix sources to target weights by temperature.

Each source's share of all tokens is raised to an exponent between 0 (all sources equal) and 1 (as
they come) and normalised. The exponent is found by repeated section: the largest that reaches the wanted
entropy, or the smallest that keeps repetition within a limit. The weights then become whole and
partial passes over each source: its documents lie in hashed blocks in a fixed random order, and
a partial pass takes blocks from the start of that order until its token budget is met.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import read, saved

#: Blocks of each source: a partial pass misses its budget by half a block at most.
BLOCKS = 4096
_PARTS = 64
_PASSES = 5


def temperature(shares: DataFrame, entropy: float | None = None, repeats: float | None = None) -> float:
    """The exponent for ``shares`` (column ``share``), from one small aggregation per pass.

    With ``repeats``, the rarest source may be passed over that many times as often as the largest
    one. With ``entropy`` (in nats), the weights reach it; if no exponent can, sources are equal.
    """
    low, high = 0.0, 1.0
    for _ in range(_PASSES):
        grid = [low + (high - low) * i / _PARTS for i in range(_PARTS + 1)]
        if repeats is not None:
            rates = shares.agg(*[F.max(F.pow("share", F.lit(t - 1))) / F.min(F.pow("share", F.lit(t - 1))) for t in grid]).first()
            fits = [t for t, rate in zip(grid, rates) if rate is not None and rate <= repeats]
            high = min(fits, default=1.0)
            low = max([t for t in grid if t < high], default=high)
        else:
            sums = shares.agg(*[F.struct(F.sum(F.pow("share", F.lit(t))).alias("z"),
                                         F.sum(F.pow("share", F.lit(t)) * F.log("share")).alias("s")) for t in grid]).first()
            fits = [t for t, v in zip(grid, sums) if v["z"] and math.log(v["z"]) - t * v["s"] / v["z"] >= entropy]
            low = max(fits, default=0.0)
            high = min([t for t in grid if t > low], default=low)
    return high if repeats is not None else low


def mixed_sources(
    docs: DataFrame, entropy: float | None = None, repeats: float | None = 1.5, budget: int | None = None,
    column: str = "text", source: str = "source", seed: int = 0,
) -> DataFrame:
    """``docs`` with ``n_tokens`` (words), ``weight`` of their source in the mixture and ``copies``, how often
    the document is drawn.

    Without a ``budget`` in tokens the mixture is as large as it must be for every source to be
    passed over once, so no document is left out. Documents without a source form one of their
    own. Null and empty texts weigh nothing and are drawn with their block. Rows that repeat lie in the
    same block. The new columns replace columns of the same names.
    """
    words = rf"CASE WHEN `{column}` IS NULL THEN 0 ELSE regexp_count(`{column}`, '[^\\x20\\x09-\\x0D]+') END"
    keyed = docs.drop("n_tokens", "weight", "copies").withColumns({
        "n_tokens": F.expr(words).cast("long"),
        "_block": F.pmod(F.xxhash64(F.lit(seed), F.col(source), F.col(column)), F.lit(BLOCKS)),
    })
    blocks = saved(keyed.groupBy(F.col(source).alias("_source"), "_block").agg(F.sum("n_tokens").alias("tokens")), "blocks")
    sources = blocks.groupBy("_source").agg(F.sum("tokens").alias("total"))
    total = sources.agg(F.sum("total")).first()[0] or 0
    shares = sources.where("total > 0").withColumn("share", F.col("total") / F.lit(max(total, 1)))
    power = temperature(shares, entropy, None if entropy is not None else repeats)
    norm, whole = shares.agg(F.sum(F.pow("share", F.lit(power))), F.max(F.pow("share", F.lit(1 - power)))).first()
    norm, whole = norm or 1.0, whole or 1.0
    # Tokens wanted of a source: its weight of the budget, or one pass over the largest source.
    size = float(budget) if budget is not None else total * norm * whole
    plan = sources.withColumn("weight", F.when(F.col("total") > 0, F.pow(F.col("total") / max(total, 1), F.lit(power)) / norm)
                              .otherwise(0.0)).withColumn("passes", F.when(F.col("total") > 0, F.col("weight") * size / F.col("total")).otherwise(1.0))
    drawn = blocks.withColumn("before", F.expr(
        "coalesce(sum(tokens) OVER (PARTITION BY _source ORDER BY _block"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"))
    drawn = drawn.join(plan.withColumnRenamed("_source", "_of"), F.col("_source").eqNullSafe(F.col("_of"))).selectExpr(
        "_source", "_block AS _drawn", "weight",
        "CAST(floor(passes + 1e-9) + IF(before + tokens / 2 < (passes + 1e-9 - floor(passes + 1e-9)) * total, 1, 0) AS INT) AS copies")
    return keyed.join(drawn, keyed[source].eqNullSafe(drawn["_source"]) & (F.col("_block") == F.col("_drawn"))).drop(
        "_source", "_block", "_drawn")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its tokens, the weight of its source and how often it is drawn
    (``doc_id, source, n_tokens, weight, copies``)."""
    docs = read(spark, folder, "documents").select("doc_id", "source", "text")
    return mixed_sources(docs).select("doc_id", "source", "n_tokens", "weight", "copies")
