"""Connected components of a link table, by contraction towards the smallest id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import Stored


def components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links`` (``a, b``): the smallest id it reaches.

    Each pass hangs the larger neighbours of an id, then the smaller ones, on the smallest of
    them, until only stars remain; the number of passes grows with the logarithm of the longest
    chain. Neighbours are never gathered into a list, so an id may have any number of them.
    Links with a null end and loops are ignored.
    """
    pairs = links.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct()
    stored = Stored(pairs, "links")
    before = None
    while True:
        pairs = stored.rows
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("m"))
        larger = both.join(least, "a").where("b > a").selectExpr("b AS a", "m AS b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b <> m").selectExpr("b AS a", "m AS b")
        shorter = Stored(smaller.union(least).distinct(), "links")
        stored.remove()
        stored = shorter
    return pairs.selectExpr("a AS id", "b AS component").union(
        pairs.selectExpr("b AS id", "b AS component").distinct()
    )
