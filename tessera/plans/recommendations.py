"""Items for viewers to watch next, learned from who watched what.

Viewers are grouped into segments by the items they watched. Within a segment, an item's score is the
share of viewers who watched it, drawn towards its share among all viewers where the segment is
small. A viewer gets the best items of their segment that they have not watched.

A viewer who watched n items finds ten others among the first n + 10 of the segment's list. Only
so many places are looked up, so the work is in proportion to what was watched, and no table has a row
for every viewer and item.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.logs import keep_where
from tessera.operators.ranking import frequency_order, group_rank
from tessera.plans.logs import DEFAULT_SEED, events
from tessera.session import join_path, work_path
from tessera.sources import records

CUTOFF = dt.date(2014, 9, 8)
PER_VIEWER = 10
SEGMENTS = 12
#: Length of the vectors that describe what a viewer watched.
TRAITS = 64
#: Viewers that an item's overall share counts for in each segment.
CAUTION = 20
#: Places of a list that one row holds, and copies of its first page, among which viewers are dealt.
PAGE = 16
COPIES = 32
#: Copies of a page. The viewers who get to page p watched about p pages of items each, so they are the fewer
#: the larger p is, and later pages need no copies.
_COPIES_OF_PAGE = f"greatest(1L, {COPIES} DIV (page + 1))"


def viewer_traits(watched: DataFrame) -> DataFrame:
    """``(user_id, traits)``: a vector of ``TRAITS`` numbers for the items of each viewer.

    Each item adds to the number its hash picks, the more the fewer viewers it has.
    """
    viewers = watched.agg(F.count_distinct("user_id").alias("viewers"))
    weights = watched.groupBy("content_id").agg(F.count("*").alias("n")).crossJoin(F.broadcast(viewers)).selectExpr(
        "content_id", "ln(1 + viewers / n) AS weight")
    sums = watched.join(weights, "content_id").groupBy(
        "user_id", F.expr(f"CAST(pmod(xxhash64(content_id), {TRAITS}) AS INT) AS trait")).agg(F.sum("weight").alias("w"))
    filled = sums.groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("trait", "w"))).alias("m"))
    return filled.select("user_id", array_to_vector(F.expr(
        f"transform(sequence(0, {TRAITS - 1}), i -> coalesce(try_element_at(m, i), 0D))")).alias("traits"))


def fit(spark: SparkSession, watched: DataFrame, path: str, segments: int = SEGMENTS, seed: int = DEFAULT_SEED) -> None:
    """Learn from distinct ``(user_id, content_id)`` and save the model under ``path``.

    ``groups`` has the segments' centres, ``members`` the segment of each viewer, and ``lists`` the items of
    each segment with score and place.
    """
    # A fixed order of rows makes the random start of the clustering the same in every run.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    traits = join_path(path, "traits")
    records.write_records(
        viewer_traits(watched).repartition(parts, "user_id").sortWithinPartitions("user_id"), traits, mode="overwrite")
    known = records.read_records(spark, traits)
    KMeans(k=segments, seed=seed, distanceMeasure="cosine", featuresCol="traits", predictionCol="segment").fit(
        known).write().overwrite().save(join_path(path, "groups"))
    groups = KMeansModel.load(join_path(path, "groups"))
    records.write_records(
        groups.transform(known).select("user_id", "segment"), join_path(path, "members"), mode="overwrite")
    members = records.read_records(spark, join_path(path, "members"))

    # At most one row per segment.
    sizes = F.broadcast(members.groupBy("segment").agg(F.count("*").alias("size")))
    within = watched.join(members, "user_id").groupBy("segment", "content_id").agg(F.count("*").alias("n"))
    # One row per item, with its viewers in each segment that has any.
    overall = within.groupBy("content_id").agg(
        F.sum("n").alias("viewers"), F.map_from_entries(F.collect_list(F.struct("segment", "n"))).alias("by_segment"))
    total = F.broadcast(members.agg(F.count("*").alias("total")))
    scores = overall.crossJoin(sizes).crossJoin(total).selectExpr(
        "segment", "content_id",
        f"(coalesce(try_element_at(by_segment, segment), 0) + {CAUTION} * viewers / total) / (size + {CAUTION}) AS score")
    records.write_records(
        group_rank(scores, "segment", [F.col("score").desc(), F.col("content_id")], "place", few_groups=True),
        join_path(path, "lists"), mode="overwrite")


def recommend(spark: SparkSession, watched: DataFrame, path: str, k: int = PER_VIEWER) -> DataFrame:
    """``(user_id, rank, content_id, score)``: the ``k`` best items of the saved model for every viewer
    of ``watched``, without those they watched. All others if there are fewer."""
    members = records.read_records(spark, join_path(path, "members"))
    seen = watched.groupBy("user_id").agg((F.count("*") + k).alias("places")).join(members, "user_id")
    # No viewer of a segment gets further down its list than this.
    depths = F.broadcast(seen.groupBy("segment").agg(F.max("places").alias("depth")))
    lists = records.read_records(spark, join_path(path, "lists")).join(depths, "segment").where("place <= depth")
    pages = lists.groupBy("segment", F.expr(f"(place - 1) DIV {PAGE}").alias("page")).agg(
        F.collect_list(F.struct("content_id", "score", "place")).alias("items")).withColumn(
        "copy", F.expr(f"explode(sequence(0L, {_COPIES_OF_PAGE} - 1))"))
    wanted = seen.selectExpr(
        "user_id", "segment", "places", f"explode(sequence(0L, (places - 1) DIV {PAGE})) AS page").selectExpr(
        "*", f"pmod(xxhash64(user_id), {_COPIES_OF_PAGE}) AS copy")
    offered = wanted.join(pages, ["segment", "page", "copy"]).selectExpr(
        "user_id", "inline(filter(items, i -> i.place <= places))").drop("place")
    fresh = offered.join(watched, ["user_id", "content_id"], "left_anti")
    # Every task keeps its k best items of a viewer before they are shuffled.
    best = Window.partitionBy("user_id").orderBy(*frequency_order("score", "content_id"))
    return fresh.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "user_id", F.col("rank").cast("long").alias("rank"), "content_id", "score")


def recommend_from_events(spark: SparkSession, ev: DataFrame, path: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Fit and save a model on the events before ``cutoff``, and recommend to the viewers these have.

    Only who watched what counts, so events may repeat.
    """
    early = keep_where(ev.select("user_id", "content_id", "shifted_ts"), f"shifted_ts < TIMESTAMP_NTZ'{cutoff} 00:00:00'")
    records.write_records(early.select("user_id", "content_id").distinct(), join_path(path, "watched"), mode="overwrite")
    watched = records.read_records(spark, join_path(path, "watched"))
    if watched.isEmpty():
        return spark.createDataFrame([], "user_id string, rank long, content_id string, score double")
    fit(spark, watched, path)
    return recommend(spark, watched, path)


def item_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten items for every viewer, learned from the events before ``CUTOFF``."""
    return recommend_from_events(spark, events(spark, folder, copies=True), work_path(spark, "recommendations"))
