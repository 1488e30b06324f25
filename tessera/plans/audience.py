"""What viewers do within and across sessions: concurrency, session lengths, the next item."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import timefmt
from tessera.operators.ranking import group_rank
from tessera.operators.sequences import consecutive
from tessera.operators.stats import GAP_EDGES, bucket_index
from tessera.plans.logs import IDLE_MINUTES, events, session_spans
from tessera.session import work_path
from tessera.sources import records

DAY = timefmt.SECONDS_PER_DAY
#: A viewer's events are put in order within spans of so many seconds.
RUN_SECONDS = 600
#: Starts of the buckets of session minutes; the last bucket has no end.
SESSION_MINUTES = GAP_EDGES[:-1]


def peak_concurrent_viewers(spark: SparkSession, folder: str, idle_minutes: float = IDLE_MINUTES) -> DataFrame:
    """Per day: the most sessions in progress at one second, the first such second, and time watched.

    Each session adds a step up where it starts and a step down after its end. Steps are added up per
    second, so a day is never more than 86,401 rows, however many sessions it has.
    """
    spans = session_spans(spark, folder, idle_minutes)
    daily = spans.selectExpr(
        "start", "end", f"explode(sequence(CAST(floor(start / {DAY}) AS BIGINT), CAST(floor(end / {DAY}) AS BIGINT))) AS d",
    ).selectExpr("d", f"greatest(start - d * {DAY}, 0) AS a", f"least(end - d * {DAY}, {DAY - 1}) AS z")
    steps = daily.selectExpr(
        "d", "stack(2, a, 1L, z - a + 1, z + 1, -1L, 0L) AS (second, step, watched)",
    ).groupBy("d", "second").agg(F.sum("step").alias("step"), F.sum("watched").alias("watched"))
    viewers = steps.withColumn("viewers", F.sum("step").over(Window.partitionBy("d").orderBy("second")))
    days = viewers.groupBy("d").agg(
        F.max(F.expr("struct(viewers, -second AS before)")).alias("top"), F.sum("watched").alias("watched_s"))
    return days.selectExpr(
        "date_from_unix_date(CAST(d AS INT)) AS day", "top.viewers AS peak",
        f"{timefmt.from_epoch_sql(f'd * {DAY} - top.before')} AS at", "watched_s",
    ).select("day", "peak", timefmt.iso("at").alias("peak_iso"), "watched_s")


def session_length_histogram(spark: SparkSession, folder: str, idle_minutes: float = IDLE_MINUTES) -> DataFrame:
    """Sessions by length (``minutes``, in buckets) and by number of events (``events``, exact)."""
    last = len(SESSION_MINUTES)
    minutes = bucket_index((F.col("end") - F.col("start")) / F.lit(60.0), SESSION_MINUTES, 0, last)
    counts = session_spans(spark, folder, idle_minutes).select(minutes.cast("long").alias("b"), "n_events").selectExpr(
        "stack(2, 'minutes', b, 'events', n_events) AS (measure, bucket)",
    ).groupBy("measure", "bucket").agg(F.count("*").alias("n"))
    every = spark.range(last).selectExpr("'minutes' AS measure", "id AS bucket", "0L AS n")
    starts = f"array({', '.join(f'{float(m)}D' for m in SESSION_MINUTES)})"
    return counts.unionByName(every).groupBy("measure", "bucket").agg(F.sum("n").alias("n")).selectExpr(
        "measure", "bucket", f"IF(measure = 'events', CAST(bucket AS DOUBLE), get({starts}, CAST(bucket AS INT))) AS lo",
        f"IF(measure = 'events', CAST(bucket AS DOUBLE), get({starts}, CAST(bucket + 1 AS INT))) AS hi", "n")


def next_item_watched(spark: SparkSession, folder: str, idle_minutes: float = IDLE_MINUTES) -> DataFrame:
    """From every item, the items that viewers go on to within a session, the most frequent first."""
    moves = consecutive(
        events(spark, folder), "user_id", f"floor(epoch_s / {RUN_SECONDS})", ["epoch_s", "src_file", "line_no"],
        "struct(epoch_s AS at, content_id AS item)")
    # A longer pause starts a new session.
    pairs = moves.where(f"next.at - this.at <= {float(idle_minutes) * 60}").groupBy(
        F.col("this.item").alias("from_id"), F.col("next.item").alias("to_id")).agg(F.count("*").alias("n"))
    ranked = group_rank(pairs, "from_id", [F.col("n").desc(), F.col("to_id")])
    path = work_path(spark, "moves")
    records.write_records(ranked, path)
    stored = records.read_records(spark, path)
    totals = stored.groupBy("from_id").agg(F.sum("n").alias("total"))
    return stored.join(totals, "from_id").selectExpr("from_id", "to_id", "n", "n / total AS share", "rank")


def items_watched_together(spark: SparkSession, folder: str, least_percent: int = 1) -> DataFrame:
    """Pairs of items that at least ``least_percent`` of all users have both watched, and how much more often than by
    chance (``lift``).

    Only items with as many viewers can be in such a pair, and they are at most 100 / ``least_percent`` times as many as the
    items of an average user, however large the catalogue. Users with the same ones among them are counted
    together before pairs are made.
    """
    path = work_path(spark, "watched")
    records.write_records(events(spark, folder).select("user_id", "content_id").distinct(), path)
    watched = records.read_records(spark, path)
    users = watched.select("user_id").distinct().count()
    common = watched.groupBy("content_id").agg(F.count("*").alias("n")).where(F.col("n") * 100 >= users * least_percent)
    sets = watched.join(common, "content_id").groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("content_id", "n"))).alias("items")).groupBy("items").agg(F.count("*").alias("alike"))
    pairs = sets.selectExpr("items", "alike", "posexplode(items) AS (at, a)").selectExpr(
        "a", "alike", "explode(slice(items, at + 2, size(items))) AS b")
    return pairs.groupBy("a", "b").agg(F.sum("alike").alias("n_both")).where(F.col("n_both") * 100 >= users * least_percent).selectExpr(
        "a.content_id AS item_a", "b.content_id AS item_b", "n_both", "a.n AS n_a", "b.n AS n_b",
        f"CAST(n_both * {users}L AS DOUBLE) / (a.n * b.n) AS lift")
