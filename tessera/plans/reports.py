"""Fixed-layout report lines, produced as DataFrames of ``line`` text so they are written by
Spark's text sink in order, never assembled on the driver."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import formatting
from tessera.operators.ranking import global_rank
from tessera.plans import logs, text


def label_lines(hist: DataFrame) -> DataFrame:
    """Histogram rows ``(kind, bucket, lo, hi, n)`` as ``[lo, hi) : n`` with duration labels."""
    return hist.select(
        "kind", "bucket",
        formatting.histogram_line(
            formatting.duration_label(F.col("lo")), formatting.duration_label(F.col("hi")), F.col("n")
        ).alias("line"),
    )


def histogram_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Both gap histograms rendered with human-readable duration bounds."""
    return label_lines(logs.gap_histograms(spark, folder))


def ranked_first_seen(first_seen: DataFrame) -> DataFrame:
    """First-seen rows ranked by first time, then user (distributed dense ranks, so a day with
    many viewers is not sorted in one task)."""
    ranked = global_rank(first_seen, [F.col("first_iso").asc(), F.col("user_id").asc()])
    return ranked.select(
        "rank",
        formatting.first_seen_line(F.col("user_id"), F.col("first_iso"), F.col("n")).alias("line"),
    )


def first_seen_report_lines(spark: SparkSession, folder: str, day: dt.date = logs.DEFAULT_DAY) -> DataFrame:
    """The first-seen result of one day as fixed-layout lines in rank order."""
    return ranked_first_seen(logs.first_seen_day(spark, folder, day))


def top_list_lines(top: DataFrame, key: str, list_name: str) -> DataFrame:
    return top.select(
        F.lit(list_name).alias("list"), "rank",
        formatting.count_first(F.col("n"), F.col(key)).alias("line"),
    )


def top_list_report_lines(spark: SparkSession, folder: str, k: int = logs.TOP_K) -> DataFrame:
    """The top user and item lists as count-first lines (``list``, ``rank``, ``line``)."""
    users = top_list_lines(logs.top_users(spark, folder, k), "user_id", "users")
    items = top_list_lines(logs.top_items(spark, folder, k), "content_id", "items")
    return users.unionByName(items)


def word_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Ranked word counts as fixed-layout lines."""
    return text.word_report_lines(spark, folder)
