"""How log lines travel: from the event to the collector, and from the collector to the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import logs as logops
from tessera.operators.joins import as_of_join, interval_join
from tessera.plans.logs import events, with_day
from tessera.session import work_path
from tessera.sources import records
from tessera.sources.tables import clock_readings, delivery_batches, view_log_lines


#: Lines whose deliveries one task counts.
LINES_PER_TASK = 1_000_000


def _micros(column: str) -> str:
    """SQL for the microseconds from 1970 to a naive time; the session's zone is UTC."""
    return f"unix_micros(CAST({column} AS TIMESTAMP))"


def collector_transport_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Per collector and viewing day: how long events took to arrive, by a corrected clock.

    Arrival times are on the collector's own clock. Each is corrected by the latest check of that
    clock before it. ``n_unknown`` events have no arrival time, ``n_uncorrected`` ones no check.
    """
    path = work_path(spark, "arrivals")
    records.write_records(events(spark, folder, keep=("received_at",)).selectExpr(
        "substring_index(src_file, '/', 1) AS collector", "CAST(shifted_ts AS DATE) AS day",
        f"{_micros('ts')} AS sent", f"{_micros('received_at')} AS at"), path)
    checks = clock_readings(spark, folder).where("ahead_ms IS NOT NULL").groupBy(
        "collector", F.expr(_micros("read_at")).alias("at")).agg(F.max_by("ahead_ms", "reading_id").alias("ahead_ms"))
    checked = as_of_join(records.read_records(spark, path), checks, "collector", "at", "ahead_ms")
    delay = F.expr("(at - 1000 * ahead_ms - sent) / 1000000D")
    return checked.groupBy("collector", "day").agg(
        F.count("*").alias("n_events"), F.count_if(F.col("at").isNull()).alias("n_unknown"),
        F.count_if(F.expr("at IS NOT NULL AND ahead_ms IS NULL")).alias("n_uncorrected"),
        F.avg(delay).alias("mean_delay_s"), F.min(delay).alias("min_delay_s"), F.max(delay).alias("max_delay_s"))


def late_line_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery file: lines, lines that came again, their copies, and how late these came.

    Every batch after a line's first one brings a copy of it. A batch without a delivery time counts
    as the last, and its copies are of unknown lateness.
    """
    raw = view_log_lines(spark, folder).select(*logops.LINE_KEY)
    # Keys take little room in a shuffle but far more as groups, so tasks are made by number of lines.
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), raw.count() // LINES_PER_TASK + 1)
    lines = raw.repartition(tasks, *logops.LINE_KEY).distinct()
    batches = delivery_batches(spark, folder).selectExpr(
        "src_file", "first_line", "last_line", f"{_micros('delivered_at')} AS at")
    brought = interval_join(lines, batches, "src_file", "line_no", "first_line", "last_line")
    # Lateness adds up to the sum of all times less the first time, once for each.
    per_line = brought.groupBy(*logops.LINE_KEY).agg(
        F.count("*").alias("n"), F.count("at").alias("known"), F.min("at").alias("first"), F.max("at").alias("last"),
        F.sum(F.expr("CAST(at AS DECIMAL(20, 0))")).alias("total"))
    copies = per_line.groupBy("src_file").agg(
        F.count_if(F.col("n") > 1).alias("n_copied"), F.sum(F.expr("n - 1")).alias("n_copies"),
        F.sum(F.expr("least(n - known, n - 1)")).alias("n_unknown"), F.sum(F.expr("greatest(known - 1, 0)")).alias("known"),
        F.sum(F.expr("CAST(total - known * CAST(first AS DECIMAL(20, 0)) AS DOUBLE)")).alias("late"),
        F.max(F.expr("IF(known > 1, last - first, NULL)")).alias("latest"))
    counts = ["n_copied", "n_copies", "n_unknown"]
    return lines.groupBy("src_file").agg(F.count("*").alias("n_lines")).join(copies, "src_file", "left").selectExpr(
        "src_file", "n_lines", *[f"coalesce({c}, 0) AS {c}" for c in counts],
        "IF(known > 0, late / known / 1000000, NULL) AS mean_late_s", "latest / 1000000 AS max_late_s")


def daily_figures_restated(spark: SparkSession, folder: str) -> DataFrame:
    """Each viewing day's events, users and items as known at the end of every date on which lines of it came in.

    A user or item counts from the first date it is known for the day, so running totals over dates give the
    distinct numbers, and lines are read once.
    """
    known = with_day(events(spark, folder, keep=("received_at",))).selectExpr(
        "day", "coalesce(CAST(received_at AS DATE), CAST(ts AS DATE)) AS known_on",
        "stack(2, true, user_id, false, content_id) AS (is_user, id)")
    dates = known.groupBy("day", "is_user", "id", "known_on").agg(F.count("*").alias("n")).groupBy("day", "is_user", "id").agg(
        F.min("known_on").alias("first"), F.collect_list(F.struct("known_on", "n")).alias("dates"))
    added = dates.selectExpr("day", "is_user", "first", "inline(dates)").groupBy("day", "known_on").agg(
        F.expr("sum(IF(is_user, n, 0L)) AS n_events"), F.expr("count_if(is_user AND known_on = first) AS n_users"),
        F.expr("count_if(NOT is_user AND known_on = first) AS n_items"))
    until = "OVER (PARTITION BY day ORDER BY known_on)"
    return added.selectExpr(
        "day", "known_on", *[f"sum({c}) {until} AS {c}" for c in ("n_events", "n_users", "n_items")],
        f"sum(n_events) {until} / sum(n_events) OVER (PARTITION BY day) AS complete")
