"""Viewing-log analyses over the raw delivered lines.

Every function takes ``(spark, folder)``, where ``folder`` holds ``view_log_lines.parquet``, and
returns a lazy DataFrame. Each analysis starts from the same parse (valid distinct lines, times
shifted back four hours) and is written so Catalyst reads only the three or four stored columns
it needs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import timefmt
from tessera.functions.hashing import uniform_draw_sql
from tessera.operators import logs as logops
from tessera.operators.ranking import count_by, top_k, top_k_per_group
from tessera.operators.sampling import audit_of_draws, sample_uniform, tier_rate
from tessera.operators.sequences import event_gaps as ordered_gaps
from tessera.operators.sequences import session_slots, slot_sessions
from tessera.operators.stats import (
    GAP_EDGES,
    column_stats,
    exact_quantiles,
    histogram_edges,
    histogram_uniform,
    uniform_and_edge_histograms,
)
from tessera.session import join_path, work_path
from tessera.sources import delimited, records, text
from tessera.sources.tables import view_log_lines

DEFAULT_DAY = dt.date(2014, 9, 5)
DEFAULT_SEED = 42
LOG_SAMPLE_FRACTION = 0.001
# Shares that a user's events are dealt into before they meet the user's sampling rate.
USER_SHARES = 32
TOP_K = 100
# The sketches of the heaviest items: how many there are, and how many items each one tracks.
SKETCH_SHARES = 16
SKETCH_ITEMS = 5000
TOP_K_PER_DAY = 10
IDLE_MINUTES = 30.0
UNIFORM_BUCKETS = 40
QUANTILES = (0.5, 0.9, 0.99)
APPROX_QUANTILES = (0.5, 0.9, 0.99, 0.999)


def raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    return view_log_lines(spark, folder)


def events(spark: SparkSession, folder: str, keep: tuple[str, ...] = (), copies: bool = False) -> DataFrame:
    """Parsed events: one row per valid distinct delivered line, or per copy of it with ``copies``."""
    return logops.parse_logs(raw_lines(spark, folder), keep=keep, copies=copies)


def with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", timefmt.viewing_day("shifted_ts"))


# ---------------------------------------------------------------------------------------------
# Parsing, validation and file round trips


def parse_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Valid distinct lines as typed, time-shifted event records (key ``src_file, line_no``)."""
    return events(spark, folder).select(*logops.EVENT_COLUMNS)


def log_parse_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lines failing validation, as stored, with reason ``blank``,
    ``too_few_fields`` or ``bad_timestamp``."""
    return logops.rejected_lines(raw_lines(spark, folder))


def file_accounting(raw: DataFrame) -> DataFrame:
    """Per delivery file: rows (copies included), distinct lines, valid and rejected lines.

    Each line is validated where it is read; the shuffle then carries only the key, a validity
    flag and a copy count (copies of a line are equal, so they share the flag).
    """
    checked = logops.with_fields(raw.select(*logops.LINE_KEY, "line"))
    per_line = checked.groupBy(
        *logops.LINE_KEY, F.col("_reason").isNull().alias("_valid")
    ).agg(F.count(F.lit(1)).alias("_copies"))
    out = per_line.groupBy("src_file").agg(
        F.sum("_copies").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if("_valid").alias("n_valid"),
    )
    return out.withColumn("n_rejected", F.col("n_lines") - F.col("n_valid"))


def run_log_etl(spark: SparkSession, raw: DataFrame, out: str) -> DataFrame:
    """Store events as typed records partitioned by viewing day (``records/``) and, from these, as
    comma-separated fields (``fields/``), rejected lines with their reason (``rejects/``) and
    per-file accounting (``accounting/``). Earlier output is replaced.

    Returns the stored per-file accounting.
    """
    stored = join_path(out, "records")
    # Only parsed fields are gathered by day; what follows from the time is added after that.
    day = timefmt.viewing_day(timefmt.shift_sql("_ts", logops.SHIFT_HOURS))
    by_day = logops.parsed_lines(raw).distinct().withColumn("day", day).hint("rebalance", "day")
    records.write_records(
        logops.derive_times(by_day, keep=["day"]), stored, mode="overwrite", partition_by=["day"])
    found = records.read_records(spark, stored)
    delimited.write_fields(logops.fields_layout(found), join_path(out, "fields"), mode="overwrite")
    records.write_records(logops.rejected_lines(raw), join_path(out, "rejects"), mode="overwrite")
    records.write_records(file_accounting(raw), join_path(out, "accounting"), mode="overwrite")
    return records.read_records(spark, join_path(out, "accounting"))


def log_etl(spark: SparkSession, folder: str) -> DataFrame:
    """Validate, parse and store the delivered lines; one accounting row per delivery file."""
    return run_log_etl(spark, raw_lines(spark, folder), work_path(spark, "log_etl"))


def run_text_etl(
    spark: SparkSession, path: str, out: str, fraction: float = LOG_SAMPLE_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Parse viewing logs from a text file or a folder of them, and return the stored events.

    Text lines have no delivery key, so equal lines count each time. Under ``out`` go the events as typed
    records by viewing day (``records/``) and as comma-separated text (``fields/``), invalid lines with
    their file and reason (``rejects/``), and a seeded sample of the raw lines (``sample/``). The sample
    is the same for the same files and number of tasks. Earlier output is replaced.

    Logs are written as time goes on, so the lines of a task fall on few days, and each task stores its own
    without a shuffle.
    """
    lines = spark.read.text(path).selectExpr(
        "_metadata.file_path AS src_file", "CAST(NULL AS BIGINT) AS line_no", "value AS line")
    checked = logops.with_fields(lines)
    valid = logops.events_from_fields(logops.keep_where(checked, "_reason IS NULL"))
    stored = join_path(out, "records")
    records.write_records(with_day(valid), stored, mode="overwrite", partition_by=["day"])
    found = records.read_records(spark, stored)
    delimited.write_fields(logops.fields_layout(found), join_path(out, "fields"), mode="overwrite")
    rejects = logops.keep_where(checked, "_reason IS NOT NULL").selectExpr("src_file", "line", "_reason AS reason")
    records.write_records(rejects, join_path(out, "rejects"), mode="overwrite")
    text.write_lines(sample_uniform(lines, fraction, seed), join_path(out, "sample"), "line", mode="overwrite")
    return found


def log_files_to_events(spark: SparkSession, path: str) -> DataFrame:
    """Events of plain text logs, parsed and stored, with the seven columns of the text layout."""
    return logops.fields_layout(run_text_etl(spark, path, work_path(spark, "text_logs")))


def log_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Events written as headerless quoted comma-separated text and read back with a schema."""
    path = work_path(spark, "log_fields")
    delimited.write_fields(logops.fields_layout(events(spark, folder)), path, mode="overwrite")
    return delimited.read_fields(spark, path, logops.FIELD_SCHEMA, line_end="\n")


def log_records_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Events stored as typed columnar records and reloaded without parsing."""
    path = work_path(spark, "log_records")
    records.write_records(parse_logs(spark, folder), path, mode="overwrite")
    return records.read_records(spark, path).select(*logops.EVENT_COLUMNS)


def gap_numbers_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Gap minutes written as text, one number per line, and read back as doubles."""
    path = work_path(spark, "gap_numbers")
    text.write_numbers(event_gaps(spark, folder), path, "gap_minutes", mode="overwrite")
    return text.read_numbers(spark, path, "gap_minutes")


def log_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries merged day by day into a stored table partitioned by viewing day.

    Every arrival date's batch is applied in date order, then the first batch is applied again
    as a late re-delivery; the table afterwards equals the parsed events.
    """
    from tessera.streaming import merge

    raw = raw_lines(spark, folder)
    table = work_path(spark, "merged_events")
    dates = merge.delivery_dates(raw)
    merge.apply_batches(spark, raw, table, dates + dates[:1])
    return merge.read_table(spark, table)


# ---------------------------------------------------------------------------------------------
# Sampling


def log_line_sample(
    spark: SparkSession, folder: str, fraction: float = LOG_SAMPLE_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Seeded sample of distinct delivered lines, valid or not.

    The keep decision hashes ``(src_file, line_no)``, so copies share it and the sample is
    taken before deduplication: only about ``fraction`` of the input reaches the shuffle.
    """
    kept = sample_uniform(raw_lines(spark, folder), fraction, seed, logops.LINE_KEY)
    return logops.distinct_lines(kept)


def event_sample_hashed(
    spark: SparkSession, folder: str, fraction: float = LOG_SAMPLE_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Reproducible uniform sample of parsed events, decided by seed and line key alone."""
    kept = sample_uniform(raw_lines(spark, folder), fraction, seed, logops.LINE_KEY)
    return logops.parse_logs(kept).select(
        "src_file", "line_no", "user_id", "shifted_iso", "epoch_s", "content_type", "content_id"
    )


def stratified_log_sample(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Events sampled per user: under 20 events all kept, 20-99 a tenth, 100 or more 1%.

    Each user's events are dealt into ``USER_SHARES`` shares by their line, and every share meets
    the user's rate on its own, so that no task holds a whole heavy user.
    """
    ev = events(spark, folder).select(*logops.LINE_KEY, "user_id")
    rates = count_by(ev, "user_id").select(
        "user_id", tier_rate("n").alias("rate"), F.expr(f"explode(sequence(0, {USER_SHARES - 1}))").alias("_share")
    )
    drawn = ev.selectExpr(
        "*", f"{uniform_draw_sql(seed, logops.LINE_KEY)} AS _draw",
        f"CAST(pmod(xxhash64({', '.join(logops.LINE_KEY)}), {USER_SHARES}) AS INT) AS _share",
    )
    return drawn.join(rates, ["user_id", "_share"]).where("_draw < rate").select(
        "src_file", "line_no", "user_id", "rate"
    )


def log_sample_audit(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per user: events, rate, events kept by the stratified sample and the achieved ratio."""
    ev = events(spark, folder).select(*logops.LINE_KEY, "user_id")
    return audit_of_draws(ev, "user_id", uniform_draw_sql(seed, logops.LINE_KEY))


# ---------------------------------------------------------------------------------------------
# Profile, counts and top lists


def log_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Events, distinct users and items, earliest and latest shifted time, in one pass."""
    return profile_of(events(spark, folder))


def profile_of(ev: DataFrame) -> DataFrame:
    out = ev.agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("content_id").alias("n_items"),
        F.min("shifted_ts").alias("_first"),
        F.max("shifted_ts").alias("_last"),
    )
    return out.select(
        "n_events", "n_users", "n_items",
        timefmt.iso("_first").alias("first_iso"),
        timefmt.iso("_last").alias("last_iso"),
    )


def top_users(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` users with most events, ranked (ties by user_id)."""
    return top_k(count_by(events(spark, folder), "user_id"), "user_id", k)


def top_items(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` content items with most events, ranked (ties by content_id)."""
    return top_k(count_by(events(spark, folder), "content_id"), "content_id", k)


def events_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Events of every user."""
    return count_by(events(spark, folder), "user_id")


def _type_counts(ev: DataFrame, key: str) -> DataFrame:
    return ev.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("content_type") == "L").alias("n_live"),
        F.count_if(F.col("content_type") == "V").alias("n_vod"),
    )


def events_per_item(spark: SparkSession, folder: str) -> DataFrame:
    """Events of every content item, split into live and on-demand."""
    return _type_counts(events(spark, folder), "content_id")


def content_type_share_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's events, live and on-demand counts and live share."""
    out = _type_counts(events(spark, folder), "user_id")
    return out.select(
        "user_id", F.col("n").alias("n_events"), "n_live", "n_vod",
        (F.col("n_live") / F.col("n")).alias("live_share"),
    )


def item_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Per content item: distinct viewers, events and distinct viewing days."""
    ev = with_day(events(spark, folder))
    return ev.groupBy("content_id").agg(
        F.count_distinct("user_id").alias("n_users"),
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("day").alias("n_days"),
    )


def log_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users, items and (user, item) pairs."""
    return events(spark, folder).agg(
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("content_id").alias("n_items"),
        F.count_distinct("user_id", "content_id").alias("n_pairs"),
    )


def log_time_range(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest and latest shifted time, as timestamps, epochs and ISO text."""
    rng = events(spark, folder).agg(
        F.min("shifted_ts").alias("first_ts"), F.max("shifted_ts").alias("last_ts")
    )
    return rng.select(
        "first_ts", "last_ts",
        timefmt.to_epoch("first_ts").alias("first_epoch_s"),
        timefmt.to_epoch("last_ts").alias("last_epoch_s"),
        timefmt.iso("first_ts").alias("first_iso"),
        timefmt.iso("last_ts").alias("last_iso"),
    )


def approx_top_items(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """About the ``k`` heaviest content items, with estimates of their counts.

    Items are dealt into shares by hash, and each share keeps a frequent-items sketch of fixed size,
    however many items there are. An estimate is off by at most 3.5 / ``SKETCH_ITEMS`` of the share's events.
    """
    shares = events(spark, folder).groupBy(F.expr(f"pmod(xxhash64(content_id), {SKETCH_SHARES})").alias("share"))
    best = shares.agg(F.expr(f"approx_top_k(content_id, {int(k)}, {SKETCH_ITEMS})").alias("top")).selectExpr("inline(top)")
    return top_k(best.toDF("content_id", "n_est"), "content_id", k, "n_est").select("content_id", "n_est")


# ---------------------------------------------------------------------------------------------
# Per-day views


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Per viewing day: events, distinct users, distinct items."""
    return with_day(events(spark, folder)).groupBy("day").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("content_id").alias("n_items"),
    )


def approx_daily_users(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Per viewing day: exact events and a HyperLogLog++ estimate of distinct users."""
    return with_day(events(spark, folder)).groupBy("day").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.greatest(F.approx_count_distinct("user_id", rsd), F.lit(1)).cast("long").alias("n_users_est"),
    )


def daily_content_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per viewing day and content type: events, distinct viewers and share of the day."""
    out = with_day(events(spark, folder)).groupBy("day", "content_type").agg(
        F.count(F.lit(1)).alias("n_events"), F.count_distinct("user_id").alias("n_users")
    )
    day_total = F.sum("n_events").over(Window.partitionBy("day"))
    return out.withColumn("share", F.col("n_events") / day_total)


def hourly_viewing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour 0-23 of the viewing day (hour 0 is 04:00 wall clock), over all days."""
    ev = with_day(events(spark, folder)).withColumn("hour", F.hour("shifted_ts").cast("long"))
    counts = ev.groupBy("hour").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("day").alias("n_days"),
    )
    hours = spark.range(24).withColumnRenamed("id", "hour")
    # At most 24 aggregated rows: a broadcast with a fixed bound.
    return hours.join(F.broadcast(counts), "hour", "left").select(
        "hour", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_events", "n_users", "n_days")]
    )


def minute_of_day_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per minute 0-1439 of the viewing day: events and viewers, with the legacy value."""
    counts = events(spark, folder).groupBy("minute_of_day").agg(
        F.count(F.lit(1)).alias("n_events"), F.count_distinct("user_id").alias("n_users")
    )
    minutes = spark.range(1440).withColumnRenamed("id", "minute_of_day")
    legacy = F.floor(F.col("minute_of_day") / 60) * 60 - F.col("minute_of_day") % 60
    # At most 1440 aggregated rows: a broadcast with a fixed bound.
    return minutes.join(F.broadcast(counts), "minute_of_day", "left").select(
        "minute_of_day",
        legacy.cast("long").alias("minute_legacy"),
        F.coalesce("n_events", F.lit(0)).cast("long").alias("n_events"),
        F.coalesce("n_users", F.lit(0)).cast("long").alias("n_users"),
    )


def top_items_per_day(spark: SparkSession, folder: str, k: int = TOP_K_PER_DAY) -> DataFrame:
    """Per viewing day, the ``k`` most watched items with their distinct viewers."""
    counts = with_day(events(spark, folder)).groupBy("day", "content_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("n_users")
    )
    best = top_k_per_group(counts, ["day"], "content_id", k)
    return best.select("day", "rank", "content_id", "n", "n_users")


def weekly_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Per ISO week (Monday start) of viewing days: events, distinct viewers and active days."""
    ev = with_day(events(spark, folder)).withColumn("week_start", F.date_trunc("week", "day").cast("date"))
    return ev.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("day").alias("n_days"),
    )


def item_daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per content item and viewing day: events, distinct viewers and the item's share of the
    day's events, for trend and decay analysis of the catalogue."""
    per = with_day(events(spark, folder)).groupBy("content_id", "day").agg(
        F.count(F.lit(1)).alias("n_events"), F.count_distinct("user_id").alias("n_users")
    )
    totals = per.groupBy("day").agg(F.sum("n_events").alias("_total"))
    return per.join(totals, "day").select(
        "content_id", "day", "n_events", "n_users", (F.col("n_events") / F.col("_total")).alias("share")
    )


def user_days(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ``(user_id, day)`` pairs with each user's first day.

    The window runs over distinct days per user (at most the number of days in the data), so
    even the heaviest user is a handful of rows here.
    """
    ud = with_day(events(spark, folder)).select("user_id", "day").distinct()
    return ud.withColumn("first_day", F.min("day").over(Window.partitionBy("user_id")))


def new_users_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per viewing day: active users, users seen for the first time, returning users."""
    out = user_days(spark, folder).groupBy("day").agg(
        F.count(F.lit(1)).alias("n_active"),
        F.count_if(F.col("day") == F.col("first_day")).alias("n_new"),
    )
    return out.withColumn("n_returning", F.col("n_active") - F.col("n_new"))


def user_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Cohorts by first day: users of the cohort active ``day_offset`` days later."""
    ud = user_days(spark, folder).withColumn(
        "day_offset", F.datediff("day", "first_day").cast("int")
    )
    active = ud.groupBy(F.col("first_day").alias("cohort_day"), "day_offset").agg(
        F.count(F.lit(1)).alias("n_users")
    )
    size = F.max(F.when(F.col("day_offset") == 0, F.col("n_users"))).over(
        Window.partitionBy("cohort_day")
    )
    return active.withColumn("cohort_size", size).withColumn(
        "retention", F.col("n_users") / F.col("cohort_size")
    )


def first_seen_every_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per viewing day and active user: first and last event time and event count."""
    out = with_day(events(spark, folder)).groupBy("day", "user_id").agg(
        F.min("shifted_ts").alias("_first"),
        F.max("shifted_ts").alias("_last"),
        F.count(F.lit(1)).alias("n"),
    )
    return out.select(
        "day", "user_id",
        timefmt.iso("_first").alias("first_iso"),
        timefmt.iso("_last").alias("last_iso"),
        "n",
    )


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per viewing day: how late the event lines reached the collectors."""
    ev = with_day(events(spark, folder, keep=("received_at",)))
    delay_us = F.unix_micros(F.col("received_at").cast("timestamp")) - F.unix_micros(
        F.col("ts").cast("timestamp")
    )
    return ev.withColumn("_d", delay_us).groupBy("day").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("received_at").isNull()).alias("n_unknown"),
        F.count_if(F.col("_d") >= 3600 * 1_000_000).alias("n_late_1h"),
        F.count_if(F.col("_d") >= 86400 * 1_000_000).alias("n_late_1d"),
        F.floor(F.max("_d") / F.lit(1_000_000)).cast("long").alias("max_delay_s"),
    )


# ---------------------------------------------------------------------------------------------
# Gaps between a user's events, sessions, statistics, histograms, quantiles


def event_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes between each user's consecutive events (``user_id, epoch_s, gap_minutes``)."""
    return ordered_gaps(events(spark, folder), "user_id", "epoch_s")


def gap_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """n, mean, sample variance, min, max and non-zero count of all gaps pooled."""
    return column_stats(event_gaps(spark, folder), "gap_minutes")


def user_gap_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The gap statistics per user with at least one gap."""
    return column_stats(event_gaps(spark, folder), "gap_minutes", ["user_id"]).withColumnRenamed(
        "n", "n_gaps"
    )


def gap_histogram_uniform(spark: SparkSession, folder: str, buckets: int = UNIFORM_BUCKETS) -> DataFrame:
    """Equal-width buckets of gap minutes from the smallest to the largest gap."""
    return histogram_uniform(spark, event_gaps(spark, folder), "gap_minutes", buckets)


def gap_histogram_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Gap minutes in 22 buckets between fixed edges from 0 to nine days."""
    return histogram_edges(spark, event_gaps(spark, folder), "gap_minutes", GAP_EDGES)


def histograms_of(spark: SparkSession, gaps: DataFrame, buckets: int = UNIFORM_BUCKETS) -> DataFrame:
    """Both gap histograms of one gap relation, tagged ``uniform`` and ``edges``."""
    return uniform_and_edge_histograms(spark, gaps, "gap_minutes", buckets, GAP_EDGES)


def gap_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Equal-width and fixed-edge histograms of the gaps (``kind, bucket, lo, hi, n``)."""
    return histograms_of(spark, event_gaps(spark, folder))


def gap_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median and upper percentiles of the pooled gaps (values that occur)."""
    return exact_quantiles(event_gaps(spark, folder), "gap_minutes", QUANTILES)


def approx_gap_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Percentiles of gap minutes from a bounded-memory quantile sketch (rank error 1/accuracy)."""
    ps = list(APPROX_QUANTILES)
    est = event_gaps(spark, folder).agg(
        F.percentile_approx("gap_minutes", ps, accuracy).alias("_v")
    ).where(F.col("_v").isNotNull())
    return est.select(
        F.posexplode("_v").alias("_i", "value")
    ).select(F.element_at(F.array(*[F.lit(p) for p in ps]), F.col("_i") + 1).alias("p"), "value")


def session_spans(spark: SparkSession, folder: str, idle_minutes: float = IDLE_MINUTES) -> DataFrame:
    """``(user_id, session_no, start, end, n_events, n_items)``, with times in epoch seconds.

    Slots are written once, as finding the sessions and counting their events both read them.
    """
    idle = float(idle_minutes) * 60
    path = work_path(spark, "session_slots")
    records.write_records(session_slots(events(spark, folder), idle), path)
    return slot_sessions(records.read_records(spark, path), idle)


def viewing_sessions(spark: SparkSession, folder: str, idle_minutes: float = IDLE_MINUTES) -> DataFrame:
    """Per user, sessions of events separated by more than ``idle_minutes`` of idleness."""
    return session_spans(spark, folder, idle_minutes).select(
        "user_id", "session_no",
        timefmt.iso(timefmt.from_epoch_sql("start")).alias("start_iso"),
        timefmt.iso(timefmt.from_epoch_sql("end")).alias("end_iso"),
        "n_events", "n_items",
        ((F.col("end") - F.col("start")) / F.lit(60.0)).alias("minutes"),
    )


# ---------------------------------------------------------------------------------------------
# SQL over the parsed events

FIRST_SEEN_SQL = """
SELECT user_id,
       format_string('%04d-%02d-%02dT%02d:%02d:%02d',
                     year(first_ts), month(first_ts), day(first_ts),
                     hour(first_ts), minute(first_ts), second(first_ts)) AS first_iso,
       n
FROM (
  SELECT user_id, min(shifted_ts) AS first_ts, count(*) AS n
  FROM IDENTIFIER(:view)
  WHERE shifted_ts >= CAST(:day AS TIMESTAMP_NTZ)
    AND shifted_ts < CAST(:day AS TIMESTAMP_NTZ) + INTERVAL 1 DAY
  GROUP BY user_id
)
"""

# The same question over stored events partitioned by viewing day: the ``day`` predicate lets
# the scan read one partition.
FIRST_SEEN_STORED_SQL = FIRST_SEEN_SQL.replace(
    "WHERE shifted_ts", "WHERE day = CAST(:day AS DATE)\n    AND shifted_ts"
)

EVENTS_BY_TYPE_SQL = """
SELECT content_type, count(*) AS n_events, count(DISTINCT user_id) AS n_users
FROM IDENTIFIER(:view)
WHERE shifted_ts >= CAST(:day AS TIMESTAMP_NTZ)
GROUP BY content_type
"""


def query_logs(
    spark: SparkSession,
    ev: DataFrame,
    sql: str,
    args: Mapping[str, object] | None = None,
    name: str = "logs",
) -> DataFrame:
    """Register parsed events as the temporary view ``name`` and run ``sql`` with bound
    parameters (``:view`` is bound to the view name for ``IDENTIFIER(:view)``)."""
    ev.createOrReplaceTempView(name)
    bound = {"view": name, **dict(args or {})}
    return spark.sql(sql, args=bound)


def sql_over_logs(spark: SparkSession, folder: str, sql: str = EVENTS_BY_TYPE_SQL,
                  args: Mapping[str, object] | None = None) -> DataFrame:
    """Caller-supplied SQL with bound parameters over the parsed events as view ``logs``."""
    return query_logs(spark, events(spark, folder), sql, args or {"day": DEFAULT_DAY})


def first_seen_day(spark: SparkSession, folder: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """For one viewing day, each user's first event time and event count, answered in SQL."""
    return query_logs(spark, events(spark, folder), FIRST_SEEN_SQL, {"day": day})
