"""Standalone jobs: each reads its input paths, runs one analysis and writes its outputs.

Run one with ``python -m tessera.plans.jobs <job> --input IN --output OUT [options]`` (or the
same arguments through ``spark-submit``). ``IN`` is a folder of input tables
(``view_log_lines.parquet``, ``book_lines.parquet``, ``passengers.parquet``) or, for the
log-profile, gap and first-seen jobs, the output folder of ``log_etl`` or ``text_log_etl``. Text jobs also
run on plain text files (``--text-file`` with a file or a folder), and ``text_log_etl`` and
``text_word_counts`` on nothing else. Outputs are replaced.

Report files are plain text written by Spark in sorted order (part files follow the order), so
no report is assembled on the driver.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import formatting
from tessera.operators import logs as logops
from tessera.operators.ranking import count_by, top_k
from tessera.operators.sequences import event_gaps
from tessera.operators.stats import column_stats
from tessera.plans import logs, passengers, privacy, recommendations, reports, text
from tessera.session import configure, join_path, work_path
from tessera.sources import delimited, records
from tessera.sources import text as textio

OVERWRITE = "overwrite"


def write_report(lines: DataFrame, path: str, *order: str) -> None:
    """Write the ``line`` column as text in the given order."""
    ordered = lines.orderBy(*order) if order else lines
    textio.write_lines(ordered.select("line"), path, "line", mode=OVERWRITE)


# ---------------------------------------------------------------------------------------------
# Text corpus


def text_line_count_job(spark: SparkSession, src: str, out: str, text_file: str | None = None) -> None:
    """Count the lines (blank ones included) of the table, or of a text file, and write a one-line report."""
    lines = textio.read_lines(spark, text_file) if text_file else text.lines(spark, src)
    report = lines.agg(F.count(F.lit(1)).alias("n")).select(F.format_string("lines : %d", "n").alias("line"))
    write_report(report, out)


def word_count_job(spark: SparkSession, src: str, out: str, variant: str = "clean") -> None:
    """Word frequencies as report lines.

    ``raw``: white-space tokens, ``[word] : n``. ``clean``: punctuation deleted, word padded to
    15. ``sorted``: clean words ranked by frequency. ``space``, ``space_clean`` and
    ``space_sorted``: the single-space tokenizer and narrow punctuation set.
    """
    builders = {
        "raw": (text.raw_word_count, formatting.bracketed_count, False),
        "clean": (text.clean_word_count, formatting.aligned_count, False),
        "sorted": (text.sorted_word_count, formatting.aligned_count, True),
        "space": (text.space_word_count, formatting.bracketed_count, False),
        "space_clean": (text.space_clean_word_count, formatting.aligned_count, False),
        "space_sorted": (text.space_sorted_word_count, formatting.aligned_count, True),
        "sampled": (text.sampled_word_count, formatting.aligned_count, True),
    }
    build, layout, ranked = builders[variant]
    counts = build(spark, src)
    lines = counts.select(*(["rank"] if ranked else []), layout(F.col("word"), F.col("n")).alias("line"))
    write_report(lines, out, *(["rank"] if ranked else []))


def text_word_counts_job(spark: SparkSession, src: str, out: str) -> None:
    """Count the words of text files in four ways, from one read, with one report for each."""
    work = work_path(spark, "word_counts")
    records.write_records(text.text_files_word_counts(spark, src), work)
    layouts = {
        "raw_word_count": formatting.bracketed_count, "clean_word_count": formatting.aligned_count,
        "space_word_count": formatting.bracketed_count, "space_clean_word_count": formatting.aligned_count,
    }
    for counting, layout in layouts.items():
        counts = records.read_records(spark, work).where(F.col("counting") == counting)
        write_report(counts.select(layout(F.col("word"), F.col("n")).alias("line")), join_path(out, counting))


def word_extraction_job(spark: SparkSession, src: str, out: str) -> None:
    """Write every cleaned word occurrence as a text line (empty words as empty lines)."""
    textio.write_lines(text.word_extraction(spark, src), out, "word", mode=OVERWRITE)


def text_line_sample_job(spark: SparkSession, src: str, out: str, fraction: float = 0.5, seed: int = 42) -> None:
    """Write the seeded half sample of the corpus lines as plain text."""
    textio.write_lines(text.text_line_sample(spark, src, fraction, seed), out, "line", mode=OVERWRITE)


def stratified_word_sample_job(spark: SparkSession, src: str, out: str, seed: int = 42) -> None:
    """Stratified word sample with its reports: distribution, rates, audit and totals."""
    work = work_path(spark, "marked_words")
    records.write_records(text.marked_word_sample(spark, src, seed), work, mode=OVERWRITE)
    marked = records.read_records(spark, work)
    records.write_records(
        marked.where("kept").select("work_id", "line_no", "pos", "word", "word_length"),
        join_path(out, "sample"), mode=OVERWRITE,
    )
    dist = text.word_length_distribution(spark, src)
    write_report(
        dist.select("word_length", F.format_string("%2d  %8d  %.6f", "word_length", "n", "share").alias("line")),
        join_path(out, "distribution"), F.col("word_length").desc(),
    )
    rates = text.stratum_fractions(spark, src)
    write_report(
        rates.select("word_length", F.format_string("%2d  %8d  %.2f", "word_length", "n", "fraction").alias("line")),
        join_path(out, "rates"), F.col("word_length").desc(),
    )
    from tessera.operators.sampling import audit_from_marks, sample_totals

    audit = audit_from_marks(marked, "word_length")
    write_report(
        audit.select("word_length", formatting.audit_line(F.col("word_length"), F.col("n_sampled"), F.col("ratio")).alias("line")),
        join_path(out, "audit"), F.col("word_length").desc(),
    )
    totals = sample_totals(audit).select(
        F.format_string("sampled %d of %d, ratio %.4f", "n_sampled", "n", "ratio").alias("line")
    )
    write_report(totals, join_path(out, "totals"))


# ---------------------------------------------------------------------------------------------
# Viewing logs


def log_etl_job(spark: SparkSession, src: str, out: str) -> None:
    """Validate and parse the delivered lines; store fields, records, rejects and accounting."""
    logs.run_log_etl(spark, logs.raw_lines(spark, src), out)


def text_log_etl_job(spark: SparkSession, src: str, out: str, fraction: float = 0.001, seed: int = 42) -> None:
    """Parse viewing logs from text files; store fields, records, rejects and a sample of the lines."""
    logs.run_text_etl(spark, src, out, fraction, seed)


def anonymous_release_job(spark: SparkSession, src: str, out: str, secret_file: str) -> None:
    """Write all viewing events with pseudonyms, made with the secret that a file holds."""
    secret = "".join(r.line for r in textio.read_lines(spark, secret_file).collect()).strip()
    privacy.release_events(spark, logs.events(spark, src), secret, out)


def recommendations_job(spark: SparkSession, src: str, out: str, day: dt.date = recommendations.CUTOFF) -> None:
    """Learn from the events before a day; save the model and ten items for every viewer."""
    found = recommendations.recommend_from_events(
        spark, logs.events(spark, src, copies=True), join_path(out, "model"), day)
    records.write_records(found, join_path(out, "recommendations"), mode=OVERWRITE)


def log_line_sample_job(spark: SparkSession, src: str, out: str, fraction: float = 0.001, seed: int = 42) -> None:
    """Write a seeded one-in-a-thousand sample of the distinct delivered lines as text."""
    textio.write_lines(logs.log_line_sample(spark, src, fraction, seed), out, "line", mode=OVERWRITE)


def stratified_log_sample_job(spark: SparkSession, src: str, out: str, seed: int = 42) -> None:
    """Events sampled per user (rate by the user's event count), written as typed records,
    with the per-user audit of kept events and achieved ratio."""
    records.write_records(logs.stratified_log_sample(spark, src, seed), join_path(out, "sample"), mode=OVERWRITE)
    records.write_records(logs.log_sample_audit(spark, src, seed), join_path(out, "audit"), mode=OVERWRITE)


def stored_events(spark: SparkSession, etl_out: str) -> DataFrame:
    """Events reloaded from the comma-separated fields written by :func:`log_etl_job`."""
    fields = delimited.read_fields(spark, join_path(etl_out, "fields"), logops.FIELD_SCHEMA, line_end="\n")
    return logops.restore_from_fields(fields)


def log_profile_job(spark: SparkSession, etl_out: str, out: str, k: int = 100) -> None:
    """Totals first, then the top users and top items, from the stored fields."""
    ev = stored_events(spark, etl_out)
    prof = logs.profile_of(ev)
    totals = prof.select(F.explode(F.array(
        F.format_string("events : %d", "n_events"),
        F.format_string("users : %d", "n_users"),
        F.format_string("items : %d", "n_items"),
        F.format_string("first : %s", "first_iso"),
        F.format_string("last : %s", "last_iso"),
    )).alias("line"))
    write_report(totals, join_path(out, "totals"))
    users = reports.top_list_lines(top_k(count_by(ev, "user_id"), "user_id", k), "user_id", "users")
    write_report(users, join_path(out, "top_users"), "rank")
    items = reports.top_list_lines(top_k(count_by(ev, "content_id"), "content_id", k), "content_id", "items")
    write_report(items, join_path(out, "top_items"), "rank")
    # The whole profile as one report: totals first, then each list in rank order.
    sections = (
        totals.select(F.lit(0).alias("_s"), F.monotonically_increasing_id().alias("_r"), "line")
        .unionByName(users.select(F.lit(1).alias("_s"), F.col("rank").alias("_r"), "line"))
        .unionByName(items.select(F.lit(2).alias("_s"), F.col("rank").alias("_r"), "line"))
    )
    write_report(sections, join_path(out, "report"), "_s", "_r")


def gap_statistics_job(spark: SparkSession, etl_out: str, out: str) -> None:
    """Gaps from the stored typed records, written one number per line, and their statistics."""
    ev = records.read_records(spark, join_path(etl_out, "records"))
    written = join_path(out, "gaps")
    textio.write_numbers(event_gaps(ev, "user_id", "epoch_s"), written, "gap_minutes", mode=OVERWRITE)
    gaps = textio.read_numbers(spark, written, "gap_minutes")
    stats = column_stats(gaps, "gap_minutes")
    names = ["n", "mean", "variance", "min", "max", "n_nonzero"]
    lines = stats.select(F.explode(F.array(*[formatting.name_value_line(n, F.col(n)) for n in names])).alias("line"))
    write_report(lines, join_path(out, "statistics"))


def gap_histograms_job(spark: SparkSession, gaps_text: str, out: str) -> None:
    """Both histograms of gaps read from one-number-per-line text, as a labelled report."""
    gaps = textio.read_numbers(spark, gaps_text, "gap_minutes")
    hist = reports.label_lines(logs.histograms_of(spark, gaps))
    titles = spark.createDataFrame(
        [("uniform", -1, "Equal-width buckets"), ("edges", -1, "Fixed edges")], "kind string, bucket long, line string"
    )
    report = hist.unionByName(titles).withColumn("_k", F.when(F.col("kind") == "uniform", 0).otherwise(1))
    write_report(report, out, "_k", "bucket")


def first_seen_job(spark: SparkSession, etl_out: str, out: str, day: dt.date = logs.DEFAULT_DAY) -> None:
    """First event and count per user on one viewing day, answered in SQL, as a report.

    The stored typed records are partitioned by viewing day, so only that day's partition is
    read.
    """
    ev = records.read_records(spark, join_path(etl_out, "records"))
    result = logs.query_logs(spark, ev, logs.FIRST_SEEN_STORED_SQL, {"day": day})
    write_report(reports.ranked_first_seen(result), out, "rank")


# ---------------------------------------------------------------------------------------------
# Passenger manifest


def passenger_validation_job(spark: SparkSession, src: str, out: str) -> None:
    """Null and rule-violation counts per column, rows breaking the rules quarantined, and the
    manifest exported as quoted CSV with a header."""
    records.write_records(passengers.passenger_missing_values(spark, src), join_path(out, "missing"), mode=OVERWRITE)
    passengers.quarantine_invalid(spark, src, out)
    delimited.write_fields(
        passengers.table(spark, src).select(*passengers.COLUMNS), join_path(out, "csv"), header=True, mode=OVERWRITE
    )


def survival_model_job(spark: SparkSession, src: str, out: str) -> None:
    """Fit the survival model, save it under ``out/model`` and write every passenger's score."""
    scored = passengers.train_and_score(spark, passengers.table(spark, src), join_path(out, "model"))
    records.write_records(scored, join_path(out, "scores"), mode=OVERWRITE)


JOBS = {
    "text_line_count": text_line_count_job,
    "word_count": word_count_job,
    "text_word_counts": text_word_counts_job,
    "word_extraction": word_extraction_job,
    "text_line_sample": text_line_sample_job,
    "stratified_word_sample": stratified_word_sample_job,
    "log_etl": log_etl_job,
    "text_log_etl": text_log_etl_job,
    "log_line_sample": log_line_sample_job,
    "stratified_log_sample": stratified_log_sample_job,
    "log_profile": log_profile_job,
    "gap_statistics": gap_statistics_job,
    "gap_histograms": gap_histograms_job,
    "first_seen": first_seen_job,
    "anonymous_release": anonymous_release_job,
    "recommendations": recommendations_job,
    "passenger_validation": passenger_validation_job,
    "survival_model": survival_model_job,
}


TEXT_JOBS = ["text_line_count", "word_count", "word_extraction", "text_line_sample", "stratified_word_sample"]


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one tessera job from input paths to output paths.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--input", help="a folder of tables, or the files that the job names")
    parser.add_argument("--text-file", help=f"instead of --input, a text file or a folder of them: {', '.join(TEXT_JOBS)}")
    parser.add_argument("--output", required=True)
    parser.add_argument("--variant", help="word_count: raw, clean, sorted, space, space_clean, space_sorted, sampled")
    parser.add_argument("--day", type=dt.date.fromisoformat, help="first_seen: viewing day; recommendations: first day left out")
    parser.add_argument("--seed", type=int)
    parser.add_argument("--fraction", type=float)
    parser.add_argument("--secret-file", help="anonymous_release: file with the secret behind the pseudonyms")
    args = parser.parse_args(argv)
    if (args.input is None) == (args.text_file is None) or (args.text_file and args.job not in TEXT_JOBS):
        parser.error("give --input, or --text-file for a text job")
    spark = configure(SparkSession.builder.appName(f"tessera-{args.job}").getOrCreate())
    source = args.input or text.books_from_files(spark, args.text_file)
    options = {k: getattr(args, k) for k in ("variant", "day", "seed", "fraction", "secret_file")}
    JOBS[args.job](spark, source, args.output, **{k: v for k, v in options.items() if v is not None})


if __name__ == "__main__":
    main()
