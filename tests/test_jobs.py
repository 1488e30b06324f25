"""Standalone jobs run path to path; their outputs agree with the analyses."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tessera.functions import formatting
from tessera.plans import jobs, logs, text
from tessera.sources import text as textio

from .conftest import data_root


def test_log_jobs_chain(spark):
    src = os.path.join(data_root(), "sf0.001")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    etl = os.path.join(out, "etl")
    jobs.log_etl_job(spark, src, etl)
    for part in ("fields", "records", "rejects", "accounting"):
        assert os.path.isdir(os.path.join(etl, part))
    jobs.log_profile_job(spark, etl, os.path.join(out, "profile"))
    totals = [r.line for r in textio.read_lines(spark, os.path.join(out, "profile", "totals")).collect()]
    profile = logs.log_profile(spark, src).collect()[0]
    assert f"events : {profile.n_events}" in totals
    top = textio.read_lines(spark, os.path.join(out, "profile", "top_users")).count()
    assert top == min(100, profile.n_users)
    report = [r.line for r in textio.read_lines(spark, os.path.join(out, "profile", "report")).collect()]
    assert report[0] == f"events : {profile.n_events}" and len(report) == 5 + top + min(100, profile.n_items)
    jobs.stratified_log_sample_job(spark, src, os.path.join(out, "strata"))
    assert os.path.isdir(os.path.join(out, "strata", "sample")) and os.path.isdir(os.path.join(out, "strata", "audit"))

    jobs.gap_statistics_job(spark, etl, os.path.join(out, "gaps"))
    gaps = textio.read_numbers(spark, os.path.join(out, "gaps", "gaps"), "gap_minutes")
    assert gaps.count() == logs.event_gaps(spark, src).count()
    stats = [r.line for r in textio.read_lines(spark, os.path.join(out, "gaps", "statistics")).collect()]
    assert stats[0].startswith(" * n: ")

    jobs.gap_histograms_job(spark, os.path.join(out, "gaps", "gaps"), os.path.join(out, "hist"))
    lines = [r.line for r in textio.read_lines(spark, os.path.join(out, "hist")).collect()]
    assert lines[0] == "Equal-width buckets" and len(lines) == 40 + 22 + 2
    assert lines[41] == "Fixed edges"

    jobs.first_seen_job(spark, etl, os.path.join(out, "first_seen"))
    seen = textio.read_lines(spark, os.path.join(out, "first_seen")).count()
    assert seen == logs.first_seen_day(spark, src).count()


def test_text_jobs(spark):
    src = os.path.join(data_root(), "sf0.001")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    jobs.word_count_job(spark, src, os.path.join(out, "sorted"), "sorted")
    lines = [r.line for r in textio.read_lines(spark, os.path.join(out, "sorted")).collect()]
    ranked = text.sorted_word_count(spark, src).orderBy("rank").collect()
    assert len(lines) == len(ranked) and lines[0].startswith(ranked[0].word)
    jobs.word_extraction_job(spark, src, os.path.join(out, "words"))
    back = sorted(r.line for r in textio.read_lines(spark, os.path.join(out, "words")).collect())
    assert back == sorted(r.word for r in text.word_extraction(spark, src).collect())
    jobs.stratified_word_sample_job(spark, src, os.path.join(out, "strata"))
    audit = [r.line for r in textio.read_lines(spark, os.path.join(out, "strata", "audit")).collect()]
    assert len(audit) == text.stratum_fractions(spark, src).count()
    jobs.text_line_count_job(spark, src, os.path.join(out, "count"))
    assert textio.read_lines(spark, os.path.join(out, "count")).collect()[0].line == "lines : 400"


def test_passenger_jobs(spark):
    src = os.path.join(data_root(), "sf0.001")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    jobs.passenger_validation_job(spark, src, out)
    assert os.path.isdir(os.path.join(out, "quarantine")) and os.path.isdir(os.path.join(out, "csv"))


WORD_COUNTS = {
    "raw": ("raw_word_count", formatting.bracketed_count), "clean": ("clean_word_count", formatting.aligned_count),
    "sorted": ("sorted_word_count", formatting.aligned_count), "space": ("space_word_count", formatting.bracketed_count),
    "space_clean": ("space_clean_word_count", formatting.aligned_count),
    "space_sorted": ("space_sorted_word_count", formatting.aligned_count),
    "sampled": ("sampled_word_count", formatting.aligned_count),
}


def lines_of(spark, *path) -> list[str]:
    return [r.line for r in textio.read_lines(spark, os.path.join(*path)).collect()]


@pytest.mark.parametrize("variant", WORD_COUNTS)
def test_word_count_jobs_write_what_the_analyses_return(spark, variant):
    src = os.path.join(data_root(), "sf0.001")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    name, layout = WORD_COUNTS[variant]
    jobs.main(["word_count", "--input", src, "--output", f"{out}/report", "--variant", variant])
    counts = getattr(text, name)(spark, src)
    want = [r.line for r in counts.select(layout(F.col("word"), F.col("n")).alias("line"), *counts.columns).orderBy(
        "rank" if "rank" in counts.columns else "word").collect()]
    got = lines_of(spark, out, "report")
    assert got == want if "rank" in counts.columns else sorted(got) == sorted(want)


def test_log_sample_job_writes_the_sampled_lines(spark):
    src = os.path.join(data_root(), "sf0.001")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    jobs.main(["log_line_sample", "--input", src, "--output", f"{out}/sample", "--fraction", "0.05", "--seed", "7"])
    want = [r.line for r in logs.log_line_sample(spark, src, 0.05, 7).select("line").collect()]
    # A line that ends in a carriage return is read back without it.
    assert len(want) > 50 and sorted(lines_of(spark, out, "sample")) == sorted(w.removesuffix("\r") for w in want)


@pytest.fixture
def text_folder():
    """Two made-up text files with every kind of line end."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, data in {"a.txt": "Uno, dos  dos\r\n\r\n¡Uno! tres\rfin\n", "b.txt": "dos\u00a0Uno,\n-\n  dos"}.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as f:
            f.write(data)
    return folder


def test_text_jobs_run_on_text_files(spark, text_folder):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    jobs.main(["text_word_counts", "--input", text_folder, "--output", f"{out}/four"])
    assert sorted(lines_of(spark, out, "four", "clean_word_count")) == sorted(
        formatted.ljust(15) + f" : {n}" for formatted, n in [("Uno", 3), ("dos", 4), ("tres", 1), ("fin", 1), ("", 1)])
    single = {r.word: r.n for r in text.text_files_word_counts(spark, text_folder).where("counting = 'space_word_count'").collect()}
    assert single == {"Uno,": 1, "dos": 3, "": 2, "¡Uno!": 1, "tres": 1, "fin": 1, "dos\u00a0Uno,": 1, "-": 1}

    for job, options in {"text_line_count": [], "word_count": ["--variant", "sampled"], "word_extraction": [],
                         "text_line_sample": ["--fraction", "1"], "stratified_word_sample": []}.items():
        jobs.main([job, "--text-file", text_folder, "--output", f"{out}/{job}", *options])
    assert lines_of(spark, out, "text_line_count") == ["lines : 7"]
    assert sorted(lines_of(spark, out, "word_extraction")) == sorted("Uno dos dos Uno tres fin dos Uno  dos".split(" "))
    assert len(lines_of(spark, out, "text_line_sample")) == 7
    with pytest.raises(SystemExit):
        jobs.main(["log_etl", "--text-file", text_folder, "--output", out])


def test_logs_in_text_files_count_every_line(spark):
    """Made-up log lines: two equal ones, each kind of line end, and two that are not valid."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    good = "203.0.113.9|02/Sep/2014|03:30:00|03|L|LIVE_CH900"
    with open(f"{folder}/collector.log", "w", encoding="utf-8", newline="") as f:
        f.write(f"{good}\n{good}\r\n203.0.113.8|2/sep/2014|4:0:1|04|V|x,y\rno log line\n\n")
    jobs.main(["text_log_etl", "--input", f"{folder}/collector.log", "--output", f"{folder}/out", "--fraction", "1"])
    stored = [(r.user_id, r.shifted_iso, r.content_id) for r in jobs.stored_events(spark, f"{folder}/out").collect()]
    assert sorted(stored) == [("203.0.113.8", "2014-09-02T00:00:01", "x,y")] + 2 * [
        ("203.0.113.9", "2014-09-01T23:30:00", "LIVE_CH900")]
    rejects = spark.read.parquet(f"{folder}/out/rejects").collect()
    assert sorted((r.line, r.reason) for r in rejects) == [("", "blank"), ("no log line", "too_few_fields")]
    assert len(lines_of(spark, folder, "out", "sample")) == 5
    # Later jobs run on this output as on that of stored tables.
    jobs.main(["log_profile", "--input", f"{folder}/out", "--output", f"{folder}/profile"])
    assert lines_of(spark, folder, "profile", "totals")[0] == "events : 3"


def test_line_count_from_a_plain_text_file(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(out, "book.txt")
    with open(path, "w", encoding="utf-8") as f:
        f.write("primera línea\n\n  \nfin\n")
    assert [r.line for r in textio.read_lines(spark, path).collect()] == ["primera línea", "", "  ", "fin"]
    jobs.text_line_count_job(spark, "", os.path.join(out, "count"), text_file=path)
    assert textio.read_lines(spark, os.path.join(out, "count")).collect()[0].line == "lines : 4"


def test_log_etl_parses_into_its_output_alone(spark, monkeypatch):
    """Made-up lines: two of different viewing days, a copy of one, and one that is not valid."""
    monkeypatch.setattr(logs, "work_path", None)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    good = "203.0.113.9|02/Sep/2014|03:30:00|03|L|MADE_UP"
    lines = [("a", 1, good), ("a", 1, good), ("a", 2, good.replace("03:30", "04:30")), ("a", 3, "no log line")]
    raw = spark.createDataFrame(lines, "src_file string, line_no long, line string")
    assert [tuple(r) for r in logs.run_log_etl(spark, raw, out).collect()] == [("a", 4, 3, 2, 1)]
    stored = spark.read.parquet(f"{out}/records").orderBy("line_no").collect()
    assert [(r.line_no, r.shifted_iso, str(r.day)) for r in stored] == [
        (1, "2014-09-01T23:30:00", "2014-09-01"), (2, "2014-09-02T00:30:00", "2014-09-02")]
    assert jobs.stored_events(spark, out).count() == 2
    assert [r.line for r in spark.read.parquet(f"{out}/rejects").collect()] == ["no log line"]


def test_text_logs_are_stored_by_day_without_a_shuffle(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{folder}/a.log", "w", encoding="utf-8") as f:
        f.write("203.0.113.9|02/Sep/2014|03:30:00|03|L|MADE_UP\n")
    plans, write = [], logs.records.write_records

    def noted(df, *args, **options):
        plans.append(df._jdf.queryExecution().toString())
        write(df, *args, **options)

    monkeypatch.setattr(logs.records, "write_records", noted)
    assert logs.run_text_etl(spark, f"{folder}/a.log", f"{folder}/out").count() == 1
    assert plans and not any("Exchange" in plan for plan in plans)
