"""Operators on small hand-built inputs with known answers, including awkward rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.functions import formatting
from tessera.operators import logs as logops
from tessera.operators.ranking import global_rank, top_k, top_k_per_group
from tessera.operators.sampling import (
    audit_from_marks,
    mark_stratified,
    sample_totals,
    sample_uniform,
    stratum_fractions,
)
from tessera.operators.sequences import event_gaps, session_slots, sessionize, slot_sessions
from tessera.operators.stats import (
    GAP_EDGES,
    column_stats,
    exact_quantiles,
    histogram_edges,
    histogram_uniform,
)
from tessera.operators.tokenize import extract_words, tokenize

# Text lines with punctuation, a blank line, tabs, double spaces and a no-break space.
TEXT_LINES = ["¡Hola, mundo! Hola", "", "  el  niño\tcome - pan ", "«sí» (no) $5 a&b", "hola mundo ..."]

# Raw log lines, invented for the test, including edge cases around the 04:00 day boundary.
RAW_LOGS = [
    "192.0.2.1|31/Jul/2014|23:40:37|23|V|a.ism",
    "192.0.2.1|01/Aug/2014|03:59:59|03|L|ch1",
    "192.0.2.1|01/Aug/2014|04:00:00|04|L|ch1",
    "192.0.2.1|01/Aug/2014|04:00:00|04|V|a.ism",
    "192.0.2.2|01/Aug/2014|04:30:00|04|V|b.ism",
    "192.0.2.2|01/Aug/2014|04:30:30|04|V|a.ism",
    "192.0.2.2|02/Aug/2014|03:30:30|03|L|ch1",
    "192.0.2.3|02/Aug/2014|04:00:00|04|V|c.ism",
]


def lines_df(spark, lines, work_id=1):
    rows = [(work_id, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "work_id long, line_no long, line string")


def raw_df(spark, lines, src="collector00/tvlog_20140801_0.log"):
    rows = [(src, i + 1, line, None) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "src_file string, line_no long, line string, received_at timestamp_ntz")


def counts(df, key="word"):
    return {r[key]: r["n"] for r in df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).collect()}


def test_whitespace_tokens_and_cleaning(spark):
    lines = lines_df(spark, TEXT_LINES)
    raw = counts(tokenize(lines, keep=["work_id", "line_no"]))
    assert sum(raw.values()) == 15 and len(raw) == 15
    assert "¡Hola," in raw and "-" in raw and "..." in raw
    clean = counts(extract_words(lines))
    assert sum(clean.values()) == 15 and len(clean) == 12
    assert clean[""] == 2 and clean["Hola"] == 2 and clean["mundo"] == 2
    for word in ("hola", "no", "$5", "a&b", "«sí»"):
        assert clean[word] == 1


def test_space_tokens_and_narrow_cleaning(spark):
    lines = lines_df(spark, TEXT_LINES)
    raw = counts(tokenize(lines, mode="space"))
    assert sum(raw.values()) == 15 and len(raw) == 14 and raw[""] == 2
    assert "niño\tcome" in raw and "hola mundo" in raw
    clean = counts(extract_words(lines, mode="space", narrow=True))
    assert sum(clean.values()) == 15 and len(clean) == 11
    assert clean[""] == 4 and clean["Hola"] == 2 and clean["(no)"] == 1 and clean["mundo"] == 1


def test_token_positions_are_zero_based(spark):
    words = extract_words(lines_df(spark, ["a b  c"])).orderBy("pos").collect()
    assert [(r.pos, r.word) for r in words] == [(0, "a"), (1, "b"), (2, "c")]


def test_parse_logs_matches_hand_computed_fields(spark):
    events = logops.parse_logs(raw_df(spark, RAW_LOGS)).orderBy("line_no").collect()
    got = [
        (e.user_id, e.shifted_iso, e.epoch_s, e.day_epoch_s, e.minute_legacy, e.content_type, e.content_id)
        for e in events
    ]
    assert got == [
        ("192.0.2.1", "2014-07-31T19:40:37", 1406835637, 1406764800, 1100, "V", "a.ism"),
        ("192.0.2.1", "2014-07-31T23:59:59", 1406851199, 1406764800, 1321, "L", "ch1"),
        ("192.0.2.1", "2014-08-01T00:00:00", 1406851200, 1406851200, 0, "L", "ch1"),
        ("192.0.2.1", "2014-08-01T00:00:00", 1406851200, 1406851200, 0, "V", "a.ism"),
        ("192.0.2.2", "2014-08-01T00:30:00", 1406853000, 1406851200, -30, "V", "b.ism"),
        ("192.0.2.2", "2014-08-01T00:30:30", 1406853030, 1406851200, -30, "V", "a.ism"),
        ("192.0.2.2", "2014-08-01T23:30:30", 1406935830, 1406851200, 1350, "L", "ch1"),
        ("192.0.2.3", "2014-08-02T00:00:00", 1406937600, 1406937600, 0, "V", "c.ism"),
    ]
    assert [e.minute_of_day for e in events] == [1180, 1439, 0, 0, 30, 30, 1410, 0]
    assert events[0].ts == dt.datetime(2014, 7, 31, 23, 40, 37)


def test_parse_logs_validity_rules(spark):
    lines = [
        "u|1/aug/2014|3:4:5|03|L|x",          # one-digit fields and a lower-case month: valid
        "u|01/Aug/2014|01:00:00|01|V|a,b|extra",  # comma in the id and a seventh field: valid
        "u|01/Aug/2014|01:00:00|01|V|crlf\r",  # trailing carriage return is dropped
        "u|01/Aug/2014|01:00:00|01|V|",        # empty content id: valid
        "u|31/Feb/2014|01:00:00|01|V|x",       # impossible date
        "u|01/Ago/2014|01:00:00|01|V|x",       # local month name
        "u|01/Aug/2014|01:00:00|01|V",         # five fields
        "",                                    # blank
        "\r",                                  # blank after dropping the carriage return
        "u|001/Aug/2014|01:00:00|01|V|x",      # three-digit day
        "u| 01/Aug/2014|01:00:00|01|V|x",      # fields are not trimmed
        "u|01/Aug/2014|01:00:60|01|V|x",       # second 60
    ]
    raw = raw_df(spark, lines)
    events = {e.line_no: e for e in logops.parse_logs(raw).collect()}
    assert sorted(events) == [1, 2, 3, 4]
    assert events[1].ts == dt.datetime(2014, 8, 1, 3, 4, 5)
    assert events[2].content_id == "a,b"
    assert events[3].content_id == "crlf"
    assert events[4].content_id == ""
    reasons = {r.line_no: r.reason for r in logops.rejected_lines(raw).collect()}
    assert reasons == {
        5: "bad_timestamp", 6: "bad_timestamp", 7: "too_few_fields", 8: "blank", 9: "blank",
        10: "bad_timestamp", 11: "bad_timestamp", 12: "bad_timestamp",
    }


def test_parse_logs_counts_copies_once(spark):
    raw = raw_df(spark, RAW_LOGS)
    doubled = raw.unionByName(raw).unionByName(raw.where("line_no = 1"))
    assert logops.parse_logs(doubled).count() == len(RAW_LOGS)


def test_parse_logs_fail_mode_raises(spark):
    with pytest.raises(Exception):
        logops.parse_logs(raw_df(spark, ["bad"]), on_error="fail").collect()


def naive_gaps(events):
    w = Window.partitionBy("user_id").orderBy("epoch_s")
    return events.withColumn("_p", F.lag("epoch_s").over(w)).where("_p IS NOT NULL").select(
        "user_id", "epoch_s", ((F.col("epoch_s") - F.col("_p")) / 60.0).alias("gap_minutes")
    )


def test_event_gaps_known_values(spark):
    events = logops.parse_logs(raw_df(spark, RAW_LOGS))
    gaps = sorted((r.user_id, r.gap_minutes) for r in event_gaps(events).collect())
    assert gaps == sorted(
        [("192.0.2.1", 15562 / 60), ("192.0.2.1", 1 / 60), ("192.0.2.1", 0.0), ("192.0.2.2", 0.5), ("192.0.2.2", 1380.0)]
    )
    stats = column_stats(event_gaps(events), "gap_minutes").collect()[0]
    assert stats.n == 5 and stats.n_nonzero == 4 and stats.min == 0 and stats.max == 1380
    assert round(stats.mean, 4) == 327.9767 and round(stats.variance, 4) == 358456.9622


@pytest.mark.parametrize("bucket_seconds", [1, 60, 3600, 86400])
def test_event_gaps_equal_full_sort_for_any_bucket(spark, bucket_seconds):
    # A heavy key with bursts of equal times, spread over several buckets.
    rows = [("hot", t) for t in [0, 0, 5, 59, 60, 61, 3599, 3600, 3600, 7300, 90000]]
    rows += [("cold", 10), ("single", 42), ("cold", 4000)]
    events = spark.createDataFrame(rows, "user_id string, epoch_s long")
    got = sorted(tuple(r) for r in event_gaps(events, bucket_seconds=bucket_seconds).collect())
    want = sorted(tuple(r) for r in naive_gaps(events).collect())
    assert got == want


@pytest.mark.parametrize("bucket_seconds", [60, 3600])
def test_sessions_equal_running_count_of_long_gaps(spark, bucket_seconds):
    times = [0, 100, 2000, 3800, 3801, 3802, 9000, 9000, 10799, 12600, 86400]
    rows = [("u", t, "f", i) for i, t in enumerate(times)] + [("v", 5, "f", 100)]
    events = spark.createDataFrame(rows, "user_id string, epoch_s long, src_file string, line_no long")
    labelled = sessionize(events, 30, bucket_seconds=bucket_seconds)
    got = {(r.user_id, r.line_no): r.session_no for r in labelled.collect()}
    expected, session, prev = {}, 0, None
    for i, t in enumerate(times):
        if prev is None or t - prev > 1800:
            session += 1
        expected[("u", i)] = session
        prev = t
    expected[("v", 100)] = 1
    assert got == expected


@pytest.mark.parametrize("idle", [1, 60, 1800])
def test_slot_sessions_equal_a_plain_sweep(spark, idle):
    # One key holds most events, many of them in the same second.
    rows = [("hot", t, f"i{t % 3}") for t in [7] * 50 + [8, 9, 66, 67, 68, 1800, 3599, 3600, 5400, 5401, 7202, 99999]]
    rows += [("cold", 10, "a"), ("cold", 1810, "a"), ("cold", 3611, "b")]
    want = []
    for key in ("cold", "hot"):
        for t, item in sorted((t, i) for k, t, i in rows if k == key):
            if not want or want[-1][0] != key or t - want[-1][2] > idle:
                want.append([key, t, t, 0, set()])
            want[-1][2] = t
            want[-1][3] += 1
            want[-1][4].add(item)
    events = spark.createDataFrame(rows, "user_id string, epoch_s long, content_id string")
    got = slot_sessions(session_slots(events, idle), idle).orderBy("user_id", "session_no").collect()
    assert [(r.user_id, r.start, r.end, r.n_events, r.n_items) for r in got] == [(*w[:4], len(w[4])) for w in want]


def test_histograms_follow_bucket_rules(spark):
    gaps = [15562 / 60, 1 / 60, 0.0, 0.5, 1380.0]
    df = spark.createDataFrame([(g,) for g in gaps], "gap_minutes double")
    uni = {r.bucket: r.n for r in histogram_uniform(spark, df, "gap_minutes", 40).collect()}
    assert len(uni) == 40 and uni[0] == 3 and uni[7] == 1 and uni[39] == 1 and sum(uni.values()) == 5
    edges = {r.bucket: r.n for r in histogram_edges(spark, df, "gap_minutes").collect()}
    assert len(edges) == 22 and edges[0] == 2 and edges[1] == 1 and edges[13] == 2
    extra = spark.createDataFrame([(12960.0,), (12961.0,), (-1.0,), (float("nan"),), (None,)], "gap_minutes double")
    edges = {r.bucket: r.n for r in histogram_edges(spark, extra, "gap_minutes", GAP_EDGES).collect()}
    assert edges[21] == 1 and sum(edges.values()) == 1


def test_histogram_uniform_equal_values_and_empty(spark):
    same = spark.createDataFrame([(2.0,), (2.0,)], "x double")
    rows = histogram_uniform(spark, same, "x", 40).collect()
    assert [(r.bucket, r.lo, r.hi, r.n) for r in rows] == [(0, 2.0, 2.0, 2)]
    empty = spark.createDataFrame([], "x double")
    assert histogram_uniform(spark, empty, "x", 40).count() == 0


def test_column_stats_single_and_empty(spark):
    one = column_stats(spark.createDataFrame([(3.0,)], "x double"), "x").collect()[0]
    assert one.n == 1 and one.variance == 0.0
    none = column_stats(spark.createDataFrame([], "x double"), "x").collect()[0]
    assert none.n == 0 and none.n_nonzero == 0 and none.mean is None and none.variance is None


def test_exact_quantiles_match_brute_force(spark):
    values = [5.0, 1.0, 1.0, 3.0, 9.0, 2.0, 2.0, 2.0, 7.0, 4.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = {r.p: r.value for r in exact_quantiles(df, "x", [0.5, 0.9, 0.99, 0.1]).collect()}
    ordered = sorted(values)
    for p, v in got.items():
        assert v == ordered[max(math.ceil(round(p * len(values), 9)), 1) - 1]
    assert exact_quantiles(spark.createDataFrame([], "x double"), "x", [0.5]).count() == 0


def test_global_rank_equals_sorted_positions(spark):
    rows = [(f"w{i % 37}", i % 7) for i in range(200)]
    df = spark.createDataFrame(rows, "word string, k int").groupBy("word").agg(F.sum("k").alias("n"))
    ranked = global_rank(df.repartition(5), [F.col("n").desc(), F.col("word").asc()])
    got = [(r.word, r.rank) for r in ranked.collect()]
    expected = sorted(((r.word, r.n) for r in df.collect()), key=lambda t: (-t[1], t[0]))
    assert sorted(got, key=lambda t: t[1]) == [(w, i + 1) for i, (w, _) in enumerate(expected)]


def test_top_k_ties_break_by_key(spark):
    df = spark.createDataFrame([("b", 3), ("a", 3), ("c", 1), ("d", 5)], "key string, n long")
    assert [(r.rank, r.key) for r in top_k(df, "key", 3).collect()] == [(1, "d"), (2, "a"), (3, "b")]


def test_top_k_per_group_equals_one_window(spark):
    rows = [(d, f"i{j}", (j * 7 + d) % 11) for d in range(3) for j in range(50)]
    df = spark.createDataFrame(rows, "day int, item string, n long")
    got = sorted(tuple(r) for r in top_k_per_group(df, ["day"], "item", 5, fanout=4).select("day", "rank", "item", "n").collect())
    w = Window.partitionBy("day").orderBy(F.col("n").desc(), F.col("item").asc())
    want = df.withColumn("rank", F.row_number().over(w)).where("rank <= 5").select("day", "rank", "item", "n")
    assert got == sorted(tuple(r) for r in want.collect())


def test_hashed_sample_survives_repartitioning(spark):
    df = spark.range(5000).withColumnRenamed("id", "k")
    a = {r.k for r in sample_uniform(df, 0.3, 7, ["k"]).collect()}
    b = {r.k for r in sample_uniform(df.repartition(13), 0.3, 7, ["k"]).collect()}
    assert a == b and 1200 < len(a) < 1800


def test_stratified_rates_and_audit(spark):
    # Word strata: 1 empty word, 19 of length 1, 20 of length 2, 99 of length 3, 100 of length 4.
    words = [""] + ["a"] * 19 + ["sí"] * 20 + ["pan"] * 99 + ["niño"] * 100
    df = spark.createDataFrame([(i, w, len(w)) for i, w in enumerate(words)], "id long, word string, word_length long")
    fractions = {r.word_length: r.fraction for r in stratum_fractions(df, "word_length").collect()}
    assert fractions == {0: 1.0, 1: 1.0, 2: 0.1, 3: 0.1, 4: 0.01}
    marked = mark_stratified(df, "word_length", stratum_fractions(df, "word_length"), 42, ["id"])
    audit = {r.word_length: r for r in audit_from_marks(marked, "word_length").collect()}
    assert audit[0].n_sampled == 1 and audit[1].n_sampled == 19
    total = sample_totals(audit_from_marks(marked, "word_length")).collect()[0]
    assert total.n == len(words) and total.n_sampled == sum(a.n_sampled for a in audit.values())


def test_report_formatting(spark):
    df = spark.createDataFrame([("de", 12, 0.5, 1440.0, 12960.0)], "w string, n long, a double, b double, c double")
    row = df.select(
        formatting.aligned_count(F.col("w"), F.col("n")).alias("line"),
        formatting.duration_label(F.col("a")).alias("a"),
        formatting.duration_label(F.col("b")).alias("b"),
        formatting.duration_label(F.col("c")).alias("c"),
        formatting.pad_right(F.lit("x" * 20), 15).alias("long"),
    ).collect()[0]
    assert row.line == "de              : 12"
    assert (row.a, row.b, row.c) == ("0:00:30", "1 day, 0:00:00", "9 days, 0:00:00")
    assert row.long == "x" * 20


def test_both_histograms_in_one_pass(spark):
    from tessera.operators.stats import uniform_and_edge_histograms

    gaps = [15562 / 60, 1 / 60, 0.0, 0.5, 1380.0]
    df = spark.createDataFrame([(g,) for g in gaps], "gap_minutes double")
    rows = {(r.kind, r.bucket): r.n for r in uniform_and_edge_histograms(spark, df, "gap_minutes").collect()}
    assert len(rows) == 62
    assert rows[("uniform", 0)] == 3 and rows[("uniform", 7)] == 1 and rows[("uniform", 39)] == 1
    assert rows[("edges", 0)] == 2 and rows[("edges", 1)] == 1 and rows[("edges", 13)] == 2
    empty = uniform_and_edge_histograms(spark, spark.createDataFrame([], "gap_minutes double"), "gap_minutes").collect()
    assert len(empty) == 22 and all(r.kind == "edges" and r.n == 0 for r in empty)


def test_small_named_operators(spark):
    from tessera.operators.stats import distinct_counts, distribution, first_seen, row_count, time_range
    from tessera.operators.tokenize import long_words

    events = logops.parse_logs(raw_df(spark, RAW_LOGS))
    assert row_count(events).collect()[0].n == 8
    counts = distinct_counts(events, "user_id", "content_id").collect()[0]
    assert (counts.n_user_id, counts.n_content_id) == (3, 4)
    rng = time_range(events, "shifted_ts").collect()[0]
    assert rng.first == dt.datetime(2014, 7, 31, 19, 40, 37) and rng.last == dt.datetime(2014, 8, 2, 0, 0)
    seen = {r.user_id: (r.first_ts, r.n) for r in first_seen(events, dt.date(2014, 8, 1)).collect()}
    assert seen == {
        "192.0.2.1": (dt.datetime(2014, 8, 1, 0, 0), 2),
        "192.0.2.2": (dt.datetime(2014, 8, 1, 0, 30), 3),
    }
    shares = {r.user_id: r.share for r in distribution(events, "user_id").collect()}
    assert abs(sum(shares.values()) - 1.0) < 1e-12 and shares["192.0.2.1"] == 0.5
    words = spark.createDataFrame([("a" * 17,), ("b" * 16,)], "word string")
    assert [r.word_length for r in long_words(words).collect()] == [17]


def test_filter_day_reaches_the_scan(spark, scratch_dir):
    from tessera.sources import records

    path = f"{scratch_dir}/events_for_pushdown"
    records.write_records(logops.parse_logs(raw_df(spark, RAW_LOGS)), path, mode="overwrite")
    day = logops.filter_day(records.read_records(spark, path), dt.date(2014, 8, 1))
    assert day.count() == 5
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts," in plan


def test_histograms_and_stats_agree_with_spark_builtins(spark):
    # Values with a repeated minimum, a repeated maximum and a value exactly on an edge.
    values = [0.0, 0.0, 0.25, 1.0, 2.5, 7.0, 10.0, 10.0, 59.99, 120.0, 1440.0, 12960.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rdd = spark.sparkContext.parallelize(values, 3)
    edges, counts = rdd.histogram(40)
    ours = sorted((r.bucket, r.lo, r.n) for r in histogram_uniform(spark, df, "x", 40).collect())
    assert [n for _, _, n in ours] == counts
    assert all(abs(lo - e) < 1e-9 for (_, lo, _), e in zip(ours, edges))
    _, edge_counts = rdd.histogram([float(e) for e in GAP_EDGES])
    assert [r.n for r in sorted(histogram_edges(spark, df, "x").collect(), key=lambda r: r.bucket)] == edge_counts

    from pyspark.mllib.linalg import Vectors
    from pyspark.mllib.stat import Statistics

    summary = Statistics.colStats(rdd.map(lambda v: Vectors.dense([v])))
    stats = column_stats(df, "x").collect()[0]
    assert stats.n == summary.count()
    assert abs(stats.mean - summary.mean()[0]) < 1e-9
    assert abs(stats.variance - summary.variance()[0]) < 1e-6
    assert stats.min == summary.min()[0] and stats.max == summary.max()[0]
    assert stats.n_nonzero == summary.numNonzeros()[0]


def test_sql_over_logs_with_bound_parameters_and_view_name(spark):
    from tessera.plans.logs import query_logs

    events = logops.parse_logs(raw_df(spark, RAW_LOGS))
    sql = "SELECT user_id, count(*) AS n FROM IDENTIFIER(:view) WHERE content_type = :kind GROUP BY user_id"
    got = {r.user_id: r.n for r in query_logs(spark, events, sql, {"kind": "V"}, name="viewing").collect()}
    assert got == {"192.0.2.1": 2, "192.0.2.2": 2, "192.0.2.3": 1}


def test_quoted_csv_with_header_reads_doubled_quotes(spark, scratch_dir):
    from tessera.sources import delimited

    # A made-up manifest row whose name holds a comma and doubled quotes.
    path = f"{scratch_dir}/manifest.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write('pclass,name,sex,age,sibsp,parch,ticket,fare,cabin,embarked\r\n')
        f.write('3,"Roe, Mrs. Ann (Annie"")""",female,,0,0,A/1 100,7.5,,Q\r\n')
    schema = (
        "pclass int, name string, sex string, age double, sibsp int, parch int, ticket string, "
        "fare double, cabin string, embarked string"
    )
    row = delimited.read_fields(spark, path, schema, header=True).collect()[0]
    assert row.name == 'Roe, Mrs. Ann (Annie")"' and row.age is None and row.cabin is None
    assert row.embarked == "Q" and row.fare == 7.5
