"""Every analysis against its reference SQL on the project tables, and checks of the plans."""

import os

import pytest

from tessera.plans import audience, deliveries, logs, passengers, reports, text
from tessera.plans.reference_sql import available
from .conftest import data_root

ANALYSES = {
    **{name: getattr(logs, name) for name in [
        "parse_logs", "log_parse_rejects", "log_etl", "log_csv_roundtrip", "log_records_roundtrip",
        "gap_numbers_roundtrip", "log_line_sample", "event_sample_hashed", "stratified_log_sample",
        "log_sample_audit", "log_profile", "top_users", "top_items", "events_per_user",
        "events_per_item", "content_type_share_per_user", "item_reach", "log_distinct_counts",
        "log_time_range", "daily_active_users", "daily_content_type_mix", "hourly_viewing_profile",
        "minute_of_day_profile", "top_items_per_day", "new_users_per_day", "user_retention",
        "first_seen_every_day", "late_arrivals", "weekly_active_users", "item_daily_trend",
        "event_gaps", "gap_statistics", "user_gap_stats",
        "gap_histogram_uniform", "gap_histogram_edges", "gap_histograms", "gap_quantiles",
        "viewing_sessions", "sql_over_logs", "first_seen_day",
    ]},
    **{name: getattr(deliveries, name) for name in ["collector_transport_delay", "late_line_duplicates", "daily_figures_restated"]},
    **{name: getattr(audience, name) for name in [
        "peak_concurrent_viewers", "session_length_histogram", "next_item_watched", "items_watched_together",
    ]},
    **{name: getattr(reports, name) for name in [
        "first_seen_report_lines", "histogram_report_lines", "top_list_report_lines", "word_report_lines",
    ]},
    **{name: getattr(text, name) for name in [
        "text_line_count", "raw_word_count", "clean_word_count", "sorted_word_count", "top_words",
        "space_word_count", "space_clean_word_count", "space_sorted_word_count", "text_line_sample",
        "sampled_word_count", "word_extraction", "word_file_roundtrip", "word_length_distribution",
        "long_words", "stratum_fractions", "stratified_word_sample", "sample_audit", "sample_totals",
        "word_count_per_work", "vocabulary_size_per_work", "word_collocations",
    ]},
    **{name: getattr(passengers, name) for name in [
        "passenger_csv_load", "passenger_profile", "passenger_counts_by_class_sex",
        "passenger_fare_histogram", "passenger_missing_values", "passenger_duplicate_listings",
    ]},
}

# The odd tables carry nulls, repeated rows and repeated keys.
ODD_CHECKED = [
    "parse_logs", "log_parse_rejects", "log_etl", "log_csv_roundtrip", "event_gaps", "gap_statistics",
    "viewing_sessions", "late_arrivals", "top_items", "log_sample_audit", "raw_word_count",
    "clean_word_count", "space_word_count", "vocabulary_size_per_work", "sorted_word_count",
    "passenger_csv_load", "passenger_profile", "passenger_missing_values", "passenger_duplicate_listings",
    "passenger_counts_by_class_sex", "collector_transport_delay", "late_line_duplicates", "peak_concurrent_viewers",
    "session_length_histogram", "next_item_watched", "word_collocations",
    "daily_figures_restated", "items_watched_together",
]


def folder(name):
    return os.path.join(data_root(), name)


def test_every_reference_has_an_analysis():
    missing = [n for n in available() if n not in ANALYSES and not n.startswith(("stream_", "log_incremental"))]
    assert missing == []


def test_parse_reads_only_needed_columns(spark):
    plan = logs.parse_logs(spark, folder("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "received_at" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_no_python_functions_in_plans(spark):
    for name in ["parse_logs", "event_gaps", "viewing_sessions", "top_items_per_day"]:
        plan = ANALYSES[name](spark, folder("sf0.001"))._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_approximations_within_bounds(spark):
    where = folder("sf0.01")
    exact = {r.day: r.n_users for r in logs.daily_active_users(spark, where).collect()}
    for r in logs.approx_daily_users(spark, where).collect():
        assert r.n_users_est > 0 and abs(r.n_users_est - exact[r.day]) <= 0.1 * exact[r.day]
    gaps = sorted(r.gap_minutes for r in logs.event_gaps(spark, where).collect())
    n = len(gaps)
    for r in logs.approx_gap_quantiles(spark, where).collect():
        below = sum(1 for g in gaps if g < r.value)
        at_or_below = sum(1 for g in gaps if g <= r.value)
        assert below <= (r.p + 0.01) * n and at_or_below >= (r.p - 0.01) * n
    words = {r.work_id: r.n_words for r in text.vocabulary_size_per_work(spark, where).collect()}
    for r in text.approx_vocabulary_size(spark, where).collect():
        assert abs(r.n_words_est - words[r.work_id]) <= 0.05 * words[r.work_id]


def test_survival_model_quality_and_determinism(spark):
    where = folder("sf0.01")
    scored = passengers.passenger_survival_model(spark, where)
    rows = {r.passenger_id: r for r in scored.collect()}
    table = {r.passenger_id: r.survived for r in passengers.table(spark, where).collect()}
    assert set(rows) == set(table)
    assert all(0.0 <= r.survival_prob <= 1.0 and r.survived_pred == int(r.survival_prob >= 0.5) for r in rows.values())
    labelled = [(rows[k].survival_prob, rows[k].survived_pred, y) for k, y in table.items() if y is not None]
    accuracy = sum(1 for _, pred, y in labelled if pred == y) / len(labelled)
    pos = [p for p, _, y in labelled if y == 1]
    neg = [p for p, _, y in labelled if y == 0]
    auc = sum((1.0 if a > b else 0.5 if a == b else 0.0) for a in pos for b in neg) / (len(pos) * len(neg))
    assert auc >= 0.75 and accuracy >= 0.70
    again = {r.passenger_id: r.survival_prob for r in passengers.passenger_survival_model(spark, where).collect()}
    assert all(abs(again[k] - rows[k].survival_prob) < 1e-9 for k in rows)
