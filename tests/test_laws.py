"""Invariants between analyses, and the statistical bounds of the samples, at sf0.01."""

import math
import os

import pytest

from tessera.operators.stats import GAP_EDGES
from tessera.plans import logs, text

from .conftest import data_root


@pytest.fixture(scope="module")
def where():
    return os.path.join(data_root(), "sf0.01")


def total(df, col="n"):
    return sum(r[col] for r in df.collect())


def within_5_sigma(observed, expected, variance):
    return abs(observed - expected) <= 5 * math.sqrt(variance) + 1e-9


def test_word_count_laws(spark, where):
    tokens = text.word_extraction(spark, where).count()
    assert total(text.clean_word_count(spark, where)) == tokens
    assert total(text.raw_word_count(spark, where)) == tokens
    assert total(text.word_count_per_work(spark, where)) == tokens
    assert abs(sum(r.share for r in text.word_length_distribution(spark, where).collect()) - 1.0) < 1e-9


def test_log_laws(spark, where):
    events = logs.parse_logs(spark, where)
    n_events = events.count()
    n_users = events.select("user_id").distinct().count()
    assert logs.event_gaps(spark, where).count() == n_events - n_users
    acct = logs.log_etl(spark, where).collect()
    assert sum(r.n_valid for r in acct) == n_events and all(r.n_rows >= r.n_lines for r in acct)
    keys = logs.raw_lines(spark, where).select("src_file", "line_no").distinct().count()
    assert logs.log_parse_rejects(spark, where).count() + n_events == keys
    assert total(logs.events_per_user(spark, where)) == n_events
    assert total(logs.new_users_per_day(spark, where), "n_new") == n_users


def test_histogram_laws(spark, where):
    gaps = [r.gap_minutes for r in logs.event_gaps(spark, where).collect()]
    assert total(logs.gap_histogram_uniform(spark, where)) == len(gaps)
    in_range = sum(1 for g in gaps if GAP_EDGES[0] <= g <= GAP_EDGES[-1])
    assert total(logs.gap_histogram_edges(spark, where)) == in_range


def test_uniform_sample_bounds(spark, where):
    n_lines = text.lines(spark, where).count()
    kept = text.text_line_sample(spark, where).count()
    assert within_5_sigma(kept, n_lines * 0.5, n_lines * 0.25)
    keys = logs.raw_lines(spark, where).select("src_file", "line_no").distinct().count()
    sampled = logs.log_line_sample(spark, where).count()
    assert within_5_sigma(sampled, keys * 0.001, keys * 0.001 * 0.999)
    hashed = logs.event_sample_hashed(spark, where)
    all_events = logs.parse_logs(spark, where).select("src_file", "line_no")
    assert hashed.select("src_file", "line_no").subtract(all_events).count() == 0


def test_stratified_sample_bounds(spark, where):
    audit = text.sample_audit(spark, where).collect()
    for r in audit:
        rate = 1.0 if r.n < 20 else 0.1 if r.n < 100 else 0.01
        if rate == 1.0:
            assert r.n_sampled == r.n
        else:
            assert within_5_sigma(r.n_sampled, r.n * rate, r.n * rate * (1 - rate))
    users = logs.log_sample_audit(spark, where).collect()
    for tier in (1.0, 0.1, 0.01):
        rows = [r for r in users if r.rate == tier]
        kept = sum(r.n_sampled for r in rows)
        expected = sum(r.n * tier for r in rows)
        assert within_5_sigma(kept, expected, sum(r.n * tier * (1 - tier) for r in rows))
        if tier == 1.0:
            assert all(r.n_sampled == r.n for r in rows)
