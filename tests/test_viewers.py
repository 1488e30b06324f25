"""Recommendations, pseudonyms and the approximate top list."""

import collections
import datetime as dt
import glob
import hashlib
import hmac
import os

import pytest

from tessera.operators.logs import parse_logs
from tessera.plans import jobs, logs, privacy, recommendations

from .conftest import data_root


def test_recommendations_are_new_to_the_viewer_and_as_good_as_the_most_watched(spark):
    where = os.path.join(data_root(), "sf0.01")
    early, late = collections.defaultdict(set), collections.defaultdict(set)
    cutoff = dt.datetime.combine(recommendations.CUTOFF, dt.time())
    for r in logs.parse_logs(spark, where).select("user_id", "content_id", "shifted_ts").collect():
        (early if r.shifted_ts < cutoff else late)[r.user_id].add(r.content_id)
    viewers = collections.Counter(i for items in early.values() for i in items)
    found = collections.defaultdict(list)
    for r in recommendations.item_recommendations(spark, where).orderBy("user_id", "rank").collect():
        found[r.user_id].append((r["rank"], r.content_id, r.score))
    assert set(found) == set(early)
    for user, rows in found.items():
        items = [i for _, i, _ in rows]
        assert len(set(items)) == len(items) == min(10, len(viewers) - len(early[user]))
        assert not early[user] & set(items) and set(items) <= set(viewers)
        assert [n for n, _, _ in rows] == list(range(1, len(rows) + 1))
        assert [s for _, _, s in rows] == sorted((s for _, _, s in rows), reverse=True)

    later = {u: late[u] - early[u] for u in early if late[u] - early[u]}
    hits = sum(bool(new & {i for _, i, _ in found[u]}) for u, new in later.items())
    usual = [i for i, _ in viewers.most_common()]
    plain = sum(bool(new & set([i for i in usual if i not in early[u]][:10])) for u, new in later.items())
    assert len(later) >= 200 and hits >= 0.9 * plain


def test_recommendations_follow_the_viewer_and_the_saved_model(spark, scratch_dir):
    """Made-up viewers of two kinds, who watch different items; one has watched nearly all."""
    rows = [(f"{kind}{v}", f"{kind}-item{i}") for kind in "pq" for v in range(60) for i in range(30) if (v * 7 + i) % 3]
    rows += [("all", f"{kind}-item{i}") for kind in "pq" for i in range(30) if (kind, i) != ("q", 4)]
    spark.createDataFrame(rows, "user_id string, content_id string").repartition(3).write.parquet(f"{scratch_dir}/seen")
    watched = spark.read.parquet(f"{scratch_dir}/seen")
    recommendations.fit(spark, watched, f"{scratch_dir}/model", segments=2)
    first = recommendations.recommend(spark, watched, f"{scratch_dir}/model").collect()
    assert all(r.content_id[0] == r.user_id[0] for r in first if r.user_id != "all" and r["rank"] <= 9)
    assert [r.content_id for r in first if r.user_id == "all"] == ["q-item4"]
    recommendations.fit(spark, watched, f"{scratch_dir}/model", segments=2)
    assert sorted(recommendations.recommend(spark, watched, f"{scratch_dir}/model").collect()) == sorted(first)


def test_no_events_no_recommendations(spark, scratch_dir):
    none = logs.events(spark, os.path.join(data_root(), "sf0.001")).where("false")
    assert recommendations.recommend_from_events(spark, none, f"{scratch_dir}/none").collect() == []


@pytest.mark.parametrize("secret", [b"sixteen bytes or", b"s" * 64, b"longer than a block " * 5])
def test_pseudonyms_are_keyed_hashes(spark, secret):
    users = ["203.0.113.7", "", "ñ", "203.0.113.7"]
    rows = spark.createDataFrame([(u,) for u in users], "u string")
    got = [tuple(r) for r in privacy.with_pseudonym(rows, "u", secret, "v").collect()]
    assert sorted(got) == sorted((u, hmac.new(secret, u.encode(), hashlib.sha256).hexdigest()) for u in users)


def test_release_job_hides_addresses_and_the_secret(spark, scratch_dir):
    where, secret = os.path.join(data_root(), "sf0.001"), "a made-up secret of a test"
    with open(f"{scratch_dir}/secret", "w", encoding="utf-8") as f:
        f.write(secret + "\n")
    jobs.main(["anonymous_release", "--input", where, "--output", f"{scratch_dir}/release", "--secret-file", f"{scratch_dir}/secret"])
    released = spark.read.parquet(f"{scratch_dir}/release")
    assert released.columns == ["viewer", "shifted_iso", "content_type", "content_id"]
    sizes = [sorted(r["count"] for r in rows.collect()) for rows in (
        released.groupBy("viewer").count(), logs.parse_logs(spark, where).groupBy("user_id").count())]
    assert sizes[0] == sizes[1]
    for path in glob.glob(f"{scratch_dir}/release/*"):
        with open(path, "rb") as f:
            assert secret.encode() not in f.read()
    plan = privacy.with_pseudonym(released, "viewer", secret.encode(), "v")._jdf.queryExecution().toString()
    assert secret not in plan and bytes(b ^ 0x36 for b in secret.encode()).hex() not in plan.lower()
    with pytest.raises(ValueError):
        privacy.with_pseudonym(released, "viewer", b"short", "v")


def test_top_items_stay_within_their_bounds_when_items_outgrow_the_sketch(spark, monkeypatch):
    where = os.path.join(data_root(), "sf0.01")
    monkeypatch.setattr(logs, "SKETCH_SHARES", 2)
    monkeypatch.setattr(logs, "SKETCH_ITEMS", 250)
    true = {r.content_id: r.n for r in logs.events_per_item(spark, where).collect()}
    total, usual = sum(true.values()), sorted(true.values(), reverse=True)
    found = {r.content_id: r.n_est for r in logs.approx_top_items(spark, where).collect()}
    error = 3.5 / 250 * total
    assert len(true) > 500 and len(found) <= 100
    assert all(abs(n - true[i]) <= error for i, n in found.items())
    assert all(i in found for i, n in true.items() if n > usual[99] + 2 * error)
    monkeypatch.undo()
    exact = {r.content_id: r.n_est for r in logs.approx_top_items(spark, where).collect()}
    assert all(abs(n - true[i]) <= 0.001 * total for i, n in exact.items())
    assert all(i in exact for i, n in true.items() if n > usual[99] + 0.002 * total)


def test_only_the_first_pages_of_a_list_are_copied(spark):
    pages = spark.range(1000).selectExpr("id AS page").selectExpr(f"{recommendations._COPIES_OF_PAGE} AS n")
    assert pages.agg({"n": "max"}).first()[0] == recommendations.COPIES
    assert pages.agg({"n": "sum"}).first()[0] < 1100


def test_events_with_copies_are_parsed_without_a_shuffle(spark, capsys):
    lines = [("a", 1, "203.0.113.9|02/Sep/2014|03:30:00|03|L|MADE_UP")] * 2 + [("a", 2, "no log line")]
    raw = spark.createDataFrame(lines, "src_file string, line_no long, line string")
    events = parse_logs(raw, copies=True)
    events.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert events.count() == 2 and events.distinct().collect() == parse_logs(raw).collect()
