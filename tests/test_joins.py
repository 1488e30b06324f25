"""Joins on order, and rows in order, against comparing every pair. All rows are made up."""

import random

from pyspark.sql import functions as F

from tessera.operators.joins import as_of_join, interval_join
from tessera.operators.ranking import group_rank
from tessera.operators.sequences import consecutive


def test_as_of_join_finds_the_latest_reading(spark, scratch_dir):
    rng = random.Random(4)
    readings = {(rng.choice("ab"), rng.randrange(-500, 5000)): rng.randrange(100) for _ in range(80)}
    rows = [(i, rng.choice("abc"), rng.choice([None, rng.randrange(-900, 9000)])) for i in range(400)] + [(400, None, 5)]
    rows += [(500 + i, k, t) for i, (k, t) in enumerate(readings)]
    spark.createDataFrame(rows, "id int, k string, t long").write.parquet(f"{scratch_dir}/as_of")
    known = spark.createDataFrame([(k, t, v) for (k, t), v in readings.items()], "k string, t long, v int")
    got = {r.id: r.v for r in as_of_join(spark.read.parquet(f"{scratch_dir}/as_of"), known, "k", "t", "v", 100).collect()}
    want = {}
    for i, k, t in rows:
        before = [s for c, s in readings if c == k and t is not None and s <= t]
        want[i] = readings[k, max(before)] if before else None
    assert got == want
    none = as_of_join(spark.read.parquet(f"{scratch_dir}/as_of"), known.where("false"), "k", "t", "v", 100)
    assert none.count() == len(rows) and none.where("v IS NOT NULL").isEmpty()


def test_interval_join_finds_every_interval_of_any_width(spark):
    rng = random.Random(5)
    points = [(rng.choice("ab"), rng.randrange(-2000, 60_000)) for _ in range(300)] * 2
    spans = []
    for i in range(120):
        start = rng.randrange(-3000, 60_000)
        spans.append((i, rng.choice("abc"), start, start + rng.choice([-1, 0, 1, 511, 512, 4000, 50_000])))
    spans += [(200, "a", 0, 10 ** 15), (201, None, 0, 5)]
    p = spark.createDataFrame(points, "k string, at long")
    s = spark.createDataFrame(spans, "i int, k string, start long, stop long")
    got = sorted((r.k, r["at"], r.i) for r in interval_join(p, s, "k", "at", "start", "stop").collect())
    assert got == sorted((k, at, i) for k, at in points for i, key, a, z in spans if key == k and a <= at <= z)
    assert interval_join(p, s.where("false"), "k", "at", "start", "stop").isEmpty()


def test_rows_in_order_across_runs(spark):
    rng = random.Random(6)
    rows = [(rng.choice("aab"), t, rng.choice("xyz")) for t in rng.sample(range(5000), 500)] + [("c", 1, "x")]
    pairs = consecutive(spark.createDataFrame(rows, "k string, t long, v string"), "k", "t DIV 40", ["t"], "struct(t, v)")
    want = []
    for k in "abc":
        mine = sorted((t, v) for key, t, v in rows if key == k)
        want += list(zip(mine, mine[1:]))
    assert sorted((tuple(r.this), tuple(r.next)) for r in pairs.collect()) == sorted(want)


def test_rank_within_groups(spark):
    rows = [(g, n) for g, size in {"a": 700, "b": 1, "c": 30}.items() for n in range(size)]
    ranked = group_rank(spark.createDataFrame(rows, "g string, n int"), "g", [F.col("n").desc()])
    sizes = {"a": 700, "b": 1, "c": 30}
    assert all(r["rank"] == sizes[r.g] - r.n for r in ranked.collect()) and ranked.count() == len(rows)
