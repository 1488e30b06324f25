"""The daily merge is idempotent and order-independent."""

import os
import tempfile

from tessera.operators import logs as logops
from tessera.plans import deliveries, logs
from tessera.sources import delimited
from tessera.streaming import aggregates, ingest, merge

from .conftest import data_root


def rows(df):
    return sorted(tuple(r) for r in df.select(*logops.EVENT_COLUMNS).collect())


def test_batches_out_of_order_and_twice_equal_one_parse(spark):
    src = os.path.join(data_root(), "odd")
    raw = logs.raw_lines(spark, src)
    table = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "events")
    dates = merge.delivery_dates(raw)
    assert len(dates) > 2
    order = list(reversed(dates)) + dates[:2]
    merge.apply_batches(spark, raw, table, order)
    assert rows(merge.read_table(spark, table)) == rows(logs.parse_logs(spark, src))
    day_folders = [d for d in os.listdir(table) if d.startswith("day=")]
    assert day_folders and all(
        all(sub.startswith("delivery=") for sub in os.listdir(os.path.join(table, d)) if not sub.startswith("."))
        for d in day_folders
    )


def test_files_of_one_delivery_merge_one_by_one(spark):
    raw = logs.raw_lines(spark, os.path.join(data_root(), "odd"))
    date = merge.delivery_dates(raw)[1]
    one = raw.where(merge.delivery_date() == date)
    table = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "events")
    files = [r[0] for r in one.select("src_file").distinct().collect()]
    for name in [*files, files[0]]:
        merge.merge_batch(spark, one.where(one.src_file == name), table)
    assert rows(merge.read_table(spark, table)) == rows(logops.parse_logs(one))


def same(got, want):
    """Equal rows in the columns of ``got``."""
    return sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(got.columns).collect()))


def test_ingest_and_its_aggregates_keep_late_lines_and_drop_copies(spark):
    src = os.path.join(data_root(), "odd")
    raw = logs.raw_lines(spark, src)
    dates = merge.delivery_dates(raw)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Later deliveries come first, one comes twice, and the first batch is run again.
    for n, date in enumerate([*reversed(dates), dates[0]]):
        raw.where(merge.delivery_date() == date).write.parquet(f"{work}/inbox/{n}")
        lines = ingest.read_delivered_lines(spark, f"{work}/inbox/*", 100)
        ingest.start_ingest(lines, f"{work}/events", f"{work}/rejects", f"{work}/progress",
                            rollups=list(aggregates.ROLLUPS)).awaitTermination()
    ingest.ingest_batch(spark, raw.where(merge.delivery_date() == dates[-1]), 0, f"{work}/events", f"{work}/rejects",
                        list(aggregates.ROLLUPS))
    assert rows(ingest.read_events(spark, f"{work}/events")) == rows(logops.parse_logs(raw))
    # What follows from an event's time is not stored.
    assert set(spark.read.parquet(f"{work}/events").columns) == {
        "src_file", "line_no", "user_id", "ts", "content_type", "content_id", "received_at", "batch_id"}
    table = f"{work}/events"
    assert same(aggregates.daily_active_users(spark, table), logs.daily_active_users(spark, src))
    assert same(aggregates.viewing_sessions(spark, table), logs.viewing_sessions(spark, src))
    events = logops.parse_logs(raw)
    assert same(aggregates.item_counts(spark, table), events.groupBy("content_id").count().withColumnRenamed("count", "n"))
    windows = aggregates.events_per_window(spark, table).collect()
    assert sum(r.n_events for r in windows) == events.count()
    assert sum(r.n for r in aggregates.first_seen(spark, table).collect()) == events.count()


def test_delimited_text_keeps_empty_and_null_apart(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "fields")
    values = [("a", ""), ("b", None), ("c", ' "x", y '), ("d", "one\rtwo"), ("e", "one\ntwo")]
    delimited.write_fields(spark.createDataFrame(values, "k string, v string"), path)
    assert sorted(tuple(r) for r in delimited.read_fields(spark, path, "k string, v string").collect()) == values


def test_delivered_lines_are_shuffled_once(spark, tmp_path, capsys):
    table = str(tmp_path / "events")
    spark.createDataFrame([], ingest.KEYS_SCHEMA).write.parquet(ingest.keys_path(table))
    # A made-up line.
    batch = spark.createDataFrame([("collector01/tvlog_20140901_1.log", 1, "x", None)], ingest.LINES_SCHEMA)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ingest.new_lines(spark, batch, 0, table).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = capsys.readouterr().out
    # One for the lines, and one for the stored keys.
    assert plan.count("Exchange hashpartitioning") == 2, plan


def test_tasks_count_the_deliveries_of_a_bounded_number_of_lines(spark, tmp_path, monkeypatch):
    """Made-up lines 0 to 999 of one file; the second batch brings the last 400 again, a minute later."""
    spark.range(1000).selectExpr("'a.log' AS src_file", "id AS line_no").write.parquet(f"{tmp_path}/view_log_lines.parquet")
    spark.sql("SELECT * FROM VALUES (1, 'a.log', 0L, 999L, TIMESTAMP_NTZ '2014-09-01 00:00:00'),"
              " (2, 'a.log', 600L, 999L, TIMESTAMP_NTZ '2014-09-01 00:01:00')"
              " AS t(batch_id, src_file, first_line, last_line, delivered_at)").write.parquet(f"{tmp_path}/delivery_batches.parquet")
    monkeypatch.setattr(deliveries, "LINES_PER_TASK", 50)
    found = deliveries.late_line_duplicates(spark, str(tmp_path))
    assert ", 21), REPARTITION_BY_NUM" in found._jdf.queryExecution().toString()
    assert [tuple(r) for r in found.collect()] == [("a.log", 1000, 400, 400, 0, 60.0, 60.0)]
