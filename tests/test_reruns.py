"""Reruns add nothing: the batch ingest on the same feed, and a streaming job
restarted on its checkpoint after the feed is consumed."""

from __future__ import annotations

import uuid

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from frames import lots, orders, products, sales
from stockflow.operators.lots import closing_lots, set_stock
from stockflow.plans import jobs
from stockflow.schemas import SALES
from stockflow.sources.committed import commit_batch, read_batches
from stockflow.sources.tables import read_table
from stockflow.sources.warehouse import new_run_dir
from stockflow.streaming import jobs as stream_jobs
from stockflow.streaming.replay import replay_as_files


def test_ingest_twice_appends_once(spark, sf001):
    feed, catalog = read_table(spark, sf001, "sale_events"), read_table(spark, sf001, "products")
    run = new_run_dir(spark, "ingest-rerun")
    table = f"{run}/sales"
    first = jobs.ingest_sale_events(feed, catalog, table, f"{run}/a")
    n = spark.read.parquet(table).count()
    jobs.ingest_sale_events(feed, catalog, table, f"{run}/b")
    assert spark.read.parquet(table).count() == n == first.output.count()
    assert spark.read.parquet(table).select("sale_id").distinct().count() == n


def test_stream_restart_after_the_end_writes_nothing(spark, sf001):
    run = new_run_dir(spark, f"stream-rerun-{uuid.uuid4().hex[:6]}")
    feed = read_table(spark, sf001, "sale_events")
    replay_as_files(feed, ["received_at", "sale_id"], f"{run}/source/0", files=3)
    args = (spark, f"{run}/source/*", f"{run}/weekly", f"{run}/checkpoint")
    counts = []
    for _ in range(2):
        stream_jobs.weekly_sales_stream(*args)
        counts.append(stream_jobs.read_sink(spark, f"{run}/weekly", "week_start date").count())
    assert counts[0] == counts[1] > 0


def test_a_half_written_batch_is_written_again_as_a_whole(spark):
    """The first attempt writes one table and fails in the second; the retry leaves each row once."""
    root = new_run_dir(spark, "write-batch")
    good, bad = spark.range(5), spark.range(5).select(F.raise_error(F.lit("executor lost")).cast("string").alias("x"))
    with pytest.raises(PySparkException):
        commit_batch(spark, root, 0, {"a": good, "b": bad})
    assert read_batches(spark, root, "a", good.schema).isEmpty()
    assert commit_batch(spark, root, 0, {"a": good, "b": good})
    assert not commit_batch(spark, root, 0, {"a": good, "b": good})
    assert commit_batch(spark, root, 1, {"a": good})
    assert [read_batches(spark, root, t, good.schema).count() for t in "ab"] == [10, 5]


def test_copies_and_late_sales_are_told_apart(spark):
    run = new_run_dir(spark, "late-rows")
    catalog, stock = products(spark, [(1, "A", 1, "active")]), lots(spark, [(7, 1, 10, "active")])
    parts = [[(1, 1, 2, 2, 10), (2, 1, 3, 3, 20)], [(1, 1, 2, 2, 10), (3, 1, 1, 1, 5), (4, 1, 4, 4, 30)]]
    stamp = 0
    for k, rows in enumerate(parts):
        stamp = replay_as_files(sales(spark, rows), ["received_at"], f"{run}/source/{k}", 1, stamp)
        stream_jobs.record_sales_stream(spark, f"{run}/source/*", catalog, stock, f"{run}/sink", f"{run}/checkpoint")
    applied = stream_jobs.read_sink(spark, f"{run}/sink", "sale_id long, balance_after int", "applied")
    skipped = stream_jobs.read_sink(spark, f"{run}/sink", "sale_id long, product_id long", "skipped")
    assert {r["sale_id"]: r["balance_after"] for r in applied.collect()} == {1: 8, 2: 5, 4: 1}
    assert [r["sale_id"] for r in stream_jobs.late_rows(skipped, applied, "sale_id").collect()] == [3]


def test_lot_snapshot_does_not_depend_on_arrival(spark, odd_dir):
    """Shuffled updates over several restarts give what all of them give in one batch."""
    run = new_run_dir(spark, "shuffled-updates")
    feed, stock = read_table(spark, odd_dir, "stock_updates"), read_table(spark, odd_dir, "stock_lots")
    stamp = 0
    for k in range(3):
        part = feed.filter(F.pmod(F.xxhash64("update_id"), F.lit(3)) == k)
        stamp = replay_as_files(part, [F.xxhash64("update_id", F.lit(1))], f"{run}/source/{k}", 2, stamp)
        stream_jobs.apply_stock_updates_stream(spark, f"{run}/source/*", stock, f"{run}/sink", f"{run}/checkpoint")
    kept = stream_jobs.read_sink(spark, f"{run}/sink", "stock_id long, quantity int, changed_at timestamp_ntz, updates long")
    got = stream_jobs.lots_from_updates(stock, stream_jobs.latest_per_key(kept, ["stock_id"]))
    want = closing_lots(stock, set_stock(feed, stock))
    columns = ["stock_id", "quantity", "updates"]
    assert sorted(map(tuple, got.select(columns).collect())) == sorted(map(tuple, want.select(columns).collect()))


def test_streamed_orders_get_new_sale_ids(spark):
    run = new_run_dir(spark, "order-ids")
    catalog, stock = products(spark, [(1, "A", 2, "active")]), lots(spark, [(7, 1, 10, "active")])
    stamp = 0
    for k, rows in enumerate([[(1, 1, 2, 1), (2, 1, 90, 2)], [(3, 1, 3, 5), (5, 1, 1, 6)]]):
        stamp = replay_as_files(orders(spark, rows), ["ordered_at"], f"{run}/source/{k}", 1, stamp)
        stream_jobs.decide_orders_stream(spark, f"{run}/source/*", catalog, stock, 500, f"{run}/sink", f"{run}/checkpoint")
    sold = read_batches(spark, f"{run}/sink", "sales", SALES).collect()
    assert sorted((r["sale_id"], r["quantity"]) for r in sold) == [(501, 2), (502, 3), (503, 1)]
