"""Streams keep the state of many products together; each product still has its own."""

from __future__ import annotations

from frames import at, frame, lots, products, sales
from stockflow.operators.sales import apply_sales
from stockflow.sources.warehouse import new_run_dir
from stockflow.streaming import jobs
from stockflow.streaming.replay import replay_as_files


def test_a_micro_batch_calls_the_state_function_once_a_bucket(spark):
    run, ids = new_run_dir(spark, "buckets"), range(1, 3001)
    catalog = products(spark, [(n, f"P{n}", 1, "active") for n in ids])
    stock = lots(spark, [(n, n, n % 7, "active") for n in ids if n % 5])
    feed = sales(spark, [(k * 3000 + n, n, 2 + k, 1, k) for k in range(3) for n in ids])
    stamp = 0
    for k in range(3):
        stamp = replay_as_files(feed.where(f"sale_id > {k * 3000} AND sale_id <= {(k + 1) * 3000}"), ["sale_id"], f"{run}/source/{k}", 1, stamp)
    jobs.record_sales_stream(spark, f"{run}/source/*", catalog, stock, f"{run}/sink", f"{run}/checkpoint")
    state = spark.read.format("statestore").load(f"{run}/checkpoint")
    assert state.count() <= jobs.BUCKETS
    got = jobs.read_sink(spark, f"{run}/sink", "sale_id long, stock_id long, fulfilled boolean, balance_after int", "applied").drop("batch_id")
    want = apply_sales(feed, stock).select(got.columns)
    assert got.count() == 9000 and got.exceptAll(want).isEmpty()


def test_statuses_follow_the_lots_of_each_product(spark, monkeypatch):
    monkeypatch.setattr(jobs, "BUCKETS", 2)
    run = new_run_dir(spark, "status-buckets")
    stock = lots(spark, [(1, 1, 5, "active"), (2, 1, 4, "active"), (3, 2, 5, "inactive"), (4, 3, 5, "active")])
    parts = [[(1, 1, None, 0, at(1)), (2, 3, None, 3, at(1))], [(3, 4, None, 0, at(2)), (4, 2, None, 0, at(3)), (5, 1, None, 9, at(0))]]
    stamp = 0
    for k, rows in enumerate(parts):
        stamp = replay_as_files(frame(spark, "stock_updates", rows), ["update_id"], f"{run}/source/{k}", 1, stamp)
    jobs.product_status_stream(spark, f"{run}/source/*", stock, f"{run}/sink", f"{run}/checkpoint")
    rows = jobs.read_sink(spark, f"{run}/sink", "product_id long, status string, active_total long").collect()
    assert sorted((r["batch_id"], r["product_id"], r["status"], r["active_total"]) for r in rows) == [
        (0, 1, "active", 4), (0, 2, "inactive", None), (1, 1, "inactive", 0), (1, 3, "inactive", 0)]
