"""Sales that reach the stream out of order are applied in order."""

from __future__ import annotations

import random

from frames import lots, products, sales
from stockflow.operators.sales import apply_sales
from stockflow.sources.warehouse import new_run_dir
from stockflow.streaming import jobs
from stockflow.streaming.replay import replay_as_files

RESULT = "sale_id long, product_id long, stock_id long, quantity int, fulfilled boolean, balance_after int"


def _run(spark, run, parts, catalog, stock, start=0, stamp=0):
    for k, rows in enumerate(parts, start):
        stamp = replay_as_files(sales(spark, rows), ["sale_id"], f"{run}/source/{k}", 1, stamp)
        jobs.record_sales_stream(spark, f"{run}/source/*", catalog, stock, f"{run}/sink", f"{run}/checkpoint",
                                 lateness="30 minutes")
    return stamp


def _applied(spark, run):
    return jobs.read_sink(spark, f"{run}/sink", RESULT, "applied").drop("batch_id")


def test_shuffled_sales_equal_the_batch(spark):
    run, rng = new_run_dir(spark, "reordered"), random.Random(3)
    catalog = products(spark, [(1, "A", 1, "active"), (2, "B", 1, "active"), (3, "C", 1, "active")])
    stock = lots(spark, [(7, 1, 60, "active"), (8, 2, 25, "active")])
    # Made up for the test: a sale every minute, each up to 25 minutes late, some twice, ties in time included.
    feed = [(n, rng.choice([1, 1, 1, 2, 3]), rng.randint(-2, 6), 1, n // 2 * 2) for n in range(90)]
    arriving = sorted(feed + feed[10:20], key=lambda r: r[4] + rng.randint(0, 25))
    parts = [arriving[:30], arriving[30:70], arriving[70:], [(999, None, 1, 1, 500)]]
    stamp = _run(spark, run, parts[:3], catalog, stock)
    assert 0 < _applied(spark, run).count() < len(feed)

    _run(spark, run, parts[3:], catalog, stock, 3, stamp)
    want = apply_sales(sales(spark, feed), stock).select(_applied(spark, run).columns)
    assert sorted(map(str, _applied(spark, run).collect())) == sorted(map(str, want.collect()))


def test_sales_later_than_promised_are_listed(spark):
    run = new_run_dir(spark, "too-late")
    catalog, stock = products(spark, [(1, "A", 1, "active"), (2, "B", 1, "active")]), lots(spark, [(7, 1, 10, "active")])
    parts = [[(1, 1, 2, 2, 100)], [(2, None, 1, 1, 300)], [(3, 1, 1, 1, 50), (4, 2, 0, 1, 60)], [(5, None, 1, 1, 600)]]
    _run(spark, run, parts, catalog, stock)
    assert {r["sale_id"]: r["balance_after"] for r in _applied(spark, run).collect()} == {1: 8, 4: 0}
    skipped = jobs.read_sink(spark, f"{run}/sink", "sale_id long, product_id long", "skipped")
    assert [r["sale_id"] for r in jobs.late_rows(skipped, _applied(spark, run), "sale_id").collect()] == [3]
