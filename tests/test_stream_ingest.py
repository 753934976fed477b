"""The streamed sales feed: each sale once, without keyed state."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from stockflow.schemas import RAW, SALES
from stockflow.sources.committed import read_batches
from stockflow.streaming import jobs
from stockflow.streaming.replay import replay_as_files

DAY = dt.datetime(2024, 5, 1)


def sale(sale_id, product_id=1, total="5.00", method=" Cash"):
    row = dict.fromkeys(RAW["sale_events"].fieldNames())
    return row | {"sale_id": sale_id, "product_id": product_id, "quantity": 1, "payment_method": method,
                  "total": None if total is None else Decimal(total), "sold_at": DAY, "received_at": DAY}


def frame(spark, rows):
    fields = RAW["sale_events"]
    return spark.createDataFrame([tuple(r[f] for f in fields.fieldNames()) for r in rows], fields)


def test_copies_far_apart_count_once_and_leave_no_state(spark, scratch):
    run = f"{scratch}/ingest_once"
    products = spark.createDataFrame([(1,), (2,)], "product_id long")
    # Made up for the test: copies within a batch, in the next one and after a restart; one sale without an id.
    batches = [[sale(1), sale(1), sale(900), sale(7, product_id=99), sale(None)],
               [sale(2), sale(1), sale(7, product_id=99)],
               [sale(900), sale(3, total=None), sale(None), sale(-5)],
               [sale(3, total=None), sale(2), sale(4)]]
    modified = 0
    for n, rows in enumerate(batches):
        modified = replay_as_files(frame(spark, rows), ["sale_id"], f"{run}/source/{n}", 1, modified)
        jobs.ingest_sales_stream(spark, f"{run}/source/*", products, f"{run}/sink", f"{run}/checkpoint")

    accepted = read_batches(spark, f"{run}/sink", "sales", SALES).collect()
    assert sorted((r["sale_id"] for r in accepted), key=str) == sorted([1, 900, None, 2, -5, 4], key=str)
    assert {r["payment_method"] for r in accepted} == {"cash"}
    rejected = jobs.read_sink(spark, f"{run}/sink", "sale_id long, reasons array<string>", "quarantine").collect()
    assert sorted((r["sale_id"], r["reasons"]) for r in rejected) == [(3, ["total:null"]), (7, ["product_id:unknown"])]
    assert not os.path.exists(f"{run}/checkpoint/state")


@pytest.mark.parametrize("known, arriving, new", [
    ([], [1, 1, None], {1, None}),
    ([1, 5, None], [None, 5, 6], {6}),
    ([1, 2], [], set()),
    ([None], [None, None], set()),
])
def test_first_arrivals(spark, known, arriving, new):
    seen = spark.createDataFrame([(k,) for k in known], "id long")
    batch = spark.createDataFrame([(k, "x") for k in arriving], "id long, note string")
    found = jobs.first_arrivals(batch, seen, "id").collect()
    assert len(found) == len(new) and {r["id"] for r in found} == new


def test_a_large_history_is_filtered_before_it_is_shuffled(spark, scratch):
    path = f"{scratch}/ingest_history"
    spark.range(200_000).withColumnRenamed("id", "sale_id").write.parquet(path)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0"}
    batch = spark.range(199_990, 200_010).withColumnRenamed("id", "sale_id").persist()
    batch.count()
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = jobs.first_arrivals(batch, spark.read.parquet(path), "sale_id")
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert "might_contain" in plan or "bloomfilter" in plan.lower()
        assert sorted(r["sale_id"] for r in found.collect()) == list(range(200_000, 200_010))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
        batch.unpersist()
