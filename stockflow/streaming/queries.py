"""Runnable streaming queries: each replays the raw feed of one folder through
its streaming job in two installments, stopping after the first and resuming
from the checkpoint for the second, and returns the final result read from the
sink. Run folders come from ``stockflow.sources.warehouse``."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators.ids import max_key
from stockflow.schemas import SALES
from stockflow.sources.committed import read_batches
from stockflow.sources.tables import read_table, write_snapshot
from stockflow.sources.warehouse import new_run_dir
from stockflow.streaming import jobs
from stockflow.streaming.replay import replay_as_files, split_at_midpoint

# Rows of a replayed file, and the fewest files of an installment.
ROWS_PER_FILE = 1_000_000
MIN_FILES = 4
# Most files of a micro-batch of windowed totals: until the batch ends, their state keeps all its sales.
WINDOWED_FILES = 8


def _replay_and_run(df: DataFrame, order_by: list[str], split_col: str, run: str, start) -> None:
    """Replay ``df`` in two installments of at least two micro-batches each;
    ``start(source_glob, files_per_batch)`` runs the job to the end of what has
    arrived, resuming from its checkpoint each time."""
    mtime, files = 0, max(MIN_FILES, math.ceil(df.count() / 2 / ROWS_PER_FILE))
    for i, part in enumerate(split_at_midpoint(df, split_col)):
        mtime = replay_as_files(part, order_by, f"{run}/source/{i}", files, mtime)
        start(f"{run}/source/*", math.ceil(files / 2))


def _in_file_order(df: DataFrame) -> DataFrame:
    return df.withColumn("_pos", F.monotonically_increasing_id())


def stream_ingest_sale_events(spark: SparkSession, d: str) -> DataFrame:
    run = new_run_dir(spark, "stream_ingest_sale_events")
    products = read_table(spark, d, "products")
    feed = _in_file_order(read_table(spark, d, "sale_events"))
    _replay_and_run(feed, ["_pos"], "_pos", run, lambda src, n: jobs.ingest_sales_stream(
        spark, src, products, f"{run}/sink", f"{run}/checkpoint", max_files=n))
    return read_batches(spark, f"{run}/sink", "sales", SALES).drop("batch_id")


def stream_record_sales(spark: SparkSession, d: str) -> DataFrame:
    run = new_run_dir(spark, "stream_record_sales")
    products, lots = read_table(spark, d, "products"), read_table(spark, d, "stock_lots")
    feed = read_table(spark, d, "sale_events")
    _replay_and_run(feed, ["received_at", "sale_id"], "received_at", run, lambda src, n: jobs.record_sales_stream(
        spark, src, products, lots, f"{run}/sink", f"{run}/checkpoint", max_files=n))
    return jobs.read_sink(spark, f"{run}/sink", "sale_id long, product_id long, stock_id long, quantity int, "
                          "fulfilled boolean, balance_after int", "applied").drop("batch_id")


def stream_decide_orders(spark: SparkSession, d: str) -> DataFrame:
    run = new_run_dir(spark, "stream_decide_orders")
    products, lots = read_table(spark, d, "products"), read_table(spark, d, "stock_lots")
    feed, last = read_table(spark, d, "order_requests"), max_key(read_table(spark, d, "sale_events"), "sale_id")
    _replay_and_run(feed, ["ordered_at", "order_id"], "ordered_at", run, lambda src, n: jobs.decide_orders_stream(
        spark, src, products, lots, last, f"{run}/sink", f"{run}/checkpoint", max_files=n))
    return jobs.read_sink(spark, f"{run}/sink", "order_id long, product_id long, quantity int, outcome string",
                          "decided").drop("batch_id")


def stream_apply_stock_updates(spark: SparkSession, d: str) -> DataFrame:
    run = new_run_dir(spark, "stream_apply_stock_updates")
    lots, feed = read_table(spark, d, "stock_lots"), _in_file_order(read_table(spark, d, "stock_updates"))
    _replay_and_run(feed, ["_pos"], "_pos", run, lambda src, n: jobs.apply_stock_updates_stream(
        spark, src, lots, f"{run}/sink", f"{run}/checkpoint", max_files=n))
    kept = jobs.read_sink(spark, f"{run}/sink", "stock_id long, quantity int, changed_at timestamp_ntz, updates long")
    snapshot = write_snapshot(jobs.lots_from_updates(lots, jobs.latest_per_key(kept, ["stock_id"])), f"{run}/stock_lots")
    return snapshot.select("stock_id", "product_id", "quantity", "updates")


def stream_low_stock_alerts(spark: SparkSession, d: str) -> DataFrame:
    run = new_run_dir(spark, "stream_low_stock_alerts")
    lots, products = read_table(spark, d, "stock_lots"), read_table(spark, d, "products")
    feed = _in_file_order(read_table(spark, d, "stock_updates"))
    _replay_and_run(feed, ["_pos"], "_pos", run, lambda src, n: jobs.low_stock_alerts_stream(
        spark, src, lots, products, f"{run}/alerts", f"{run}/checkpoint", max_files=n))
    return jobs.read_sink(spark, f"{run}/alerts", "update_id long, stock_id long, product_id long, quantity int, "
                          "message string").drop("batch_id")


def stream_product_status(spark: SparkSession, d: str) -> DataFrame:
    run = new_run_dir(spark, "stream_product_status")
    lots, products = read_table(spark, d, "stock_lots"), read_table(spark, d, "products")
    feed = read_table(spark, d, "stock_updates")
    _replay_and_run(feed, ["changed_at", "update_id"], "changed_at", run, lambda src, n: jobs.product_status_stream(
        spark, src, lots, f"{run}/status", f"{run}/checkpoint", max_files=n))
    status = jobs.latest_per_key(jobs.read_sink(
        spark, f"{run}/status", "product_id long, status string, active_total long"), ["product_id"])
    new_status = status.select("product_id", F.col("status").alias("_new"))
    write_snapshot(products.join(new_status, "product_id", "left").withColumn(
        "status", F.coalesce("_new", "status")).drop("_new"), f"{run}/products")
    return status.select("product_id", "status", "active_total")


def stream_weekly_sales(spark: SparkSession, d: str) -> DataFrame:
    run = new_run_dir(spark, "stream_weekly_sales")
    feed = read_table(spark, d, "sale_events")
    _replay_and_run(feed, ["received_at", "sale_id"], "received_at", run, lambda src, n: jobs.weekly_sales_stream(
        spark, src, f"{run}/weekly", f"{run}/checkpoint", max_files=min(n, WINDOWED_FILES)))
    weekly = jobs.latest_per_key(jobs.read_sink(
        spark, f"{run}/weekly", "week_start date, revenue decimal(20,2), units_sold long, sale_count long"), ["week_start"])
    return weekly.select("week_start", F.date_add("week_start", 6).alias("week_end"), "revenue", "units_sold",
                         "sale_count")


def stream_daily_revenue_by_method(spark: SparkSession, d: str) -> DataFrame:
    run = new_run_dir(spark, "stream_daily_revenue_by_method")
    feed = read_table(spark, d, "sale_events")
    _replay_and_run(feed, ["received_at", "sale_id"], "received_at", run,
                    lambda src, n: jobs.daily_revenue_by_method_stream(spark, src, f"{run}/daily", f"{run}/checkpoint",
                                                                       max_files=min(n, WINDOWED_FILES)))
    return jobs.latest_per_key(jobs.read_sink(
        spark, f"{run}/daily", "day date, payment_method string, revenue decimal(20,2), sale_count long"), ["day", "payment_method"]).select(
        "day", "payment_method", "revenue", "sale_count")


def stream_hot_products(spark: SparkSession, d: str) -> DataFrame:
    run = new_run_dir(spark, "stream_hot_products")
    feed = read_table(spark, d, "sale_events")
    _replay_and_run(feed, ["received_at", "sale_id"], "received_at", run,
                    lambda src, n: jobs.daily_product_units_stream(spark, src, f"{run}/daily", f"{run}/checkpoint",
                                                                   max_files=min(n, WINDOWED_FILES)))
    daily = jobs.latest_per_key(jobs.read_sink(
        spark, f"{run}/daily", "day date, product_id long, units long"), ["day", "product_id"])
    return jobs.hot_products(daily)
