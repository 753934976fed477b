"""Batch jobs: each takes its input frames and a new output folder, writes the
snapshots and logs it is responsible for, and returns them read back.

A job writes every table below ``out_dir``; appends to a long-lived table take
that table's path explicitly. Results that several outputs derive from (the
fold, the decided orders) are written once and read back, so each output reads
files instead of re-running the fold, and a lost executor recomputes from them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.functions.columns import (
    LOW_STOCK_TEMPLATE, LOW_STOCK_THRESHOLD, canon, fits_money, in_domain, low_stock_message, reasons, ts_lit, week_start,
)
from stockflow.operators import (
    catalog, lots as lot_ops, merging, orders as order_ops, picking, planning, reports, retention, sales as sale_ops, stock_events as event_ops,
)
from stockflow.operators.fold import ORDER_EVENT, SALE_EVENT
from stockflow.operators.ids import assign_ids, max_key
from stockflow.operators.integrity import duplicated_keys
from stockflow.schemas import (
    CHANGE_ALERTS, MAX_TEXT, MOVEMENT_TYPES, PRODUCT_VERSIONS, SALES, SALES_DETAIL, STATUSES, WEEKLY_SALES,
)
from stockflow.sources.committed import commit_batch, commits, read_batches, read_newest
from stockflow.sources.tables import append_rows, read_or_empty, write_snapshot

# Parts of the stored version history; a run rewrites those with changed products.
HISTORY_PARTS = 64


@dataclass
class JobResult:
    """The job's main output and every table it wrote, by name."""

    output: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    counts: dict[str, int] = field(default_factory=dict)


def _write(out_dir: str, name: str, df: DataFrame) -> DataFrame:
    return write_snapshot(df, f"{out_dir}/{name}")


# Loading -----------------------------------------------------------------------------------

def load_product_catalog(products: DataFrame, out_dir: str) -> JobResult:
    """Clean catalog: repeated keys (every copy), missing or overlong names,
    missing or unfit prices and stray statuses are quarantined; status is
    written canonical."""
    dup = duplicated_keys(products, "product_id").withColumn("_dup", F.lit(True))
    checked = products.join(dup, "product_id", "left").withColumn("reasons", reasons(
        (F.col("_dup").isNotNull(), "product_id:duplicate"),
        (F.col("name").isNull(), "name:null"),
        (F.char_length("name") > MAX_TEXT, "name:length"),
        (F.col("price").isNull(), "price:null"),
        (F.col("price").isNotNull() & ~fits_money("price"), "price:range"),
        (F.col("status").isNotNull() & ~in_domain("status", STATUSES), "status:domain"),
    )).drop("_dup")
    checked = _write(out_dir, "_checked", checked)
    clean = checked.filter(F.size("reasons") == 0).select(
        "product_id", "name", "description", "price", canon("status").alias("status"), "registered_at")
    clean = _write(out_dir, "products", clean)
    rejected = _write(out_dir, "quarantine", checked.filter(F.size("reasons") > 0))
    counts = {"accepted": clean.count(), "rejected": rejected.count()}
    return JobResult(clean, {"products": clean, "quarantine": rejected}, counts)


def load_stock_lots(lots: DataFrame, products: DataFrame, out_dir: str) -> JobResult:
    """Clean lots: repeated keys, unknown products and stray statuses are
    quarantined; status is written canonical."""
    dup = duplicated_keys(lots, "stock_id").withColumn("_dup", F.lit(True))
    known = products.select(F.col("product_id").alias("_known")).distinct()
    checked = (lots.join(dup, "stock_id", "left").join(known, F.col("product_id") == F.col("_known"), "left")
               .withColumn("reasons", reasons(
                   (F.col("_dup").isNotNull(), "stock_id:duplicate"),
                   (F.col("_known").isNull(), "product_id:unknown"),
                   (F.col("status").isNotNull() & ~in_domain("status", STATUSES), "status:domain"),
               )).drop("_dup", "_known"))
    checked = _write(out_dir, "_checked", checked)
    clean = _write(out_dir, "stock_lots", checked.filter(F.size("reasons") == 0).select(
        "stock_id", "product_id", "quantity", "updated_at", canon("status").alias("status")))
    rejected = _write(out_dir, "quarantine", checked.filter(F.size("reasons") > 0))
    return JobResult(clean, {"stock_lots": clean, "quarantine": rejected})


def load_stock_movements(movements: DataFrame, products: DataFrame, out_dir: str) -> JobResult:
    """Clean movement log: repeated keys, unknown products and stray types are
    quarantined; the type is written canonical."""
    dup = duplicated_keys(movements, "movement_id").withColumn("_dup", F.lit(True))
    known = products.select(F.col("product_id").alias("_known")).distinct()
    checked = (movements.join(dup, "movement_id", "left")
               .join(known, F.col("product_id") == F.col("_known"), "left")
               .withColumn("reasons", reasons(
                   (F.col("_dup").isNotNull(), "movement_id:duplicate"),
                   (F.col("_known").isNull(), "product_id:unknown"),
                   (~in_domain("movement_type", MOVEMENT_TYPES), "movement_type:domain"),
               )).drop("_dup", "_known"))
    checked = _write(out_dir, "_checked", checked)
    clean = _write(out_dir, "stock_movements", checked.filter(F.size("reasons") == 0).select(
        "movement_id", "product_id", "quantity_change", canon("movement_type").alias("movement_type"), "moved_at"))
    rejected = _write(out_dir, "quarantine", checked.filter(F.size("reasons") > 0))
    return JobResult(clean, {"stock_movements": clean, "quarantine": rejected})


def ingest_sale_events(sale_events: DataFrame, products: DataFrame, sales_table: str, out_dir: str) -> JobResult:
    """Append the feed's accepted sales to ``sales_table`` once: copies collapse,
    rejected sales go to quarantine with reasons, and sale ids already in the
    table are skipped, so a rerun on the same feed appends nothing."""
    spark = sale_events.sparkSession
    checked = _write(out_dir, "_checked", sale_ops.sale_rejections(sale_ops.dedupe_sales(sale_events), products))
    accepted = sale_ops.accepted_sales(checked)
    existing = read_or_empty(spark, sales_table, SALES).select("sale_id")
    append_rows(accepted.join(existing, "sale_id", "left_anti"), sales_table)
    rejected = _write(out_dir, "quarantine", checked.filter(F.size("reasons") > 0))
    return JobResult(accepted, {"sales": spark.read.schema(SALES).parquet(sales_table), "quarantine": rejected})


def load_sales_detail(sale_events: DataFrame, products: DataFrame, detail_table: str, out_dir: str) -> JobResult:
    """Append new sales to the sales detail table; sales that it has already are
    skipped, and those that it cannot hold are quarantined with every reason."""
    spark = sale_events.sparkSession
    checked = _write(out_dir, "_checked", reports.sales_detail_checked(sale_events, products))
    valid = F.size("reasons") == 0
    present = read_or_empty(spark, detail_table, SALES_DETAIL).select("sale_id")
    append_rows(checked.filter(valid).drop("reasons").join(present, "sale_id", "left_anti"), detail_table)
    rejected = _write(out_dir, "quarantine", checked.filter(~valid))
    return JobResult(checked.select("sale_id", valid.alias("loaded"), "reasons"),
                     {"sales_detail": spark.read.schema(SALES_DETAIL).parquet(detail_table), "quarantine": rejected})


# Stock and sales ---------------------------------------------------------------------------

def _log_alerts(alerts: DataFrame, key: list[str], log_table: str | None, out_dir: str) -> DataFrame:
    """Append alerts to the change alert log in the order of ``key`` and return them.
    Their ids continue after the log's largest, so runs never repeat an id. Without a
    ``log_table`` the run starts a log of its own."""
    log_table = log_table or f"{out_dir}/change_alert_log"
    last = max_key(read_or_empty(alerts.sparkSession, log_table, CHANGE_ALERTS), "alert_id")
    numbered = _write(out_dir, "change_alerts", assign_ids(alerts, "alert_id", key, last))
    append_rows(numbered.select(CHANGE_ALERTS.fieldNames()), log_table)
    return numbered


def _with_status(products: DataFrame, status: DataFrame, out_dir: str) -> DataFrame:
    """The next catalog: products in ``status`` take their new status, others stay."""
    new = status.select("product_id", F.col("status").alias("_new"))
    return _write(out_dir, "products", products.join(new, "product_id", "left").withColumn(
        "status", F.coalesce("_new", "status")).select(products.columns))


def record_sales(sale_events: DataFrame, lots: DataFrame, products: DataFrame, movements: DataFrame,
                 out_dir: str, threshold: int = LOW_STOCK_THRESHOLD, template: str = LOW_STOCK_TEMPLATE,
                 literal_status: bool = False, alert_log: str | None = None) -> JobResult:
    """Apply a batch of sales to stock: the fold runs once and is
    written; the lot snapshot, movements, alerts, statuses, the next catalog and the
    sales rows are all derived from that file. ``alert_log`` is the table that
    alerts are appended to."""
    applied = _write(out_dir, "_applied", sale_ops.fold_sales(sale_events, lots, products))
    closing = sale_ops.closing_balances(applied)
    lots_after = _write(out_dir, "stock_lots", sale_ops.lots_after_sales(lots, closing))
    moves = sale_ops.movements_of(applied, "received_at", "sold_at")
    moves = assign_ids(moves, "movement_id", ["received_at", "sale_id"], max_key(movements, "movement_id")).select(
        "movement_id", "product_id", "quantity_change", "movement_type",
        F.coalesce("sold_at", "received_at").alias("moved_at"))
    moves = _write(out_dir, "movements", moves)
    alerts = sale_ops.sale_change_alerts(applied, products, threshold, template)
    alerts = _log_alerts(alerts, ["received_at", "sale_id"], alert_log, out_dir)
    status = _write(out_dir, "status", sale_ops.status_after_sales(products, lots_after, literal_status))
    catalog_after = _with_status(products, status, out_dir)
    sales_rows = _write(out_dir, "sales", sale_ops.conform_sales(applied))
    output = lots_after.select("stock_id", "product_id", "quantity", "touched")
    return JobResult(output, {"applied": applied, "stock_lots": lots_after, "movements": moves,
                              "change_alerts": alerts, "status": status, "products": catalog_after,
                              "sales": sales_rows})


def process_orders(orders: DataFrame, products: DataFrame, lots: DataFrame, movements: DataFrame, sales: DataFrame,
                   out_dir: str, literal: bool = False, threshold: int = LOW_STOCK_THRESHOLD,
                   template: str = LOW_STOCK_TEMPLATE, alert_log: str | None = None) -> JobResult:
    """Decide orders in order and post the accepted ones: lots deducted (once, or
    twice in literal mode), one sale each priced at the current
    price, their movements, change alerts for deductions below ``threshold`` and
    the status of products whose lots were deducted."""
    decided = _write(out_dir, "_decided", order_ops.decide_orders(orders, products, lots, literal))
    steps = order_ops.order_deductions(decided)
    last = steps.groupBy("stock_id").agg(F.max_by("balance_after", F.struct("ordered_at", "order_id", "step"))
                                         .alias("_closing"), F.max("ordered_at").alias("_stamp"))
    lots_after = _write(out_dir, "stock_lots", lots.join(last, "stock_id", "left").select(
        "stock_id", "product_id", F.coalesce("_closing", "quantity").cast("int").alias("quantity"),
        F.greatest("updated_at", "_stamp").alias("updated_at"), "status", F.col("_closing").isNotNull().alias("touched")))
    moves = assign_ids(order_ops.order_movements(decided, literal), "movement_id",
                       ["moved_at", "order_id", "step"], max_key(movements, "movement_id")).select(
        "movement_id", "product_id", "quantity_change", "movement_type", "moved_at")
    moves = _write(out_dir, "movements", moves)
    new_sales = order_ops.order_sales(decided).withColumnRenamed("sale_id", "order_id")
    new_sales = assign_ids(new_sales, "sale_id", ["sold_at", "order_id"], max_key(sales, "sale_id")).select(
        "sale_id", "order_id", "product_id", "quantity", "total", "sold_at", "payment_method")
    posted = _write(out_dir, "posted_orders", new_sales)
    new_sales = _write(out_dir, "sales", posted.select(*sale_ops.SALE_COLUMNS))
    low = steps.filter(F.col("balance_after") < threshold).join(products.select("product_id", "name"),
                                                                "product_id", "left")
    alerts = low.select("order_id", "step", "product_id", "stock_id",
                        low_stock_message("name", "balance_after", template).alias("message"),
                        F.col("ordered_at").alias("alerted_at"))
    alerts = _log_alerts(alerts, ["alerted_at", "order_id", "step"], alert_log, out_dir)
    status = _write(out_dir, "status", lot_ops.product_status(
        products, lots_after, lots_after.filter("touched").select("product_id"), literal))
    catalog_after = _with_status(products, status, out_dir)
    output = decided.select("order_id", "product_id", "quantity", "outcome", "unit_price", "amount",
                            "balance_after", "stock_id")
    return JobResult(output, {"decided": decided, "stock_lots": lots_after, "movements": moves,
                              "posted_orders": posted, "sales": new_sales, "change_alerts": alerts,
                              "status": status, "products": catalog_after})


def order_pick_list(orders: DataFrame, products: DataFrame, lots: DataFrame, out_dir: str) -> JobResult:
    """Fill orders from all active lots of their product; writes the picks, the lots
    after picking and the orders that were not filled."""
    picks, refused = picking.order_pick_list(orders, products, lots)
    picks = _write(out_dir, "picks", picks)
    left = picks.groupBy("stock_id").agg(F.min("units_left").alias("_left"))
    after = _write(out_dir, "stock_lots", lots.join(left, "stock_id", "left").withColumn(
        "quantity", F.coalesce("_left", "quantity")).select(lots.columns))
    return JobResult(picks, {"stock_lots": after, "refused_orders": _write(out_dir, "refused_orders", refused)})


def restock_products(products: DataFrame, lots: DataFrame, sale_events: DataFrame, movements: DataFrame, as_of,
                     out_dir: str, alert_log: str | None = None) -> JobResult:
    """Fill the lots that active products sell from up to the last four weeks' sales,
    where they hold less than that and fewer than ten units."""
    found = _write(out_dir, "restocked", planning.restock(products, lots, sale_events, as_of))
    now = ts_lit(as_of)
    new = found.select("stock_id", F.col("units_28d").cast("int").alias("_new"))
    after = _write(out_dir, "stock_lots", lots.join(new, "stock_id", "left").withColumn(
        "quantity", F.coalesce("_new", "quantity")).withColumn(
        "updated_at", F.when(F.col("_new").isNotNull(), now).otherwise(F.col("updated_at"))).select(lots.columns))
    moves = assign_ids(found.select("product_id", F.col("purchased").cast("int").alias("quantity_change"),
                                    F.lit("purchase").alias("movement_type"), now.alias("moved_at")),
                       "movement_id", ["product_id"], max_key(movements, "movement_id"))
    moves = _write(out_dir, "movements", moves.select(movements.columns))
    low = found.filter(F.col("units_28d") < LOW_STOCK_THRESHOLD).join(products.select("product_id", "name"), "product_id").select(
        "product_id", "stock_id", low_stock_message("name", "units_28d").alias("message"), now.alias("alerted_at"))
    alerts = _log_alerts(low, ["product_id"], alert_log, out_dir)
    status = _write(out_dir, "status", lot_ops.product_status(products, after, found))
    return JobResult(found, {"stock_lots": after, "movements": moves, "change_alerts": alerts, "status": status,
                             "products": _with_status(products, status, out_dir)})


def apply_stock_updates(updates: DataFrame, lots: DataFrame, products: DataFrame, out_dir: str,
                        threshold: int = LOW_STOCK_THRESHOLD, template: str = LOW_STOCK_TEMPLATE,
                        literal: bool = False, alert_log: str | None = None) -> JobResult:
    """Set lots to absolute quantities, append a change alert per low setting and
    refresh the status of every changed product in the catalog."""
    changes = _write(out_dir, "_changes", lot_ops.set_stock(updates, lots))
    closing = _write(out_dir, "stock_lots", lot_ops.closing_lots(lots, changes))
    alerts = lot_ops.low_stock_change_alerts(changes, products, threshold, template)
    alerts = _log_alerts(alerts, ["alerted_at", "update_id", "stock_id"], alert_log, out_dir)
    status = _write(out_dir, "status", lot_ops.product_status(products, closing, changes, literal))
    output = closing.select("stock_id", "product_id", "quantity", "updates")
    return JobResult(output, {"stock_lots": closing, "change_alerts": alerts, "status": status,
                              "products": _with_status(products, status, out_dir)})


def replay_stock_events(sale_events: DataFrame, orders: DataFrame, updates: DataFrame, lots: DataFrame,
                        products: DataFrame, movements: DataFrame, out_dir: str,
                        alert_log: str | None = None) -> JobResult:
    """Apply sales, orders and stock settings together, in time order, to one stock.

    Writes the next lots and catalog, the sales rows (accepted orders become sales
    with new ids), a movement for each sale and accepted order, the change alerts,
    refused orders with their reason and sales of unknown products.
    """
    drawn = _write(out_dir, "_draws", event_ops.draws(sale_events, orders, updates, lots, products))
    changes = _write(out_dir, "_changes", event_ops.lot_changes(updates, lots, drawn))
    closing = _write(out_dir, "stock_lots", event_ops.lots_after(lots, changes))
    status = _write(out_dir, "status", lot_ops.product_status(products, closing, changes))
    catalog_after = _with_status(products, status, out_dir)
    alerts = _log_alerts(event_ops.low_alerts(changes, products), [*event_ops.EVENT_ORDER, "stock_id"], alert_log, out_dir)

    booked = drawn.filter(F.col("known") & ((F.col("event") == SALE_EVENT) | F.col("fulfilled")))
    moves = assign_ids(booked.select(
        *event_ops.EVENT_ORDER, "product_id", F.when(F.col("fulfilled"), -F.col("quantity")).otherwise(0).alias("quantity_change"),
        F.when(F.col("fulfilled"), "sale").otherwise("adjustment").alias("movement_type"),
        F.coalesce("sold_at", "happened_at").alias("moved_at")), "movement_id", event_ops.EVENT_ORDER, max_key(movements, "movement_id"))
    moves = _write(out_dir, "movements", moves.select(movements.columns))
    ordered = booked.filter(F.col("event") == ORDER_EVENT).join(products.select("product_id", "price"), "product_id").select(
        "event_id", "product_id", "quantity", (F.col("price") * F.col("quantity")).try_cast("decimal(10,2)").alias("total"),
        F.col("happened_at").alias("sold_at"), "payment_method")
    ordered = assign_ids(ordered, "sale_id", ["sold_at", "event_id"], max_key(sale_events, "sale_id"))
    sold = booked.filter(F.col("event") == SALE_EVENT).withColumnRenamed("event_id", "sale_id")
    new_sales = _write(out_dir, "sales", sale_ops.conform_sales(sold).unionByName(sale_ops.conform_sales(ordered)))
    refused = _write(out_dir, "refused_orders", event_ops.refused_orders(drawn))
    known = products.select("product_id").distinct()
    unknown = _write(out_dir, "quarantine", sale_ops.dedupe_sales(sale_events.join(known, "product_id", "left_anti")))

    stored = catalog_after.select("product_id", F.col("status").alias("product_status"))
    output = closing.select("stock_id", "product_id", "quantity", "changes").join(stored, "product_id", "left").select(
        "stock_id", "product_id", "quantity", "changes", "product_status")
    return JobResult(output, {"stock_lots": closing, "products": catalog_after, "status": status, "sales": new_sales,
                              "movements": moves, "change_alerts": alerts, "refused_orders": refused, "quarantine": unknown})


def change_alert_log(sale_events: DataFrame, orders: DataFrame, updates: DataFrame, lots: DataFrame,
                     products: DataFrame, out_dir: str, alert_log: str | None = None) -> JobResult:
    """Append the low-stock alerts of sales, orders and stock settings alike to the
    change alert log, in the order in which they happened."""
    drawn = _write(out_dir, "_draws", event_ops.draws(sale_events, orders, updates, lots, products))
    changes = event_ops.lot_changes(updates, lots, drawn)
    alerts = _log_alerts(event_ops.low_alerts(changes, products), [*event_ops.EVENT_ORDER, "stock_id"], alert_log, out_dir)
    return JobResult(alerts.select("alert_id", "product_id", "stock_id", "quantity", "message", "alerted_at"),
                     {"change_alerts": alerts})


# Catalog -----------------------------------------------------------------------------------

def add_new_products(requests: DataFrame, products: DataFrame, lots: DataFrame, out_dir: str) -> JobResult:
    """Append each accepted request as a product with one opening lot, ids after
    the largest existing ones; rejected requests are reported."""
    added, rejected = catalog.add_products(requests, max_key(products, "product_id"), max_key(lots, "stock_id"))
    added = _write(out_dir, "_added", added)
    new_products, new_lots = catalog.new_catalog_rows(added)
    p = _write(out_dir, "products", products.unionByName(new_products))
    s = _write(out_dir, "stock_lots", lots.unionByName(new_lots))
    rej = _write(out_dir, "rejected", rejected)
    return JobResult(added, {"products": p, "stock_lots": s, "rejected": rej})


def apply_product_edits(edits: DataFrame, products: DataFrame, out_dir: str) -> JobResult:
    new, skipped = catalog.apply_product_edits(products, edits)
    new = _write(out_dir, "products", new)
    skipped = _write(out_dir, "skipped", skipped)
    return JobResult(new, {"products": new, "skipped": skipped})


def merge_duplicate_products(products: DataFrame, lots: DataFrame, sale_events: DataFrame, movements: DataFrame,
                             scan_alerts: DataFrame, out_dir: str) -> JobResult:
    """Merge products of the same name into the one with the smallest id. Writes
    which product went into which, the next catalog, and the lots, sales, movements
    and scan alerts with the new product ids."""
    merged = _write(out_dir, "merged_products", merging.merged_products(products))
    kept = _write(out_dir, "products", products.join(merged, "product_id", "left_anti"))
    tables = {name: _write(out_dir, name, merging.renamed(df, merged)) for name, df in (
        ("stock_lots", lots), ("sale_events", sale_events), ("stock_movements", movements), ("scan_alert_log", scan_alerts))}
    return JobResult(merging.merge_summary(kept, merged, *tables.values()), {"merged_products": merged, "products": kept, **tables})


def product_versions(products: DataFrame, edits: DataFrame, history_table: str, out_dir: str) -> JobResult:
    """Bring the version history up to date with a batch of edits.

    The history is stored in ``HISTORY_PARTS`` parts by a hash of the product. A run
    writes only the parts that hold a changed product; without changes it writes
    nothing. The output holds all versions.
    """
    spark = products.sparkSession
    part = F.pmod(F.xxhash64("product_id"), F.lit(HISTORY_PARTS)).cast("int")
    old = read_newest(spark, history_table, "versions", PRODUCT_VERSIONS, "part").drop("batch_id")
    changed = _write(out_dir, "changed_versions", catalog.changed_versions(products, edits, old).withColumn("part", part))
    parts = [r["part"] for r in changed.select("part").distinct().collect()]
    if parts:
        kept = old.filter(F.col("part").isin(parts)).join(changed.select("product_id").distinct(), "product_id", "left_anti")
        commit_batch(spark, history_table, max(commits(spark, history_table), default=-1) + 1,
                     {"versions": kept.unionByName(changed)}, "part")
    history = read_newest(spark, history_table, "versions", PRODUCT_VERSIONS, "part")
    return JobResult(history.drop("part", "edit_id", "batch_id"), {"product_versions": history, "changed_versions": changed})


# Scheduled jobs ----------------------------------------------------------------------------

def daily_low_stock_scan(products: DataFrame, lots: DataFrame, scan_log: DataFrame, as_of, out_dir: str,
                         threshold: int = LOW_STOCK_THRESHOLD, template: str = LOW_STOCK_TEMPLATE) -> JobResult:
    """Append one alert per active low lot of an active product to the scan log;
    ids continue the log's, in (product, lot) order."""
    found = reports.low_stock_scan(products, lots, threshold, template)
    alerts = assign_ids(found, "alert_id", ["product_id", "stock_id"], max_key(scan_log, "alert_id")).select(
        "alert_id", "product_id", "stock_id", "message", ts_lit(as_of).alias("alerted_at"))
    alerts = _write(out_dir, "new_alerts", alerts)
    log = _write(out_dir, "scan_alert_log", scan_log.unionByName(alerts.drop("stock_id")))
    return JobResult(alerts, {"scan_alert_log": log})


def weekly_sales_job(sale_events: DataFrame, as_of, report_table: str, out_dir: str,
                     literal: bool = False) -> JobResult:
    """Append the week's totals to the weekly report table with the next id."""
    spark = sale_events.sparkSession
    week = reports.weekly_sales_report(sale_events, as_of, literal)
    week = _write(out_dir, "week", week)
    existing = read_or_empty(spark, report_table, WEEKLY_SALES)
    next_id = max_key(existing, "report_id")
    row = week.select(F.lit(next_id + 1).cast("long").alias("report_id"), "*")
    append_rows(row, report_table)
    return JobResult(week, {"weekly_sales": spark.read.schema(WEEKLY_SALES).parquet(report_table)})


def update_weekly_sales(sale_events: DataFrame, store: str, out_dir: str) -> JobResult:
    """Add a batch of sales to a log partitioned by week and bring the weekly totals up
    to date. Only the weeks that the batch touches, late sales included, are read and
    counted again. ``store`` holds the log and the totals; a batch given again adds
    nothing. The output holds all weeks."""
    spark = sale_events.sparkSession
    batch = sale_ops.dedupe_sales(sale_events.filter(F.col("sold_at").isNotNull())).withColumn("week", week_start("sold_at"))
    batch = _write(out_dir, "batch", batch.select("sale_id", "quantity", "total", "sold_at", "week"))
    weeks = [r["week"] for r in batch.select("week").distinct().collect()]

    def touched() -> DataFrame:
        return read_batches(spark, f"{store}/log", "sales", batch.schema).filter(F.col("week").isin(weeks)).drop("batch_id")

    if weeks:
        new = batch.join(touched().select("sale_id"), "sale_id", "left_anti")
        commit_batch(spark, f"{store}/log", max(commits(spark, f"{store}/log"), default=-1) + 1, {"sales": new}, "week")
        totals = reports.weekly_sales_history(touched()).withColumn("week", F.col("week_start"))
        commit_batch(spark, f"{store}/totals", max(commits(spark, f"{store}/totals"), default=-1) + 1, {"weekly_sales": totals}, "week")
    schema = T.StructType([f for f in WEEKLY_SALES.fields if f.name != "report_id"])
    totals = read_newest(spark, f"{store}/totals", "weekly_sales", schema, "week").drop("batch_id")
    return JobResult(totals, {"touched_sales": touched()})


def monthly_obsolete_purge(products: DataFrame, lots: DataFrame, sale_events: DataFrame, movements: DataFrame,
                           scan_alerts: DataFrame, as_of, out_dir: str, months: int = 6,
                           literal: bool = False) -> JobResult:
    """Delete unreferenced obsolete products with their lots, then every lot of a
    product that is not active; write both snapshots and the blocked candidates."""
    _, _, outcome = retention.purge_obsolete_products(
        products, lots, sale_events, movements, scan_alerts, as_of, months, literal)
    outcome = _write(out_dir, "candidates", outcome)
    deleted = outcome.filter(F.col("outcome") == "deleted").select("product_id")
    kept_products, kept_lots, _ = retention.cascade_delete(products, lots, deleted)
    kept_products = _write(out_dir, "products", kept_products)
    remaining, _removed = retention.purge_inactive_stock(kept_lots, kept_products)
    remaining = _write(out_dir, "stock_lots", remaining)
    blocked = outcome.filter(F.col("outcome") == "blocked")
    return JobResult(remaining.select("stock_id", "product_id", "quantity"),
                     {"products": kept_products, "stock_lots": remaining, "blocked": blocked})


def purge_obsolete_products(products: DataFrame, lots: DataFrame, sale_events: DataFrame, movements: DataFrame,
                            scan_alerts: DataFrame, as_of, out_dir: str, months: int = 6) -> JobResult:
    _, _, outcome = retention.purge_obsolete_products(
        products, lots, sale_events, movements, scan_alerts, as_of, months)
    outcome = _write(out_dir, "candidates", outcome)
    deleted = outcome.filter(F.col("outcome") == "deleted").select("product_id")
    kept_products, kept_lots, _ = retention.cascade_delete(products, lots, deleted)
    kp = _write(out_dir, "products", kept_products)
    kl = _write(out_dir, "stock_lots", kept_lots)
    return JobResult(outcome.select("product_id", "outcome", "lots_deleted"), {"products": kp, "stock_lots": kl})


def archive_obsolete_products(products: DataFrame, lots: DataFrame, sale_events: DataFrame, movements: DataFrame,
                              scan_alerts: DataFrame, as_of, out_dir: str, months: int = 6) -> JobResult:
    """Move obsolete products with all rows that name them from the live tables to an
    archive of each table."""
    obsolete = _write(out_dir, "obsolete", retention.obsolete_products(products, sale_events, as_of, months).select("product_id"))
    tables, counts = {}, obsolete
    for name, df, count in (("products", products, None), ("stock_lots", lots, "lots"), ("sale_events", sale_events, "sales"),
                            ("stock_movements", movements, "movements"), ("scan_alert_log", scan_alerts, "alerts")):
        tables[name] = _write(out_dir, f"live/{name}", df.join(obsolete, "product_id", "left_anti").select(df.columns))
        gone = tables[f"archived_{name}"] = _write(out_dir, f"archive/{name}", df.join(obsolete, "product_id", "left_semi").select(df.columns))
        if count:
            once = sale_ops.dedupe_sales(gone) if count == "sales" else gone
            counts = counts.join(once.groupBy("product_id").agg(F.count(F.lit(1)).alias(count)), "product_id", "left")
    return JobResult(counts.na.fill(0), tables)


def cascade_delete(products: DataFrame, lots: DataFrame, ids: DataFrame, out_dir: str) -> JobResult:
    kept_products, kept_lots, removed = retention.cascade_delete(products, lots, ids)
    removed = _write(out_dir, "removed", removed)
    kp = _write(out_dir, "products", kept_products)
    kl = _write(out_dir, "stock_lots", kept_lots)
    return JobResult(removed, {"products": kp, "stock_lots": kl})


def purge_inactive_stock(lots: DataFrame, products: DataFrame, out_dir: str) -> JobResult:
    kept, removed = retention.purge_inactive_stock(lots, products)
    removed = _write(out_dir, "removed", removed.select("stock_id", "product_id", "quantity"))
    kept = _write(out_dir, "stock_lots", kept)
    return JobResult(removed, {"stock_lots": kept})


__all__ = [n for n in dir() if not n.startswith("_") and n not in ("dt", "F", "DataFrame", "dataclass", "field")]
