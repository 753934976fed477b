"""Runnable queries: each reads the raw tables of one folder and returns one
DataFrame. Jobs that write tables put them in a new run folder below the
session's warehouse (see ``stockflow.sources.warehouse``).

Run dates default to the data's reporting date, 2024-12-01, except where a job
is about one week (``weekly_sales_report``, ``weekly_sales_job``).
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from stockflow.functions.columns import is_inactive, ts_lit
from stockflow.operators import (
    catalog, integrity, ledger, lots as lot_ops, orders as order_ops, planning, prices, reports, retention,
    sales as sale_ops, sketches,
)
from stockflow.operators.ids import max_key
from stockflow.plans import jobs
from stockflow.sources.tables import read_table
from stockflow.sources.warehouse import new_run_dir

REPORT_DATE = "2024-12-01"
HOT_PRODUCT = 4101
LOOKUP_IDS = (4101, 101, 999999999)


def _t(spark: SparkSession, d: str, *names: str):
    out = [read_table(spark, d, n) for n in names]
    return out[0] if len(out) == 1 else out


# Catalog and stock -------------------------------------------------------------------------

def stock_valuation(spark, d):
    products, lots = _t(spark, d, "products", "stock_lots")
    return lot_ops.stock_valuation(products, lots)


def status_inconsistencies(spark, d):
    products, lots = _t(spark, d, "products", "stock_lots")
    return lot_ops.status_inconsistencies(products, lots)


def latest_active_lot(spark, d):
    return lot_ops.latest_active_lot(_t(spark, d, "stock_lots"))


def active_stock_total(spark, d):
    return lot_ops.active_stock_total(_t(spark, d, "stock_lots"))


def set_stock(spark, d):
    updates, lots = _t(spark, d, "stock_updates", "stock_lots")
    return lot_ops.set_stock(updates, lots)


def refresh_product_status(spark, d):
    updates, lots, products = _t(spark, d, "stock_updates", "stock_lots", "products")
    return lot_ops.refresh_product_status(products, lots, updates)


def refresh_product_status_literal(spark, d):
    updates, lots, products = _t(spark, d, "stock_updates", "stock_lots", "products")
    return lot_ops.refresh_product_status(products, lots, updates, literal=True)


def low_stock_change_alerts(spark, d):
    updates, lots, products = _t(spark, d, "stock_updates", "stock_lots", "products")
    return lot_ops.low_stock_change_alerts(lot_ops.set_stock(updates, lots), products).drop("quantity")


def low_stock_crossings(spark, d):
    updates, lots = _t(spark, d, "stock_updates", "stock_lots")
    return lot_ops.low_stock_crossings(updates, lots)


def apply_stock_updates(spark, d):
    updates, lots, products = _t(spark, d, "stock_updates", "stock_lots", "products")
    return jobs.apply_stock_updates(updates, lots, products, new_run_dir(spark, "apply_stock_updates")).output


def duplicate_product_names(spark, d):
    return catalog.duplicate_product_names(_t(spark, d, "products"))


def similar_product_names(spark, d):
    return catalog.similar_product_names(_t(spark, d, "products"))


def merge_duplicate_products(spark, d):
    products, lots, sales, moves, alerts = _t(spark, d, "products", "stock_lots", "sale_events", "stock_movements",
                                              "scan_alert_log")
    return jobs.merge_duplicate_products(products, lots, sales, moves, alerts,
                                         new_run_dir(spark, "merge_duplicate_products")).output


def product_versions(spark, d):
    products, edits = _t(spark, d, "products", "product_edits")
    run = new_run_dir(spark, "product_versions")
    return jobs.product_versions(products, edits, f"{run}/history", run).output


def price_changes(spark, d):
    products, edits = _t(spark, d, "products", "product_edits")
    return catalog.price_changes(catalog.product_versions(products, edits))


def sales_by_price_period(spark, d):
    products, edits, sales = _t(spark, d, "products", "product_edits", "sale_events")
    return prices.sales_by_price_period(products, edits, sales)


def discount_report(spark, d):
    products, edits, sales = _t(spark, d, "products", "product_edits", "sale_events")
    return prices.discount_report(products, edits, sales)


def assign_product_ids(spark, d):
    requests, products = _t(spark, d, "new_products", "products")
    return catalog.assign_product_ids(requests, max_key(products, "product_id"))


def add_new_products(spark, d):
    requests, products, lots = _t(spark, d, "new_products", "products", "stock_lots")
    return jobs.add_new_products(requests, products, lots, new_run_dir(spark, "add_new_products")).output


def apply_product_edits(spark, d):
    edits, products = _t(spark, d, "product_edits", "products")
    return jobs.apply_product_edits(edits, products, new_run_dir(spark, "apply_product_edits")).output


# Loading and checks ------------------------------------------------------------------------

def conform_sale_events(spark, d):
    return sale_ops.conform_sales(_t(spark, d, "sale_events"))


def dedupe_sale_events(spark, d):
    return sale_ops.dedupe_sales(_t(spark, d, "sale_events"))


def check_columns_products(spark, d):
    return integrity.check_columns(_t(spark, d, "products"), "products")


def check_columns_stock_lots(spark, d):
    return integrity.check_columns(_t(spark, d, "stock_lots"), "stock_lots")


def check_columns_sale_events(spark, d):
    return integrity.check_columns(_t(spark, d, "sale_events"), "sale_events")


def check_primary_key_sale_events(spark, d):
    return integrity.check_primary_key(_t(spark, d, "sale_events"), "sale_id")


def check_foreign_keys(spark, d):
    products, lots, sales, moves, alerts = _t(spark, d, "products", "stock_lots", "sale_events",
                                              "stock_movements", "scan_alert_log")
    return integrity.check_foreign_keys(products, stock_lots=lots, sale_events=sales, stock_movements=moves,
                                        scan_alert_log=alerts)


def check_columns_logs(spark, d):
    moves, alerts = _t(spark, d, "stock_movements", "scan_alert_log")
    return integrity.check_logs(stock_movements=moves, scan_alert_log=alerts)


def check_columns_weekly_reports(spark, d):
    return integrity.check_weekly_totals(_t(spark, d, "sale_events"))


def load_sales_detail(spark, d):
    sales, products = _t(spark, d, "sale_events", "products")
    run = new_run_dir(spark, "load_sales_detail")
    return jobs.load_sales_detail(sales, products, f"{run}/sales_detail", run).output


def load_product_catalog(spark, d):
    return jobs.load_product_catalog(_t(spark, d, "products"), new_run_dir(spark, "load_product_catalog")).output


def load_stock_lots(spark, d):
    lots, products = _t(spark, d, "stock_lots", "products")
    return jobs.load_stock_lots(lots, products, new_run_dir(spark, "load_stock_lots")).output


def load_stock_movements(spark, d):
    moves, products = _t(spark, d, "stock_movements", "products")
    return jobs.load_stock_movements(moves, products, new_run_dir(spark, "load_stock_movements")).output


def ingest_sale_events(spark, d):
    sales, products = _t(spark, d, "sale_events", "products")
    run = new_run_dir(spark, "ingest_sale_events")
    return jobs.ingest_sale_events(sales, products, f"{run}/sales", run).output


# Sales and orders --------------------------------------------------------------------------

def apply_sales(spark, d):
    sales, lots = _t(spark, d, "sale_events", "stock_lots")
    return sale_ops.apply_sales(sales, lots)


def sale_movements(spark, d):
    sales, lots = _t(spark, d, "sale_events", "stock_lots")
    return sale_ops.movements_of(sale_ops.apply_sales(sales, lots))


def unfulfilled_demand(spark, d):
    sales, lots = _t(spark, d, "sale_events", "stock_lots")
    applied = sale_ops.fold_sales(sales.select("sale_id", "product_id", "quantity", "total", "received_at"), lots)
    return sale_ops.unfulfilled_demand(applied)


def record_sales(spark, d):
    sales, lots, products, moves = _t(spark, d, "sale_events", "stock_lots", "products", "stock_movements")
    return jobs.record_sales(sales, lots, products, moves, new_run_dir(spark, "record_sales")).output


def price_mismatch_sales(spark, d):
    sales, products = _t(spark, d, "sale_events", "products")
    priced = sale_ops.dedupe_sales(sales.filter(F.col("total").isNotNull())).join(
        products.select("product_id", "price"), "product_id", "inner")
    expected = (F.col("price") * F.col("quantity")).cast("decimal(21,2)")
    return (priced.withColumn("expected_total", expected)
            .filter(F.col("total") != F.col("expected_total"))
            .select("sale_id", "product_id", "quantity", "total", "expected_total",
                    (F.col("total") - F.col("expected_total")).cast("decimal(22,2)").alias("difference")))


def price_orders(spark, d):
    orders, products = _t(spark, d, "order_requests", "products")
    return order_ops.price_orders(orders, products)


def decide_orders(spark, d):
    orders, products, lots = _t(spark, d, "order_requests", "products", "stock_lots")
    return order_ops.decide_orders(orders, products, lots).select("order_id", "product_id", "outcome", "balance_after")


def decide_orders_literal(spark, d):
    orders, products, lots = _t(spark, d, "order_requests", "products", "stock_lots")
    return order_ops.decide_orders(orders, products, lots, literal=True).select(
        "order_id", "product_id", "outcome", "balance_after")


def process_orders(spark, d):
    orders, products, lots, moves, sales = _t(spark, d, "order_requests", "products", "stock_lots",
                                              "stock_movements", "sale_events")
    out = jobs.process_orders(orders, products, lots, moves, sales, new_run_dir(spark, "process_orders")).output
    return out.select("order_id", "product_id", "quantity", "outcome", "unit_price", "amount")


def post_orders(spark, d):
    """The sales rows that posting accepted orders appends, with their new sale
    ids after the largest existing one, in order time order."""
    orders, products, lots, moves, sales = _t(spark, d, "order_requests", "products", "stock_lots",
                                              "stock_movements", "sale_events")
    res = jobs.process_orders(orders, products, lots, moves, sales, new_run_dir(spark, "post_orders"))
    return res.tables["posted_orders"]


def replay_stock_events(spark, d):
    sales, orders, updates, lots, products, moves = _t(spark, d, "sale_events", "order_requests", "stock_updates",
                                                       "stock_lots", "products", "stock_movements")
    return jobs.replay_stock_events(sales, orders, updates, lots, products, moves,
                                    new_run_dir(spark, "replay_stock_events")).output


def change_alert_log(spark, d):
    sales, orders, updates, lots, products = _t(spark, d, "sale_events", "order_requests", "stock_updates",
                                                "stock_lots", "products")
    return jobs.change_alert_log(sales, orders, updates, lots, products, new_run_dir(spark, "change_alert_log")).output


def post_orders_literal(spark, d):
    """Posting with double deduction: every deduction of an accepted order, the
    posting's own and the second one made when its sale is recorded and the lot
    still covers it."""
    orders, products, lots, moves, sales = _t(spark, d, "order_requests", "products", "stock_lots",
                                              "stock_movements", "sale_events")
    res = jobs.process_orders(orders, products, lots, moves, sales, new_run_dir(spark, "post_orders_literal"),
                              literal=True)
    return order_ops.order_deductions(res.tables["decided"]).select(
        "order_id", "step", "product_id", "stock_id", "quantity", "balance_after")


# Reports -----------------------------------------------------------------------------------

def stock_report(spark, d):
    products, lots = _t(spark, d, "products", "stock_lots")
    return reports.stock_report(products, lots)


def sales_report(spark, d):
    products, sales = _t(spark, d, "products", "sale_events")
    return reports.sales_report(products, sales)


def low_stock_scan(spark, d):
    products, lots = _t(spark, d, "products", "stock_lots")
    return reports.low_stock_scan(products, lots)


def weekly_sales_report(spark, d, as_of="2024-11-23"):
    return reports.weekly_sales_report(_t(spark, d, "sale_events"), as_of)


def weekly_sales_report_literal(spark, d, as_of="2024-11-23"):
    return reports.weekly_sales_report(_t(spark, d, "sale_events"), as_of, literal=True)


def weekly_sales_history(spark, d):
    return reports.weekly_sales_history(_t(spark, d, "sale_events"))


def incremental_weekly_sales(spark, d, until="2024-09-01"):
    """Weekly totals from two batches: sales that arrived before ``until``, then the
    rest, which holds late sales of earlier weeks."""
    sales, run = _t(spark, d, "sale_events"), new_run_dir(spark, "incremental_weekly_sales")
    early = F.col("received_at") < ts_lit(until)
    jobs.update_weekly_sales(sales.filter(early), f"{run}/store", f"{run}/first")
    return jobs.update_weekly_sales(sales.filter(~early), f"{run}/store", f"{run}/second").output


def weekly_sales_history_literal(spark, d):
    return reports.weekly_sales_history(_t(spark, d, "sale_events"), literal=True)


def sales_detail(spark, d):
    sales, products = _t(spark, d, "sale_events", "products")
    return reports.sales_detail(sales, products)


def product_lookup(spark, d, ids=LOOKUP_IDS):
    return reports.product_lookup(_t(spark, d, "sale_events"), list(ids))


def movement_history(spark, d, product_id=HOT_PRODUCT):
    return reports.movement_history(_t(spark, d, "stock_movements"), product_id)


def daily_product_sales(spark, d):
    return reports.daily_product_sales(_t(spark, d, "sale_events"))


def revenue_by_week_and_method(spark, d):
    return reports.revenue_by_week_and_method(_t(spark, d, "sale_events"))


def product_weekly_rank(spark, d):
    return reports.product_weekly_rank(_t(spark, d, "sale_events"))


def movement_summary_by_month(spark, d):
    return reports.movement_summary_by_month(_t(spark, d, "stock_movements"))


def late_sale_events(spark, d):
    return reports.late_sale_events(_t(spark, d, "sale_events"))


def weekly_sales_restatement(spark, d):
    return reports.weekly_sales_restatement(_t(spark, d, "sale_events"))


def daily_low_stock_scan(spark, d, as_of=REPORT_DATE):
    products, lots, log = _t(spark, d, "products", "stock_lots", "scan_alert_log")
    return jobs.daily_low_stock_scan(products, lots, log, as_of, new_run_dir(spark, "daily_low_stock_scan")).output


def weekly_sales_job(spark, d, as_of="2024-11-20"):
    run = new_run_dir(spark, "weekly_sales_job")
    return jobs.weekly_sales_job(_t(spark, d, "sale_events"), as_of, f"{run}/weekly_sales", run).output


# Planning and sketches ---------------------------------------------------------------------

def abc_classification(spark, d):
    products, sales = _t(spark, d, "products", "sale_events")
    return planning.abc_classification(products, sales)


def dead_stock(spark, d, as_of=REPORT_DATE):
    lots, sales = _t(spark, d, "stock_lots", "sale_events")
    return retention.dead_stock(lots, sales, as_of)


def days_of_cover(spark, d, as_of=REPORT_DATE):
    lots, sales = _t(spark, d, "stock_lots", "sale_events")
    return planning.days_of_cover(lots, sales, as_of)


def reorder_candidates(spark, d, as_of=REPORT_DATE):
    products, lots, sales = _t(spark, d, "products", "stock_lots", "sale_events")
    return planning.reorder_candidates(products, lots, sales, as_of)


def stockout_days(spark, d):
    sales, lots = _t(spark, d, "sale_events", "stock_lots")
    applied = sale_ops.fold_sales(sales.select("sale_id", "product_id", "quantity", "sold_at", "received_at"), lots)
    return planning.stockout_days(applied)


def demand_trend(spark, d, as_of=REPORT_DATE):
    return planning.demand_trend(_t(spark, d, "sale_events"), as_of)


def weekly_demand_forecast(spark, d, as_of=REPORT_DATE):
    sales, products = _t(spark, d, "sale_events", "products")
    return planning.weekly_demand_forecast(sales, products, as_of)


def approx_weekly_distinct_products(spark, d):
    return sketches.approx_weekly_distinct_products(_t(spark, d, "sale_events"))


def approx_sale_quantity_quantiles(spark, d):
    return sketches.approx_sale_quantity_quantiles(_t(spark, d, "sale_events"))


def approx_top_products(spark, d):
    return sketches.approx_top_products(_t(spark, d, "sale_events"))


def restock_products(spark, d, as_of=REPORT_DATE):
    products, lots, sales, moves = _t(spark, d, "products", "stock_lots", "sale_events", "stock_movements")
    return jobs.restock_products(products, lots, sales, moves, as_of, new_run_dir(spark, "restock_products")).output


def order_pick_list(spark, d):
    orders, products, lots = _t(spark, d, "order_requests", "products", "stock_lots")
    return jobs.order_pick_list(orders, products, lots, new_run_dir(spark, "order_pick_list")).output


def stock_ledger_gaps(spark, d):
    lots, opening, moves = _t(spark, d, "stock_lots", "opening_stock", "stock_movements")
    return ledger.stock_ledger_gaps(lots, opening, moves)


def stock_card(spark, d):
    moves, opening, lots = _t(spark, d, "stock_movements", "opening_stock", "stock_lots")
    return ledger.stock_card(moves, opening, lots)


def stock_aging(spark, d):
    lots, moves = _t(spark, d, "stock_lots", "stock_movements")
    return ledger.stock_aging(lots, moves)


# Retention ---------------------------------------------------------------------------------

def obsolete_products(spark, d, as_of=REPORT_DATE):
    products, sales = _t(spark, d, "products", "sale_events")
    return retention.obsolete_products(products, sales, as_of)


def obsolete_products_literal(spark, d, as_of=REPORT_DATE):
    products, sales = _t(spark, d, "products", "sale_events")
    return retention.obsolete_products(products, sales, as_of, literal=True)


def restricted_deletes(spark, d):
    products, sales, moves, alerts = _t(spark, d, "products", "sale_events", "stock_movements", "scan_alert_log")
    candidates = products.filter(is_inactive("status")).select("product_id")
    return retention.restricted_deletes(candidates, sale_events=sales, stock_movements=moves, scan_alert_log=alerts)


def cascade_delete(spark, d):
    products, lots = _t(spark, d, "products", "stock_lots")
    ids = products.filter(is_inactive("status")).select("product_id")
    return jobs.cascade_delete(products, lots, ids, new_run_dir(spark, "cascade_delete")).output


def purge_inactive_stock(spark, d):
    lots, products = _t(spark, d, "stock_lots", "products")
    return jobs.purge_inactive_stock(lots, products, new_run_dir(spark, "purge_inactive_stock")).output


def purge_obsolete_products(spark, d, as_of=REPORT_DATE):
    products, lots, sales, moves, alerts = _t(spark, d, "products", "stock_lots", "sale_events",
                                              "stock_movements", "scan_alert_log")
    return jobs.purge_obsolete_products(products, lots, sales, moves, alerts, as_of,
                                        new_run_dir(spark, "purge_obsolete_products")).output


def monthly_obsolete_purge(spark, d, as_of=REPORT_DATE):
    products, lots, sales, moves, alerts = _t(spark, d, "products", "stock_lots", "sale_events",
                                              "stock_movements", "scan_alert_log")
    return jobs.monthly_obsolete_purge(products, lots, sales, moves, alerts, as_of,
                                       new_run_dir(spark, "monthly_obsolete_purge")).output


def archive_obsolete_products(spark, d, as_of=REPORT_DATE):
    products, lots, sales, moves, alerts = _t(spark, d, "products", "stock_lots", "sale_events",
                                              "stock_movements", "scan_alert_log")
    return jobs.archive_obsolete_products(products, lots, sales, moves, alerts, as_of,
                                          new_run_dir(spark, "archive_obsolete_products")).output
