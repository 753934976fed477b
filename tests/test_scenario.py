"""A shop's week in small steps, and single rules on a few rows.

In the first test each step is one call, and later steps read the snapshot that the
previous step returned. All rows are made up here.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from frames import at, frame, money
from stockflow.operators import catalog, lots as lot_ops, orders as order_ops, reports, retention
from stockflow.operators.fold import fold_sales
from stockflow.operators.sales import closing_balances, lots_after_sales, movements_of, sale_change_alerts


def _quantities(df):
    return {r["stock_id"]: r["quantity"] for r in df.collect()}


def _apply_settings(spark, products, stock, rows):
    updates = frame(spark, "stock_updates", rows)
    changes = lot_ops.set_stock(updates, stock)
    closing = lot_ops.closing_lots(stock, changes).drop("updates")
    alerts = lot_ops.low_stock_change_alerts(changes, products).collect()
    status = {r["product_id"]: r["status"] for r in lot_ops.product_status(products, closing, changes).collect()}
    new_products = products.withColumn("status", F.coalesce(
        F.element_at(F.create_map(*[x for k, v in status.items() for x in (F.lit(k), F.lit(v))]), F.col("product_id"))
        if status else F.lit(None), F.col("status")))
    return new_products, closing, alerts


def _record(spark, products, stock, rows):
    new = frame(spark, "sale_events", rows)
    applied = fold_sales(new, stock, products)
    after = lots_after_sales(stock, closing_balances(applied)).drop("touched")
    return after, movements_of(applied).collect(), sale_change_alerts(applied, products).collect()


def test_a_week_of_sales_settings_and_reports(spark):
    products = frame(spark, "products", [(10, "Kettle", None, money(30), "active", at()),
                                         (20, "Lamp", "brass", money(12.5), "active", at()),
                                         (30, "Rug", None, money(80), "inactive", at())])
    stock = frame(spark, "stock_lots", [(101, 10, 12, at(), "active"), (102, 10, 40, at(1), "active"),
                                        (201, 20, 9, at(), "active"), (301, 30, 0, at(), "inactive")])

    # The latest lot serves a sale; a sale that does not fit leaves room for a smaller one.
    first = [(1, 10, 35, money(1050), at(2), "card", at(2))]
    stock, moves, alerts = _record(spark, products, stock, first)
    assert [(m["quantity_change"], m["movement_type"]) for m in moves] == [(-35, "sale")] and len(alerts) == 1
    second = [(2, 10, 7, money(210), at(3), "cash", at(3)), (3, 10, 4, money(120), at(4), "cash", at(4))]
    stock, moves, _ = _record(spark, products, stock, second)
    assert sorted((m["quantity_change"], m["movement_type"]) for m in moves) == [(-4, "sale"), (0, "adjustment")]
    assert _quantities(stock) == {101: 12, 102: 1, 201: 9, 301: 0}

    # An emptied lot raises an alert and takes its product off sale.
    products, stock, alerts = _apply_settings(spark, products, stock, [(1, 201, 20, 0, at(5))])
    assert len(alerts) == 1
    assert {r["product_id"]: r["status"] for r in products.collect()} == {10: "active", 20: "inactive", 30: "inactive"}

    order = frame(spark, "order_requests", [(1, 10, 3, "cash", at(6))])
    assert order_ops.decide_orders(order, products, stock).first()["outcome"] == "insufficient_stock"
    assert order_ops.decide_orders(order, products, stock, literal=True).first()["outcome"] == "ambiguous_stock"

    sales = frame(spark, "sale_events", first + second)
    assert [(r["name"], r["current_stock"]) for r in reports.stock_report(products, stock).orderBy("position").collect()
            ] == [("Kettle", 12), ("Kettle", 1)]
    assert [(r["product_id"], r["units_sold"], r["revenue"]) for r in reports.sales_report(products, sales).collect()
            ] == [(10, 46, Decimal("1380.00"))]
    assert [r["quantity"] for r in reports.low_stock_scan(products, stock).collect()] == [1]
    week = reports.weekly_sales_report(sales, "2024-11-20").first()
    assert (week["week_start"], week["sale_count"], week["units_sold"]) == (dt.date(2024, 11, 18), 3, 46)
    assert reports.week_bounds("2024-11-13", literal=True) == (dt.date(2024, 11, 10), dt.date(2024, 11, 16))

    # A product that the movement log names cannot be purged; its inactive lots can.
    movements = frame(spark, "stock_movements", [(1, 30, 0, "adjustment", at())])
    none = sales.limit(0).select("sale_id", "product_id")
    outcome = retention.purge_obsolete_products(products, stock, sales, movements, none, "2024-12-01")[2]
    assert {r["product_id"]: r["outcome"] for r in outcome.collect()} == {20: "deleted", 30: "blocked"}
    assert 301 in {r["stock_id"] for r in retention.purge_inactive_stock(stock, products)[1].collect()}


def test_delays_do_not_depend_on_the_session_time_zone(spark):
    """Clocks in New York went back on 3 November 2024."""
    rows = [(1, 10, 1, money(1), dt.datetime(2024, 11, 2, 12), "cash", dt.datetime(2024, 11, 3, 12, 0, 1))]
    try:
        found = []
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            found.append([r["delay_seconds"] for r in reports.late_sale_events(frame(spark, "sale_events", rows)).collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == [[86401], [86401]]


def test_saturday_after_midnight_is_lost_as_written(spark):
    rows = [(1, 1, 1, money(1), dt.datetime(2024, 11, 23, 0, 0, 0), "cash", at()),
            (2, 1, 1, money(1), dt.datetime(2024, 11, 23, 0, 0, 1), "cash", at())]
    sales = frame(spark, "sale_events", rows)
    assert reports.weekly_sales_report(sales, "2024-11-20").first()["sale_count"] == 2
    assert reports.weekly_sales_report(sales, "2024-11-20", literal=True).first()["sale_count"] == 1


def test_recent_sale_keeps_an_obsolete_candidate_by_default(spark):
    products = frame(spark, "products", [(1, "Old", None, money(1), "inactive", at())])
    sales = frame(spark, "sale_events", [(1, 1, 1, money(1), dt.datetime(2024, 1, 1), "cash", at()),
                                         (2, 1, 1, money(1), dt.datetime(2024, 11, 1), "cash", at())])
    assert retention.obsolete_products(products, sales, "2024-12-01").count() == 0
    assert retention.obsolete_products(products, sales, "2024-12-01", literal=True).count() == 1


def test_unreferenced_inactive_product_is_deleted_with_its_lot(spark):
    products = frame(spark, "products", [(1, "Gone", None, money(1), "inactive", at())])
    stock = frame(spark, "stock_lots", [(1, 1, 3, at(), "active")])
    empty = frame(spark, "sale_events", []).select("sale_id", "product_id", "sold_at")
    kept_p, kept_l, outcome = retention.purge_obsolete_products(products, stock, empty, empty, empty, "2024-12-01")
    assert kept_p.count() == 0 and kept_l.count() == 0
    assert [(r["outcome"], r["lots_deleted"]) for r in outcome.collect()] == [("deleted", 1)]


def test_inactive_only_lot_update_status(spark):
    products = frame(spark, "products", [(1, "P", None, money(1), "active", at())])
    stock = frame(spark, "stock_lots", [(1, 1, 3, at(), "inactive")])
    updates = frame(spark, "stock_updates", [(1, 1, 1, 5, at(1))])
    assert lot_ops.refresh_product_status(products, stock, updates).first()["status"] == "inactive"
    assert lot_ops.refresh_product_status(products, stock, updates, literal=True).first()["status"] == "active"


def test_edit_writes_a_null_description(spark):
    products = frame(spark, "products", [(1, "P", "old", money(1), "active", at())])
    edits = frame(spark, "product_edits", [(1, 1, "P", None, money(2), "INACTIVE", at(1))])
    row = catalog.apply_product_edits(products, edits)[0].first()
    assert row["description"] is None and row["status"] == "inactive" and row["price"] == money(2)


def test_conform_table_fills_only_omitted_columns(spark):
    from stockflow.sources.tables import conform_table
    rows = spark.createDataFrame([(1, "P", None, "2.5")], "product_id long, name string, status string, price string")
    out = conform_table(rows, "products", "2024-12-01 00:00:00").first()
    assert out["status"] is None and out["price"] == money(2.5) and out["description"] is None
    assert out["registered_at"] == dt.datetime(2024, 12, 1)
    no_status = conform_table(rows.drop("status"), "products", "2024-12-01 00:00:00").first()
    assert no_status["status"] == "active"
