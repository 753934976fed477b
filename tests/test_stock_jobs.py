"""Jobs that pick, restock and archive: their results and the tables they write."""

from __future__ import annotations

from collections import Counter

from compare import duck
from frames import at, frame, lots, products, sales
from stockflow.functions.columns import ts_lit
from stockflow.plans import jobs
from stockflow.sources.tables import read_tables
from stockflow.sources.warehouse import new_run_dir


def test_pick_list_equals_a_plain_loop(spark, odd_dir):
    con = duck(odd_dir)
    known = {r[0] for r in con.sql("SELECT product_id FROM products").fetchall()}
    left, of_product = {}, {}
    for sid, pid, q, updated, status in con.sql("SELECT stock_id, product_id, quantity, updated_at, status FROM stock_lots").fetchall():
        left[sid] = q
        if status and status.strip().lower() == "active" and q > 0:
            of_product.setdefault(pid, []).append((updated is not None, updated, sid))
    picks, refused = set(), set()
    for _, oid, pid, q in con.sql("SELECT DISTINCT ordered_at, order_id, product_id, quantity FROM order_requests ORDER BY 1, 2").fetchall():
        if q <= 0:
            continue
        stocked = [sid for *_, sid in sorted(of_product.get(pid, []), reverse=True)] if pid in known else []
        if sum(left[s] for s in stocked) < q:
            refused.add(oid)
            continue
        for sid in stocked:
            if q and left[sid]:
                taken = min(q, left[sid])
                left[sid], q = left[sid] - taken, q - taken
                picks.add((oid, sid, pid, taken, left[sid]))
    result = jobs.order_pick_list(*read_tables(spark, odd_dir, "order_requests", "products", "stock_lots"), new_run_dir(spark, "picks"))
    got = [tuple(r) for r in result.output.collect()]
    assert len(got) == len(picks) and set(got) == picks
    assert {r["stock_id"]: r["quantity"] for r in result.tables["stock_lots"].collect()} == left
    assert {r["order_id"] for r in result.tables["refused_orders"].collect()} == refused


def test_restocking_writes_lots_purchases_and_alerts(spark):
    catalog = products(spark, [(1, "A", 1, "inactive"), (2, "B", 1, "active"), (3, "C", 1, "active")])
    catalog = catalog.unionByName(products(spark, [(4, "D", 1, " Active")]))
    stock = lots(spark, [(10, 1, 0, "active"), (20, 2, 0, "active"), (30, 3, 12, "active"), (40, 4, 2, "active")])
    sold = sales(spark, [(1, 1, 5, 5, 1), (2, 2, 4, 4, 1), (2, 2, 4, 4, 1), (3, 3, 50, 5, 1), (4, 4, 20, 5, 1)])
    moves = frame(spark, "stock_movements", [(7, 2, 1, "sale", at())])
    result = jobs.restock_products(catalog, stock, sold, moves, "2024-12-01", new_run_dir(spark, "restock"))
    assert {tuple(r) for r in result.output.collect()} == {(2, 20, 0, 4, 4), (4, 40, 2, 20, 18)}
    stamped = result.tables["stock_lots"].filter(result.tables["stock_lots"]["updated_at"] == ts_lit("2024-12-01"))
    assert {(r["stock_id"], r["quantity"]) for r in stamped.collect()} == {(20, 4), (40, 20)}
    assert sorted((r["movement_id"], r["quantity_change"], r["movement_type"]) for r in result.tables["movements"].collect()) == [
        (8, 4, "purchase"), (9, 18, "purchase")]
    assert [r["message"] for r in result.tables["change_alerts"].collect()] == ['Low stock for "B": 4 left']
    assert {r["product_id"]: r["status"] for r in result.tables["products"].collect()} == {1: "inactive", 2: "active", 3: "active", 4: "active"}


def test_every_row_is_live_or_archived(spark, odd_dir):
    names = ["products", "stock_lots", "sale_events", "stock_movements", "scan_alert_log"]
    source = read_tables(spark, odd_dir, *names)
    result = jobs.archive_obsolete_products(*source, "2025-12-01", new_run_dir(spark, "archive"))
    gone = {r["product_id"] for r in result.output.collect()}
    assert gone
    for name, df in zip(names, source):
        live, archived = (result.tables[t].collect() for t in (name, f"archived_{name}"))
        assert Counter(map(str, live + archived)) == Counter(map(str, df.collect()))
        assert all(r["product_id"] in gone for r in archived) and not any(r["product_id"] in gone for r in live)


def test_sales_detail_is_loaded_once(spark, odd_dir):
    feed, catalog = read_tables(spark, odd_dir, "sale_events", "products")
    run = new_run_dir(spark, "detail")
    for k in range(2):
        result = jobs.load_sales_detail(feed, catalog, f"{run}/detail", f"{run}/{k}")
    loaded = [r["sale_id"] for r in result.tables["sales_detail"].collect()]
    assert sorted(loaded) == sorted(r["sale_id"] for r in result.output.filter("loaded").collect())
    assert {r["payment_method"] for r in result.tables["sales_detail"].collect()} == {"cash", "card", "transfer"}


def test_late_sales_count_their_own_weeks_again(spark):
    store, run = new_run_dir(spark, "weekly"), new_run_dir(spark, "weekly_runs")

    def add(k, *rows):
        result = jobs.update_weekly_sales(sales(spark, [(i, 1, 1, t, d * 1440) for i, t, d in rows]), store, f"{run}/{k}")
        return {str(r["week_start"]): (float(r["revenue"]), r["sale_count"]) for r in result.output.collect()}, result.tables["touched_sales"]

    first = {"2024-11-18": (5.0, 2), "2024-11-25": (7.0, 1), "2024-12-02": (9.0, 1)}
    assert add(0, (1, 2, 0), (2, 3, 1), (3, 7, 7), (4, 9, 14))[0] == first
    totals, touched = add(1, (3, 7, 7), (5, 1, 8))
    assert totals == first | {"2024-11-25": (8.0, 2)}
    assert {r["sale_id"] for r in touched.collect()} == {3, 5}
    plan = touched._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(week" in plan or "PartitionFilters: [week" in plan
    assert add(2, (5, 1, 8))[0] == totals
    assert add(3)[0] == totals
