"""Merged products and the version history, over several runs."""

from __future__ import annotations

from collections import Counter

from compare import duck, rows_of_duck, rows_of_spark
from frames import at, frame, lots, money, products, sales
from stockflow.plans import jobs
from stockflow.plans.reference_sql import reference_sql
from stockflow.sources.committed import commits
from stockflow.sources.tables import read_tables
from stockflow.sources.warehouse import new_run_dir


def test_no_row_names_a_merged_product(spark):
    catalog = products(spark, [(5, "Café  Mug", 3, "active"), (2, " café mug", 4, "inactive"), (9, "CAFE MUG ", 5, "active"),
                               (7, None, 1, "active"), (8, None, 1, "active"), (10, "Mug", 1, "active")])
    stock = lots(spark, [(1, 5, 4, "active"), (2, 9, 6, "inactive"), (3, 77, 1, "active"), (4, 10, 2, "active")])
    sold = sales(spark, [(1, 9, 3, 3, 1), (1, 9, 3, 3, 1), (2, 2, 1, 1, 2), (3, None, 1, 1, 3)])
    moves = frame(spark, "stock_movements", [(1, 5, -1, "sale", at()), (2, 77, 1, "purchase", None)])
    alerts = frame(spark, "scan_alert_log", [(1, None, "x", at()), (2, 9, None, at())])
    result = jobs.merge_duplicate_products(catalog, stock, sold, moves, alerts, new_run_dir(spark, "merge_test"))
    out = {r["product_id"]: tuple(r)[2:] for r in result.output.collect()}
    assert out == {2: (2, 2, 10, 4, 1, 1), 7: (0,) * 6, 8: (0,) * 6, 10: (0, 1, 2, 0, 0, 0)}
    ids = {t: Counter(r["product_id"] for r in result.tables[t].collect()) for t in ("stock_lots", "sale_events", "scan_alert_log")}
    assert ids == {"stock_lots": {2: 2, 77: 1, 10: 1}, "sale_events": {2: 3, None: 1}, "scan_alert_log": {None: 1, 2: 1}}
    assert {(r[0], r[1]) for r in result.tables["merged_products"].collect()} == {(5, 2), (9, 2)}


def _edit(edit_id, product_id, name, minutes):
    return (edit_id, product_id, name, None, money(edit_id), "active", at(minutes))


def test_history_grows_by_changed_products_only(spark):
    catalog = products(spark, [(p, f"P{p}", 1, "active") for p in range(1, 40)])
    table = new_run_dir(spark, "history_test")

    def run(edits):
        result = jobs.product_versions(catalog, frame(spark, "product_edits", edits), table, new_run_dir(spark, "history_run"))
        return result.tables["changed_versions"].select("product_id").distinct().count(), [
            (r["version"], r["name"], r["valid_to"]) for r in result.output.orderBy("product_id", "version").collect() if r["product_id"] == 3]

    first = [_edit(1, 3, "A", 10), _edit(2, 3, "C", 30), _edit(3, 99, "unknown", 1), _edit(4, 5, None, 1)]
    assert run(first) == (39, [(0, "P3", at(10)), (1, "A", at(30)), (2, "C", None)])
    assert run(first)[0] == 0 and len(commits(spark, table)) == 1
    late = [_edit(5, 3, "B", 20), _edit(2, 3, "C", 30)]
    assert run(late) == (1, [(0, "P3", at(10)), (1, "A", at(20)), (2, "B", at(30)), (3, "C", None)])
    newest = spark.read.parquet(f"{table}/versions/batch_id=1")
    assert newest.select("part").distinct().count() == 1


def test_history_in_two_runs_equals_one(spark, odd_dir):
    catalog, edits = read_tables(spark, odd_dir, "products", "product_edits")
    table = new_run_dir(spark, "history_test")
    for part in (edits.filter("edit_id % 3 > 0"), edits):
        out = jobs.product_versions(catalog, part, table, new_run_dir(spark, "history_run")).output
    columns = ["product_id", "version", "name", "price", "status", "valid_from", "valid_to"]
    want = rows_of_duck(duck(odd_dir), reference_sql("product_versions"), columns)
    assert rows_of_spark(out, columns) == want
