"""Near-duplicate names against a brute-force join, and sketch error bounds
against exact answers."""

from __future__ import annotations

import unicodedata
from itertools import combinations

from frames import frame, money, at
from stockflow.operators.catalog import duplicate_product_names, similar_product_names
from stockflow.operators.sketches import (
    approx_sale_quantity_quantiles, approx_top_products, approx_weekly_distinct_products,
)
from stockflow.sources.tables import read_table


def _normal(s):
    s = "".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.combining(c)).lower().strip()
    return " ".join(s.split())


def _grams(s):
    return {s[i:i + 3] for i in range(len(s) - 2)}


def _brute(rows, t):
    named = [(p, _normal(n)) for p, n in rows if n is not None]
    out = {}
    for (a, x), (b, y) in combinations(named, 2):
        ga, gb = _grams(x), _grams(y)
        if not ga or not gb:
            continue
        j = len(ga & gb) / len(ga | gb)
        if j >= t:
            out[(min(a, b), max(a, b))] = round(j, 9)
    return out


def _similar(df, t):
    return {(r["product_id_a"], r["product_id_b"]): round(r["similarity"], 9)
            for r in similar_product_names(df, t).collect()}


def test_similar_names_match_brute_force_on_made_up_names(spark):
    # Names made up for the test: copies up to case, accents, spacing and one letter.
    names = ["Blue Cotton Shirt", "blue  cotton shirt", "Blue Cotton Shirts", "Blué Cotton Shirt",
             "Red Wool Scarf", "Red Wool Scarves", "Green Tea 500g", "Green Tea 250g", "ab", "ab", None,
             "Steel Water Bottle 1L", "Steel Water Bottle 1 L"]
    rows = list(enumerate(names, start=1))
    df = frame(spark, "products", [(p, n, None, money(1), "active", at()) for p, n in rows])
    for t in (0.5, 0.8, 0.9):
        assert _similar(df, t) == _brute(rows, t)


def test_similar_names_on_the_catalog(spark, odd_dir):
    df = read_table(spark, odd_dir, "products")
    rows = [(r["product_id"], r["name"]) for r in df.select("product_id", "name").collect()]
    assert _similar(df, 0.8) == _brute(rows, 0.8)


def test_duplicate_groups(spark, odd_dir):
    df = read_table(spark, odd_dir, "products")
    groups = {}
    for r in df.select("product_id", "name").collect():
        if r["name"] is not None:
            groups.setdefault(_normal(r["name"]), []).append(r["product_id"])
    want = {k: sorted(v) for k, v in groups.items() if len(v) > 1}
    got = {r["normal_name"]: list(r["product_ids"]) for r in duplicate_product_names(df).collect()}
    assert got == want


def _sales(spark, d):
    return read_table(spark, d, "sale_events")


def test_weekly_distinct_within_five_percent(spark, odd_dir):
    exact = {}
    for r in _sales(spark, odd_dir).dropDuplicates(["sale_id"]).collect():
        if r["sold_at"] is None or r["product_id"] is None:
            continue
        d = r["sold_at"].date()
        wk = d.toordinal() - d.weekday()
        exact.setdefault(wk, [set(), 0])
        exact[wk][0].add(r["product_id"])
        exact[wk][1] += 1
    for r in approx_weekly_distinct_products(_sales(spark, odd_dir)).collect():
        ids, n = exact[r["week_start"].toordinal()]
        assert abs(r["distinct_products"] - len(ids)) <= 0.05 * len(ids) and r["sale_count"] == n


def test_quantiles_within_rank_error(spark, odd_dir):
    per = {}
    for r in _sales(spark, odd_dir).dropDuplicates(["sale_id"]).collect():
        if r["product_id"] is not None:
            per.setdefault(r["product_id"], []).append(r["quantity"])
    for r in approx_sale_quantity_quantiles(_sales(spark, odd_dir)).collect():
        qs = per[r["product_id"]]
        n = len(qs)
        assert r["n"] == n
        for f, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert sum(q < v for q in qs) <= f * n + 0.01 * n
            assert sum(q <= v for q in qs) >= f * n - 0.01 * n


def test_heavy_hitters(spark, odd_dir):
    units, total = {}, 0
    for r in _sales(spark, odd_dir).dropDuplicates(["sale_id"]).collect():
        if r["product_id"] is not None and r["quantity"] > 0:
            units[r["product_id"]] = units.get(r["product_id"], 0) + r["quantity"]
            total += r["quantity"]
    got = {r["product_id"]: r["estimated_units"] for r in approx_top_products(_sales(spark, odd_dir)).collect()}
    assert {p for p, u in units.items() if u >= 0.01 * total} <= set(got)
    assert all(units[p] >= 0.005 * total and abs(u - units[p]) <= 0.001 * total for p, u in got.items())
