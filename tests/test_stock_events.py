"""Sales, orders and settings on one stock, against a plain loop over all events."""

from __future__ import annotations

from collections import Counter

import pytest

from compare import duck
from stockflow.operators.fold import CHUNK_ROWS_CONF
from stockflow.plans import jobs, queries
from stockflow.sources.tables import read_tables
from stockflow.sources.warehouse import new_run_dir

TABLES = ("sale_events", "order_requests", "stock_updates", "stock_lots", "products", "stock_movements")


def _canon(value):
    return None if value is None else value.strip().lower()


def plain_replay(tables_dir):
    """Closing lots, alerts, draws and statuses from a loop over the events in order."""
    con = duck(tables_dir)
    rows = {t: con.sql(f"SELECT DISTINCT * FROM {t}").fetchall() for t in TABLES}
    products = {r[0]: r for r in rows["products"]}
    lots = {r[0]: [r[1], r[2], 0, r[3], _canon(r[4])] for r in rows["stock_lots"]}
    of_product, draw = {}, {}
    for sid, (pid, _, _, updated, status) in lots.items():
        of_product.setdefault(pid, []).append(sid)
        rank = (updated is not None, updated, sid)
        if status == "active" and (pid not in draw or rank > draw[pid]):
            draw[pid] = rank
    events = [(r[4], 0, r[0], r) for r in rows["stock_updates"]] + [(r[6], 1, r[0], r) for r in rows["sale_events"]]
    events += [(r[4], 2, r[0], r) for r in rows["order_requests"]]
    alerts, draws = [], {}
    for at, kind, key, r in sorted(events, key=lambda e: e[:3]):
        if kind == 0:
            named = [r[1]] if r[1] is not None else sorted(of_product.get(r[2], []))
            touched = [(sid, r[3]) for sid in named if sid in lots]
        else:
            pid, q = r[1], r[2]
            sid = draw[pid][2] if pid in draw else None
            fits = pid in products and (lots[sid][1] >= q if sid is not None else kind == 1 and q <= 0)
            draws[kind, key] = (pid, q, fits, pid in products)
            touched = [(sid, lots[sid][1] - q)] if fits and sid is not None else []
        for sid, left in touched:
            lots[sid][1], lots[sid][2] = left, lots[sid][2] + 1
            if left < 10:
                name = products[lots[sid][0]][1] if lots[sid][0] in products else None
                alerts.append((lots[sid][0], sid, left, None if name is None else f'Low stock for "{name}": {left} left', at))
    changed = {pid for pid, _, n, *_ in lots.values() if n}
    active = Counter()
    for pid, q, _, _, status in lots.values():
        active[pid] += q if status == "active" else 0
    status = {pid: ("active" if active[pid] > 0 else "inactive") if pid in changed else r[4] for pid, r in products.items()}
    return lots, alerts, draws, status


@pytest.mark.parametrize(("folder", "chunk_rows"), [("sf0.001", "2000000"), ("odd", "40")])
def test_replay_writes_what_a_plain_loop_gives(spark, data_root, folder, chunk_rows):
    spark.conf.set(CHUNK_ROWS_CONF, chunk_rows)
    try:
        source = read_tables(spark, f"{data_root}/{folder}", *TABLES)
        run = new_run_dir(spark, "replay_test")
        log = f"{run}/log"
        result = jobs.replay_stock_events(*source, f"{run}/first", alert_log=log)
        jobs.replay_stock_events(*source, f"{run}/second", alert_log=log)
    finally:
        spark.conf.unset(CHUNK_ROWS_CONF)
    lots, alerts, draws, status = plain_replay(f"{data_root}/{folder}")
    got = {r["stock_id"]: (r["product_id"], r["quantity"], r["changes"], r["product_status"]) for r in result.output.collect()}
    assert got == {sid: (pid, q, n, status.get(pid)) for sid, (pid, q, n, *_) in lots.items()}
    tables = {name: df.collect() for name, df in result.tables.items()}
    assert {r["product_id"]: r["status"] for r in tables["products"]} == status

    written = sorted(tables["change_alerts"], key=lambda r: r["alert_id"])
    assert [r["alert_id"] for r in written] == list(range(1, len(alerts) + 1))
    assert [(r["product_id"], r["stock_id"], r["quantity"], r["message"], r["alerted_at"]) for r in written] == alerts
    ids = [r["alert_id"] for r in spark.read.parquet(log).collect()]
    assert sorted(ids) == list(range(1, 2 * len(alerts) + 1))

    booked = {k: v for k, v in draws.items() if v[3] and (k[0] == 1 or v[2])}
    moves = Counter((r["product_id"], r["quantity_change"], r["movement_type"]) for r in tables["movements"])
    assert moves == Counter((pid, -q if fits else 0, "sale" if fits else "adjustment") for pid, q, fits, _ in booked.values())
    first = max(r["movement_id"] for r in source[5].select("movement_id").collect()) + 1
    assert sorted(r["movement_id"] for r in tables["movements"]) == list(range(first, first + len(booked)))
    sale_ids = [r["sale_id"] for r in tables["sales"]]
    last = max(k for e, k in draws if e == 1)
    assert sorted(sale_ids) == sorted(k for e, k in booked if e == 1) + list(range(last + 1, last + 1 + sum(e == 2 for e, _ in booked)))
    assert {r["order_id"]: r["outcome"] for r in tables["refused_orders"]} == {
        k: "insufficient_stock" if known else "product_not_found" for (e, k), (_, _, fits, known) in draws.items() if e == 2 and not (fits and known)}
    assert {r["sale_id"] for r in tables["quarantine"]} == {k for (e, k), v in draws.items() if e == 1 and not v[3]}


def test_alert_log_alone(spark, odd_dir):
    _, alerts, *_ = plain_replay(odd_dir)
    got = sorted(tuple(r) for r in queries.change_alert_log(spark, odd_dir).collect())
    assert got == [(k, *a) for k, a in enumerate(alerts, start=1)]
