"""Brute-force checks for the demand forecast and the literal order posting."""

from __future__ import annotations

import datetime as dt

from frames import frame, lots, money, orders, products
from stockflow.operators import orders as order_ops
from stockflow.operators.planning import weekly_demand_forecast


def _smoothed(weekly_units: list[int], alpha: float) -> float:
    level = sum(weekly_units) / len(weekly_units)
    for u in weekly_units:
        level = alpha * u + (1 - alpha) * level
    return level


def test_forecast_equals_exponential_smoothing_since_the_first_sale(spark):
    as_of = dt.date(2024, 12, 1)
    this_week = as_of - dt.timedelta(days=as_of.weekday())
    weeks = 60
    history = {1: [0] * weeks, 2: [4], 3: [6] + [0] * (weeks - 1)}
    rows, sid = [], 0
    for k, units in ((0, 5), (4, 0), (10, 7), (40, 2), (59, 9)):
        history[1][k] = units
        day = this_week - dt.timedelta(weeks=weeks - k) + dt.timedelta(days=2)
        if units:
            sid += 1
            rows.append((sid, 1, units, money(units), dt.datetime.combine(day, dt.time(10)), "cash",
                         dt.datetime.combine(day, dt.time(11))))
    sid += 1
    day = this_week - dt.timedelta(days=3)
    rows.append((sid, 2, 4, money(4), dt.datetime.combine(day, dt.time(9)), "card", dt.datetime.combine(day, dt.time(9))))
    rows.append((sid, 2, 4, money(4), dt.datetime.combine(day, dt.time(9)), "card", dt.datetime.combine(day, dt.time(9))))
    day = this_week - dt.timedelta(weeks=weeks)
    rows.append((sid + 1, 3, 6, money(6), dt.datetime.combine(day, dt.time(9)), "card", dt.datetime.combine(day, dt.time(9))))
    sales = frame(spark, "sale_events", rows)
    catalog = products(spark, [(1, "A", 1, "active"), (2, "B", 1, "active"), (3, "C", 1, "active")])
    got = {r["product_id"]: r for r in weekly_demand_forecast(sales, catalog, as_of, alpha=0.3).collect()}
    for pid, units in history.items():
        assert abs(got[pid]["forecast_units"] - _smoothed(units, 0.3)) < 1e-9
        assert got[pid]["mean_last_4_weeks"] == sum(units[-4:]) / 4
        assert got[pid]["forecast_week"] == this_week


def test_literal_posting_deducts_twice_only_when_the_lot_covers_it(spark):
    catalog = products(spark, [(1, "A", 2, "active"), (2, "B", 2, "active")])
    stock = lots(spark, [(10, 1, 50, "active"), (20, 2, 10, "active")])
    decided = order_ops.decide_orders(orders(spark, [(1, 1, 5, 1), (2, 2, 6, 1), (3, 1, 30, 2)]), catalog, stock,
                                      literal=True)
    steps = sorted((r["order_id"], r["step"], r["balance_after"]) for r in order_ops.order_deductions(decided).collect())
    assert steps == [(1, 1, 45), (1, 2, 40), (2, 1, 4), (3, 1, 10)]
    moves = sorted((r["order_id"], r["step"], r["quantity_change"], r["movement_type"])
                   for r in order_ops.order_movements(decided, literal=True).collect())
    assert moves == [(1, 1, -5, "sale"), (1, 2, -5, "sale"), (2, 1, 0, "adjustment"), (2, 2, -6, "sale"),
                     (3, 1, 0, "adjustment"), (3, 2, -30, "sale")]
    assert {r["order_id"]: r["outcome"] for r in decided.collect()} == {1: "accepted", 2: "accepted", 3: "accepted"}
