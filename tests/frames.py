"""Building small raw tables in tests. Rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from stockflow.schemas import RAW

T0 = dt.datetime(2024, 11, 20, 9, 0, 0)


def at(minutes: int = 0, days: int = 0) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes, days=days)


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def frame(spark, table: str, rows: list[tuple]):
    return spark.createDataFrame(rows, RAW[table])


def products(spark, rows):
    """rows: (product_id, name, price, status)"""
    return frame(spark, "products", [(p, n, None, money(pr), s, at()) for p, n, pr, s in rows])


def lots(spark, rows):
    """rows: (stock_id, product_id, quantity, status[, minutes])"""
    return frame(spark, "stock_lots", [(r[0], r[1], r[2], at(r[4] if len(r) > 4 else 0), r[3]) for r in rows])


def sales(spark, rows):
    """rows: (sale_id, product_id, quantity, total, minutes[, method])"""
    return frame(spark, "sale_events", [
        (r[0], r[1], r[2], None if r[3] is None else money(r[3]), at(r[4]), r[5] if len(r) > 5 else "cash", at(r[4]))
        for r in rows])


def orders(spark, rows):
    """rows: (order_id, product_id, quantity, minutes)"""
    return frame(spark, "order_requests", [(o, p, q, "cash", at(m)) for o, p, q, m in rows])


def updates(spark, rows):
    """rows: (update_id, stock_id, product_id, quantity, minutes)"""
    return frame(spark, "stock_updates", [(u, s, p, q, at(m)) for u, s, p, q, m in rows])
