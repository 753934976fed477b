"""Order requests: pricing, the ordered decision against running balances, and
posting accepted orders as sales with their deduction and movement.

A sale has already happened and is always recorded; an order is a request and
can be refused. The decision shares the stock fold with sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.columns import canon
from stockflow.operators.fold import ACCEPTED, fold_orders

ORDER_COLUMNS = ["order_id", "product_id", "quantity", "payment_method", "ordered_at"]


def price_orders(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Current price and amount per distinct order; unknown products are flagged.
    ``orders`` may hold copies of an order; each ``order_id`` is priced once."""
    prices = products.select("product_id", F.col("price").alias("unit_price"))
    return (
        orders.dropDuplicates(["order_id"]).select("order_id", "product_id", "quantity")
        .join(prices, "product_id", "left")
        .select("order_id", "product_id", "quantity",
                F.col("unit_price").isNotNull().alias("found"), "unit_price",
                (F.col("unit_price") * F.col("quantity")).try_cast("decimal(10,2)").alias("amount"))
    )


def decide_orders(orders: DataFrame, products: DataFrame, lots: DataFrame,
                  literal: bool = False) -> DataFrame:
    """Outcome per order in ``(ordered_at, order_id)`` order per product.

    Default: ``product_not_found``; ``insufficient_stock`` without an active lot
    or when the balance is short; else ``accepted`` and the balance falls.
    ``literal``: the stock lookup reads the product's only lot of any status:
    several lots give ``ambiguous_stock``, no lot is accepted, and an accepted
    order on an active lot is deducted a second time, when its sale is recorded,
    if enough remains.
    """
    decided = fold_orders(orders.select(*ORDER_COLUMNS), products, lots, literal)
    prices = products.select("product_id", F.col("price").alias("unit_price"))
    return (
        decided.join(prices, "product_id", "left")
        .withColumn("amount", (F.col("unit_price") * F.col("quantity")).try_cast("decimal(10,2)"))
    )


def accepted(decided: DataFrame) -> DataFrame:
    return decided.filter(F.col("outcome") == ACCEPTED)


def order_deductions(decided: DataFrame) -> DataFrame:
    """Lot changes implied by accepted orders: one per deduction, two for a
    literal double deduction. ``balance_after`` is the lot's quantity after it."""
    acc = accepted(decided).filter(F.col("stock_id").isNotNull())
    first = acc.select(
        "order_id", "product_id", "stock_id", "quantity", "ordered_at", F.lit(1).alias("step"),
        F.when(F.col("second_deduction"), F.col("balance_after") + F.col("quantity"))
        .otherwise(F.col("balance_after")).cast("int").alias("balance_after"))
    second = acc.filter("second_deduction").select(
        "order_id", "product_id", "stock_id", "quantity", "ordered_at", F.lit(2).alias("step"),
        F.col("balance_after"))
    return first.unionByName(second)


def order_movements(decided: DataFrame, literal: bool = False) -> DataFrame:
    """Movements of accepted orders. Default: one ``(-q, sale)`` each. Literal:
    the movement of recording the sale, ``(-q, sale)`` when it deducted again or
    ``(0, adjustment)`` when not, then the posting's own ``(-q, sale)``."""
    acc = accepted(decided)
    proc = acc.select("order_id", "product_id", (-F.col("quantity")).cast("int").alias("quantity_change"),
                      F.lit("sale").alias("movement_type"), F.col("ordered_at").alias("moved_at"),
                      F.lit(2 if literal else 1).alias("step"))
    if not literal:
        return proc
    trig = acc.select(
        "order_id", "product_id",
        F.when(F.col("second_deduction"), -F.col("quantity")).otherwise(F.lit(0)).cast("int")
        .alias("quantity_change"),
        F.when(F.col("second_deduction"), F.lit("sale")).otherwise(F.lit("adjustment"))
        .alias("movement_type"),
        F.col("ordered_at").alias("moved_at"), F.lit(1).alias("step"))
    return trig.unionByName(proc)


def order_sales(decided: DataFrame) -> DataFrame:
    """Accepted orders as sales rows, priced at the current price."""
    return accepted(decided).select(
        F.col("order_id").alias("sale_id"), "product_id", "quantity",
        F.col("amount").alias("total"), F.col("ordered_at").alias("sold_at"),
        canon("payment_method").alias("payment_method"))
