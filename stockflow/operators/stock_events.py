"""Sales, orders and stock settings applied together, in time order, to one stock.

A setting names a lot, or every lot of a product, and replaces its quantity. Sales
and orders draw on their product's latest active lot. At equal times settings come
first, then sales, then orders, each by id. Only the lots that are drawn on need the
ordered fold; for all others the last setting decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.columns import (
    LOW_STOCK_TEMPLATE, LOW_STOCK_THRESHOLD, low_stock_message,
)
from stockflow.operators.fold import (
    ACCEPTED, INSUFFICIENT, NOT_FOUND, ORDER_EVENT, SALE_EVENT, SET_EVENT, fold_stock_events,
)
from stockflow.operators.lots import latest_active_lot, set_stock

EVENT_ORDER = ["happened_at", "event", "event_id"]


def draws(sale_events: DataFrame, orders: DataFrame, updates: DataFrame, lots: DataFrame,
          products: DataFrame) -> DataFrame:
    """Every sale and order once, with the lot it drew on, whether it fitted, the
    balance after it and whether its product is ``known``."""
    drawn = latest_active_lot(lots).select(F.col("stock_id").alias("_lot"))
    settings = set_stock(updates, lots).join(drawn, F.col("stock_id") == F.col("_lot")).select(
        F.lit(SET_EVENT).alias("event"), F.col("update_id").alias("event_id"), "product_id", "quantity",
        F.col("changed_at").alias("happened_at"))
    sold = sale_events.select(F.lit(SALE_EVENT).alias("event"), F.col("sale_id").alias("event_id"), "product_id",
                              "quantity", F.col("received_at").alias("happened_at"), "total", "sold_at", "payment_method")
    asked = orders.select(F.lit(ORDER_EVENT).alias("event"), F.col("order_id").alias("event_id"), "product_id",
                          "quantity", F.col("ordered_at").alias("happened_at"), "payment_method")
    events = sold.unionByName(asked, allowMissingColumns=True).unionByName(settings, allowMissingColumns=True)
    known = products.select("product_id", F.lit(True).alias("known")).distinct()
    folded = fold_stock_events(events, products, lots).filter(F.col("event") != SET_EVENT)
    return folded.join(known, "product_id", "left").withColumn("known", F.coalesce("known", F.lit(False)))


def lot_changes(updates: DataFrame, lots: DataFrame, drawn: DataFrame) -> DataFrame:
    """Every setting of a lot and every draw that fitted, with the quantity it left."""
    settings = set_stock(updates, lots).select(
        "stock_id", "product_id", "quantity", F.col("changed_at").alias("happened_at"),
        F.lit(SET_EVENT).alias("event"), F.col("update_id").alias("event_id"))
    taken = drawn.filter(F.col("fulfilled") & F.col("stock_id").isNotNull()).select(
        "stock_id", "product_id", F.col("balance_after").alias("quantity"), "happened_at", "event", "event_id")
    return settings.unionByName(taken)


def lots_after(lots: DataFrame, changes: DataFrame) -> DataFrame:
    """Every lot with the quantity its last change left, stamped with that change's
    time unless it is later already; ``changes`` counts them."""
    last = changes.groupBy("stock_id").agg(
        F.max_by(F.struct("quantity", "happened_at"), F.struct(*EVENT_ORDER)).alias("_last"),
        F.count(F.lit(1)).alias("changes"))
    return lots.join(last, "stock_id", "left").select(
        "stock_id", "product_id", F.coalesce("_last.quantity", "quantity").alias("quantity"),
        F.greatest("updated_at", "_last.happened_at").alias("updated_at"), "status",
        F.coalesce("changes", F.lit(0)).cast("long").alias("changes"))


def low_alerts(changes: DataFrame, products: DataFrame, threshold: int = LOW_STOCK_THRESHOLD,
               template: str = LOW_STOCK_TEMPLATE) -> DataFrame:
    """One alert for each change that leaves a lot below ``threshold``."""
    return changes.filter(F.col("quantity") < threshold).join(products.select("product_id", "name"), "product_id", "left").select(
        *EVENT_ORDER, "stock_id", "product_id", "quantity",
        low_stock_message("name", "quantity", template).alias("message"), F.col("happened_at").alias("alerted_at"))


def refused_orders(drawn: DataFrame) -> DataFrame:
    """Orders that were not accepted, with the reason."""
    outcome = F.when(~F.col("known"), NOT_FOUND).when(F.col("fulfilled"), ACCEPTED).otherwise(INSUFFICIENT)
    return (drawn.filter(F.col("event") == ORDER_EVENT).withColumn("outcome", outcome)
            .filter(F.col("outcome") != ACCEPTED)
            .select(F.col("event_id").alias("order_id"), "product_id", "quantity", "happened_at", "outcome"))
