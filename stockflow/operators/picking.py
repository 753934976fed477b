"""Filling orders from all active lots of a product together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.columns import is_active
from stockflow.operators.fold import ACCEPTED, fold_orders


def order_pick_list(orders: DataFrame, products: DataFrame, lots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lots to pick each order from, and the orders that were not filled.

    The product's lots, newest first, are laid end to end; an order is filled if what
    is left covers it and then takes the next stretch. So only the total needs the
    ordered fold, and the lots of an order are those that its stretch meets.
    """
    stocked = lots.filter(is_active("status") & (F.col("quantity") > 0))
    newest = Window.partitionBy("product_id").orderBy(F.col("updated_at").desc_nulls_last(), F.col("stock_id").desc())
    laid = stocked.select("product_id", "stock_id", "quantity", F.sum("quantity").over(newest.rowsBetween(
        Window.unboundedPreceding, 0)).alias("_end"))
    pool = stocked.groupBy("product_id").agg(F.sum("quantity").cast("int").alias("quantity")).select(
        F.col("product_id").alias("stock_id"), "product_id", "quantity",
        F.lit(None).cast("timestamp_ntz").alias("updated_at"), F.lit("active").alias("status"))
    decided = fold_orders(orders.filter(F.col("quantity") > 0), products, pool)
    filled = decided.filter(F.col("outcome") == ACCEPTED).select(
        "order_id", "product_id", F.col("quantity").alias("_wanted"), "balance_after")
    total = pool.select("product_id", F.col("quantity").alias("_total"))
    to = F.col("_total") - F.col("balance_after")
    picks = filled.join(total, "product_id").withColumn("_to", to).join(laid, "product_id").withColumn(
        "units", F.least("_to", "_end") - F.greatest(F.col("_to") - F.col("_wanted"), F.col("_end") - F.col("quantity")))
    picks = picks.filter("units > 0").select(
        "order_id", "stock_id", "product_id", F.col("units").cast("int").alias("units"),
        (F.col("_end") - F.least("_to", "_end")).cast("int").alias("units_left"))
    return picks, decided.filter(F.col("outcome") != ACCEPTED).select("order_id", "product_id", "quantity", "outcome")
